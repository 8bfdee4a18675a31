"""Point-in-time spending ratios, based only on earlier payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.baseline import amount_ratio
from tillwatch.functions.clock import MICROS_PER_DAY, epoch_micros
from tillwatch.operators.ordered import add_cumulative_sums
from tillwatch.operators.slices import KeySlices, find_hot_keys

CARD_HISTORY_DAYS = 30

# Payments and refunds cancel only up to floating-point error, so treat smaller means as zero.
MEAN_EPSILON = 0.000001


def ratio_to_category_history(transactions: DataFrame) -> DataFrame:
    """Compute each amount's ratio to the mean of strictly earlier payments in its category.

    Rows with a null category or timestamp have no history and are excluded from other rows' means.
    """
    event_time = F.when(F.col("category").isNotNull(), epoch_micros())
    df = transactions.select("row_id", "category", "amt", event_time.alias("moment"))
    prior_sums = {
        "n_prior": F.expr("int(amt IS NOT NULL)"),
        "prior_total": F.col("amt"),
    }
    running_totals = add_cumulative_sums(
        df, "moment", groups=["category"], before=prior_sums
    )
    mean = F.try_divide("prior_total", "n_prior")
    return running_totals.select(
        "row_id",
        "n_prior",
        mean.alias("prior_avg"),
        amount_ratio(mean).alias("historical_ratio"),
    )


def ratio_to_card_history(
    transactions: DataFrame, days: int = CARD_HISTORY_DAYS
) -> DataFrame:
    """Compute each amount's ratio to the card's rolling mean over the preceding ``days``.

    A sliding window would re-sum a hot card's entire frame for every payment, in a single task.
    Instead, time is bucketed into periods as long as the window. A payment's window is then a
    prefix of its own period plus a suffix of the previous one. That takes two running totals and
    no subtraction, so one huge amount cannot cause precision loss in later means. Each payment is
    replicated into the next period (``is_echo``) to supply the second total. Only hot cards are
    partitioned further.
    """
    window_micros = days * MICROS_PER_DAY
    event_time = F.when(F.col("card_id").isNotNull(), epoch_micros())
    df = transactions.select("row_id", "card_id", "amt", event_time.alias("moment"))
    replica_flags = F.expr("IF(moment IS NULL OR amt IS NULL, array(0), array(0, 1))")
    # A replica sorts just after a payment at the same offset, making the window start inclusive.
    replicated = df.withColumn("is_echo", F.explode(replica_flags)).selectExpr(
        "row_id",
        "card_id",
        "amt",
        "is_echo",
        f"(moment - pmod(moment, {window_micros})) DIV {window_micros} + is_echo AS period",
        f"2 * pmod(moment, {window_micros}) + is_echo AS position",
    )
    hot_keys = find_hot_keys(transactions, "card_id")
    running_totals = add_cumulative_sums(
        replicated,
        "position",
        groups=["card_id", "period"],
        before={
            "n_own": F.expr("int(is_echo = 0 AND amt IS NOT NULL)"),
            "own_total": F.expr("IF(is_echo = 0, amt, NULL)"),
        },
        after={
            "n_echoed": F.col("is_echo"),
            "echoed_total": F.expr("IF(is_echo = 1, amt, NULL)"),
        },
        slices=None if hot_keys else KeySlices(),
        large_groups=F.col("card_id").isin(hot_keys),
    )
    rolling_stats = running_totals.filter("is_echo = 0").selectExpr(
        "row_id",
        "amt",
        "n_own + n_echoed AS n_prior",
        "try_divide(own_total + echoed_total, n_own + n_echoed) AS mean",
    )
    card_avg = F.when(F.abs("mean") < MEAN_EPSILON, 0.0).otherwise(F.col("mean"))
    return rolling_stats.select(
        "row_id",
        "n_prior",
        card_avg.alias("card_avg"),
        amount_ratio(card_avg).alias("card_ratio"),
    )
