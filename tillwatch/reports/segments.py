"""Fraud rates and losses by category, merchant, day, age and transaction amount."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.columns import LABEL, RATIO, TIME
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.functions import clock
from tillwatch.functions.labels import (
    case_counts,
    fraud_rate,
    is_fraud,
    is_labelled,
    is_legit,
)
from tillwatch.functions.numbers import bucket_label, round_half_up, share, total
from tillwatch.operators.ordered import rank_descending
from tillwatch.operators.reshape import explode_dimensions
from tillwatch.session import materialize

RATIO_BAND_EDGES = (0.5, 1, 2, 5, 10)
TREND_DAYS = 7
TOP_MERCHANTS = 5

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# An HLL sketch with 2 ** 14 registers has a 0.8% standard error and is exact at low cardinality.
HLL_PRECISION_BITS = 14


def rank_category_risk(transactions: DataFrame) -> DataFrame:
    """Rank categories by fraud rate, including lift over the overall rate and fraud losses."""
    fraud_amt = F.when(is_fraud(), F.col("amt"))
    legit_amt = F.when(is_legit(), F.col("amt"))
    category_stats = (
        transactions.filter(is_labelled())
        .groupBy("category")
        .agg(
            *case_counts(),
            total(fraud_amt).alias("fraud_amt"),
            F.avg(fraud_amt).alias("avg_fraud_amt"),
            F.avg(legit_amt).alias("avg_legit_amt"),
        )
    )
    category_rates = materialize(category_stats.withColumn("fraud_rate", fraud_rate()))
    [overall_rate] = category_rates.agg(
        F.expr("try_divide(sum(fraud_cases), sum(n_rows))")
    ).first()
    return rank_descending(category_rates, "fraud_rate").select(
        "category",
        "n_rows",
        "fraud_cases",
        "fraud_rate",
        F.try_divide("fraud_rate", F.lit(overall_rate).cast("double")).alias("lift"),
        "fraud_amt",
        "avg_fraud_amt",
        "avg_legit_amt",
        "place",
    )


def build_segment_cube(transactions: DataFrame) -> DataFrame:
    """Compute fraud rates for every combination of four dimensions, including all subtotals.

    Rows are pre-aggregated to the finest grain, keeping the card ID only for fraud cases, so the
    cube's 16x row expansion applies to that small aggregate rather than the raw transactions.
    """
    dimensions = {
        "category": F.col("category"),
        "age_group": clock.age_group(clock.age()),
        "day_type": clock.day_type(),
        "is_night": clock.is_night(),
    }
    pre_aggregated = (
        transactions.filter(is_labelled())
        .withColumns({**dimensions, "victim": F.when(is_fraud(), F.col("card_id"))})
        .groupBy(*dimensions, "victim")
        .agg(*case_counts())
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("summed_over"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("fraud_cases").alias("fraud_cases"),
        F.count_distinct("victim").alias("victim_cards"),
    )
    count_cols = ["n_rows", "fraud_cases", "victim_cards"]
    return cube.select(
        "summed_over", *dimensions, *count_cols, fraud_rate().alias("fraud_rate")
    )


def compute_daily_trend(transactions: DataFrame) -> DataFrame:
    """Aggregate fraud by category and day, then add rolling 7-day metrics over the daily rows."""
    daily_counts = (
        transactions.filter(is_labelled() & F.col(TIME).isNotNull())
        .groupBy("category", F.col(TIME).cast("date").alias("txn_date"))
        .agg(*case_counts())
    )
    by_day = Window.partitionBy("category").orderBy(F.unix_date("txn_date"))
    window = by_day.rangeBetween(1 - TREND_DAYS, 0)
    rolling_counts = daily_counts.withColumns(
        {
            "rows_7d": F.sum("n_rows").over(window),
            "fraud_cases_7d": F.sum("fraud_cases").over(window),
        }
    )
    return rolling_counts.withColumn(
        "fraud_rate_7d", F.expr("fraud_cases_7d / rows_7d")
    )


def get_top_merchants(transactions: DataFrame, k: int = TOP_MERCHANTS) -> DataFrame:
    """Return the top ``k`` merchants by fraud count in each category, breaking ties by name.

    Spark pushes the window limit down to each task before shuffling by category.
    """
    fraud_df = transactions.filter(is_fraud()).dropna(subset=["category", "merchant"])
    merchant_counts = fraud_df.groupBy("category", "merchant").agg(
        F.count("*").alias("fraud_cases"),
        F.count_distinct("card_id").alias("victim_cards"),
    )
    window = Window.partitionBy("category").orderBy(F.desc("fraud_cases"), "merchant")
    top_k = merchant_counts.withColumn("place", F.row_number().over(window)).filter(
        f"place <= {k}"
    )
    category_totals = fraud_df.groupBy("category").agg(
        F.count("*").alias("category_cases")
    )
    return top_k.join(category_totals, "category").selectExpr(
        "category",
        "place",
        "merchant",
        "fraud_cases",
        "victim_cards",
        "fraud_cases / category_cases AS share_of_category",
    )


def summarize_spike_bands(transactions: DataFrame) -> DataFrame:
    """Compute fraud rates by amount-to-category-mean ratio band, split by day and night."""
    ratio_df = CategoryBaseline.fit(transactions).with_ratio(
        transactions.filter(is_labelled())
    )
    # Round so that floating-point error cannot push a ratio on a boundary into the lower band.
    bands = (
        ratio_df.withColumn(RATIO, round_half_up(F.col(RATIO), 9))
        .groupBy(
            bucket_label(RATIO, RATIO_BAND_EDGES).alias("ratio_band"),
            clock.is_night().alias("is_night"),
        )
        .agg(*case_counts())
    )
    # An unpartitioned window is safe here: there are at most two rows per band.
    total_fraud_cases = F.sum("fraud_cases").over(Window.partitionBy())
    return bands.withColumns(
        {
            "fraud_rate": fraud_rate(),
            "share_of_fraud": share("fraud_cases", total_fraud_cases),
        }
    )


def compute_age_band_shift(transactions: DataFrame) -> DataFrame:
    """Cross-tabulate age groups based on calendar-year age against those based on exact age."""
    ages = transactions.dropna(subset=[TIME, "dob"]).withColumns(
        {"calendar_age": clock.age(), "exact_age": clock.exact_age()}
    )
    return ages.groupBy(
        clock.age_group(F.col("calendar_age")).alias("calendar_group"),
        clock.age_group(F.col("exact_age")).alias("exact_group"),
    ).agg(
        *case_counts(), F.expr("count_if(calendar_age != exact_age) AS n_age_differs")
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate amount quantiles per category and label in one pass."""
    amounts = transactions.filter(is_labelled() & F.col("amt").isNotNull())
    summary = amounts.groupBy("category", LABEL).agg(
        F.count("*").alias("n_rows"),
        F.min("amt").alias("min_amt"),
        F.max("amt").alias("max_amt"),
        F.percentile_approx("amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: F.get("quantiles", i) for i, name in enumerate(["p50", "p90", "p99"])
    }
    return summary.withColumns(quantile_cols).drop("quantiles")


def estimate_distinct_cards(transactions: DataFrame) -> DataFrame:
    """Estimate distinct active and defrauded cards per state, category, month and overall.

    Only fixed-size HyperLogLog sketches are shuffled, not the card IDs.
    """
    dimensions = {
        "state": F.col("merch_state"),
        "category": F.col("category"),
        "month": clock.month_label(),
        "all": F.lit("all"),
    }
    victim = F.when(is_fraud(), F.col("card_id")).alias("victim")
    cards = explode_dimensions(
        transactions.filter("card_id IS NOT NULL"), dimensions, "card_id", victim
    )
    return cards.groupBy("dimension", "bucket").agg(
        F.count("*").alias("n_rows"),
        _estimate_distinct_count("card_id").alias("active_cards"),
        _estimate_distinct_count("victim").alias("victim_cards"),
    )


def _estimate_distinct_count(column: str) -> Column:
    """Estimate a distinct count with HLL. The self-union makes it independent of row order."""
    sketch = F.hll_sketch_agg(column, HLL_PRECISION_BITS)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
