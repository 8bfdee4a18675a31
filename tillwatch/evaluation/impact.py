"""Impact of each model's final decisions on fraud losses, customers and manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.columns import LABEL, TIME
from tillwatch.evaluation.cases import MODEL, is_alert
from tillwatch.functions.labels import is_fraud, is_labelled, is_legit
from tillwatch.functions.numbers import share, total

THRESHOLD_PERCENTS = (10, 25, 50, 75, 90)
QUEUE_LENGTH = 10


def compute_financial_impact(
    decisions: DataFrame, threshold_pcts: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Sum caught fraud, missed fraud and blocked legitimate spend per model and threshold."""
    with_thresholds = decisions.filter(is_labelled() & F.expr("amt > 0")).withColumn(
        "threshold_pct", F.explode(F.lit(list(threshold_pcts)))
    )
    alert = F.expr("score > threshold_pct / 100")
    amt = F.col("amt")
    totals = with_thresholds.groupBy(MODEL, "threshold_pct").agg(
        F.count_if(alert).alias("alerts"),
        total(F.when(is_fraud() & alert, amt)).alias("caught_amt"),
        total(F.when(is_fraud() & ~alert, amt)).alias("missed_amt"),
        total(F.when(is_legit() & alert, amt)).alias("blocked_legit_amt"),
    )
    return totals.withColumn(
        "caught_share", share("caught_amt", F.expr("caught_amt + missed_amt"))
    )


def blocked_cards(decisions: DataFrame) -> DataFrame:
    """Summarise false positives per model and card, for cards with at least one."""
    alert_time = F.when(is_alert(), F.col(TIME))
    legit_payments = decisions.filter(is_legit() & F.col("card_id").isNotNull())
    per_card = legit_payments.groupBy(MODEL, "card_id").agg(
        F.count("*").alias("legit_rows"),
        F.count_if(is_alert()).alias("false_alarms"),
        total(F.when(is_alert(), F.col("amt"))).alias("blocked_amt"),
        F.min(alert_time).alias("first_alarm"),
        F.max(alert_time).alias("last_alarm"),
    )
    return per_card.filter("false_alarms > 0")


def top_k_scores_per_day(decisions: DataFrame, k: int = QUEUE_LENGTH) -> DataFrame:
    """Return the top ``k`` scores per model and day, breaking ties by the larger amount.

    Spark applies the limit within each task before the shuffle.
    """
    with_date = decisions.dropna(subset=[TIME]).withColumn(
        "txn_date", F.col(TIME).cast("date")
    )
    rank_window = Window.partitionBy(MODEL, "txn_date").orderBy(
        F.desc("score"), F.desc_nulls_last("amt"), "row_id"
    )
    top_k = with_date.withColumn("place", F.row_number().over(rank_window)).filter(
        f"place <= {k}"
    )
    return top_k.select(MODEL, "txn_date", "place", "row_id", "score", "card_id", "amt")


def compare_models_pairwise(decisions: DataFrame) -> DataFrame:
    """Count correct and incorrect predictions for each model pair on transactions both scored.

    Transactions are first counted by pattern: the label and which models predicted it correctly.
    Model pairs are then exploded from those few patterns rather than from every transaction.
    """
    model_result = F.struct(
        F.col(MODEL).alias("name"), (is_alert() == is_fraud()).alias("is_right")
    )
    pattern_counts = (
        decisions.filter(is_labelled())
        .groupBy("row_id", LABEL)
        .agg(F.sort_array(F.collect_list(model_result)).alias("verdicts"))
        .groupBy(LABEL, "verdicts")
        .agg(F.count("*").alias("n"))
    )
    model_pairs = pattern_counts.selectExpr(
        "*", "posexplode(verdicts) AS (position, a)"
    ).selectExpr(
        LABEL, "n", "a", "explode(slice(verdicts, position + 2, size(verdicts))) AS b"
    )
    outcomes = {
        "n_shared": "true",
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "b.is_right AND NOT a.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
        "frauds_only_a": f"{LABEL} = 1 AND a.is_right AND NOT b.is_right",
        "frauds_only_b": f"{LABEL} = 1 AND b.is_right AND NOT a.is_right",
    }
    return model_pairs.groupBy(
        F.expr("a.name AS model_a"), F.expr("b.name AS model_b")
    ).agg(
        *[
            F.expr(f"sum(IF({condition}, n, 0)) AS {name}")
            for name, condition in outcomes.items()
        ]
    )
