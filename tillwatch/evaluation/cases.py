"""Join logged scores to their transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import ALERT_THRESHOLD
from tillwatch.functions.labels import is_labelled
from tillwatch.operators.lookup import join_skew_aware
from tillwatch.operators.reshape import get_latest_per_key
from tillwatch.operators.slices import find_hot_keys

MODEL = "model_name"


def is_alert() -> Column:
    """Return whether the score exceeds the threshold for blocking a payment."""
    return F.expr(f"score > {ALERT_THRESHOLD}")


def logged_cases(score_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join all non-null scores to labelled transactions, keeping duplicates and retries."""
    labelled = transactions.filter(is_labelled())
    return join_skew_aware(score_log, labelled, ["row_id"]).filter("score IS NOT NULL")


def get_latest_decisions(score_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the latest score per model and transaction, breaking ties by the higher score.

    The log is deduplicated before the join, leaving at most one row per transaction and model. It
    is shuffled once, on ``row_id`` alone, so the join and any later grouping by transaction reuse
    the partitioning. Hot keys are pre-aggregated map-side, as all their scores would otherwise
    land in one task.
    """
    keys = ["row_id", MODEL]
    order_by = ["scored_at", "score"]
    valid_scores = score_log.filter("score IS NOT NULL")
    if hot_keys := find_hot_keys(score_log, "row_id"):
        is_hot_key = F.col("row_id").isin(hot_keys)
        latest_hot_scores = get_latest_per_key(
            valid_scores.filter(is_hot_key), keys, order_by
        )
        valid_scores = valid_scores.filter(~is_hot_key).unionByName(latest_hot_scores)
    latest_scores = get_latest_per_key(
        valid_scores.repartition("row_id"), keys, order_by
    )
    return latest_scores.join(transactions, "row_id")
