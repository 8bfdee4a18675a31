"""Audit live decisions against the final labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import LABEL
from tillwatch.evaluation.metrics import evaluate
from tillwatch.functions.labels import is_labelled
from tillwatch.functions.rates import CONFUSION_CELLS
from tillwatch.models.releases import ReleaseHistory
from tillwatch.session import materialize
from tillwatch.sources.feed import MESSAGE_ORDER


def audit_releases(feed: DataFrame, history: ReleaseHistory) -> DataFrame:
    """Evaluate each release's decision on a transaction's first message against its latest label.

    A correction updates a transaction's label but never the original decision. Messages are
    aggregated map-side before the shuffle, and only one message per transaction is scored.
    """
    sort_key = F.struct(*MESSAGE_ORDER)
    transactions = feed.groupBy("txn_id").agg(
        F.min_by(F.struct(*feed.columns), sort_key).alias("first"),
        F.max_by(LABEL, sort_key).alias("outcome"),
    )
    decisions = history.decide(materialize(transactions.select("first.*", "outcome")))
    cases = materialize(
        decisions.filter("release_id IS NOT NULL").selectExpr(
            "release_id",
            "model_name",
            "score",
            f"outcome IS DISTINCT FROM {LABEL} AS is_relabelled",
            f"outcome AS {LABEL}",
        )
    )
    counts = cases.groupBy("release_id", "model_name").agg(
        F.count("*").alias("n_decisions"),
        F.count_if("is_relabelled").alias("n_relabelled"),
        (F.count("*") - F.count_if(is_labelled())).alias("n_unsettled"),
    )
    metrics = evaluate(cases, ["release_id"])
    metric_names = [*CONFUSION_CELLS, "precision", "recall", "f1", "roc_auc"]
    return counts.join(metrics.select("release_id", *metric_names), "release_id")
