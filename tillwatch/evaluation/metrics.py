"""Confusion matrices, exact ROC-AUC and model ranking."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.columns import ALERT_THRESHOLD, LABEL
from tillwatch.functions.rates import combo_score, metric_columns
from tillwatch.operators.ordered import add_cumulative_sums
from tillwatch.operators.reshape import union_all
from tillwatch.session import materialize


def confusion_cells(
    fraud_weight: str = f"int({LABEL} = 1)", legit_weight: str = f"int({LABEL} = 0)"
) -> list[Column]:
    """Build the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates, weighted by per-row case counts."""
    predicted_legit = f"score <= {ALERT_THRESHOLD}"
    predicted_fraud = f"score > {ALERT_THRESHOLD}"
    cells = {
        "tn": (legit_weight, predicted_legit),
        "fp": (legit_weight, predicted_fraud),
        "fn": (fraud_weight, predicted_legit),
        "tp": (fraud_weight, predicted_fraud),
    }
    return [
        F.expr(f"coalesce(sum({weight}) FILTER (WHERE {condition}), 0) AS {cell}")
        for cell, (weight, condition) in cells.items()
    ]


def confusion_report(cases: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and five derived metrics in a single aggregation."""
    rates = metric_columns(
        "accuracy", "precision", "recall", "f1", "false_positive_rate"
    )
    return cases.groupBy(*groups).agg(*confusion_cells()).withColumns(rates)


def score_counts(cases: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count ``frauds`` and ``legit`` cases per distinct score and materialize the result.

    All rank-based metrics start from these counts, so a heavily tied score is a single row.
    """
    counts = cases.groupBy(*groups, "score").agg(
        F.expr(f"count_if({LABEL} = 1) AS frauds"),
        F.expr(f"count_if({LABEL} = 0) AS legit"),
    )
    return materialize(counts)


def evaluate(cases: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute counts, the confusion matrix and classification metrics per group.

    The metrics are accuracy, precision, recall, F1, ROC-AUC and combo score.

    ROC-AUC is the exact fraction of (fraud, legitimate) pairs in which the fraud scores higher,
    with ties counting as half. It is null unless both classes are present. A cumulative sum counts
    the pairs without generating them. MLlib's evaluator is not used because it bins scores by
    default and does not support grouping.
    """
    cumulative_counts = add_cumulative_sums(
        score_counts(cases, groups),
        "score",
        groups=groups,
        before={"legit_below": F.col("legit")},
        unique_keys=True,
    )
    auc = "try_divide(sum(frauds * (legit_below + legit / 2)), double(sum(frauds)) * sum(legit))"
    metrics = cumulative_counts.groupBy(*groups).agg(
        *confusion_cells("frauds", "legit"), F.expr(f"{auc} AS roc_auc")
    )
    derived_columns = {
        "n_rows": F.expr("tn + fp + fn + tp"),
        "n_frauds": F.expr("fn + tp"),
        **metric_columns("accuracy", "precision", "recall", "f1"),
    }
    return metrics.withColumns(derived_columns).withColumn("combo_score", combo_score())


def pad_groups(cases: DataFrame, group_column: str, values: Iterable) -> DataFrame:
    """Add a placeholder row per ``group_column`` value so that empty groups are still evaluated."""
    one_row = cases.sparkSession.range(0, 1, numPartitions=1)
    return union_all(
        [cases, one_row.select(F.explode(F.lit(list(values))).alias(group_column))]
    )


def rank_models(metrics: DataFrame, tie_breaker: Column | str) -> DataFrame:
    """Rank models by combo score, adding ``place`` and ``is_best``. Expects one row per model.

    A model with a null combo score ranks last and is never marked as best.
    """
    rank = F.row_number().over(
        Window.orderBy(F.desc_nulls_last("combo_score"), tie_breaker)
    )
    ranked = metrics.withColumn("place", rank)
    return ranked.withColumn("is_best", F.expr("place = 1 AND combo_score IS NOT NULL"))
