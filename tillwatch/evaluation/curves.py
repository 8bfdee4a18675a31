"""ROC and precision-recall curves, and threshold selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.evaluation.cases import MODEL
from tillwatch.evaluation.metrics import score_counts
from tillwatch.functions.rates import metric_columns
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.ordered import add_cumulative_sums
from tillwatch.session import materialize

# Maximum false positives per 10,000 legitimate payments.
FALSE_ALARM_BUDGETS = (8, 50, 100)


def confusion_by_threshold(cases: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix with every distinct score as an inclusive threshold."""
    cumulative_counts = add_cumulative_sums(
        score_counts(cases, [MODEL]),
        "score",
        groups=[MODEL],
        before={"fn": F.col("frauds"), "tn": F.col("legit")},
        after={"frauds_above": F.col("frauds"), "legit_above": F.col("legit")},
        unique_keys=True,
    )
    positive_exprs = ["frauds_above + frauds AS tp", "legit_above + legit AS fp"]
    return cumulative_counts.selectExpr(
        MODEL, "score AS threshold", *positive_exprs, "fn", "tn"
    )


def compute_roc_pr_curves(cases: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall curves without downsampling; flag each model's best F1."""
    rates = metric_columns("recall", "false_positive_rate", "precision", "f1")
    curve = materialize(
        confusion_by_threshold(cases).withColumns(rates).drop("fn", "tn")
    )
    best_thresholds = curve.groupBy(MODEL).agg(
        F.expr("max(struct(f1, threshold)).threshold AS peak")
    )
    joined = Lookup.of(best_thresholds).attach(curve, MODEL, "peak")
    return joined.withColumn("is_best_f1", F.expr("threshold = peak")).drop("peak")


def thresholds_within_budget(
    cases: DataFrame, budgets: Sequence[int] = FALSE_ALARM_BUDGETS
) -> DataFrame:
    """Find each model's lowest threshold within each false positive budget."""
    points = confusion_by_threshold(cases).withColumns(metric_columns("recall"))
    candidates = points.withColumn("budget_per_10000", F.explode(F.lit(list(budgets))))
    budget_filter = "FILTER (WHERE 10000 * fp <= budget_per_10000 * (fp + tn))"
    return candidates.groupBy(MODEL, "budget_per_10000").agg(
        F.expr(f"min(threshold) {budget_filter} AS threshold"),
        *[
            F.expr(f"coalesce(max({name}) {budget_filter}, 0) AS {name}")
            for name in ("tp", "fp", "recall")
        ],
    )
