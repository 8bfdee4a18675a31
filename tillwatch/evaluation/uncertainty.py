"""Approximate ROC-AUC with error bounds, and bootstrap confidence intervals for exact metrics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.columns import LABEL, SEED
from tillwatch.evaluation.cases import MODEL
from tillwatch.evaluation.metrics import confusion_cells
from tillwatch.functions.rates import CONFUSION_CELLS, metric_columns

SKETCH_POINTS = 1_000
SKETCH_ACCURACY = 5_000

# For each class, the CDF of the quantile points differs from the empirical CDF by at most half a
# quantile step plus the sketch's rank error. The errors of the two classes add up.
AUC_ERROR = 2 * (1 / (2 * SKETCH_POINTS) + 1 / SKETCH_ACCURACY)

RESAMPLES = 10_000
CONFIDENCE = 0.95
INTERVAL_METRICS = ("precision", "recall", "f1")


def estimate_auc(cases: DataFrame) -> DataFrame:
    """Estimate each model's ROC-AUC to within ``AUC_ERROR`` in one pass, without sorting cases.

    Each class's scores are summarised by evenly spaced quantiles, whose AUC is computed exactly.
    The error bound is rank-based, so it holds even for skewed or heavily tied scores.
    """
    quantile_levels = ", ".join(
        f"{(i + 0.5) / SKETCH_POINTS}D" for i in range(SKETCH_POINTS)
    )
    sketches = cases.groupBy(MODEL, LABEL).agg(
        F.expr("count(*) AS n_cases"),
        F.expr(
            f"percentile_approx(score, array({quantile_levels}), {SKETCH_ACCURACY}) AS points"
        ),
    )
    points = sketches.selectExpr(MODEL, LABEL, "n_cases", "explode(points) AS score")
    # Window partitions are bounded by the fixed number of quantile points per model.
    score_window = Window.partitionBy(MODEL).orderBy("score")
    n_legit = F.expr(f"count_if({LABEL} = 0)")
    legit_below = (
        n_legit.over(score_window) - n_legit.over(score_window.rangeBetween(0, 0)) / 2
    )
    model_auc = (
        points.withColumn("beaten", legit_below)
        .groupBy(MODEL)
        .agg(
            F.expr(f"max(n_cases * {LABEL}) AS n_frauds"),
            F.expr(f"max(n_cases * (1 - {LABEL})) AS n_legit"),
            F.expr(f"sum(beaten * {LABEL}) / {SKETCH_POINTS**2} AS auc"),
        )
    )
    auc = F.col("auc")
    has_both_classes = F.expr("n_frauds > 0 AND n_legit > 0")
    estimates = {
        "auc_estimate": auc,
        "auc_low": F.greatest(auc - AUC_ERROR, F.lit(0.0)),
        "auc_high": F.least(auc + AUC_ERROR, F.lit(1.0)),
    }
    auc_columns = {
        name: F.when(has_both_classes, value) for name, value in estimates.items()
    }
    return model_auc.withColumns(auc_columns).drop("auc")


def bootstrap_intervals(
    cases: DataFrame,
    n_resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Compute percentile bootstrap intervals for each model's precision, recall and F1.

    The metrics depend only on the confusion matrix, whose four cells follow a multinomial
    distribution when cases are resampled with replacement. Sampling the cells directly is
    therefore equivalent, and takes one pass over the cases instead of one per resample.
    """

    def resample(batches):
        for matrix in (row for batch in batches for row in batch.to_pylist()):
            cells = np.array([matrix[cell] for cell in CONFUSION_CELLS])
            rng = np.random.default_rng(seed)
            samples = rng.multinomial(cells.sum(), cells / cells.sum(), n_resamples)
            yield pa.record_batch(
                {
                    MODEL: [matrix[MODEL]] * (n_resamples + 1),
                    **dict(zip(CONFUSION_CELLS, np.vstack([cells, samples]).T)),
                    "is_observed": np.arange(n_resamples + 1) == 0,
                }
            )

    observed = cases.groupBy(MODEL).agg(*confusion_cells())
    schema = observed.schema.toNullable().add("is_observed", "boolean")
    metric_values = (
        observed.mapInArrow(resample, schema)
        .withColumns(metric_columns(*INTERVAL_METRICS))
        .unpivot([MODEL, "is_observed"], list(INTERVAL_METRICS), "metric", "value")
    )
    resampled_value = F.expr("IF(is_observed, NULL, value)")
    tail_prob = (1 - confidence) / 2
    return metric_values.groupBy(MODEL, "metric").agg(
        F.expr("max(value) FILTER (WHERE is_observed) AS observed"),
        F.percentile(resampled_value, tail_prob).alias("ci_low"),
        F.percentile(resampled_value, 1 - tail_prob).alias("ci_high"),
    )
