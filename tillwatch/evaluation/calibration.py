"""Probability calibration: reliability curves and isotonic regression."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import LABEL
from tillwatch.evaluation.cases import MODEL
from tillwatch.evaluation.metrics import score_counts
from tillwatch.functions.numbers import bucket_index
from tillwatch.operators.slices import SLICE, KeySlices

SCORE_BINS = 10
SLICES_PER_MERGE = 64


def compute_reliability_curve(cases: DataFrame, n_bins: int = SCORE_BINS) -> DataFrame:
    """Compute the mean score and observed fraud rate per model and equal-width score bin."""
    score_bin = bucket_index("score", [k / n_bins for k in range(1, n_bins)]).alias(
        "score_bin"
    )
    return cases.groupBy(MODEL, score_bin).agg(
        F.expr("count(*) AS n_cases"),
        F.expr(f"sum({LABEL}) AS fraud_cases"),
        F.expr("avg(score) AS mean_score"),
        F.expr(f"avg({LABEL}) AS fraud_rate"),
        F.expr(f"avg((score - {LABEL}) * (score - {LABEL})) AS brier"),
    )


def fit_isotonic_steps(
    cases: DataFrame, slices_per_merge: int = SLICES_PER_MERGE
) -> DataFrame:
    """Fit an exact isotonic regression of label on score per model, returning one row per step.

    Adjacent scores with non-increasing fraud rates belong to the same step regardless of the
    surrounding data. Each score slice can therefore be pooled independently, which leaves few
    steps. Adjacent slices are then merged hierarchically.
    """
    counts = score_counts(cases, [MODEL])
    slices = KeySlices.sample(counts, "score")
    steps = slices.assign(counts, "score").selectExpr(
        MODEL,
        SLICE,
        "score AS score_from",
        "score AS score_to",
        "frauds + legit AS n_cases",
        "frauds AS fraud_cases",
    )
    schema = steps.schema.toNullable()
    last_slice = slices.count - 1
    while True:
        steps = steps.groupBy(MODEL, SLICE).applyInArrow(_pool_violators, schema)
        if last_slice == 0:
            return steps.drop(SLICE).withColumn(
                "probability", F.expr("fraud_cases / n_cases")
            )
        steps = steps.withColumn(SLICE, F.expr(f"int({SLICE} DIV {slices_per_merge})"))
        last_slice //= slices_per_merge


def _pool_violators(steps: pa.Table) -> pa.Table:
    """Pool adjacent violators (PAVA) until the fraud rate is strictly increasing.

    Rates are compared exactly, by integer cross-multiplication.
    """
    column_names = ["score_from", "score_to", "n_cases", "fraud_cases"]
    steps, pooled = steps.sort_by("score_from"), []
    merged_runs = _pool_non_increasing_runs(
        *(steps[name].to_numpy() for name in column_names)
    )
    for low, high, n_cases, n_frauds in zip(
        *(column.tolist() for column in merged_runs)
    ):
        while pooled:
            prev_low, _, prev_cases, prev_frauds = pooled[-1]
            if prev_frauds * n_cases < n_frauds * prev_cases:
                break
            pooled.pop()
            low = prev_low
            n_cases = n_cases + prev_cases
            n_frauds = n_frauds + prev_frauds
        pooled.append((low, high, n_cases, n_frauds))
    keys = {name: steps[name][: len(pooled)] for name in (MODEL, SLICE)}
    return pa.table(keys | dict(zip(column_names, map(list, zip(*pooled)))))


def _pool_non_increasing_runs(
    low: np.ndarray, high: np.ndarray, n_cases: np.ndarray, n_frauds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge non-increasing runs in vectorised passes until a pass would remove under 10% of steps.

    Equal floating-point rates are merged only at 0 or 1, since rounding can hide an increase
    elsewhere.
    """
    while True:
        rate = n_frauds / n_cases
        is_exact_tie = (rate[:-1] == rate[1:]) & np.isin(rate[1:], (0, 1))
        run_starts = np.flatnonzero(
            np.append(True, ~((rate[:-1] > rate[1:]) | is_exact_tie))
        )
        if len(run_starts) > 0.9 * len(rate):
            return low, high, n_cases, n_frauds
        low = low[run_starts]
        high = np.maximum.reduceat(high, run_starts)
        n_cases = np.add.reduceat(n_cases, run_starts)
        n_frauds = np.add.reduceat(n_frauds, run_starts)
