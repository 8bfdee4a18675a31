"""Positive-unlabelled (PU) learning: train a classifier from trusted positives and unlabelled rows.

Unlabelled rows contain both classes. Given the class prior (the fraction of positives), the loss on
negatives is the loss on all rows minus the positives' contribution (du Plessis et al., 2015).
Overfitting can make that estimate negative, so it is clamped at zero (Kiryo et al., 2017):

    risk = prior * loss(P as 1) + max(0, loss(U as 0) - prior * loss(P as 0))

With logistic loss this is the maximum of two convex functions, and Newton's method minimises it in
about a dozen passes. Each pass scans all rows, and tasks emit only fixed-size partial sums.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import to_lists, to_matrix

# Ridge (L2) penalty strength, before dividing by the number of trusted rows.
RIDGE = 2.0
MAX_PASSES = 25
TOLERANCE = 1e-4
# Features are clipped to this many standard deviations from their mean.
MAX_DEVIATIONS = 4.0
# Class prior for the initial fit, which is only used to rank the rows.
RANKING_PRIOR = 0.5
SCORE_BINS = 1_000
# Each pass uses one task per core, or more if a task retry would recompute more rows than this.
ROWS_PER_TASK = 5_000_000

# Decimal sums are deterministic regardless of task completion order.
_EXACT_SUM_TYPE = "decimal(38, 22)"


@dataclass(frozen=True)
class PuModel:
    """A logistic model with separate slopes above and below the mean of each feature."""

    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: pa.Array) -> np.ndarray:
        """Build the design matrix: an intercept and clipped positive and negative z-score parts."""
        z_scores = (to_matrix(features, len(self.means)) - self.means) / self.deviations
        clipped = np.clip(np.hstack([z_scores, -z_scores]), 0, MAX_DEVIATIONS)
        return np.column_stack([np.ones(len(clipped)), clipped])

    def score(self, features: Column) -> Column:
        """Return the predicted probability, from 0 to 1, of the positive class."""

        @F.arrow_udf("double")
        def probability(batch: pa.Array) -> pa.Array:
            return pa.array(_sigmoid((self.inputs(batch) * self.weights).sum(axis=1)))

        return probability(features)


@dataclass(frozen=True)
class TaylorExpansion:
    """The value, gradient and Hessian of a function at a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_positive_unlabelled(
    df: DataFrame, n_features: int, prior: float | None = None
) -> PuModel:
    """Fit a model on ``features``, an array of finite numbers, and the ``is_trusted`` flag.

    All rows, including trusted ones, form the unlabelled sample. The input is scanned many times.
    If there are no trusted rows, training is skipped and the model scores every row 0.5.

    Args:
        prior: The fraction of positives among all rows. Estimated from the data by default.
    """
    features = [F.col("features")[i] for i in range(n_features)]
    n_rows, n_trusted, means, stddevs = df.agg(
        F.count("*"),
        F.count_if("is_trusted"),
        F.array(*[F.coalesce(F.avg(feature), F.lit(0.0)) for feature in features]),
        F.array(
            *[F.greatest(F.stddev_pop(feature), F.lit(1e-6)) for feature in features]
        ),
    ).first()
    weights = np.zeros(2 * n_features + 1)
    model = PuModel(np.array(means), np.array(stddevs), weights, prior or RANKING_PRIOR)
    if not n_trusted:
        return model
    model = _minimise_risk(df, model, n_rows, n_trusted)
    if prior is None:
        warm_start = replace(model, prior=estimate_prior(df, model))
        model = _minimise_risk(df, warm_start, n_rows, n_trusted)
    return model


def estimate_prior(df: DataFrame, model: PuModel) -> float:
    """Estimate the class prior using best-bin estimation (Garg et al., 2021).

    Above a score threshold that only positives reach, the fraction of all rows divided by the
    fraction of trusted rows equals the prior. The threshold that minimises the upper confidence
    bound of this ratio is used. The estimate is reduced by its margin of error: overestimating the
    prior leaves false positives unpenalised, whereas underestimating it only scales the scores.
    """
    score_bin = F.floor(model.score(F.col("features")) * SCORE_BINS).alias("score_bin")
    bins = df.select(score_bin, "is_trusted").groupBy("score_bin")
    counts = sorted(
        bins.agg(F.count("*"), F.count_if("is_trusted")).collect(), reverse=True
    )
    cum_counts = np.cumsum(np.array(counts)[:, 1:], axis=0)
    margin = 1 / math.sqrt(cum_counts[-1, 1])
    frac_all, frac_trusted = (cum_counts[cum_counts[:, 1] > 0] / cum_counts[-1]).T
    best_bin = np.argmin((frac_all + 3 * margin) / frac_trusted)
    return float(min(frac_all[best_bin] / frac_trusted[best_bin], 1) / (1 + margin))


def _minimise_risk(
    df: DataFrame, model: PuModel, n_rows: int, n_trusted: int
) -> PuModel:
    """Minimise the non-negative risk with Newton's method, halving any step that increases it."""
    ridge = RIDGE / n_trusted
    step = np.zeros_like(model.weights)
    best_risk = math.inf
    multiplier = 1.0
    for _ in range(MAX_PASSES):
        trial = replace(model, weights=model.weights + step)
        pos_risk, neg_risk = _compute_risks(df, trial, n_rows, n_trusted)
        risk = (
            pos_risk.value
            + max(neg_risk.value, 0)
            + ridge / 2 * trial.weights @ trial.weights
        )
        if risk > best_risk:
            step = step / 2
            continue
        model = trial
        improvement = best_risk - risk
        best_risk = risk
        if improvement < TOLERANCE:
            break
        hessian = (
            pos_risk.hessian + multiplier * neg_risk.hessian + ridge * np.eye(len(step))
        )
        pos_step = np.linalg.solve(hessian, pos_risk.gradient + ridge * model.weights)
        neg_step = np.linalg.solve(hessian, neg_risk.gradient)
        # Weight the negative-class risk by 1, 0, or the value that makes its linear estimate zero.
        residual = neg_risk.value - neg_risk.gradient @ pos_step
        multiplier = np.clip(residual / max(neg_risk.gradient @ neg_step, 1e-12), 0, 1)
        step = -pos_step - multiplier * neg_step
    return model


def _compute_risks(
    df: DataFrame, model: PuModel, n_rows: int, n_trusted: int
) -> list[TaylorExpansion]:
    """Compute the positive-class risk and the unbiased negative-class risk estimate in one pass."""
    dim = len(model.weights)
    shape = (2, 1 + dim + dim * dim)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            inputs = model.inputs(batch["features"])
            pos_weights = (
                batch["is_trusted"].to_numpy(zero_copy_only=False)
                * model.prior
                / n_trusted
            )
            sums[0] += _logistic_loss(inputs, model.weights, pos_weights)
            sums[1] += _logistic_loss(-inputs, model.weights, 1 / n_rows - pos_weights)
        yield pa.record_batch({"sums": to_lists([sums.ravel()], np.float64)})

    cores = df.sparkSession.sparkContext.defaultParallelism
    coalesced = df.select("features", "is_trusted").coalesce(
        max(cores, n_rows // ROWS_PER_TASK + 1)
    )
    totals = _sum_elementwise(
        coalesced.mapInArrow(aggregate_partition, "sums array<double>")
    ).reshape(shape)
    return [
        TaylorExpansion(t[0], t[1 : dim + 1], t[dim + 1 :].reshape(dim, -1))
        for t in totals
    ]


def _sum_elementwise(partial_sums: DataFrame) -> np.ndarray:
    """Sum the ``sums`` arrays element-wise. The collected size is independent of the task count."""
    terms = partial_sums.select(F.posexplode("sums").alias("place", "term"))
    totals = terms.groupBy("place").agg(
        F.sum(F.col("term").cast(_EXACT_SUM_TYPE)).cast("double")
    )
    return np.array([total for _, total in sorted(totals.collect())])


def _logistic_loss(
    inputs: np.ndarray, weights: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted loss for positive labels, its gradient and its Hessian in one array."""
    margin = inputs @ weights
    neg_prob = _sigmoid(-margin)
    hessian = (inputs.T * (sample_weights * neg_prob * (1 - neg_prob))) @ inputs
    loss = sample_weights @ np.logaddexp(0, -margin)
    gradient = -(sample_weights * neg_prob) @ inputs
    return np.hstack([loss, gradient, hessian.ravel()])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
