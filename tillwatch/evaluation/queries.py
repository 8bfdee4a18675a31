"""Evaluation queries for the models in the score log. Each takes a session and a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import LABEL
from tillwatch.evaluation import (
    attacks,
    audit,
    calibration,
    curves,
    impact,
    uncertainty,
)
from tillwatch.evaluation.cases import MODEL, get_latest_decisions, logged_cases
from tillwatch.evaluation.metrics import confusion_report, evaluate, rank_models
from tillwatch.functions import clock
from tillwatch.functions.rates import CONFUSION_CELLS
from tillwatch.models.releases import ReleaseHistory
from tillwatch.operators.reshape import explode_dimensions
from tillwatch.sources.tables import read_table


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall, F1 and FPR."""
    return confusion_report(_load_cases(spark, data_dir), [MODEL])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by the mean of F1 and exact ROC-AUC."""
    ranked = rank_models(evaluate(_load_cases(spark, data_dir), [MODEL]), MODEL)
    return ranked.selectExpr(
        MODEL, "n_rows AS n_cases", "f1", "roc_auc", "combo_score", "place", "is_best"
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by category, age group and month to expose weak segments."""
    dimensions = {
        "category": F.col("category"),
        "age_group": clock.age_group(clock.age()),
        "month": clock.month_label(),
    }
    cases = explode_dimensions(
        _load_cases(spark, data_dir), dimensions, MODEL, LABEL, "score"
    )
    segment_keys = [MODEL, "dimension", "bucket"]
    return evaluate(cases, segment_keys).select(
        *segment_keys, *CONFUSION_CELLS, "f1", "roc_auc"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, flagging the best F1."""
    return curves.compute_roc_pr_curves(_load_cases(spark, data_dir))


def false_alarm_budget_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises recall within each of three false positive budgets."""
    return curves.thresholds_within_budget(_load_cases(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed fraud rates."""
    return calibration.compute_reliability_curve(_load_cases(spark, data_dir))


def monotone_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from each model's scores to observed fraud rates."""
    return calibration.fit_isotonic_steps(_load_cases(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC with guaranteed bounds, for logs too large to sort often."""
    return uncertainty.estimate_auc(_load_cases(spark, data_dir))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for precision, recall and F1 (noisy with few frauds)."""
    return uncertainty.bootstrap_intervals(_load_cases(spark, data_dir))


def prevented_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum caught fraud, missed fraud and blocked legitimate spend at five thresholds."""
    return impact.compute_financial_impact(_load_decisions(spark, data_dir))


def wrongly_blocked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards on which each model blocked legitimate payments, for customer service."""
    return impact.blocked_cards(_load_decisions(spark, data_dir))


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise, counting which is correct when they disagree."""
    return impact.compare_models_pairwise(_load_decisions(spark, data_dir))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring transactions per model and day for manual review."""
    return impact.top_k_scores_per_day(_load_decisions(spark, data_dir))


def attack_detection_delay(
    spark: SparkSession, data_dir: str, gap: timedelta = attacks.ATTACK_GAP
) -> DataFrame:
    """Return the first alert time and the loss before it, per model and card attack."""
    score_log, holdout = _read_log_and_holdout(spark, data_dir)
    return attacks.detection_delays(score_log, attacks.sessionise_frauds(holdout, gap))


def live_decision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model release's decisions on the live feed against the final labels."""
    history = ReleaseHistory.from_data_folder(spark, data_dir)
    return audit.audit_releases(read_table(spark, data_dir, "txn_feed"), history)


def _load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return logged_cases(*_read_log_and_holdout(spark, data_dir))


def _load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_decisions(*_read_log_and_holdout(spark, data_dir))


def _read_log_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "score_log"), read_table(
        spark, data_dir, "fraud_test"
    )
