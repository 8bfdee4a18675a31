"""Training, scoring and explainability queries. Each takes a SparkSession and a data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.columns import LABEL, MODEL_INPUTS
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.models import inspection
from tillwatch.models.ensemble import BOOSTED_MODEL_NAME, FOREST_MODEL_NAME
from tillwatch.models.logistic import compute_odds_ratios
from tillwatch.models.packaged import FraudModel
from tillwatch.models.rules import fit_rule_tree
from tillwatch.session import ensure_parallelism
from tillwatch.sources.tables import read_table
from tillwatch.sources.warehouse import Warehouse

AGE_AND_NIGHT_GRID = {"age": (20, 35, 50, 65, 80), "is_night": (0, 1)}


def saved_forest_scoring(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save and return the packaged forest's probability and prediction for each holdout row."""
    return _score_with_saved_model(spark, data_dir, FOREST_MODEL_NAME, warehouse)


def saved_boosted_scoring(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save and return the packaged boosted trees' probability and prediction per holdout row."""
    return _score_with_saved_model(spark, data_dir, BOOSTED_MODEL_NAME, warehouse)


def alert_explanations(
    spark: SparkSession, data_dir: str, model_name: str = FOREST_MODEL_NAME
) -> DataFrame:
    """Return the top three features by score contribution for each alert in the holdout set."""
    model = FraudModel.from_data_folder(spark, data_dir, model_name)
    return inspection.explain_alerts(model, _read_holdout(spark, data_dir))


def baseline_choice_alert_shift(
    spark: SparkSession, data_dir: str, model_name: str = FOREST_MODEL_NAME
) -> DataFrame:
    """Summarize how predictions change when ratios use holdout means instead of training means."""
    model = FraudModel.from_data_folder(spark, data_dir, model_name)
    return inspection.compare_baselines(model, _read_holdout(spark, data_dir))


def age_partial_dependence(
    spark: SparkSession, data_dir: str, model_name: str = FOREST_MODEL_NAME
) -> DataFrame:
    """Return the partial dependence of scores and alerts on cardholder age and ``is_night``."""
    model = FraudModel.from_data_folder(spark, data_dir, model_name)
    holdout = ensure_parallelism(_read_holdout(spark, data_dir))
    return inspection.compute_partial_dependence(model, holdout, AGE_AND_NIGHT_GRID)


def permutation_importance(
    spark: SparkSession, data_dir: str, model_name: str = FOREST_MODEL_NAME
) -> DataFrame:
    """Return the drop in holdout ROC-AUC when each numeric feature is permuted."""
    model = FraudModel.from_data_folder(spark, data_dir, model_name)
    return inspection.compute_permutation_importance(
        model, _read_holdout(spark, data_dir)
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and return the fraud odds ratio of each behavioural feature."""
    train_df = _read_training(spark, data_dir)
    return compute_odds_ratios(
        CategoryBaseline.fit(train_df).with_features(ensure_parallelism(train_df))
    )


def fraud_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-3 decision tree with exact thresholds to produce interpretable fraud rules."""
    return fit_rule_tree(_read_training(spark, data_dir))


def _score_with_saved_model(
    spark: SparkSession, data_dir: str, model_name: str, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark, "scores")
    model = FraudModel.from_data_folder(spark, data_dir, model_name)
    scored = model.predict(_read_holdout(spark, data_dir)).select(
        "row_id", "score", "prediction"
    )
    return warehouse.save(f"{model.ensemble.kind}_scores", scored)


def _read_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_train").select("row_id", *MODEL_INPUTS)


def _read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_test").select("row_id", *MODEL_INPUTS)
