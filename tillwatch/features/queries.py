"""Feature tables, extracts and splits. Each query takes a session and a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import (
    DATASET_TABLES,
    LABEL,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
    RATIO,
)
from tillwatch.features import blocks, history
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.features.layout import aligned_features
from tillwatch.functions.labels import case_counts, is_labelled
from tillwatch.models.ensemble import FOREST_MODEL_NAME, get_model_metadata
from tillwatch.operators.ordered import add_row_index
from tillwatch.operators.reshape import create_literal_df, stack, union_all
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import read_datasets, read_table
from tillwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Source table and row limit for each extract.
EXTRACTS = {
    "training": ("fraud_train", 300_000),
    "evaluation": ("fraud_test", 100_000),
    "preview": ("fraud_train", 20),
}


def category_baseline_fit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit the category vocabulary and mean amounts on the training table, and save them."""
    warehouse = warehouse or Warehouse.scratch(spark, "baseline")
    baseline = CategoryBaseline.fit(read_table(spark, data_dir, "fraud_train"))
    return warehouse.save("category_baseline", baseline.to_table())


def holdout_features_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout features using the vocabulary and means fitted on the training table."""
    baseline = CategoryBaseline.fit(read_table(spark, data_dir, "fraud_train"))
    return baseline.with_features(read_table(spark, data_dir, "fraud_test")).select(
        "row_id",
        baseline.known_category(),
        "category_avg",
        RATIO,
        "age",
        "is_night",
        "is_weekend",
        baseline.category_flags(),
    )


def holdout_features_own_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout ratios and one-hot arrays using a baseline fitted on the holdout itself."""
    batch = read_table(spark, data_dir, "fraud_test")
    baseline = CategoryBaseline.fit(batch)
    one_hot = baseline.category_flags(drop_first=False)
    return baseline.with_ratio(batch).select("row_id", "category_avg", RATIO, one_hot)


def align_features(
    spark: SparkSession, data_dir: str, model_name: str = FOREST_MODEL_NAME
) -> DataFrame:
    """Align features fitted on the holdout with a saved model's input schema."""
    names = get_model_metadata(
        read_table(spark, data_dir, "saved_models"), model_name
    ).feature_names
    batch = read_table(spark, data_dir, "fraud_test")
    features = CategoryBaseline.fit(batch).with_features(batch)
    return features.select(
        "row_id", LABEL, aligned_features(features, names).alias("features")
    )


def category_mean_by_block(
    spark: SparkSession, data_dir: str, block_rows: int = blocks.BLOCK_ROWS
) -> DataFrame:
    """Compute spending ratios using category means within consecutive blocks of rows."""
    transactions = read_table(spark, data_dir, "fraud_train").select(
        "row_id", "category", "amt"
    )
    return blocks.with_block_ratio(transactions, block_rows).drop("category", "amt")


def block_size_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-block spending ratios with global ratios for several block sizes."""
    return blocks.compare_block_sizes(read_table(spark, data_dir, "fraud_train"))


def historical_category_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's ratio to its category's point-in-time mean, avoiding data leakage."""
    return history.ratio_to_category_history(read_table(spark, data_dir, "fraud_train"))


def card_spending_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's ratio to the card's mean over the previous 30 days."""
    return history.ratio_to_card_history(read_table(spark, data_dir, "fraud_train"))
