"""Transaction reports. Each query takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import DATASET_TABLES, LABEL
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.models.ensemble import FOREST_MODEL_NAME, get_model_metadata
from tillwatch.operators.reshape import stack
from tillwatch.reports import (
    distributions,
    geography,
    profile,
    quality,
    questions,
    segments,
)
from tillwatch.sources.tables import read_datasets, read_table
from tillwatch.sources.warehouse import Warehouse


def fraud_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save and return case counts by label, category, hour, age group and day type."""
    warehouse = warehouse or Warehouse.scratch(spark, "profile")
    return warehouse.save(
        "fraud_profile", profile.profile(_read_training(spark, data_dir))
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per label."""
    return (
        _read_training(spark, data_dir).groupBy(LABEL).agg(F.count("*").alias("total"))
    )


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud cases per category, sorted by descending count."""
    counts_df = profile.count_fraud_cases_by(
        _read_training(spark, data_dir), "category"
    )
    return counts_df.orderBy(F.desc("fraud_cases"), "category")


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud cases per hour of day, sorted by hour. Hours without fraud are omitted."""
    return profile.count_fraud_cases_by(
        _read_training(spark, data_dir), "hour"
    ).orderBy("hour")


def fraud_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud cases by cardholder age group."""
    return profile.count_fraud_cases_by(_read_training(spark, data_dir), "age_group")


def fraud_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud cases on weekends versus weekdays."""
    return profile.count_fraud_cases_by(_read_training(spark, data_dir), "day_type")


def fraud_case_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save and return every fraud case with its hour, age group and day type."""
    warehouse = warehouse or Warehouse.scratch(spark, "cases")
    return warehouse.save(
        "fraud_cases", profile.fraud_cases(_read_training(spark, data_dir))
    )


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class imbalance of the training and holdout tables."""
    return profile.compute_label_distribution(read_datasets(spark, data_dir))


def business_question_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by label, category, hour, state, amount, age, day type and merchant."""
    return questions.aggregate_by_question(_read_training(spark, data_dir))


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by fraud case count."""
    return geography.rank_locations(_read_training(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-fraud grid cells into regions, regardless of city boundaries."""
    return geography.find_hotspot_regions(_read_training(spark, data_dir))


def category_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by fraud rate and report the fraud losses for each."""
    return segments.rank_category_risk(_read_training(spark, data_dir))


def fraud_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by category, age group, day type and night flag, with all subtotals."""
    return segments.build_segment_cube(_read_training(spark, data_dir))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fraud per category, with a trailing seven-day rate."""
    return segments.compute_daily_trend(_read_training(spark, data_dir))


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by fraud case count in each category."""
    return segments.get_top_merchants(_read_training(spark, data_dir))


def spending_spike_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day and night fraud rates per band of the amount-to-category-mean ratio."""
    return segments.summarize_spike_bands(_read_training(spark, data_dir))


def exact_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and fraud cases that change age group when age uses the full birth date."""
    return segments.compute_age_band_shift(_read_training(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category, separately for fraud and legitimate transactions."""
    return segments.estimate_amount_quantiles(_read_training(spark, data_dir))


def approx_victim_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and defrauded cards per state, category, month and overall."""
    return segments.estimate_distinct_cards(_read_training(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model input between the training and holdout periods."""
    return distributions.compute_drift(read_datasets(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and the fraud label."""
    train_df = _read_training(spark, data_dir)
    return distributions.compute_correlations(
        CategoryBaseline.fit(train_df).with_features(train_df)
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, invalid and duplicate values in the training and holdout tables."""
    results_by_dataset = {
        dataset: quality.check_quality(read_table(spark, data_dir, table))
        for dataset, table in DATASET_TABLES.items()
    }
    return stack(results_by_dataset, "dataset")


def train_test_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdout transactions that also appear in the training table."""
    return quality.find_leaked_transactions(read_datasets(spark, data_dir))


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, model_name: str = FOREST_MODEL_NAME
) -> DataFrame:
    """Report which categories are new, no longer seen or unknown to a saved model, with row counts."""
    feature_names = get_model_metadata(
        read_table(spark, data_dir, "saved_models"), model_name
    ).feature_names
    return quality.compute_category_coverage(
        read_datasets(spark, data_dir), feature_names
    )


def _read_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_train")
