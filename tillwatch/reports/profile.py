"""Fraud profile: case counts by label, category, hour, age group and day type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.columns import LABEL, TIME
from tillwatch.functions import clock
from tillwatch.functions.labels import is_fraud
from tillwatch.operators.reshape import build_dimension_entries


def get_fraud_dimensions() -> dict[str, Column]:
    """Return the grouping expression for each dimension of the fraud profile."""
    return {
        "category": F.col("category"),
        "hour": F.hour(TIME),
        "age_group": clock.age_group(clock.age()),
        "day_type": clock.day_type(),
    }


def build_profile_entries() -> Column:
    """Build the array of (``dimension``, ``bucket``) entries for a transaction.

    Every transaction gets a label entry. Only fraud rows get entries for the other dimensions, so
    exploding the array adds few rows.
    """
    label_dimension = {"label": F.col(LABEL)}
    fraud_entries = build_dimension_entries(label_dimension | get_fraud_dimensions())
    return F.when(is_fraud(), fraud_entries).otherwise(
        build_dimension_entries(label_dimension)
    )


def profile(transactions_df: DataFrame) -> DataFrame:
    """Count ``cases`` per dimension and bucket in a single scan."""
    entries_df = transactions_df.select(F.inline(build_profile_entries()))
    return entries_df.groupBy("dimension", "bucket").agg(F.count("*").alias("cases"))


def count_fraud_cases_by(transactions_df: DataFrame, dimension: str) -> DataFrame:
    """Count fraud cases by one dimension, preserving its data type. Reads only fraud rows."""
    bucket = get_fraud_dimensions()[dimension].alias(dimension)
    return (
        transactions_df.filter(is_fraud())
        .groupBy(bucket)
        .agg(F.count("*").alias("fraud_cases"))
    )


def fraud_cases(transactions_df: DataFrame) -> DataFrame:
    """Return each fraud case with its dimension values, for drilling down from the profile."""
    dimensions = get_fraud_dimensions()
    return transactions_df.filter(is_fraud()).select(
        "row_id",
        "card_id",
        "category",
        "amt",
        dimensions["hour"].alias("hour_of_day"),
        clock.age().alias("age"),
        dimensions["age_group"].alias("age_group"),
        dimensions["day_type"].alias("day_type"),
    )


def compute_label_distribution(datasets_df: DataFrame) -> DataFrame:
    """Compute each dataset's label distribution as a count, a percentage and a 1-in-N ratio."""
    label_counts_df = datasets_df.groupBy("dataset", LABEL).agg(
        F.count("*").alias("total")
    )
    totals_df = label_counts_df.withColumn(
        "n_rows", F.sum("total").over(Window.partitionBy("dataset"))
    )
    return totals_df.selectExpr(
        "dataset",
        LABEL,
        "total",
        # Round half up with integer arithmetic; a double could fall just below the midpoint.
        "double((20000 * total + n_rows) DIV (2 * n_rows)) / 100 AS pct",
        "n_rows / total AS one_in",
    )
