"""Data quality checks for issues that would silently distort profiling, training or evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.columns import CATEGORY_PREFIX, LABEL, MODEL_INPUTS, TIME
from tillwatch.operators.lookup import join_skew_aware
from tillwatch.operators.reshape import create_literal_df, union_all
from tillwatch.session import materialize

# Row-level checks, each mapped to the SQL predicate that matches failing rows.
ROW_CHECKS = {
    "null_amt": "amt IS NULL",
    "null_time": f"{TIME} IS NULL",
    "null_category": "category IS NULL",
    "null_dob": "dob IS NULL",
    "bad_label": f"{LABEL} IS NULL OR {LABEL} NOT IN (0, 1)",
    "negative_amt": "amt < 0",
    "zero_amt": "amt = 0",
    "born_after_payment": f"dob > date({TIME})",
    "age_over_110": f"year({TIME}) - year(dob) > 110",
}


def check_quality(transactions_df: DataFrame) -> DataFrame:
    """Return one row per check with the row count, failure count and first failing ``row_id``."""
    check_exprs = [
        f"named_struct('check_name', '{name}', 'n_rows', count(*), 'n_failed', count_if({predicate}),"
        f" 'first_row_id', min(row_id) FILTER (WHERE {predicate}))"
        for name, predicate in ROW_CHECKS.items()
    ]
    summary_df = transactions_df.agg(
        F.expr(f"array({', '.join(check_exprs)}) AS outcomes")
    )
    return summary_df.select(F.inline("outcomes")).unionByName(
        _check_duplicate_transactions(transactions_df)
    )


def _check_duplicate_transactions(transactions_df: DataFrame) -> DataFrame:
    """Check for duplicate ``txn_id`` values.

    Every occurrence after the first fails, so the earliest failure is always a second occurrence.
    Only two rows per transaction are needed, which lets Spark drop the rest before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("txn_id").orderBy("row_id"))
    first_two_df = transactions_df.select("row_id", row_number.alias("copy_no")).filter(
        "copy_no <= 2"
    )
    n_rows = transactions_df.count()
    return first_two_df.selectExpr(
        "'repeated_txn' AS check_name",
        f"bigint({n_rows}) AS n_rows",
        f"{n_rows} - count_if(copy_no = 1) AS n_failed",
        "min(row_id) FILTER (WHERE copy_no = 2) AS first_row_id",
    )


def find_leaked_transactions(datasets_df: DataFrame) -> DataFrame:
    """Find transactions in both train and test, and report whether their inputs and labels match.

    Only the ids are shuffled in full; other columns are shuffled just for the few leaked ids.
    Duplicates are aggregated rather than self-joined, so a heavily duplicated transaction cannot
    cause a join explosion.
    """
    membership_df = datasets_df.groupBy("txn_id").agg(
        F.expr("any(dataset = 'train') AND any(dataset = 'test') AS is_shared")
    )
    leaked_ids_df = materialize(membership_df.filter("is_shared").select("txn_id"))
    input_cols = [name for name in MODEL_INPUTS if name != LABEL]
    versions_df = (
        join_skew_aware(datasets_df, leaked_ids_df, ["txn_id"], "left_semi")
        .groupBy("txn_id", *input_cols)
        .agg(
            F.expr("count_if(dataset = 'train') AS in_train"),
            F.expr("count_if(dataset = 'test') AS in_test"),
            F.min(LABEL).alias("least_label"),
            F.max(LABEL).alias("greatest_label"),
        )
    )
    return versions_df.groupBy("txn_id").agg(
        F.expr("sum(in_train) AS train_rows"),
        F.expr("sum(in_test) AS test_rows"),
        F.expr("any(in_train > 0 AND in_test > 0) AS same_inputs"),
        F.expr(
            "coalesce(min(least_label) != max(greatest_label), false) AS label_conflict"
        ),
    )


def compute_category_coverage(
    datasets_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Count each category's rows per dataset and flag whether it is in the model's vocabulary."""
    model_categories = [
        (name.removeprefix(CATEGORY_PREFIX), "model")
        for name in feature_names
        if name.startswith(CATEGORY_PREFIX)
    ]
    vocab_df = create_literal_df(
        datasets_df.sparkSession, model_categories, "category string, dataset string"
    )
    observed_df = datasets_df.filter("category IS NOT NULL").select(
        "category", "dataset", LABEL
    )
    counts_df = (
        union_all([observed_df, vocab_df])
        .groupBy("category")
        .agg(
            F.expr("count_if(dataset = 'train') AS train_rows"),
            F.expr("count_if(dataset = 'test') AS test_rows"),
            F.expr(f"count_if(dataset = 'test' AND {LABEL} = 1) AS test_frauds"),
            F.expr("any(dataset = 'model') AS in_model"),
        )
    )
    status = (
        F.when(F.expr("train_rows > 0 AND test_rows > 0"), "both")
        .when(F.expr("train_rows > 0"), "train_only")
        .when(F.expr("test_rows > 0"), "test_only")
        .otherwise("model_only")
    )
    return counts_df.withColumn("status", status)
