"""Queries that read, parse and load tables. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import DATASET_TABLES, LABEL, MODEL_INPUTS, TIME
from tillwatch.functions.clock import month_start
from tillwatch.functions.labels import is_fraud
from tillwatch.operators.reshape import stack
from tillwatch.session import run_concurrently
from tillwatch.sources.database import Database, compute_control_totals
from tillwatch.sources.feed import with_parse_status
from tillwatch.sources.inference import infer_column_types, scan_csv
from tillwatch.sources.tables import get_subschema, read_table, run_sql
from tillwatch.sources.warehouse import Warehouse

FRAUD_CASES_BY_CATEGORY_SQL = """
    SELECT category, count_if(is_train) AS train_cases, count_if(NOT is_train) AS test_cases
    FROM (
        SELECT category, true AS is_train FROM fraud_train WHERE is_fraud = 1
        UNION ALL
        SELECT category, false AS is_train FROM fraud_test WHERE is_fraud = 1
    )
    GROUP BY category
"""


def parse_times(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse the feed's timestamps and birth dates, distinguishing missing from malformed values.

    With ``strict``, the first malformed value fails the job instead.
    """
    parsed_df = with_parse_status(read_table(spark, data_dir, "txn_feed"), strict)
    return parsed_df.selectExpr(
        "msg_id",
        f"{TIME} AS txn_time",
        "dob AS birth_date",
        "time_status",
        "dob_status",
    )


def sql_over_loaded_tables(
    spark: SparkSession, data_dir: str, statement: str = FRAUD_CASES_BY_CATEGORY_SQL
) -> DataFrame:
    """Run SQL over ``fraud_train`` and ``fraud_test``. Defaults to fraud counts per category."""
    tables = {
        name: read_table(spark, data_dir, name) for name in DATASET_TABLES.values()
    }
    return run_sql(spark, statement, tables)


def table_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the training data as ``history``, append the holdout data and aggregate by month.

    Rows are not deduplicated, so ``n_rows`` above ``n_transactions`` indicates duplicate exports.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "history")
    warehouse.save("history", read_table(spark, data_dir, "fraud_train"))
    with warehouse.change() as change:
        change.append("history", read_table(spark, data_dir, "fraud_test"))
    by_month = warehouse.read("history").groupBy(month_start().alias("month_start"))
    return by_month.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("txn_id").alias("n_transactions"),
        F.count_if(is_fraud()).alias("fraud_rows"),
        F.sum("amt").alias("amt_total"),
    )


def database_bulk_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load both transaction tables into a database, read them back and compute control totals."""
    database = database or Database.from_session(spark)

    def load_and_read_back(table: str) -> DataFrame:
        database.load(table, read_table(spark, data_dir, table))
        return database.scan(
            table, get_subschema(table, "category", LABEL, "amt", TIME, "memo")
        )

    loaded_dfs = run_concurrently(spark, load_and_read_back, DATASET_TABLES.values())
    return compute_control_totals(
        stack(dict(zip(DATASET_TABLES, loaded_dfs)), "dataset")
    )


def database_column_scan(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the training table into a database and read back only ``row_id`` and model inputs."""
    database = database or Database.from_session(spark)
    database.load("fraud_train", read_table(spark, data_dir, "fraud_train"))
    return database.scan(
        "fraud_train", get_subschema("fraud_train", "row_id", *MODEL_INPUTS)
    )
