"""Read input tables, stored as ``<name>.parquet`` files or directories in one data directory."""

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.columns import DATASET_TABLES
from tillwatch.errors import MissingInputError
from tillwatch.operators.reshape import stack
from tillwatch.sources.files import NO_MAX_FILE_AGE_OPTIONS, Location

_TRANSACTION_SCHEMA = """
    row_id bigint, txn_id bigint, trans_date_trans_time timestamp_ntz, card_id bigint,
    merchant string, category string, amt double, merch_city string, merch_state string,
    merch_lat double, merch_long double, dob date, memo string, is_fraud int
"""

SCHEMAS = {
    "fraud_train": _TRANSACTION_SCHEMA,
    "fraud_test": _TRANSACTION_SCHEMA,
    "csv_lines": """
        line_id bigint, file_name string, dataset string, line_no bigint, line_text string
    """,
    "txn_feed": """
        msg_id bigint, received_at timestamp_ntz, txn_id bigint, card_id bigint,
        trans_date_trans_time string, dob string, category string, amt double, is_fraud int
    """,
    "score_log": "row_id bigint, model_name string, scored_at timestamp_ntz, score double",
    "saved_models": """
        model_name string, kind string, feature_names array<string>, base_margin double
    """,
    "model_nodes": """
        node_id bigint, model_name string, tree_no int, node_no int, feature_no int,
        threshold double, left_no int, right_no int, missing_left boolean, n_samples bigint,
        node_value double
    """,
    "model_category_means": """
        mean_id bigint, model_name string, category string, category_avg double
    """,
    "model_releases": "release_id bigint, model_name string, in_service_from timestamp_ntz",
}

# Cap the micro-batch size so that a stream processing a backlog commits progress incrementally.
BATCH_BYTES_PER_CORE = 256 * 2**20

# Temp views are session-scoped, so other threads must not replace them while a query is resolved.
_TEMP_VIEW_LOCK = threading.Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        locate_table(spark, data_dir, name).path
    )


def get_subschema(name: str, *columns: str) -> StructType:
    """Return an input table's declared schema, restricted to the given columns."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return StructType([schema[column] for column in columns])


def read_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and holdout transactions, recording each row's source in ``dataset``."""
    tables = {
        key: read_table(spark, data_dir, name) for key, name in DATASET_TABLES.items()
    }
    return stack(tables, "dataset")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table in place. Files added to its directory become new micro-batches."""
    location = locate_table(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).options(**NO_MAX_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source requires a directory or a glob, so match a single file with a glob.
    return reader.parquet(
        location.path if location.is_folder() else f"{data_dir}/{name}[.]parquet"
    )


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables`` as temp views and run ad hoc SQL on them. Spark errors propagate."""
    with _TEMP_VIEW_LOCK:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement)


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return an input table's file or directory, raising ``MissingInputError`` if it is absent."""
    location = Location(spark, f"{data_dir}/{name}.parquet")
    if not location.exists():
        raise MissingInputError(
            f"The table {name} is missing: nothing at {location.path}."
        )
    return location
