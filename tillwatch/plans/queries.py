"""Jobs that write tables and models. Each query takes a SparkSession and a data directory.

Pass a ``warehouse`` to persist the results. Otherwise they are written to shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import (
    DATASET_TABLES,
    LABEL,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
    RATIO,
    TIME,
)
from tillwatch.evaluation.metrics import evaluate
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.features.layout import FILE_COLUMNS, stored_one_hot_array
from tillwatch.functions.clock import month_start
from tillwatch.functions.labels import is_fraud
from tillwatch.models.ensemble import FOREST_MODEL_NAME
from tillwatch.models.packaged import ACTIVE_MODEL_KEY, FraudModel, read_ensemble
from tillwatch.models.releases import load_latest_released_model
from tillwatch.operators.reshape import stack
from tillwatch.plans import maintenance
from tillwatch.plans.file_scoring import score_csv_batch
from tillwatch.plans.workflow import Workflow
from tillwatch.session import run_concurrently, new_scratch_path
from tillwatch.sources.database import Database
from tillwatch.sources.feed import MESSAGE_ORDER, get_latest_messages
from tillwatch.sources.files import Location
from tillwatch.sources.inference import unpivot_to_cells
from tillwatch.sources.tables import get_subschema, read_table
from tillwatch.sources.warehouse import Warehouse, partition_name

RESUMABLE_COMMITS = 3


def transaction_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the holdout transactions, then upsert new and corrected records from the feed."""
    warehouse = warehouse or Warehouse.scratch(spark, "transactions")
    columns = ["txn_id", "card_id", *MODEL_INPUTS]
    holdout_df = read_table(spark, data_dir, "fraud_test").select("row_id", *columns)
    base_df = maintenance.deduplicate_transactions(holdout_df).withColumn(
        "month_start", month_start()
    )
    with warehouse.change() as tx:
        maintenance.init_mergeable_table(tx, "transactions", base_df)
    messages_df = get_latest_messages(read_table(spark, data_dir, "txn_feed"))
    with warehouse.change() as tx:
        updates_df = messages_df.withColumn("month_start", month_start())
        maintenance.upsert_messages(tx, "transactions", updates_df)
    return warehouse.read("transactions").select(*columns, "msg_id", "origin")


def feature_month_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write holdout features partitioned by month, upsert the feed, and aggregate by month."""
    warehouse = warehouse or Warehouse.scratch(spark, "monthly-features")
    baseline = CategoryBaseline.fit(read_table(spark, data_dir, "fraud_train"))
    columns = [
        "txn_id",
        month_start().alias("month_start"),
        LABEL,
        "category",
        *NUMERIC_FEATURES,
    ]

    holdout_df = read_table(spark, data_dir, "fraud_test").select(
        "row_id", "txn_id", *MODEL_INPUTS
    )
    base_df = baseline.with_features(
        maintenance.deduplicate_transactions(holdout_df)
    ).select(*columns)
    with warehouse.change() as tx:
        maintenance.init_mergeable_table(tx, "monthly_features", base_df)

    messages_df = get_latest_messages(read_table(spark, data_dir, "txn_feed"))
    updates_df = baseline.with_features(messages_df).select(*columns, *MESSAGE_ORDER)
    with warehouse.change() as tx:
        rewritten_partitions = maintenance.upsert_messages(
            tx, "monthly_features", updates_df
        )

    by_month = warehouse.read("monthly_features").groupBy("month_start")
    return by_month.agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_fraud()).alias("fraud_rows"),
        F.sum("is_night").alias("night_rows"),
        F.avg("age").alias("mean_age"),
        F.avg(RATIO).alias("mean_ratio"),
        partition_name(F.col("month_start"))
        .isin(*rewritten_partitions)
        .alias("rewritten"),
    )


def category_baseline_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return category means before and after incrementally merging the holdout period."""
    warehouse = warehouse or Warehouse.scratch(spark, "category-totals")

    def read_category_means(suffix: str) -> DataFrame:
        return warehouse.read(maintenance.CATEGORY_TOTALS).selectExpr(
            "category",
            f"n_amounts AS n_{suffix}",
            f"amt_total / n_amounts AS avg_{suffix}",
        )

    maintenance.init_category_totals(
        warehouse, read_table(spark, data_dir, "fraud_train")
    )
    before_df = read_category_means("before")
    holdout_df = read_table(spark, data_dir, "fraud_test")
    maintenance.merge_category_totals(warehouse, holdout_df, delivery_id="fraud_test")
    return before_df.join(read_category_means("after"), "category", "right").fillna(
        0, ["n_before"]
    )
