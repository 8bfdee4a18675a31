"""Incrementally update warehouse tables without a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import total
from tillwatch.operators.reshape import get_latest_per_key
from tillwatch.session import materialize
from tillwatch.sources.feed import MESSAGE_ORDER
from tillwatch.sources.warehouse import (
    WriteTransaction,
    Warehouse,
    collect_partition_values,
)

CATEGORY_TOTALS = "category_totals"


def deduplicate_transactions(transactions_df: DataFrame) -> DataFrame:
    """Deduplicate on ``txn_id``, keeping the last row in file order."""
    return get_latest_per_key(transactions_df, ["txn_id"], ["row_id"]).drop("row_id")


def init_mergeable_table(tx: WriteTransaction, table: str, df: DataFrame) -> None:
    """Write an ``upsert_messages`` target: one row per ``txn_id``, partitioned by ``month_start``."""
    provenance = {
        "received_at": F.lit(None).cast("timestamp_ntz"),
        "msg_id": F.lit(None).cast("bigint"),
        "origin": F.lit("kept"),
    }
    tx.replace(table, df.withColumns(provenance), F.col("month_start"))


def upsert_messages(
    tx: WriteTransaction, table: str, messages_df: DataFrame
) -> set[str]:
    """Upsert messages on ``txn_id`` and return the month partitions that were rewritten.

    ``messages_df`` must have one row per ``txn_id`` and the table's columns. Each target row stores
    its message version and is only overwritten by a newer one, so the upsert is idempotent and
    feed batches can be applied in any order. Partitions that neither gain nor lose an upserted
    row are only scanned for ids and are not rewritten.
    """
    target_df = tx.read(table)
    month = F.col("month_start")
    messages_df = materialize(messages_df)
    version = F.struct(*MESSAGE_ORDER)
    matched_df = target_df.join(messages_df, "txn_id", "left_semi").select(
        "txn_id",
        F.struct(version.alias("version"), "month_start", "origin").alias("old"),
    )
    is_new = F.col("old").isNull()
    origin = F.when(is_new | F.expr("old.origin = 'inserted'"), "inserted").otherwise(
        "updated"
    )
    upserts_df = materialize(
        messages_df.join(matched_df, "txn_id", "left")
        .filter(is_new | (version > F.col("old.version")))
        .withColumn("origin", origin)
    )
    old_month = F.when(is_new, month).otherwise(F.col("old.month_start"))
    months_df = upserts_df.select(
        F.explode(F.array(month, old_month)).alias("month_start")
    )
    affected_partitions = collect_partition_values(months_df, month)
    if affected_partitions:
        unchanged_df = tx.read(table, affected_partitions).join(
            upserts_df, "txn_id", "left_anti"
        )
        merged_df = unchanged_df.unionByName(upserts_df.select(*target_df.columns))
        tx.replace_partitions(table, merged_df, month, affected_partitions)
    return affected_partitions


def increment_totals(
    tx: WriteTransaction,
    table: str,
    increments_df: DataFrame,
    keys: Sequence[str],
    partition: Column | None = None,
    keep: str = "true",
) -> None:
    """Add the non-key columns of ``increments_df`` to a table of running totals.

    If ``partition`` (an expression on the keys) is given, only affected partitions are rewritten.
    Rows whose totals fail the SQL predicate ``keep`` are deleted.
    """
    sums = [
        total(name).alias(name) for name in increments_df.columns if name not in keys
    ]
    totals_df = increments_df.groupBy(*keys).agg(*sums)
    affected_partitions = None
    if partition is not None:
        totals_df = materialize(totals_df)
        affected_partitions = collect_partition_values(totals_df, partition)
    if tx.has(table):
        totals_df = (
            tx.read(table, affected_partitions)
            .unionByName(totals_df)
            .groupBy(*keys)
            .agg(*sums)
        )
    if partition is None:
        tx.replace(table, totals_df.filter(keep))
    else:
        tx.replace_partitions(
            table, totals_df.filter(keep), partition, affected_partitions
        )


def init_category_totals(warehouse: Warehouse, transactions_df: DataFrame) -> None:
    """Write the count and sum of amounts per category. Unlike means, these are additive."""
    with warehouse.change() as tx:
        tx.drop(CATEGORY_TOTALS)
        tx.marks["merged_deliveries"] = []
        increment_totals(
            tx, CATEGORY_TOTALS, _to_amount_increments(transactions_df), ["category"]
        )


def merge_category_totals(
    warehouse: Warehouse, transactions_df: DataFrame, delivery_id: str
) -> bool:
    """Idempotently merge a batch into the category totals. Return False if already merged."""
    snapshot = warehouse.snapshot()
    snapshot.require(CATEGORY_TOTALS)
    if delivery_id in snapshot.marks["merged_deliveries"]:
        return False
    with warehouse.change() as tx:
        increment_totals(
            tx, CATEGORY_TOTALS, _to_amount_increments(transactions_df), ["category"]
        )
        tx.marks["merged_deliveries"].append(delivery_id)
    return True


def _to_amount_increments(transactions_df: DataFrame) -> DataFrame:
    non_null_df = transactions_df.dropna(subset=["category", "amt"])
    return non_null_df.selectExpr("category", "1 AS n_amounts", "amt AS amt_total")
