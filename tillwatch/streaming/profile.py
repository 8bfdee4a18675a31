"""Incremental fraud profile of the live feed, where a correction retracts the message it replaces.

A state table stores each transaction's latest message and the buckets it counts towards. A newer
message emits -1 for the old buckets and +1 for the new ones, and these deltas are applied to the
stored profile. The state is sorted by ID, and only the ID ranges in the batch are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.pruning import build_range_filter
from tillwatch.operators.reshape import get_latest_per_key, union_all
from tillwatch.plans.maintenance import increment_totals
from tillwatch.reports.profile import build_profile_entries
from tillwatch.session import materialize
from tillwatch.sources.feed import MESSAGE_ORDER, get_latest_messages
from tillwatch.sources.warehouse import WriteTransaction, Warehouse
from tillwatch.streaming.runner import start_stream

_VERSION_TABLE_PREFIX = "profile_versions_"


def track_profile(
    feed_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``live_profile`` from each transaction's latest message."""

    def update_profile(write_txn: WriteTransaction, batch_df: DataFrame) -> None:
        buckets_col = build_profile_entries().alias("buckets")
        incoming_df = materialize(
            get_latest_messages(batch_df).select("txn_id", *MESSAGE_ORDER, buckets_col)
        )
        level_dfs = [
            write_txn.read(name)
            for name in write_txn.table_names()
            if name.startswith(_VERSION_TABLE_PREFIX)
        ]
        range_filter = (
            build_range_filter(incoming_df, "txn_id") if level_dfs else F.lit(False)
        )
        deltas_df = compute_profile_deltas(
            incoming_df, union_all(level_dfs or [incoming_df]).filter(range_filter)
        )
        increment_totals(
            write_txn,
            "live_profile",
            deltas_df,
            ["dimension", "bucket"],
            keep="cases != 0",
        )
        _store_versions(write_txn, incoming_df)

    return start_stream(
        feed_df, warehouse, "live_profile", update_profile, trigger_interval
    )


def compute_profile_deltas(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return bucket count deltas for incoming versions that are new or supersede a stored one."""
    version = F.struct(*MESSAGE_ORDER)
    current_df = get_latest_per_key(stored_df, ["txn_id"], MESSAGE_ORDER).select(
        "txn_id", version.alias("old_version"), F.col("buckets").alias("old_buckets")
    )
    is_newer = F.coalesce(version > F.col("old_version"), F.lit(True))
    upserts_df = incoming_df.join(current_df, "txn_id", "left").filter(is_newer)
    deltas_df = upserts_df.selectExpr(
        "stack(2, 1, buckets, -1, old_buckets) AS (cases, buckets)"
    )
    return deltas_df.select(F.inline("buckets"), "cases")


def _store_versions(write_txn: WriteTransaction, incoming_df: DataFrame) -> None:
    """Store versions with LSM-style compaction, merging lower levels into the first empty one.

    After n batches there are O(log n) tables, and each row has been rewritten O(log n) times.
    """
    dfs_to_merge, level = [incoming_df], 0
    while write_txn.has(table := f"{_VERSION_TABLE_PREFIX}{level}"):
        dfs_to_merge.append(write_txn.read(table))
        write_txn.drop(table)
        level += 1
    latest_df = (
        get_latest_per_key(union_all(dfs_to_merge), ["txn_id"], MESSAGE_ORDER)
        if level
        else incoming_df
    )
    write_txn.replace(table, latest_df.orderBy("txn_id"))
