"""Sessionize each card's night-time payments into bursts, each of which is a case to investigate.

A message belongs to the same burst as the card's previous message if the gap is under an hour. A
late message can merge two bursts, so each batch recomputes the affected cards and nights from the
stored messages. A burst never spans two nights, because the daytime gap separates them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.columns import TIME
from tillwatch.functions.clock import NIGHT_HOURS, is_night
from tillwatch.operators.lookup import join_skew_aware
from tillwatch.session import materialize
from tillwatch.sources.feed import with_parsed_times
from tillwatch.sources.warehouse import (
    WriteTransaction,
    Warehouse,
    collect_partition_values,
)
from tillwatch.streaming.runner import MAX_DIRS_READ, start_stream

MIN_TRANSACTIONS = 2

_CARD_NIGHT_KEYS = ["card_id", "night"]


def night_messages(feed_df: DataFrame) -> DataFrame:
    """Filter to night-time messages with a card ID and add the night's start date as ``night``."""
    night_df = with_parsed_times(feed_df).filter(
        (is_night() == 1) & F.col("card_id").isNotNull()
    )
    night_expr = f"date({TIME} - INTERVAL {NIGHT_HOURS[0]} HOURS) AS night"
    return night_df.selectExpr("card_id", night_expr, "msg_id", "txn_id", TIME, "amt")


def find_bursts(messages: DataFrame) -> DataFrame:
    """Find bursts in the output of ``night_messages``, counting duplicate messages once.

    Messages in the same clock hour always belong to the same burst, so they are pre-aggregated by
    hour. Even a high-volume card is then sessionized from at most five rows per night. To count
    distinct transactions exactly, each hour records, for every possible burst start hour, how many
    of its transactions have not appeared since that start hour.
    """
    hour_index = F.expr(f"pmod(hour({TIME}) - {NIGHT_HOURS[0]}, 24) AS hour_no")
    per_transaction_df = messages.groupBy(*_CARD_NIGHT_KEYS, "txn_id", hour_index).agg(
        F.min(TIME).alias("burst_start"),
        F.max(TIME).alias("burst_end"),
        F.count_distinct("msg_id").alias("n_messages"),
        F.max("amt").alias("max_amt"),
    )
    agg_exprs = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("n_messages").alias("n_messages"),
        F.max("max_amt").alias("max_amt"),
    ]
    transaction_window = Window.partitionBy(*_CARD_NIGHT_KEYS, "txn_id").orderBy(
        "hour_no"
    )
    new_txn_counts = [
        F.expr(f"count_if(last_seen < {hour})") for hour in range(len(NIGHT_HOURS))
    ]
    hourly_df = (
        per_transaction_df.withColumn(
            "last_seen", F.lag("hour_no", 1, -1).over(transaction_window)
        )
        .groupBy(*_CARD_NIGHT_KEYS, "hour_no")
        .agg(*agg_exprs, F.array(*new_txn_counts).alias("new_since"))
    )
    night_window = Window.partitionBy(*_CARD_NIGHT_KEYS).orderBy("hour_no")
    gap = F.col("burst_start") - F.lag("burst_end").over(night_window)
    is_burst_start = F.coalesce(gap >= F.expr("INTERVAL 1 HOUR"), F.lit(True))
    bursts_df = (
        hourly_df.withColumn("opening", F.when(is_burst_start, F.col("hour_no")))
        .withColumn("first_hour", F.max("opening").over(night_window))
        .groupBy(*_CARD_NIGHT_KEYS, "first_hour")
        .agg(*agg_exprs, F.expr("sum(new_since[first_hour]) AS n_transactions"))
    )
    return bursts_df.filter(f"n_transactions >= {MIN_TRANSACTIONS}").select(
        *_CARD_NIGHT_KEYS,
        "burst_start",
        "burst_end",
        "n_messages",
        "n_transactions",
        "max_amt",
    )


def track_bursts(
    feed_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``night_bursts``, including bursts that are still open."""
    night_col = F.col("night")

    def update_bursts(write_txn: WriteTransaction, batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df.distinct())
        nights = collect_partition_values(incoming_df, night_col)
        if write_txn.has("night_bursts"):
            affected_keys_df = materialize(
                incoming_df.select(*_CARD_NIGHT_KEYS).distinct()
            )
            stored_df = write_txn.read("night_messages", nights)
            history_df = join_skew_aware(
                stored_df, affected_keys_df, _CARD_NIGHT_KEYS, "left_semi"
            )
            unchanged_df = write_txn.read("night_bursts", nights).join(
                affected_keys_df, _CARD_NIGHT_KEYS, "left_anti"
            )
            bursts_df = unchanged_df.unionByName(
                find_bursts(history_df.unionByName(incoming_df))
            )
        else:
            bursts_df = find_bursts(incoming_df)
        write_txn.append("night_messages", incoming_df, night_col)
        write_txn.replace_partitions("night_bursts", bursts_df, night_col, nights)
        dir_counts = {
            night: len(write_txn.folders("night_messages", [night])) for night in nights
        }
        if nights_to_compact := {
            night for night in nights if dir_counts[night] > MAX_DIRS_READ
        }:
            compacted_df = write_txn.read(
                "night_messages", nights_to_compact
            ).distinct()
            write_txn.replace_partitions(
                "night_messages", compacted_df, night_col, nights_to_compact
            )

    return start_stream(
        night_messages(feed_df),
        warehouse,
        "night_bursts",
        update_bursts,
        trigger_interval,
    )
