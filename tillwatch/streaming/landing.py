"""Ingest incoming files and messages into typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.columns import LABEL, MODEL_INPUTS
from tillwatch.plans.ingest import append_delivery, create_missing_tables
from tillwatch.sources.delivery import Delivery
from tillwatch.sources.feed import with_parse_status
from tillwatch.sources.inbox import FILES_AT_ONCE, Inbox
from tillwatch.sources.warehouse import WriteTransaction, Warehouse
from tillwatch.streaming.runner import MAX_DIRS_READ, deduplicate_messages, start_stream

_MESSAGE_ID_COLUMNS = ("msg_id", "received_at", "txn_id", "card_id")
_RAW_TIME_COLUMNS = ("time_text", "time_status", "dob_text", "dob_status")


def watch_inbox(
    inbox: Inbox,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_AT_ONCE,
) -> StreamingQuery:
    """Append new CSV files to the train and test tables, using the same rules as the batch load.

    Files already ingested by a batch load are skipped.
    """
    lines_stream = inbox.arriving_lines(files_per_batch)
    create_missing_tables(warehouse)

    def load_batch(write_txn: WriteTransaction, lines_df: DataFrame) -> None:
        def filter_new_files(files_df: DataFrame) -> DataFrame:
            return inbox.identify(files_df).join(
                write_txn.read("load_progress"), "source", "left_anti"
            )

        append_delivery(
            write_txn, Delivery.from_text(lines_df, filter_new_files), fixed_schema=True
        )
        if len(write_txn.folders("load_progress")) > MAX_DIRS_READ:
            write_txn.replace(
                "load_progress", write_txn.read("load_progress").hint("rebalance")
            )

    return start_stream(lines_stream, warehouse, "inbox", load_batch, trigger_interval)


def ingest_messages(
    feed_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated messages to ``messages``, or with raw text to ``malformed_messages``."""
    columns_by_table = {
        "messages": [*_MESSAGE_ID_COLUMNS, *MODEL_INPUTS],
        "malformed_messages": [
            *_MESSAGE_ID_COLUMNS,
            "amt",
            "category",
            LABEL,
            *_RAW_TIME_COLUMNS,
        ],
    }
    is_malformed = F.expr("'malformed' IN (time_status, dob_status)")
    target_table = F.when(is_malformed, "malformed_messages").otherwise("messages")

    def route_batch(write_txn: WriteTransaction, batch_df: DataFrame) -> None:
        write_txn.route(batch_df, target_table, columns_by_table)

    parsed_df = with_parse_status(deduplicate_messages(feed_df))
    return start_stream(parsed_df, warehouse, "messages", route_batch, trigger_interval)
