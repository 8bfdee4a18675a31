"""Tests that streaming matches batch results across micro-batches, restarts and worst-case crashes."""

import os
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.support import executed_plan, make_input_df, collect_by_key, collect_records
from tillwatch.errors import MissingInputError
from tillwatch.models.packaged import FraudModel
from tillwatch.sources.feed import with_parsed_times
from tillwatch.sources.tables import stream_table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import landing, profile, queries, scoring

STREAMED_TABLES = {
    "stream_redelivery_filter": "txn_feed",
    "stream_features": "txn_feed",
    "stream_scoring": "txn_feed",
    "stream_release_scoring": "txn_feed",
    "stream_fraud_profile": "txn_feed",
    "stream_hourly_spikes": "txn_feed",
    "stream_card_night_bursts": "txn_feed",
    "stream_model_monitor": "score_log",
}


def write_stream_file(data_dir: str, table: str, rows: list[dict]) -> None:
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(made_up.arrow_table(table, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def test_malformed_messages_are_quarantined_once_as_raw_text(
    spark, awkward, awkward_dir, warehouse
):
    ingested = collect_by_key(
        queries.stream_redelivery_filter(spark, awkward_dir, warehouse), "msg_id"
    )
    quarantined = collect_by_key(warehouse.read("malformed_messages"), "msg_id")
    assert quarantined and not ingested.keys() & quarantined.keys()
    for message in awkward["txn_feed"]:
        if message["msg_id"] not in ingested:
            record = quarantined[message["msg_id"]]
            assert record["time_text"] == message["trans_date_trans_time"]
            assert record["dob_text"] == message["dob"]


def test_feed_file_with_old_modification_time_is_ingested(spark, warehouse, tmp_path):
    for msg_id in (0, 1):
        write_stream_file(str(tmp_path), "txn_feed", [{"msg_id": msg_id}])
        os.utime(
            tmp_path / f"txn_feed.parquet/{msg_id}.parquet", (1e9 - 1e8 * msg_id,) * 2
        )
        ingested_df = queries.stream_redelivery_filter(spark, str(tmp_path), warehouse)
    assert ingested_df.count() == 2


def test_running_stream_reloads_updated_model(
    spark, awkward, awkward_dir, warehouse, tmp_path
):
    model_store = Warehouse(spark, tmp_path / "service")
    data_dir = str(tmp_path / "data")
    write_stream_file(data_dir, "txn_feed", [])
    feed_df = stream_table(spark, data_dir, "txn_feed", files_per_batch=1)
    with pytest.raises(MissingInputError):
        scoring.score_with_active_model(feed_df, model_store, warehouse)

    messages_by_model = {
        "forest_2022": awkward["txn_feed"][:400],
        "boosted_2022": awkward["txn_feed"][400:],
    }
    query, expected = None, Counter()
    for version, (model_name, messages) in enumerate(
        messages_by_model.items(), start=1
    ):
        model = FraudModel.from_data_folder(spark, awkward_dir, model_name)
        with model_store.change() as change:
            model.save(change)
        query = query or scoring.score_with_active_model(
            feed_df, model_store, warehouse, "0 seconds"
        )
        write_stream_file(data_dir, "txn_feed", messages)
        # Wait twice: the first call may return after a listing that began before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
        batch_predictions = collect_records(
            model.predict(with_parsed_times(make_input_df(spark, "txn_feed", messages)))
        )
        expected.update(
            (row["msg_id"], row["score"], model_name, version)
            for row in batch_predictions
        )
    query.stop()
    actual_df = warehouse.read("serviced_scores").drop("txn_id", "prediction")
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_message_deduplication_uses_jvm_partial_aggregation_before_shuffle(
    spark, awkward_dir, warehouse, capsys
):
    query = landing.ingest_messages(
        stream_table(spark, awkward_dir, "txn_feed"), warehouse
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan.split("Exchange")[-1] and not re.search(
        "Arrow|Pandas", plan
    )


def test_restarted_stream_reuses_initial_category_means_and_encoding(
    spark, warehouse, tmp_path
):
    for msg_id, categories in enumerate(["ab", "abcd"]):
        train_rows = [
            {"category": category, "amt": 2.0 + msg_id} for category in categories
        ]
        data_dir = made_up.write_tables(tmp_path / "data", fraud_train=train_rows)
        write_stream_file(
            data_dir, "txn_feed", [{"msg_id": msg_id, "category": "b", "amt": 6.0}]
        )
        features_df = queries.stream_features(spark, data_dir, warehouse)
    assert [row[-2:] for row in features_df.collect()] == [(3.0, [1])] * 2


def test_profile_compacts_version_tables_and_uses_no_python_udfs(
    spark, warehouse, tmp_path
):
    for msg_id in range(6):
        message = {
            "msg_id": msg_id,
            "received_at": datetime(2025, 1, 1),
            "is_fraud": msg_id % 2,
        }
        write_stream_file(
            str(tmp_path), "txn_feed", [message | {"txn_id": (msg_id % 3) << 60}]
        )
    feed_df = stream_table(spark, str(tmp_path), "txn_feed", files_per_batch=1)
    profile.track_profile(feed_df, warehouse).awaitTermination()
    label_counts_df = warehouse.read("live_profile").where("dimension = 'label'")
    assert dict(label_counts_df.select("bucket", "cases").collect()) == {"0": 1, "1": 2}
    version_tables = [
        name for name in warehouse.snapshot().table_names() if name != "live_profile"
    ]
    plan = executed_plan(
        profile.compute_profile_deltas(*map(warehouse.read, version_tables))
    )
    assert len(version_tables) == 2 and not re.search("Python|Arrow|Pandas", plan)
