from datetime import datetime

import pytest

from tests.support import assert_same_rows, make_input_df, collect_by_key, run_duckdb
from tillwatch.columns import MODEL_INPUTS, TIME
from tillwatch.errors import MissingInputError
from tillwatch.functions.clock import month_start
from tillwatch.plans import maintenance
from tillwatch.sources.feed import get_latest_messages
from tillwatch.sql_text import load_sql

COLUMNS = ["txn_id", "card_id", *MODEL_INPUTS]


def start(spark, warehouse, rows: list[dict]) -> None:
    initial_df = maintenance.deduplicate_transactions(
        make_input_df(spark, "fraud_test", rows)
    ).select(COLUMNS)
    with warehouse.change() as change:
        maintenance.init_mergeable_table(
            change, "t", initial_df.withColumn("month_start", month_start())
        )


def merge(spark, warehouse, messages: list[dict]) -> set[str]:
    latest_df = get_latest_messages(make_input_df(spark, "txn_feed", messages))
    with warehouse.change() as change:
        return maintenance.upsert_messages(
            change, "t", latest_df.withColumn("month_start", month_start())
        )


def test_upsert_is_idempotent_and_independent_of_batch_order(
    spark, warehouse, awkward, awkward_dir
):
    start(spark, warehouse, awkward["fraud_test"])
    feed = awkward["txn_feed"]
    for batch in (feed[600:], feed[:300], feed[200:700]):
        merge(spark, warehouse, batch)
    assert merge(spark, warehouse, feed) == set()
    actual = warehouse.read("t").select(*COLUMNS, "msg_id", "origin").toArrow()
    assert_same_rows(actual, run_duckdb(load_sql("transaction_upsert"), awkward_dir))


def test_moving_transaction_between_months_rewrites_only_affected_partitions(
    spark, warehouse
):
    initial_rows = [
        {"row_id": i, "txn_id": i, TIME: datetime(2024, i, 5)} for i in (1, 2)
    ]
    start(spark, warehouse, initial_rows)
    january_dirs = warehouse.snapshot().folders("t", {"2024-01-01"})
    update = {
        "msg_id": 1,
        "received_at": datetime.min,
        "txn_id": 2,
        TIME: "2024-03-01 00:00:00",
    }
    assert merge(spark, warehouse, [update]) == {"2024-02-01", "2024-03-01"}
    snapshot = warehouse.snapshot()
    assert snapshot.folders("t", {"2024-01-01", "2024-02-01"}) == january_dirs
    assert collect_by_key(snapshot.read("t"), "txn_id")[2][TIME] == datetime(2024, 3, 1)


def test_merge_category_totals_applies_each_batch_once(spark, warehouse):
    payments_df = make_input_df(spark, "fraud_test", [{"category": "fuel", "amt": 2.0}])
    with pytest.raises(MissingInputError):
        maintenance.merge_category_totals(warehouse, payments_df, "june")
    maintenance.init_category_totals(warehouse, payments_df)
    was_merged = [
        maintenance.merge_category_totals(warehouse, payments_df, batch_id)
        for batch_id in ("june", "july", "june")
    ]
    assert was_merged == [True, True, False]
    assert tuple(warehouse.read(maintenance.CATEGORY_TOTALS).first()) == (
        "fuel",
        3,
        6.0,
    )
