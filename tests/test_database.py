"""Tests for JDBC reads and writes against a Derby database embedded in the test JVM."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    executed_plan,
    make_input_df,
    session_settings,
)
from tillwatch.cli import main
from tillwatch.columns import MODEL_INPUTS, TIME
from tillwatch.errors import LoadError, MissingInputError
from tillwatch.sources.database import Database
from tillwatch.sources.tables import get_subschema


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return replace(Database.embedded(spark), max_connections=6, min_rows_per_reader=50)


def test_round_trip_preserves_all_columns_and_balances_partitions(
    spark, database, awkward
):
    df = make_input_df(
        spark, "fraud_train", [*awkward["fraud_train"], {"row_id": None}]
    )
    assert (
        database.load("wide", df, batch_rows=100) == 1501 == database.load("wide", df)
    )
    scanned_df = database.scan("wide", df.schema, fetch_rows=70)
    assert_same_rows(scanned_df.toArrow(), df.toArrow())
    partition_sizes = [
        row["count"]
        for row in scanned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 4 and max(partition_sizes) <= 2 * 1501 / 6


def test_scan_prunes_unrequested_columns(spark, database):
    database.load(
        "narrow", make_input_df(spark, "fraud_train", [{"row_id": 1, "memo": "long"}])
    )
    assert "memo" not in executed_plan(
        database.scan("narrow", get_subschema("fraud_train", "amt"))
    )


def test_append_adds_rows_to_existing_table(spark, database):
    df = spark.range(3).toDF("row_id")
    assert [
        database.load("growing", df),
        database.load("growing", df, append=True),
    ] == [3, 6]


def test_preserves_timestamps_when_jvm_time_zone_has_dst(spark, database):
    starts = [datetime(2024, 3, 10, 0, 30), datetime(2024, 11, 3, 0, 30, 59, 999_999)]
    times = [start + timedelta(hours=hours) for start in starts for hours in range(9)]
    df = make_input_df(
        spark, "fraud_train", [{"row_id": 1, TIME: time} for time in [*times, None]]
    )
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("America/New_York"))
    try:
        database.load("zoned", df)
        assert database.schema("zoned")[TIME].dataType.simpleString() == "timestamp_ntz"
        assert_same_rows(database.scan("zoned", df.schema).toArrow(), df.toArrow())
    finally:
        time_zone_cls.setDefault(original_zone)
    assert_same_rows(database.scan("zoned", df.schema, TIME).toArrow(), df.toArrow())


def test_scan_error_names_missing_table_or_column(spark, database):
    with pytest.raises(MissingInputError, match="absent"):
        database.scan("absent", get_subschema("fraud_train", "amt"))
    database.load("ids", spark.range(1).toDF("row_id"))
    with pytest.raises(MissingInputError, match="no column amt"):
        database.scan("ids", get_subschema("fraud_train", "amt"))


def test_load_retries_on_duplicate_writes_and_raises_if_they_persist(
    spark, database, monkeypatch
):
    counts = iter([4, 3, 4, 4, 4])
    monkeypatch.setattr(Database, "count", lambda *_: next(counts))
    assert database.load("retried", spark.range(3)) == 3
    with pytest.raises(LoadError, match="4 rows, not 3"):
        database.load("retried", spark.range(3))


def test_load_raises_on_unsupported_column_type(spark, database):
    with pytest.raises(LoadError):
        database.load("refused", spark.range(1).selectExpr("array(id) AS unsupported"))


def test_from_session_reads_jdbc_config_and_repr_hides_password(spark):
    # The URL and password are dummy values.
    settings = {
        "spark.tillwatch.jdbc.url": "jdbc:none",
        "spark.tillwatch.jdbc.password": "made-up",
    }
    with session_settings(spark, settings):
        database = Database.from_session(spark)
    assert (database.url, database.options) == ("jdbc:none", {"password": "made-up"})
    assert "made-up" not in repr(database)


def test_cli_export_import_round_trip(spark, database, awkward, warehouse):
    for table in ("fraud_train", "fraud_test"):
        warehouse.save(table, make_input_df(spark, table, awkward[table]))
    original_df = warehouse.read("fraud_test")
    cli_args = ["--warehouse", warehouse.root.path]
    assert main(["export", *cli_args]) == 1
    with session_settings(spark, {"spark.tillwatch.jdbc.url": database.url}):
        assert (
            main(["export", *cli_args])
            == 0
            == main(["import", *cli_args, "--key", "card_id"])
        )
    imported_df = warehouse.read("fraud_test")
    assert_same_rows(
        imported_df.toArrow(), original_df.select("row_id", *MODEL_INPUTS).toArrow()
    )
