from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan, collect_records, session_settings
from tillwatch.llm import joins
from tillwatch.llm.joins import attach, count_by_key, with_bloom_flag
from tillwatch.llm.ranges import prefix_sums

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_hot_key_is_distributed_across_partitions(spark):
    join_key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    df = spark.range(4000)
    with session_settings(spark, MANY_PARTITIONS_CONF):
        lookup_df = count_by_key(df, join_key).filter("key < 1000")
        joined_df = attach(df, join_key, lookup_df, "found", spread_by=F.col("id"))
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row["task"] for row in actual).values()) < 650
    counts_by_id = {
        row["id"]: row["found"] and row["found"]["n_rows"] for row in actual
    }
    assert counts_by_id == {
        i: 2000 if i % 2 == 0 else 1 if i < 1000 else None for i in range(4000)
    }


@pytest.mark.parametrize(
    ("width", "is_listed"), [(1, False), (5_000, False), (5_000, True)]
)
def test_hot_key_is_distributed_when_wide_or_unmatched(spark, width, is_listed):
    join_key = F.when(F.col("id") % 2 == 0, "x" * width).otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(4000)
    with session_settings(spark, MANY_PARTITIONS_CONF):
        counts_df = count_by_key(df, join_key)
        lookup_df = counts_df.filter(F.lit(is_listed) | (F.col("n_rows") == 1))
        joined_df = attach(
            df, join_key, lookup_df, "found", spread_by=F.col("id"), sizes=counts_df
        )
        actual = joined_df.select(
            "found.n_rows", F.spark_partition_id().alias("task")
        ).collect()
    assert max(Counter(row.task for row in actual).values()) < 650
    assert Counter(row.n_rows for row in actual) == {
        1: 2000,
        2000 if is_listed else None: 2000,
    }


@pytest.mark.parametrize("max_hot_keys", [2, 10])
def test_joins_hot_keys_exceeding_broadcast_limits(spark, monkeypatch, max_hot_keys):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    df = spark.range(60)
    join_key = F.repeat(F.lit("x"), (F.col("id") % 4 * 3000).cast("int"))
    joined_df = attach(
        df, join_key, count_by_key(df, join_key), "found", spread_by=F.col("id")
    )
    assert [row["found"]["n_rows"] for row in collect_records(joined_df)] == [15] * 60


@pytest.mark.usefixtures("small_tables_are_broadcast")
@pytest.mark.parametrize(("width", "is_shuffled"), [(1, False), (2**19, True)])
def test_broadcast_depends_on_byte_size_not_row_count(spark, width, is_shuffled):
    lookup_df = spark.range(3).selectExpr(
        "id AS key", "1 AS n_rows", f"repeat(id, {width}) AS load"
    )
    joined_df = attach(
        spark.range(5), F.col("id"), lookup_df, "found", spread_by=F.col("id")
    )
    joined_df = joined_df.select("id", F.length("found.load"))
    with session_settings(spark, MANY_PARTITIONS_CONF):
        assert dict(joined_df.collect()) == {
            0: width,
            1: width,
            2: width,
            3: None,
            4: None,
        }
        assert ("Exchange hashpartitioning" in executed_plan(joined_df)) == is_shuffled


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(0, 20_000, 4).toDF("key")
    flagged_df = with_bloom_flag(
        spark.range(20_000), F.col("id"), members_df, "flag"
    ).filter("flag")
    flagged_ids = {row.id for row in flagged_df.collect()}
    assert flagged_ids >= set(range(0, 20_000, 4)) and len(flagged_ids) < 5_020


def test_prefix_sums_accumulate_across_partitions(spark):
    df = spark.range(300).withColumn("part", F.least(F.col("id") % 7, F.lit(2)))
    with session_settings(spark, MANY_PARTITIONS_CONF):
        sums_df = prefix_sums(
            df, [F.desc("id")], {"total": F.col("id")}, group=F.col("part")
        )
        actual = collect_records(sums_df)
    assert len(actual) == 300
    for row in actual:
        preceding_ids = [
            i for i in range(row["id"] + 1, 300) if min(i % 7, 2) == row["part"]
        ]
        assert row["total"] == sum(preceding_ids)
