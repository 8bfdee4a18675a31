from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan, session_settings
from tillwatch.operators import lookup
from tillwatch.operators.lookup import Lookup, join_skew_aware

NO_AUTO_OPTIMISATION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def small_broadcasts(monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 5_000)


def make_memo_df(spark, width: int):
    return spark.range(3).selectExpr("id AS key", f"repeat(id, {width}) AS memo")


@pytest.mark.parametrize(
    ("width", "is_held"), [(1, True), (1_000, True), (100_000, False)]
)
def test_lookup_is_collected_only_within_byte_limit(spark, monkeypatch, width, is_held):
    lookup_df = make_memo_df(spark, width)
    collected_tables = []
    original_to_arrow = type(lookup_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(lookup_df), "toArrow", spy_to_arrow)
    memo_lookup = Lookup.of(lookup_df)
    assert (memo_lookup.held is not None) == is_held
    assert max(table.nbytes for table in collected_tables) < 5_000
    joined_df = memo_lookup.attach(spark.range(4).toDF("key"), "key", F.length("memo"))
    assert dict(joined_df.collect()) == {0: width, 1: width, 2: width, 3: None}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_key_with_oversized_lookup_row_is_salted_not_broadcast(spark, how):
    skewed_df = spark.range(4_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = make_memo_df(spark, 6_000)
    with session_settings(spark, NO_AUTO_OPTIMISATION_CONF):
        joined_df = join_skew_aware(skewed_df, lookup_df, ["key"], how)
        assert "Broadcast" not in executed_plan(joined_df)
        assert Counter(joined_df.collect()) == Counter(
            skewed_df.join(lookup_df, "key", how).collect()
        )
        assert (
            max(Counter(joined_df.select(F.spark_partition_id()).collect()).values())
            < 650
        )
