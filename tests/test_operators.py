import random

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan, collect_by_key, session_settings
from tillwatch.operators import lookup
from tillwatch.operators.grid import label_regions
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.ordered import add_row_index, add_cumulative_sums
from tillwatch.operators.reshape import booleans_to_int, create_literal_df
from tillwatch.operators.slices import SLICE, KeySlices, find_hot_keys

EXTREME_IDS = [-(2**63), -(2**53) - 1, -1, 0, 2**53, 2**53 + 1, 2**63 - 1]


def make_labelled_df(spark, n_rows: int, fraud_every: int):
    label = F.when(
        F.col("id") % 101 != 100, (F.col("id") % fraud_every == 0).cast("int")
    )
    return spark.range(n_rows).select(
        (F.col("id") * 3).alias("row_id"), label.alias("is_fraud")
    )


@pytest.mark.parametrize(
    ("key_type", "hot_key", "odd_keys"),
    [
        ("bigint", 50, [None, 2**60, 2**60 + 1]),
        ("double", 0.0, [None, -0.0, 5e-324, 1e300]),
    ],
)
def test_cumulative_sums_match_brute_force(spark, key_type, hot_key, odd_keys):
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice(["a", "a", "b", None]),
            rng.choice([hot_key, rng.choice(odd_keys), rng.randrange(-100, 100)]),
            rng.choice([None, *range(9)]),
        )
        for row_id in range(900)
    ]
    df = create_literal_df(spark, rows, f"id int, team string, k {key_type}, v int")
    value_col = F.col("v")
    sums_by_id = collect_by_key(
        add_cumulative_sums(
            df, "k", groups=["team"], before={"b": value_col}, after={"a": value_col}
        ),
        "id",
    )
    assert len(sums_by_id) == len(rows)
    for row_id, team, key, _ in rows:
        group_rows = [
            (k, v or 0) for _, t, k, v in rows if t == team and None not in (k, key)
        ]
        assert sums_by_id[row_id]["b"] == sum(v for k, v in group_rows if k < key)
        assert sums_by_id[row_id]["a"] == sum(v for k, v in group_rows if k > key)


def test_row_index_is_contiguous_for_sparse_and_extreme_keys(spark):
    ids = [*EXTREME_IDS, *range(10, 3000, 7)]
    df = create_literal_df(
        spark, [(row_id,) for row_id in ids], "id bigint"
    ).repartition(5)
    assert dict(add_row_index(df, "id", "no").collect()) == {
        row_id: index for index, row_id in enumerate(sorted(ids))
    }


def test_salted_slices_stay_balanced_with_hot_and_null_keys(spark):
    key = F.expr("CASE id % 3 WHEN 0 THEN 777 WHEN 1 THEN id END").alias("k")
    skewed_df = spark.range(60_000).select("id", key)
    slices = KeySlices.sample(skewed_df, "k")
    sizes_df = (
        slices.assign(skewed_df, "k")
        .groupBy(SLICE, slices.salt(F.xxhash64("id")))
        .count()
    )
    target_size = 60_000 / (4 * spark.sparkContext.defaultParallelism)
    assert sizes_df.agg(F.max("count")).first()[0] < 2.5 * target_size
    assert find_hot_keys(skewed_df, "k") == [777]


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES", None])
def test_lookup_is_broadcast_only_within_size_limits(spark, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(lookup, limit, 100)
    names = sorted(["", "Z", "z", "～", "\U0001f6d2", *map(str, range(300))])
    df = create_literal_df(spark, [(name,) for name in reversed(names)], "name string")
    indexed_lookup = Lookup.of(df).numbered("name", "no")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = indexed_lookup.attach(df, "name", "no")
        assert ("BroadcastHashJoin" in executed_plan(joined_df)) == (limit is None)
    assert dict(joined_df.collect()) == {
        name: index for index, name in enumerate(names)
    }
    assert indexed_lookup.count() == len(names)


@pytest.mark.parametrize("tile_bits", [2, 12])
def test_region_labels_match_flood_fill_across_tiles(spark, tile_bits):
    rng = random.Random(5)
    cells = {(rng.randrange(-20, 20), rng.randrange(-20, 20)) for _ in range(550)}
    cells |= {(100 - step, 100 + step) for step in range(400)}
    expected = {}
    for start in sorted(cells):
        frontier = [start]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in expected:
                expected[cell] = start
                frontier += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    labelled_df = label_regions(
        create_literal_df(spark, cells, "y long, x long"), "y", "x", tile_bits
    )
    assert {
        (row.y, row.x): tuple(row.region) for row in labelled_df.collect()
    } == expected


def test_booleans_to_int_casts_only_boolean_columns(spark):
    df = create_literal_df(
        spark, [(True, 1.5), (None, None)], "`a.b` boolean, c double"
    )
    converted_df = booleans_to_int(df)
    assert converted_df.dtypes == [("a.b", "int"), ("c", "double")]
    assert [tuple(row) for row in converted_df.collect()] == [(1, 1.5), (None, None)]
