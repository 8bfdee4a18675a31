import csv
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, make_input_df, run_duckdb
from tillwatch.columns import RATIO, TIME
from tillwatch.features import queries
from tillwatch.features.baseline import CategoryBaseline
from tillwatch.features.blocks import (
    COMPARED_BLOCK_ROWS,
    compare_block_sizes,
    with_block_ratio,
)
from tillwatch.features.history import ratio_to_card_history
from tillwatch.features.layout import aligned_features, to_file_layout
from tillwatch.operators import lookup
from tillwatch.sql_text import load_sql

EDGE_COLUMNS = ("row_id", TIME, "category", "amt", "dob", "is_fraud")
EDGE_ROWS = [
    (1, datetime(2024, 1, 5, 22, 59, 59), "fuel", 10.0, date(1995, 1, 1), 0),
    (2, datetime(2024, 1, 5, 23), "fuel", 30.0, date(1994, 12, 31), 1),
    (3, datetime(2024, 1, 6), "grocery ", 50.0, date(1974, 6, 15), 0),
    (4, datetime(2024, 1, 7, 3, 59, 59), "grocery ", 150.0, date(1973, 12, 31), 1),
    (5, datetime(2024, 1, 8, 4), "grocery ", None, None, 1),
    (6, None, "zero.mean", 0.0, date(2000, 2, 29), 0),
    (7, datetime(2024, 1, 8, 12), None, 20.0, date(1980, 1, 1), 0),
]


@pytest.fixture(scope="module")
def edge(spark):
    return make_input_df(
        spark, "fraud_train", [dict(zip(EDGE_COLUMNS, row)) for row in EDGE_ROWS]
    )


def column(df, name: str) -> list:
    return [row[name] for row in df.orderBy("row_id").collect()]


def test_amount_ratio_from_table_block_and_training_means(spark, edge):
    baseline = CategoryBaseline.fit(edge)
    assert column(baseline.with_ratio(edge), RATIO) == [
        0.5,
        1.5,
        0.5,
        1.5,
        None,
        None,
        None,
    ]
    assert column(with_block_ratio(edge, 3), RATIO) == [
        0.5,
        1.5,
        1.0,
        1.0,
        None,
        None,
        None,
    ]
    holdout_rows = [
        {"row_id": 8, "category": "fuel", "amt": 40.0},
        {"row_id": 9, "category": "Fuel"},
    ]
    assert column(
        baseline.with_ratio(make_input_df(spark, "fraud_test", holdout_rows)), RATIO
    ) == [2.0, None]


def test_aligned_features_match_for_category_and_one_hot_layouts(edge):
    feature_names = [
        "category_zero.mean",
        "age",
        "category_avg",
        "is_fraud",
        "Amt",
        "category_fuel",
    ]
    compact_df = CategoryBaseline.fit(edge).with_features(edge)
    for features_df in (
        compact_df,
        to_file_layout(compact_df, ["fuel", "grocery ", "zero.mean"]),
    ):
        aligned = column(
            features_df.withColumn("x", aligned_features(features_df, feature_names)),
            "x",
        )
        assert (aligned[1], aligned[5]) == ([0, 30, 0, 0, 0, 1], [1, None, 0, 0, 0, 0])


def test_card_average_keeps_precision_after_large_amount_leaves_window(spark):
    start = datetime(2024, 1, 1)
    payments = [(0, 1e18), (24, 0.1), (720, 0.2), (721, 0.3), (721, None)]
    rows = [
        {
            "row_id": row_id,
            "card_id": 1,
            TIME: start + timedelta(hours=hours),
            "amt": amt,
        }
        for row_id, (hours, amt) in enumerate(payments)
    ]
    result_df = ratio_to_card_history(make_input_df(spark, "fraud_train", rows))
    assert column(result_df, "n_prior") == [0, 1, 2, 2, 2]
    assert column(result_df, "card_avg")[3:] == pytest.approx([0.15, 0.15], rel=1e-15)


def test_compare_block_sizes_matches_duckdb_for_unaligned_blocks(
    spark, awkward, awkward_dir
):
    train_df = make_input_df(spark, "fraud_train", awkward["fraud_train"])
    sizes = [7, 50, 700]
    result_df = compare_block_sizes(train_df, sizes)
    default_sizes = list(COMPARED_BLOCK_ROWS)
    statement = load_sql("block_size_sensitivity").replace(
        str(default_sizes), str(sizes)
    )
    assert_same_rows(result_df.toArrow(), run_duckdb(statement, awkward_dir))


@pytest.mark.parametrize("broadcast_rows", [lookup.MAX_BROADCAST_ROWS, 1])
def test_compare_block_sizes_handles_nulls_duplicate_ids_and_zero_means(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    # The category mean is 5. A null row_id is assigned to the first block, whose mean is 4 at size 2.
    comparable_rows = [(None, "a", 3.0), (1, "a", 1.0), (2, "a", 8.0), (2, "a", 8.0)]
    null_ratio_rows = [(3, None, 9.0), (4, "", 0.0), (5, "a", None)]
    rows = [
        dict(zip(("row_id", "category", "amt"), row))
        for row in comparable_rows + null_ratio_rows
    ]
    train_df = make_input_df(spark, "fraud_train", rows)
    assert sorted(compare_block_sizes(train_df, [2, 4, 6]).collect()) == [
        (2, 4, 4, pytest.approx(0.3), 0.6, 3),
        (4, 2, 4, 0.0, 0.0, 0),
        (6, 2, 4, 0.0, 0.0, 0),
    ]
    assert compare_block_sizes(train_df.limit(0), [2]).collect() == [
        (2, 0, 0, None, None, 0)
    ]


def test_features_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, awkward_dir, edge, monkeypatch
):
    expected_categories = CategoryBaseline.fit(edge).encoded_categories()
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 2)
    expected = run_duckdb(load_sql("holdout_features_fitted"), awkward_dir)
    assert_same_rows(
        queries.holdout_features_fitted(spark, awkward_dir).toArrow(), expected
    )
    assert CategoryBaseline.fit(edge).encoded_categories() == expected_categories
