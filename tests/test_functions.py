import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import made_up
from tests.support import make_input_df, collect_records
from tillwatch.columns import TIME
from tillwatch.functions import clock, parsing
from tillwatch.functions.encoding import one_hot_array, one_hot_columns
from tillwatch.functions.names import sanitise_column_names
from tillwatch.functions.numbers import bucket_label
from tillwatch.functions.rates import metric_columns
from tillwatch.operators.reshape import create_literal_df
from tillwatch.sources.feed import with_parsed_times


def evaluate_expression(spark, expression, values, schema="text string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return (
        create_literal_df(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_night_hour_boundaries_and_weekend_classification(spark):
    timestamps = [
        datetime(2024, 1, 5, 22, 59, 59),
        datetime(2024, 1, 5, 23),
        datetime(2024, 1, 7, 3, 59, 59),
        datetime(2024, 1, 8, 4),
        None,
    ]
    schema = f"{TIME} timestamp_ntz"
    assert evaluate_expression(spark, clock.is_night(), timestamps, schema) == [
        0,
        1,
        1,
        0,
        0,
    ]
    assert evaluate_expression(spark, clock.is_weekend(), timestamps, schema) == [
        0,
        0,
        1,
        0,
        0,
    ]
    assert evaluate_expression(spark, clock.day_type(), timestamps[2:], schema) == [
        "Weekend",
        "Weekday",
        "Weekday",
    ]


def test_age_group_bounds_are_inclusive_and_null_maps_to_last_group(spark):
    groups = evaluate_expression(
        spark, clock.age_group(F.col("n")), [-3, 29, 30, 50, 51, None], "n int"
    )
    assert groups == [
        "Under 30",
        "Under 30",
        "30 - 50",
        "30 - 50",
        "Over 50",
        "Over 50",
    ]


def test_only_exact_age_accounts_for_birthday(spark):
    leap_day = date(2000, 2, 29)
    rows = [(datetime(2023, 2, 28, 23), leap_day), (datetime(2023, 3, 1), leap_day)]
    schema = f"{TIME} timestamp_ntz, dob date"
    assert evaluate_expression(spark, clock.age(), rows, schema) == [23, 23]
    assert evaluate_expression(spark, clock.exact_age(), rows, schema) == [22, 23]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 7)]
    schema = f"{TIME} timestamp_ntz"
    assert evaluate_expression(spark, clock.hour_start(), timestamps, schema) == [
        datetime(2024, 3, 10, 2)
    ]
    assert evaluate_expression(spark, clock.epoch_micros(), timestamps, schema) == [
        1_710_037_800_000_007
    ]
    assert evaluate_expression(spark, clock.month_label(), timestamps, schema) == [
        "2024-03"
    ]


def test_parsers_require_exact_format(spark):
    text_col = F.col("text")
    assert set(
        evaluate_expression(spark, parsing.parse_time(text_col), made_up.BAD_TIMES)
    ) == {None}
    assert set(
        evaluate_expression(spark, parsing.parse_date(text_col), made_up.BAD_DATES)
    ) == {None}
    assert set(
        evaluate_expression(
            spark, parsing.parse_amount(text_col), ["1e3", "NaN", "1\n", "-"]
        )
    ) == {None}
    parsed = evaluate_expression(
        spark, parsing.parse_time(text_col), ["0001-01-01 00:00:00", None]
    )
    assert parsed == [datetime.min, None]


def test_strict_parsing_reports_malformed_value_and_allows_nulls(spark):
    valid_df = make_input_df(
        spark, "txn_feed", [{TIME: "2025-01-01 00:00:00", "dob": None}]
    )
    assert collect_records(with_parsed_times(valid_df, strict=True))[0][
        TIME
    ] == datetime(2025, 1, 1)
    with pytest.raises(PySparkException, match="Malformed dob: '1990-02-30'"):
        with_parsed_times(
            make_input_df(spark, "txn_feed", [{"dob": "1990-02-30"}]), strict=True
        ).collect()


def test_ambiguous_column_names_get_stable_suffix():
    name_map = sanitise_column_names(
        ["note", "Note", "", "amt", "a.b"], reserved=["AMT"]
    )
    assert (name_map["note"], name_map["a.b"]) == ("note", "a.b")
    assert len({name.lower() for name in [*name_map.values(), "amt", ""]}) == 7
    second_map = sanitise_column_names(["Note", "note"], in_use=name_map.values())
    assert second_map == {name: name_map[name] for name in second_map}


def test_one_hot_encoding_is_all_zeros_for_null_and_unknown_values(spark):
    df = create_literal_df(spark, [("a",), ("A",), ("new",), (None,)], "text string")
    encoded_rows = df.select(one_hot_columns(F.col("text"), ["A", "a"])).collect()
    assert [tuple(row) for row in encoded_rows] == [(0, 1), (1, 0), (0, 0), (0, 0)]
    arrays = evaluate_expression(
        spark, one_hot_array(F.col("n"), 2), [0, 1, -1, None], "n int"
    )
    assert arrays == [[1, 0], [0, 1], [0, 0], [0, 0]]


def test_bucket_lower_bounds_are_inclusive(spark):
    labels = evaluate_expression(
        spark, bucket_label("x", [0.5, 2]), [-1.0, 0.5, 2.0, None], "x double"
    )
    assert labels == ["under 0.5", "0.5 to 2", "2 and over", "unknown"]


def test_metrics_use_fraud_as_positive_class_and_are_zero_when_undefined(spark):
    metric_names = ["accuracy", "precision", "recall", "f1", "false_positive_rate"]
    confusion_matrices = [(99_516, 82, 157, 245), (0, 0, 0, 0)]
    metrics = F.array(*metric_columns(*metric_names).values())
    typical, empty = evaluate_expression(
        spark, metrics, confusion_matrices, "tn long, fp long, fn long, tp long"
    )
    assert typical == pytest.approx([0.9976, 0.7492, 0.6095, 0.6722, 0.0008], abs=5e-5)
    assert empty == [0] * 5
