"""Tests for ties and boundaries that are sensitive to floating-point error or easy to misread."""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_by_key,
    collect_records,
    run_duckdb,
)
from tillwatch.columns import TIME
from tillwatch.evaluation.calibration import fit_isotonic_steps
from tillwatch.evaluation.cases import get_latest_decisions, logged_cases
from tillwatch.evaluation.metrics import rank_models
from tillwatch.models.rules import fit_rule_tree
from tillwatch.operators.reshape import create_literal_df
from tillwatch.reports.geography import find_hotspot_regions
from tillwatch.reports.profile import compute_label_distribution
from tillwatch.sources.tables import read_table
from tillwatch.sql_text import load_sql
from tillwatch.streaming.bursts import find_bursts, night_messages


def test_label_percentages_round_half_up(spark):
    labels_df = spark.range(20_000).selectExpr(
        "'train' AS dataset", "int(id < 201) AS is_fraud"
    )
    distribution = collect_by_key(compute_label_distribution(labels_df), "is_fraud")
    assert (distribution[1]["pct"], distribution[0]["pct"]) == (1.01, 99.0)


def test_cell_exactly_at_threshold_is_a_hotspot(spark):
    frauds_by_lat = {-0.01: 3, 5.0: 1}
    rows = [
        {"merch_lat": lat, "merch_long": 0.0, "is_fraud": int(i < n_frauds)}
        for lat, n_frauds in frauds_by_lat.items()
        for i in range(10)
    ]
    [hotspot] = find_hotspot_regions(
        make_input_df(spark, "fraud_train", rows)
    ).collect()
    assert tuple(hotspot) == (-1, 0, 10, 3, -1, 0, 1, 3)


def test_rule_tree_breaks_ties_by_feature_order_then_lower_threshold(spark):
    rows = [
        {"amt": float(step), TIME: datetime(2024, 1, 1), "dob": date(2000 - step, 1, 1)}
        | {"is_fraud": int(step == 2)}
        for step in [1, 2, 3] * 20
    ]
    nodes = fit_rule_tree(make_input_df(spark, "fraud_train", rows)).collect()
    assert [tuple(node) for node in nodes] == [
        (1, 60, 20, "amt", 1.0),
        (2, 20, 0, None, None),
        (3, 40, 20, "amt", 2.0),
        (6, 20, 20, None, None),
        (7, 20, 0, None, None),
    ]


def test_rank_models_breaks_ties_by_name_and_never_marks_null_score_best(spark):
    scores = [("b", 0.5), ("a", 0.5), ("A", None)]
    leaderboard_df = create_literal_df(
        spark, scores, "model string, combo_score double"
    )
    ranked = rank_models(leaderboard_df, "model").collect()
    assert [(row.model, row.is_best) for row in ranked] == [
        ("a", True),
        ("b", False),
        ("A", False),
    ]
    assert (
        not rank_models(leaderboard_df.filter("model = 'A'"), "model").first().is_best
    )


@pytest.mark.parametrize("copies", [1, 500])
def test_latest_decisions_handle_nulls_ties_and_duplicates(spark, copies):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    scores = [
        *[(1, "a", early, 0.9), (None, "a", late, 0.9)] * copies,
        *[
            (1, "a", late, 0.2),
            (1, "a", late, 0.3),
            (1, "b", early, 0.6),
            (1, "b", late, None),
        ],
        *[
            (1, None, None, 0.7),
            (2, "a", None, 0.8),
            (2, "a", early, 0.1),
            (4, "a", late, 0.5),
        ],
    ]
    columns = ("row_id", "model_name", "scored_at", "score")
    log_df = make_input_df(
        spark, "score_log", [dict(zip(columns, row)) for row in scores]
    )
    payments_df = make_input_df(
        spark, "fraud_test", [{"row_id": row_id} for row_id in (1, 2, 2, 3, None)]
    )
    decisions_df = get_latest_decisions(log_df, payments_df).select(
        "row_id", "model_name", "score"
    )
    expected = [
        (2, "a", 0.1),
        (2, "a", 0.1),
        (1, "a", 0.3),
        (1, "b", 0.6),
        (1, None, 0.7),
    ]
    assert decisions_df.orderBy("score").collect() == expected
    assert get_latest_decisions(log_df.limit(0), payments_df).isEmpty()


def test_isotonic_steps_match_reference_after_multilevel_merge(spark, awkward_dir):
    tables = [
        read_table(spark, awkward_dir, name) for name in ("score_log", "fraud_test")
    ]
    steps = fit_isotonic_steps(logged_cases(*tables), slices_per_merge=2).toArrow()
    assert_same_rows(
        steps, run_duckdb(load_sql("monotone_score_calibration"), awkward_dir)
    )


def test_exact_one_hour_gap_ends_burst_and_transactions_are_counted_per_burst(spark):
    payments = [
        (1, "2025-01-01 23:30:00"),
        (2, "2025-01-02 00:29:59"),
        (1, "2025-01-02 01:10:00"),
        (1, "2025-01-02 02:10:00"),
        (3, "2025-01-02 03:00:00"),
        (4, "2025-01-02 04:00:00"),
    ]
    feed = [
        {"msg_id": msg_id, "card_id": 9, "txn_id": txn_id, TIME: time}
        for msg_id, (txn_id, time) in enumerate(payments)
    ]
    bursts_df = find_bursts(
        night_messages(make_input_df(spark, "txn_feed", feed * 2))
    ).orderBy("burst_start")
    assert [
        (b["burst_end"], b["n_messages"], b["n_transactions"])
        for b in collect_records(bursts_df)
    ] == [
        (datetime(2025, 1, 2, 1, 10), 3, 2),
        (datetime(2025, 1, 2, 3), 2, 2),
    ]
