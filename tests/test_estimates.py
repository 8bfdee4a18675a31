"""Tests that approximate results match brute-force results within their stated error bounds."""

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.support import collect_by_key, pairwise_auc, collect_records, run_duckdb
from tillwatch.columns import NUMERIC_FEATURES, TIME
from tillwatch.evaluation import queries as evaluation
from tillwatch.evaluation.metrics import evaluate
from tillwatch.evaluation.uncertainty import AUC_ERROR, estimate_auc
from tillwatch.models.packaged import FraudModel
from tillwatch.models.queries import logistic_baseline, permutation_importance
from tillwatch.reports import queries as reports
from tillwatch.reports.segments import (
    estimate_amount_quantiles,
    estimate_distinct_cards,
)
from tillwatch.sources.tables import read_table
from tillwatch.sql_text import load_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def test_amount_quantiles_are_within_rank_error(spark, awkward, awkward_dir):
    large_df = spark.range(200_000).selectExpr(
        "'x' AS category", "0 AS is_fraud", "exp(randn(1)) AS amt"
    )
    for quantiles_df, rows in [
        (reports.approx_amount_quantiles(spark, awkward_dir), awkward["fraud_train"]),
        (estimate_amount_quantiles(large_df), collect_records(large_df)),
    ]:
        groups = defaultdict(list)
        for row in rows:
            if row["is_fraud"] in (0, 1) and row["amt"] is not None:
                groups[row["category"], row["is_fraud"]].append(row["amt"])
        actual = collect_by_key(quantiles_df, "category", "is_fraud")
        assert actual.keys() == groups.keys()
        for key, row in actual.items():
            amounts = np.array(groups[key])
            n = len(groups[key])
            assert row["n_rows"] == n
            assert (row["min_amt"], row["max_amt"]) == (min(amounts), max(amounts))
            for name, q in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
                assert row[name] in amounts
                assert (amounts < row[name]).sum() <= (q + 0.001) * n
                assert (amounts <= row[name]).sum() >= (q - 0.001) * n


def test_card_counts_are_exact_at_low_cardinality(spark, awkward, awkward_dir):
    groups = defaultdict(list)
    for row in awkward["fraud_train"]:
        buckets = {
            "state": row["merch_state"],
            "category": row["category"],
            "all": "all",
        }
        buckets["month"] = row[TIME] and row[TIME].isoformat()[:7]
        for key in buckets.items() if row["card_id"] is not None else ():
            groups[key].append(row)
    actual = collect_by_key(
        reports.approx_victim_cards(spark, awkward_dir), "dimension", "bucket"
    )
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        victim_cards = {row["card_id"] for row in rows if row["is_fraud"] == 1}
        expected = [len(rows), len({row["card_id"] for row in rows}), len(victim_cards)]
        assert list(actual[key].values())[2:] == expected


def test_card_counts_are_close_at_high_cardinality_and_ignore_duplicates(spark):
    payments_df = spark.range(300_000).selectExpr(
        "id * 7919 AS card_id",
        "int(id % 10 = 0) AS is_fraud",
        "'s' AS merch_state",
        "'c' AS category",
        f"TIMESTAMP_NTZ '2024-01-01' AS {TIME}",
    )
    counts, counts_with_duplicates = (
        estimate_distinct_cards(df).where("dimension = 'all'").first()[3:]
        for df in (
            payments_df.coalesce(1),
            payments_df.union(payments_df).repartition(5),
        )
    )
    assert (
        counts == counts_with_duplicates == pytest.approx((300_000, 30_000), rel=0.03)
    )


def test_approx_auc_bounds_contain_exact_value(spark, awkward_dir):
    exact = run_duckdb(load_sql("model_leaderboard"), awkward_dir).to_pylist()
    actual = collect_by_key(evaluation.approx_roc_auc(spark, awkward_dir), "model_name")
    assert len(actual) == len(exact)
    for model in exact:
        row = actual[model["model_name"]]
        assert row["n_frauds"] + row["n_legit"] == model["n_cases"]
        if model["roc_auc"] is None:
            assert row["auc_estimate"] is row["auc_low"] is row["auc_high"] is None
        else:
            assert 0 <= row["auc_low"] <= model["roc_auc"] <= row["auc_high"] <= 1


def test_approx_auc_is_within_error_bound_for_skewed_and_tied_scores(spark):
    scores_expr = "stack(3, 'crowded', pow(x, 40), 'tied', floor(x * 3) / 3, 'mixed', greatest(x, 0.6))"
    cases_df = (
        spark.range(150_000)
        .selectExpr(
            "int(id % 5 = 0) AS is_fraud", "(rand(2) + int(id % 5 = 0) / 4) / 1.25 AS x"
        )
        .selectExpr("is_fraud", f"{scores_expr} AS (model_name, score)")
    )
    exact = collect_by_key(evaluate(cases_df, ["model_name"]), "model_name")
    for name, row in collect_by_key(estimate_auc(cases_df), "model_name").items():
        assert abs(row["auc_estimate"] - exact[name]["roc_auc"]) <= AUC_ERROR < 0.002


def test_confidence_intervals_match_row_level_bootstrap(spark, awkward_dir):
    actual, rerun = (
        collect_by_key(
            evaluation.metric_confidence_intervals(spark, awkward_dir),
            "model_name",
            "metric",
        )
        for _ in range(2)
    )
    assert actual == rerun
    for exact in run_duckdb(load_sql("confusion_metrics"), awkward_dir).to_pylist():
        for metric in ("precision", "recall", "f1"):
            row = actual[exact["model_name"], metric]
            assert (
                0
                <= row["ci_low"]
                <= row["observed"]
                == exact[metric]
                <= row["ci_high"]
                <= 1
            )

    cases = run_duckdb(
        f"{load_sql('logged_cases')} AND model_name = 'fine'", awkward_dir
    )
    indices = np.random.default_rng(0).integers(len(cases), size=(4000, len(cases)))
    fraud = cases["is_fraud"].to_numpy()[indices] == 1
    alert = cases["score"].to_numpy()[indices] > 0.5
    f1 = 2 * (fraud & alert).sum(axis=1) / (fraud.sum(axis=1) + alert.sum(axis=1))
    interval = [actual["fine", "f1"][bound] for bound in ("ci_low", "ci_high")]
    assert interval == pytest.approx(np.percentile(f1, [2.5, 97.5]), abs=0.01)


def test_permutation_importance_matches_full_column_permutation(spark, data_dir):
    actual = collect_by_key(permutation_importance(spark, data_dir), "feature")
    model = FraudModel.from_data_folder(spark, data_dir, "forest_2022")
    holdout_df = read_table(spark, data_dir, "fraud_test").where("is_fraud IN (0, 1)")
    columns = ["is_fraud", "score", "category", *NUMERIC_FEATURES]
    rows = model.predict(holdout_df).select(columns).toArrow()
    labels = rows["is_fraud"].to_numpy()
    rng = np.random.default_rng(0)

    replicated = rows.take(np.tile(np.arange(len(rows)), 12))
    for name in NUMERIC_FEATURES:
        indices = np.concatenate([rng.permutation(len(rows)) for _ in range(12)])
        permuted = replicated.set_column(
            rows.column_names.index(name), name, rows[name].take(indices)
        )
        scored = model.ensemble.predict(spark.createDataFrame(permuted)).toArrow()
        permutation_scores = scored["score"].to_numpy().reshape(12, -1)
        mean_auc = np.mean(
            [pairwise_auc(labels, scores) for scores in permutation_scores]
        )
        row = actual[name]
        assert row["n_rows"] == len(rows)
        assert row["baseline_auc"] == pytest.approx(pairwise_auc(labels, rows["score"]))
        assert row["shuffled_auc"] == pytest.approx(
            mean_auc, abs=0.15 / math.sqrt(labels.sum())
        )
        assert row["auc_drop"] == row["baseline_auc"] - row["shuffled_auc"]


def test_logistic_odds_ratios_match_newtons_method(spark, data_dir):
    rows = run_duckdb(load_sql("training_payments"), data_dir).to_pandas()
    rows = rows[rows.is_fraud.isin([0, 1])].dropna(subset=list(NUMERIC_FEATURES))
    values = rows[list(NUMERIC_FEATURES)].to_numpy(float)
    labels = rows.is_fraud.to_numpy()
    x = np.column_stack(
        [(values - values.mean(axis=0)) / values.std(axis=0), np.ones(len(rows))]
    )
    penalty = np.diag([0.001] * 5 + [0])
    weights = np.zeros(6)
    for _ in range(200):
        p = (1 + np.tanh(x @ weights / 2)) / 2
        hessian = x.T @ (x * (p * (1 - p))[:, None]) / len(x) + penalty
        weights -= (
            np.linalg.solve(hessian, x.T @ (p - labels) / len(x) + penalty @ weights)
            / 2
        )

    actual = collect_records(logistic_baseline(spark, data_dir))
    assert [(row["term"], row["n_rows"]) for row in actual] == [
        (term, len(rows)) for term in (*NUMERIC_FEATURES, "intercept")
    ]
    assert [row["odds_ratio"] for row in actual] == pytest.approx(
        np.exp(weights), rel=1e-7
    )


def test_reports_no_effect_for_single_class_or_constant_feature(
    spark, awkward, tmp_path
):
    rows = [{**row, TIME: datetime(2024, 1, 1)} for row in awkward["fraud_train"]]
    legit_rows = [row for row in rows if row["is_fraud"] == 0]
    constant_time_dir = made_up.write_tables(tmp_path / "one_time", fraud_train=rows)
    assert (
        collect_by_key(logistic_baseline(spark, constant_time_dir), "term")["is_night"][
            "odds_ratio"
        ]
        == 1
    )

    tables = {**awkward, "fraud_train": legit_rows, "fraud_test": legit_rows}
    single_class_dir = made_up.write_tables(tmp_path / "one_label", **tables)
    assert logistic_baseline(spark, single_class_dir).count() == 0
    importances = {
        row[1:] for row in permutation_importance(spark, single_class_dir).collect()
    }
    assert importances == {(len(legit_rows), None, None, None)}


def test_exact_auc_counts_ties_as_half_and_requires_both_classes(spark):
    cases_df = spark.sql("""
        VALUES ('tied', 0, 0.1D), ('tied', 0, 0.5D), ('tied', 1, 0.5D), ('tied', 1, 0.9D),
               ('silent', 0, 0.1D), ('silent', 1, 0.1D), ('honest', 0, 0.2D), ('honest', 0, 0.3D)
        """).toDF("name", "is_fraud", "score")
    metrics_df = evaluate(cases_df, ["name"]).select(
        "name", F.struct("tn", "f1", "roc_auc")
    )
    assert {name: tuple(values) for name, values in metrics_df.collect()} == {
        "tied": (2, 2 / 3, 0.875),
        "silent": (1, 0, 0.5),
        "honest": (2, 0, None),
    }
