import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_by_key, pairwise_auc
from tillwatch.llm import queries, recipe
from tillwatch.llm.pu_learning import RIDGE, fit_positive_unlabelled
from tillwatch.llm.quality import drop_low_quality, fit_quality_model, quality_score


@pytest.fixture(scope="module")
def mixture(spark):
    """Generate two Gaussian clusters with 40% positive rows, a third of which are trusted."""
    rng = np.random.default_rng(4)
    is_positive = rng.random(6000) < 0.4
    table = pa.table(
        {
            "features": (
                rng.normal(size=(6000, 3)) + 2.5 * is_positive[:, None]
            ).tolist(),
            "is_trusted": is_positive & (rng.random(6000) < 1 / 3),
            "is_positive": is_positive,
        }
    )
    return spark.createDataFrame(table)


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return collect_by_key(queries.quality_scores(spark, sample_dir), "doc_id")


def test_recovers_prior_and_classes_without_negative_labels(mixture):
    model = fit_positive_unlabelled(mixture, 3)
    is_correct = (model.score(F.col("features")) > 0.5) == F.col("is_positive")
    assert model.prior == pytest.approx(0.4, abs=0.03)
    assert mixture.filter(is_correct).count() > 0.96 * 6000


@pytest.mark.parametrize("prior", [0.3, 0.45, 0.8])
def test_weights_are_local_minimum_of_non_negative_risk(mixture, prior):
    model = fit_positive_unlabelled(mixture, 3, prior)
    table = mixture.toArrow()
    inputs = model.inputs(table["features"])
    is_trusted = table["is_trusted"].to_numpy()

    def compute_risk(weights):
        negative_loss, positive_loss = (
            np.logaddexp(0, sign * inputs @ weights) for sign in (1, -1)
        )
        negative_risk = max(
            negative_loss.mean() - prior * negative_loss[is_trusted].mean(), 0
        )
        l2_penalty = RIDGE / is_trusted.sum() / 2 * weights @ weights
        return prior * positive_loss[is_trusted].mean() + negative_risk + l2_penalty

    perturbations = np.random.default_rng(0).normal(size=(500, len(model.weights)))
    assert (
        compute_risk(model.weights)
        < min(compute_risk(model.weights + 0.1 * delta) for delta in perturbations)
        + 1e-4
    )


def test_predicts_held_out_labels(scores, sample_dir):
    assert len(scores) == len(read_rows(sample_dir, "documents"))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    examples = [scores[row["doc_id"]] | row for row in read_rows(sample_dir, "labels")]
    examples = [row for row in examples if row["held_out"]]
    assert np.mean([row["predicted"] == row["quality"] for row in examples]) >= 0.95
    assert (
        pairwise_auc(*zip(*[(row["quality"], row["score"]) for row in examples])) > 0.95
    )


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, scores, sample_dir
):
    docs = (
        recipe.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    flipped_label = F.when(recipe.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = recipe.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    model = fit_quality_model(docs, recipe.trusted_documents(labels_df))
    actual = docs.select("doc_id", quality_score(model)).collect()
    assert dict(actual) == pytest.approx(
        {i: row["score"] for i, row in scores.items()}, abs=1e-6
    )


def test_scores_edge_cases_and_treats_null_text_as_empty(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    model = fit_quality_model(docs, docs.filter("doc_id IN (4, 9) OR doc_id IS NULL"))
    actual = docs.select("text", quality_score(model)).collect()
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert len({score for text, score in actual if not text}) == 1


def test_scores_default_to_half_without_trusted_documents(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    model = fit_quality_model(docs, docs.limit(0))
    assert {score for (score,) in docs.select(quality_score(model)).collect()} == {0.5}


def test_filter_keeps_predicted_positives_without_shuffling_by_doc_id(
    spark, scores, sample_dir
):
    docs = recipe.read_table(spark, sample_dir, "documents")
    trusted_df = recipe.trusted_documents(
        recipe.read_table(spark, sample_dir, "labels")
    )
    filtered_df = drop_low_quality(docs, trusted_df, recipe.MIN_QUALITY)
    assert filtered_df.schema == docs.schema
    assert collect_by_key(filtered_df, "doc_id").keys() == {
        i for i, row in scores.items() if row["predicted"]
    }
    shuffles = [
        line
        for line in executed_plan(filtered_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert not any("doc_id" in line for line in shuffles)


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    # Synthetic low-quality documents.
    junk_rows = [
        (doc_id, "$$$ 1 1 1 ### " * 30) for doc_id in (4, None, *range(100, 120))
    ]
    prose_rows = [
        (doc_id, "A sentence of ordinary words.")
        for doc_id in (4, None, *range(20, 60))
    ]
    docs = with_conflicting_columns(
        documents(spark, rows := [*EDGE_CASE_DOCUMENTS, *junk_rows, *prose_rows])
    )
    trusted_df = docs.filter("doc_id BETWEEN 20 AND 49")
    prior = len(prose_rows) / len(rows)
    expected_df = docs.filter(
        quality_score(fit_quality_model(docs, trusted_df, prior=prior)) >= 0.3
    )
    actual = drop_low_quality(docs, trusted_df, 0.3, prior=prior).collect()
    assert Counter(actual) == Counter(expected_df.collect())
    assert {4, None} <= {row.doc_id for row in actual}
    assert junk_rows[0][1] not in {row.text for row in actual}
