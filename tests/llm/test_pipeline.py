from collections import Counter
from operator import itemgetter

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_lower_ascii,
    read_rows,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import collect_records
from tillwatch.llm import recipe
from tillwatch.session import materialize


@pytest.fixture(scope="module")
def outputs(spark, sample_dir) -> list[list[dict]]:
    """Return the input documents followed by the output of each stage."""
    dfs = [recipe.read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], sample_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [collect_records(df) for df in dfs]


def ids(rows) -> list[int]:
    return sorted(row["doc_id"] for row in rows)


def test_stages_preserve_row_values(outputs):
    input_by_id = {row["doc_id"]: row for row in outputs[0]}
    assert all(
        row == input_by_id[row["doc_id"]] for rows in outputs[:-1] for row in rows
    )


def test_quality_filter_drops_low_quality_and_keeps_high_quality(outputs, sample_dir):
    retained_ids = set(ids(outputs[1]))
    labels = read_rows(sample_dir, "labels")
    confusion = Counter(
        (row["quality"], row["doc_id"] in retained_ids) for row in labels
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_exact_dedup_keeps_largest_id(outputs):
    expected_by_text = {
        reference_lower_ascii(row["text"]): row
        for row in sorted(outputs[1], key=itemgetter("doc_id"))
    }
    assert ids(outputs[2]) == ids(expected_by_text.values()) != ids(outputs[1])


def test_near_dedup_keeps_smallest_id_per_cluster(outputs):
    fingerprints = {
        row["doc_id"]: support.reference_simhash(row["text"]) for row in outputs[2]
    }
    component_ids = support.reference_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert ids(outputs[3]) == sorted(set(component_ids.values())) != ids(outputs[2])


def test_mixing_resamples_documents_and_preserves_word_count(outputs):
    words_before, words_after = (
        sum(len(support.split_words(r["text"])) for r in rows) for rows in outputs[3:5]
    )
    copy_counts = Counter(ids(outputs[4]))
    assert words_after == pytest.approx(words_before, rel=0.02)
    assert len(copy_counts) < len(outputs[3]) and 1 < max(copy_counts.values()) <= 3


def test_run_tokenizes_every_mixed_row(spark, outputs, sample_dir, ranks):
    encode = support.make_tiktoken_encoder(ranks)
    expected = sorted((row["doc_id"], encode(row["text"]), True) for row in outputs[4])
    result_df = corpus_pipeline.run(spark, sample_dir).select(
        "doc_id", "token_ids", "round_trips"
    )
    assert sorted(tuple(row.values()) for row in collect_records(result_df)) == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    actual = collect_records(materialize(stage(spark, docs, sample_dir)))
    assert count_rows_by(actual, "doc_id", "source").keys() <= {
        (row[0], row[2]) for row in EDGE_CASE_DOCUMENTS
    }
    support.assert_extra_columns_preserved(actual)
    assert materialize(stage(spark, docs.limit(0), sample_dir)).isEmpty()
