from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_lower_ascii,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_records
from tillwatch.llm.exact_dedup import drop_duplicates, mark_duplicates, md5_bytes
from tillwatch.llm.recipe import EXACT_DEDUP_OPTIONS

ROWS = [*EDGE_CASE_DOCUMENTS, *[(100 + i, f"Copy {i % 3}", "c") for i in range(20)]]
HASHES = {"md5": md5_bytes, "colliding": lambda content: F.length(content) % 2}


def max_id_for_text(text):
    ids = [
        row[0]
        for row in ROWS
        if reference_lower_ascii(row[1]) == reference_lower_ascii(text)
        and row[0] is not None
    ]
    return max(ids, default=None)


@pytest.mark.parametrize("name", HASHES)
def test_groups_by_content_despite_hash_collisions(spark, name):
    docs = with_conflicting_columns(documents(spark, ROWS), "kept", "KEEP_ID")
    actual = collect_records(
        mark_duplicates(docs, content_hash=HASHES[name], **EXACT_DEDUP_OPTIONS)
    )
    group_sizes = Counter(reference_lower_ascii(text) for _, text, _ in ROWS)
    assert count_rows_by(
        actual, "doc_id", "text", "keep_id", "group_size", "kept"
    ) == Counter(
        (
            doc_id,
            text,
            max_id_for_text(text),
            group_sizes[reference_lower_ascii(text)],
            doc_id == max_id_for_text(text),
        )
        for doc_id, text, _ in ROWS
    )
    support.assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("name", HASHES)
def test_keeps_exactly_one_row_per_text(spark, name):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_duplicates(docs, content_hash=HASHES[name], **EXACT_DEDUP_OPTIONS)
    actual = Counter(
        (row["doc_id"], reference_lower_ascii(row["text"]))
        for row in collect_records(deduped_df)
    )
    assert actual == {
        (max_id_for_text(text), reference_lower_ascii(text)): 1 for _, text, _ in ROWS
    }
    assert deduped_df.dtypes == docs.dtypes


def test_defaults_are_case_sensitive_and_keep_smallest_id(spark):
    marked_df = mark_duplicates(documents(spark, [(3, "a"), (1, "a"), (2, "A")]))
    assert {row.doc_id: row.keep_id for row in marked_df.collect()} == {
        1: 1,
        2: 2,
        3: 1,
    }
    support.assert_native_plan(executed_plan(marked_df))


def test_empty_input_returns_empty_result(spark):
    assert mark_duplicates(documents(spark, [])).isEmpty()
