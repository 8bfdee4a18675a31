from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.errors import AnalysisException

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_rows,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_records
from tillwatch.llm import queries, recipe
from tillwatch.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)


@pytest.mark.parametrize("n_shards", [1, 7, 64])
def test_slots_are_balanced_across_shards(n_shards):
    slot_counts = Counter(build_lookup_table(range(n_shards))).values()
    assert len(slot_counts) == n_shards and max(slot_counts) - min(slot_counts) <= 1


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("n_shards", "size"), [(0, 7), (8, 7), (3, 9), (1, 1), (3, 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_parameters(n_shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(range(n_shards), size)


def test_edge_case_rows_are_sharded_without_shuffle_and_all_written(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS), "Shard")
    sharded_df = assign_shards(docs, [3, 5, 8], size=101)
    assert "Exchange hashpartitioning" not in executed_plan(sharded_df)
    actual = collect_records(write_shards(sharded_df, path := str(tmp_path / "shards")))
    assert count_rows_by(actual, "doc_id", "text", "source") == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert len(count_rows_by(actual, "doc_id", "shard")) == len(
        count_rows_by(actual, "doc_id")
    )
    assert {row["shard"] for row in actual} <= {3, 5, 8}
    support.assert_extra_columns_preserved(actual)
    with pytest.raises(AnalysisException):
        write_shards(sharded_df, path)


def test_query_shard_assignments_match_lookup_table(spark, sample_dir):
    lookup_table = build_lookup_table(range(recipe.N_SHARDS))
    expected = []
    for row in read_rows(sample_dir, "documents"):
        signed_hash = np.uint64(
            xxhash.xxh64_intdigest(str(row["doc_id"]).encode(), 42)
        ).astype(np.int64)
        expected.append(
            (
                row["doc_id"],
                signed_hash % TABLE_SIZE,
                lookup_table[signed_hash % TABLE_SIZE],
            )
        )
    assert sorted(queries.document_shards(spark, sample_dir).collect()) == sorted(
        expected
    )
