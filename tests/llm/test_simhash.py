import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_components,
    reference_simhash,
    read_rows,
    with_conflicting_columns,
    within_hamming_distance,
)
from tests.support import collect_by_key, collect_records
from tillwatch.llm import queries
from tillwatch.llm.components import connected_components
from tillwatch.llm.hamming import (
    choose_optimal_segments,
    build_segments,
    find_spanning_edges,
)
from tillwatch.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash


def make_fingerprint_chains() -> list[int]:
    """Generate random walks with steps around the Hamming threshold, plus one dense cluster."""
    rng, fingerprints = random.Random(5), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(5):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
            fingerprints.add(value)
    for _ in range(150):
        fingerprints.add(
            sum(1 << bit for bit in rng.sample(range(44, 64), rng.randint(0, 7)))
        )
    return [value - 2**63 for value in fingerprints]


def make_near_duplicates() -> list[tuple]:
    words = [f"w{i}" for i in range(900)]
    return [(50 - i, " ".join(words[i:]), "c") for i in range(12)]


def reference_groups(rows) -> dict[int, list]:
    """Map each fingerprint to the rows in its near-duplicate group by comparing all pairs."""
    fingerprints = [reference_simhash(row[1]) for row in rows]
    roots = reference_components(fingerprints, within_hamming_distance(4))
    return {
        fp: [
            row for row, row_fp in zip(rows, fingerprints) if roots[row_fp] == roots[fp]
        ]
        for fp in roots
    }


def min_id(rows):
    return min((row[0] for row in rows if row[0] is not None), default=None)


@pytest.mark.parametrize(
    ("distance", "n_segments", "tile_side"),
    [(4, 2, 16), (4, 3, 4), (4, 5, 1024), (2, None, 8)],
)
def test_spanning_edges_match_all_pairs_components(
    spark, distance, n_segments, tile_side
):
    fingerprints = make_fingerprint_chains()
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = find_spanning_edges(
        df, distance, n_segments=n_segments, tile_side=tile_side
    ).collect()
    pairs = {frozenset(edge) for edge in edges}
    actual = reference_components(fingerprints, lambda a, b: frozenset((a, b)) in pairs)
    assert actual == reference_components(
        fingerprints, within_hamming_distance(distance)
    )


def test_segments_cover_distance_and_widen_with_corpus_size():
    for distance in range(9):
        for n_segments in range(2, 12):
            assert (
                sum(s.radius + 1 for s in build_segments(distance, n_segments))
                == distance + 1
            )
    assert [len(choose_optimal_segments(4, n)) for n in (10**8, 10**11)] == [3, 2]


def test_connected_components_of_long_chain_star_and_pairs(spark):
    edges = [(i, i + 1) for i in range(400)] + [(1000, i) for i in range(1001, 1200)]
    edges += [(i, i + 1) for i in range(2000, 2100, 2)]
    df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    members_df = (
        connected_components(df)
        .groupBy("root")
        .agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(nodes for _, nodes in members_df.collect()) == [
        list(range(401)),
        list(range(1000, 1200)),
        *[[i, i + 1] for i in range(2000, 2100, 2)],
    ]


def test_simhash_equals_single_shingle_hash_and_zeroes_tied_bits(spark):
    docs_df = documents(spark, [(1, "A  b\tc"), (2, "a b c d e")])
    hashes = [F.xxhash64(F.lit(shingle)) for shingle in ("a b c", "a b c d", "b c d e")]
    single, tied = docs_df.select(simhash(F.col("text")), *hashes).collect()
    assert single[0] == single[1] and tied[0] == tied[2] & tied[3]


def test_near_duplicate_groups_match_reference_on_edge_cases(spark):
    rows = EDGE_CASE_DOCUMENTS + make_near_duplicates()
    groups = reference_groups(rows)
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    assert Counter(
        (doc_id, fp % 2**64, group_id, size) for doc_id, fp, group_id, size in actual
    ) == Counter(
        (doc_id, fp, min_id(groups[fp]), len(groups[fp])) for doc_id, fp in fingerprints
    )
    assert len({reference_simhash(row[1]) for row in groups[fingerprints[-1][1]]}) > 1


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = EDGE_CASE_DOCUMENTS + make_near_duplicates()
    docs_df = with_conflicting_columns(documents(spark, rows))
    groups = reference_groups(rows)
    deduped_df = drop_near_duplicates(docs_df)
    actual = Counter(
        (row["doc_id"], groups[reference_simhash(row["text"])][0])
        for row in collect_records(deduped_df)
    )
    assert actual == {(min_id(group), group[0]): 1 for group in groups.values()}
    assert deduped_df.dtypes == docs_df.dtypes


def test_simhash_components_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    groups = reference_groups(rows)
    actual = collect_by_key(queries.simhash_components(spark, sample_dir), "doc_id")
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        fp = reference_simhash(text)
        assert actual[doc_id]["fingerprint"] == f"{fp:016x}"
        assert actual[doc_id]["component_id"] == min_id(groups[fp])
