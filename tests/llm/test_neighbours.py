import math
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import executed_plan
from tillwatch.llm import neighbours, queries
from tillwatch.llm.neighbours import exact_neighbours, nearest_neighbours
from tillwatch.llm.stable_hashing import HashTables, perturbation_sets


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(pa.table(list(zip(*rows)), schema=schema))


def reference_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = {
        i: math.fsum(row * vectors[query_id])
        for i, row in enumerate(vectors)
        if i != query_id
    }
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def recall(result_df, vectors: np.ndarray, query_ids, k: int) -> float:
    """Return recall@k, asserting that each neighbour list is complete, sorted and exactly scored."""
    rows, hits = sorted(result_df.collect()), 0
    assert [row[:2] for row in rows] == list(product(query_ids, range(1, k + 1)))
    for query_id in query_ids:
        top_k = [row for row in rows if row.query_id == query_id]
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert all(
            abs(row.score - vectors[row.vec_id] @ vectors[query_id]) < 1e-12
            for row in top_k
        )
        hits += len(
            {row.vec_id for row in top_k}
            & set(reference_neighbours(vectors, query_id, k))
        )
    return hits / len(rows)


def test_probes_start_at_query_bucket_and_visit_each_adjacent_bucket_once():
    perturbations = [np.flatnonzero(row).tolist() for row in perturbation_sets(3, 100)]
    assert (
        perturbations[:4] == [[], [0], [1], [0, 1]]
        and perturbations[-1] == [3, 4, 5]
        and len(perturbations) == 3**3
    )
    tables = HashTables(n_tables=2, n_hashes=3)
    vectors = np.eye(4)
    probes = tables.probes(vectors)
    assert (probes[:, :2] == tables.buckets(vectors, 1.0)).all()
    assert all(len(set(row)) == 2 * 3**3 for row in probes)


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    query_vectors = rng.normal(size=(2000, 16))
    noisy_vectors = query_vectors + 0.5 * rng.normal(size=query_vectors.shape)
    tables = HashTables(n_tables=4, n_hashes=8, n_probes=28)
    buckets = tables.buckets(
        noisy_vectors / np.linalg.norm(noisy_vectors, axis=1, keepdims=True), 1.0
    )
    hits = (tables.probes(query_vectors).reshape(2000, -1, 4) == buckets[:, None]).sum(
        axis=(0, 2)
    )
    assert hits[0] > hits[1:4].mean() > hits[4:12].mean() > hits[12:].mean() > 0


def test_recall_with_varying_norms_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 600)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 12)) * rng.uniform(0.1, 3, size=(900, 1))
    vectors[::3] = 3.0
    items_df = embeddings(spark, enumerate(vectors.tolist()))
    queries_df = items_df.filter("vec_id % 20 = 0")
    query_ids = range(0, 900, 20)
    result_df = nearest_neighbours(items_df, queries_df, 10, tuning_queries=25)
    assert recall(result_df, vectors, query_ids, 10) >= 0.9
    assert (
        recall(exact_neighbours(items_df, queries_df, 10), vectors, query_ids, 10) == 1
    )


def test_partitioning_by_bucket_matches_partitioning_by_id(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 12)).repeat(30, axis=0) + 0.2 * rng.normal(
        size=(1200, 12)
    )
    vectors[::3] = 1.0
    items_df = embeddings(
        spark, enumerate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    queries_df = items_df.filter("vec_id % 4 = 0")
    tables = HashTables(n_tables=3, n_probes=6)
    calls, original_cells = [], neighbours._cells
    monkeypatch.setattr(
        neighbours, "_cells", lambda *args: calls.append(args) or original_cells(*args)
    )

    expected = sorted(
        nearest_neighbours(items_df, queries_df, 5, tables=tables).collect()
    )
    assert not calls and len(expected) == 300 * 5
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 1500)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 450)
    assert (
        sorted(nearest_neighbours(items_df, queries_df, 5, tables=tables).collect())
        == expected
        and calls
    )


@pytest.fixture
def indexes(monkeypatch) -> list:
    """Record the vector count and tuned hash tables for each search."""
    captured, original_tune = [], neighbours._tune

    def tune_spy(space, *args):
        captured.append((space.n_items, original_tune(space, *args)))
        return captured[-1][1]

    monkeypatch.setattr(neighbours, "_tune", tune_spy)
    return captured


def test_duplicate_vectors_are_capped_in_index_and_get_complete_results(spark, indexes):
    vectors = np.array([[2.0, 1.0]] * 500 + [[1.0, 0.0], [-1.0, 0.0]])
    items_df = embeddings(spark, enumerate(vectors.tolist()))
    query_ids = [0, 2, 3, 4, 499, 500]
    result_df = nearest_neighbours(
        items_df, items_df.filter(items_df.vec_id.isin(query_ids)), 3, target_recall=1
    )
    assert recall(result_df, vectors, query_ids, 3) == 1
    assert indexes[0][0] == 4 + 2


def test_deduplication_sorts_by_digest_and_treats_signed_zeros_as_equal(
    spark, monkeypatch
):
    captured = []
    original_materialize = neighbours.materialize
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: captured.append(df) or original_materialize(df),
    )
    vectors = [[1.0, 0.0], [1.0, -0.0], [0.0, 1.0]] * 4
    items_df = embeddings(spark, enumerate(vectors)).toDF("id", "vector")
    space = neighbours._Space.of(items_df, items_df, 1)
    assert sorted(row.id for row in space.items.collect()) == [0, 1, 2, 5]
    plan = executed_plan(captured[0])
    assert re.findall(r"Sort \[(\w+)", plan) == ["digest", "digest"]
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_tuned_index_returns_few_candidates_for_tight_clusters(spark, indexes):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)).repeat(10, axis=0) + 0.01 * rng.normal(
        size=(3000, 6)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    items_df = embeddings(spark, enumerate(vectors))
    result_df = nearest_neighbours(
        items_df, items_df.filter("vec_id % 50 = 0"), 5, tuning_queries=20
    )
    assert recall(result_df, vectors, range(0, 3000, 50), 5) >= 0.9
    [(_, tables)] = indexes
    candidates = neighbours._iter_candidates(
        tables, tables.buckets(vectors, 1.0), vectors[::50]
    )
    assert np.mean([len(positions) for positions in candidates]) < 0.02 * len(vectors)


def test_probes_equal_query_bucket_plus_perturbations():
    query_vectors = np.random.default_rng(4).normal(size=(5, 8))
    points = np.pad(
        query_vectors / np.linalg.norm(query_vectors, axis=1, keepdims=True),
        ((0, 0), (0, 1)),
    )
    for n_hashes in (0, 2, 20):
        tables = HashTables(n_tables=1, n_hashes=n_hashes)
        [(buckets, offsets, multipliers)] = tables._project(points)
        for probes, bucket, offset in zip(
            tables.probes(query_vectors), buckets, offsets
        ):
            deltas = np.append(-multipliers, multipliers)[
                np.append(offset, 1 - offset).argsort()
            ]
            assert (
                probes == bucket + perturbation_sets(n_hashes, tables.n_probes) @ deltas
            ).all()


def test_pruning_keeps_top_k_of_large_candidate_sets_and_skips_small_sets():
    vectors = np.random.default_rng(5).uniform(-1, 1, size=(1000, 16))
    query_vectors = vectors[:20]
    large_set = np.arange(0, 1000, 2)
    small_set = np.arange(30)
    pruned_candidates = neighbours._prune_candidates(
        vectors, 4.0, query_vectors, [large_set] * 20, 5
    )
    expected = [
        sorted(large_set[np.argsort(vectors[large_set] @ query)[-5:]])
        for query in query_vectors
    ]
    assert [list(positions) for positions in pruned_candidates] == expected
    assert (
        list(
            map(
                len,
                neighbours._prune_candidates(
                    vectors, 4.0, query_vectors, [small_set] * 20, 5
                ),
            )
        )
        == [30] * 20
    )


@pytest.mark.parametrize("scale", [1.0, 1e-162, 1e160])
def test_pruning_preserves_results_when_scores_differ_only_by_rounding(scale):
    rng = np.random.default_rng(6)
    vectors = scale * rng.permuted(np.tile(rng.random(64), (300, 1)), axis=1)
    query_vectors = scale * rng.random((40, 1)).repeat(64, axis=1)
    ids = rng.permutation(300)
    candidates = [np.arange(n) for n in (300, 0, 3, 200)] * 10
    with np.errstate(over="ignore"):
        pruned_candidates = neighbours._prune_candidates(
            vectors, 8 * scale, query_vectors, candidates, 6
        )
        actual, expected = (
            neighbours._rerank(ids, vectors, zip(ids, query_vectors, positions), 5)
            for positions in (pruned_candidates, candidates)
        )
    assert actual == expected and expected.num_rows > 100


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [9.0, 9.0]),
        (2, [-2.0]),
        (3, [-2.0, 5.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0])]
    items_df = with_conflicting_columns(embeddings(spark, rows), "rank")
    assert sorted(nearest_neighbours(items_df, items_df, 5).collect()) == [
        *[(1, 1, 2, -2.0), (1, 2, 3, -2.0)],
        *[(2, 1, 3, 4.0), (2, 2, 1, -2.0)],
        *[(3, 1, 2, 4.0), (3, 2, 1, -2.0)],
    ]


def test_float_vectors_are_not_upcast_during_preparation_and_match_double_results(
    spark,
):
    vectors = np.random.default_rng(7).normal(size=(200, 8)).tolist()
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan],
        [1.0, math.inf],
        [1e-45],
        [3.0, 3.0],
    ]
    df = embeddings(
        spark, [*enumerate(edge_cases + vectors), (9, [-9.0]), (None, [1.0])]
    )
    float_df = df.selectExpr("vec_id", "cast(embedding AS array<float>)")
    double_df = float_df.selectExpr("vec_id", "cast(embedding AS array<double>)")
    assert neighbours._prepare_vectors(float_df, "vec_id", "embedding").dtypes[1] == (
        "vector",
        "array<float>",
    )
    actual, expected = (
        sorted(
            nearest_neighbours(items_df, items_df.filter("vec_id < 20"), 5).collect()
        )
        for items_df in (float_df, double_df)
    )
    assert actual == expected and len(actual) == 14 * 5


def test_query_meets_target_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(result_df, vectors, range(0, len(rows), 20), 20) == pytest.approx(
        0.95, abs=0.05
    )
