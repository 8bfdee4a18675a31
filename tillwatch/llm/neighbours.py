"""Nearest neighbour search by inner product, using multiprobe hashing and exact reranking.

Each task processes a shard of items and a block of queries, both of bounded size, and emits only
the top candidates per query. Two partitioning strategies give the same results, and the one that
shuffles less data is used:

- By id: a shard holds all hash tables for its items, and every block is paired with every shard.
- By bucket: a shard holds a range of one table's buckets, and a query is sent only to the ranges it
  probes. This shuffles a fixed number of copies per row, regardless of table size.

Skewed buckets are split across as many shards as needed, so no bucket is capped. Ties go to the
smaller id, so duplicate vectors are reduced to the few ids that can appear in a result.

Rows are dropped if their id is null, or their vector is null, empty, zero or contains a null or
non-finite component. Duplicate ids keep their smallest vector. Short vectors are zero-padded. The
result is empty if there are no items or no queries.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.names import exact_column
from tillwatch.llm.arrays import expand_ranges, to_lists, to_matrix
from tillwatch.llm.stable_hashing import EXHAUSTIVE, HashTables
from tillwatch.operators.lookup import Lookup
from tillwatch.session import materialize

TARGET_RECALL = 0.95
TUNING_QUERIES = 256
# Maximum number of values (vector components plus table entries) per shard and per query block.
SHARD_VALUES = 2**23
BLOCK_VALUES = 2**21
VECTOR_BATCH_SIZE = 1_024
# Approximate cost of copying and scoring one candidate, relative to one matrix product entry.
MATMUL_SPEEDUP = 8

_RESULT_SCHEMA = "query_id bigint, id bigint, score double"
_ALL_TABLES = -1
_PARTITION_COUNT_COLUMNS = ("n_shards", "n_blocks")


def nearest_neighbours(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    tables: HashTables = HashTables(),
    target_recall: float = TARGET_RECALL,
    tuning_queries: int = TUNING_QUERIES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, item id and ``score``.

    The score is the exact inner product in double precision, and ties go to the smaller id. An
    item with the same id as the query is excluded. Queries with fewer than ``k`` candidates fall
    back to exact search.

    Args:
        tables: The hash index. Its hashes per table are reduced until ``target_recall`` is reached.
        tuning_queries: The number of queries sampled for exact search to measure recall.
    """
    space = _Space.of(
        *(_prepare_vectors(df, id_column, vector_column) for df in (items, queries)), k
    )
    tuned_tables = _tune(space, k, tables, target_recall, tuning_queries)
    results = materialize(space.search(space.queries, k, tuned_tables))
    is_kth_result = F.col("rank") == k
    complete_ids = results.where(is_kth_result).select(F.col("query_id").alias("id"))
    fallback_queries = materialize(space.queries.join(complete_ids, "id", "anti"))
    if not fallback_queries.isEmpty():
        complete = results.join(
            complete_ids.withColumnRenamed("id", "query_id"), "query_id", "semi"
        )
        results = complete.unionByName(space.search(fallback_queries, k, EXHAUSTIVE))
    return results.withColumnRenamed("id", id_column)


def exact_neighbours(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the brute-force ground truth for measuring the recall of ``nearest_neighbours``."""
    space = _Space.of(
        *(_prepare_vectors(df, id_column, vector_column) for df in (items, queries)), k
    )
    return space.search(space.queries, k, EXHAUSTIVE).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class _Space:
    """Materialized items and queries (``id`` and ``vector``), with their summary statistics."""

    items: DataFrame
    queries: DataFrame
    n_items: int
    width: int
    max_norm: float

    @classmethod
    def of(cls, items: DataFrame, queries: DataFrame, k: int) -> "_Space":
        # Put the digest first so that sorts compare full vectors only when digests are equal.
        hashed = items.withColumn("digest", F.xxhash64("vector"))
        row_number = F.row_number().over(
            Window.partitionBy("digest", "vector").orderBy("id")
        )
        # Keep k + 1 because self-matches are excluded. Tasks apply the limit before the shuffle.
        eligible_items = hashed.withColumn("place", row_number).where(
            F.col("place") <= k + 1
        )
        items = materialize(eligible_items.drop("digest", "place"))
        queries = materialize(queries)
        norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        max_width = F.max(F.size("vector"))
        n_items, width, max_norm = items.agg(
            F.count("*"), max_width, F.max(norm)
        ).first()
        width = max(width or 1, queries.agg(max_width).first()[0] or 1)
        return cls(items, queries, n_items, width, max_norm or 1.0)

    def search(self, queries: DataFrame, k: int, tables: HashTables) -> DataFrame:
        """Merge and rank each query's candidates from ``tables``, and return the top ``k``."""
        width, max_norm = self.width, self.max_norm

        def search_tile(
            key: tuple[pa.Scalar, ...], shard: pa.Table, block: pa.Table
        ) -> pa.Table:
            cell = key[0].as_py()
            index = (
                tables if cell == _ALL_TABLES else tables.only(cell % tables.n_tables)
            )
            vectors = to_matrix(shard["vector"], width)
            query_vectors = to_matrix(block["vector"], width)
            candidates = (
                _iter_candidates(index, index.buckets(vectors, max_norm), query_vectors)
                if shard
                else ()
            )
            # Keep k + 1 because self-matches are excluded.
            shortlists = _prune_candidates(
                vectors, max_norm, query_vectors, candidates, k + 1
            )
            query_candidates = zip(block["id"].to_numpy(), query_vectors, shortlists)
            return _rerank(shard["id"].to_numpy(), vectors, query_candidates, k)

        items, queries = self._in_cells(queries, tables)
        shards = items.withColumns(
            {
                "shard": _hash_partition_id("n_shards"),
                "block": _explode_partition_ids("n_blocks"),
            }
        )
        blocks = queries.withColumns(
            {
                "shard": _explode_partition_ids("n_shards"),
                "block": _hash_partition_id("n_blocks"),
            }
        )
        tile_keys = ["cell", "shard", "block"]
        shards, blocks = (
            df.drop(*_PARTITION_COUNT_COLUMNS).groupBy(tile_keys)
            for df in (shards, blocks)
        )
        results = shards.cogroup(blocks).applyInArrow(search_tile, _RESULT_SCHEMA)
        rank = F.dense_rank().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        ranked = results.select("query_id", rank.alias("rank"), "id", "score")
        return ranked.where(F.col("rank") <= k).dropDuplicates(["query_id", "rank"])

    def _in_cells(self, queries: DataFrame, tables: HashTables) -> list[DataFrame]:
        """Assign items and queries to cells, adding ``cell``, ``n_shards`` and ``n_blocks``."""
        n_queries = queries.count()
        values_per_row = self.width + tables.n_tables
        cores = queries.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            math.ceil(self.n_items * values_per_row / SHARD_VALUES), 2 * cores
        )
        n_blocks = max(math.ceil(n_queries * values_per_row / BLOCK_VALUES), 1)
        cost_by_id = self.n_items * n_blocks + n_queries * n_shards
        cost_by_bucket = tables.n_tables * (
            self.n_items + n_queries * min(tables.n_probes, n_shards)
        )
        if cost_by_id <= cost_by_bucket or not tables.n_hashes:
            grid = {"cell": _ALL_TABLES, "n_shards": n_shards, "n_blocks": n_blocks}
            grid_columns = {name: F.lit(value) for name, value in grid.items()}
            return [df.withColumns(grid_columns) for df in (self.items, queries)]

        item_bucket_fn = partial(tables.buckets, max_norm=self.max_norm)
        sides = [
            df.withColumn(
                "cell", _cells(bucket_fn, self.width, tables.n_tables, n_shards)
            )
            for df, bucket_fn in [
                (self.items, item_bucket_fn),
                (queries, tables.probes),
            ]
        ]
        partition_counts = [
            df.groupBy("cell").agg(
                F.ceil(F.count("*") * values_per_row / limit).alias(name)
            )
            for df, name, limit in zip(
                sides, _PARTITION_COUNT_COLUMNS, (SHARD_VALUES, BLOCK_VALUES)
            )
        ]
        cell_lookup = Lookup.of(partition_counts[0].join(partition_counts[1], "cell"))
        return [
            cell_lookup.attach(df, "cell", *_PARTITION_COUNT_COLUMNS, how="inner")
            for df in sides
        ]


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    # Shuffle float vectors in single precision. Tasks upcast them losslessly before any arithmetic.
    [(_, input_type)] = df.select(exact_column(vector_column)).dtypes
    vector_type = input_type if input_type == "array<float>" else "array<double>"
    typed = df.select(
        exact_column(id_column).cast("bigint").alias("id"),
        exact_column(vector_column).cast(vector_type).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return typed.where(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _tune(
    space: _Space, k: int, tables: HashTables, target: float, n_queries: int
) -> HashTables:
    """Return the most selective tables that reach the ``target`` recall on sampled queries."""
    sample = materialize(space.queries.orderBy(F.xxhash64("id"), "id").limit(n_queries))
    broadcast_queries = F.broadcast(sample.toDF("query_id", "asked"))
    ground_truth = space.search(sample, k, EXHAUSTIVE).join(
        broadcast_queries, "query_id"
    )
    pairs = space.items.join(F.broadcast(materialize(ground_truth)), "id").toArrow()
    if not pairs.num_rows:
        return tables
    query_vectors, neighbours = (
        to_matrix(pairs[name], space.width) for name in ("asked", "vector")
    )
    query_vectors, query_indices = np.unique(query_vectors, axis=0, return_inverse=True)

    def misses_target(n_hashes: int) -> bool:
        trial = replace(tables, n_hashes=n_hashes)
        probes = trial.probes(query_vectors).reshape(
            len(query_vectors), -1, trial.n_tables
        )[query_indices.ravel()]
        is_hit = (probes == trial.buckets(neighbours, space.max_norm)[:, None]).any(
            axis=(1, 2)
        )
        return is_hit.mean() < target

    n_hashes = bisect_left(range(1, tables.n_hashes + 1), True, key=misses_target)
    return replace(tables, n_hashes=n_hashes) if n_hashes else EXHAUSTIVE


def _iter_candidates(
    tables: HashTables, buckets: np.ndarray, query_vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each query, the distinct indices of the items in the buckets it probes."""
    item_indices = np.argsort(buckets, axis=None) // tables.n_tables
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    bucket_ids, starts = pd.Index(bucket_ids), np.cumsum(sizes) - sizes

    def probe_batch(batch: np.ndarray) -> Iterator[np.ndarray]:
        for bucket_indices in bucket_ids.get_indexer(
            tables.probes(batch).ravel()
        ).reshape(len(batch), -1):
            hits = bucket_indices.compress(bucket_indices >= 0)
            is_candidate = np.zeros(len(buckets), bool)
            is_candidate[
                item_indices.take(expand_ranges(starts.take(hits), sizes.take(hits)))
            ] = True
            yield is_candidate.nonzero()[0]

    for offset in range(0, len(query_vectors), VECTOR_BATCH_SIZE):
        yield from probe_batch(query_vectors[offset : offset + VECTOR_BATCH_SIZE])


def _prune_candidates(
    vectors: np.ndarray,
    max_norm: float,
    query_vectors: np.ndarray,
    candidates: Iterable,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield each query's candidate indices, pruning some that cannot be in its top ``k``.

    For large candidate sets, a matrix product estimates the scores without copying the vectors. It
    rounds differently from the exact score, so candidates within that error of the top k are kept.
    """
    n_items, width = vectors.shape
    finfo, candidates = np.finfo(float), iter(candidates)

    def prune_query(
        indices: np.ndarray, products: np.ndarray, margin: float
    ) -> np.ndarray:
        if len(indices) <= k or not math.isfinite(margin):
            return indices
        estimates = products.take(indices)
        return indices[estimates >= np.partition(estimates, -k)[-k] - margin]

    def prune_batch(batch: np.ndarray) -> list[np.ndarray]:
        batch_candidates = list(islice(candidates, len(batch)))
        if MATMUL_SPEEDUP * sum(map(len, batch_candidates)) < len(batch) * n_items:
            return batch_candidates
        margins = (
            np.abs(batch).sum(axis=1) * max_norm * 4 * width * finfo.eps + finfo.tiny
        )
        return list(map(prune_query, batch_candidates, batch @ vectors.T, margins))

    # At this batch size, the indices and products use no more memory than the item vectors.
    batch_size = max(width // 2, 1)
    for offset in range(0, len(query_vectors), batch_size):
        yield from prune_batch(query_vectors[offset : offset + batch_size])


def _rerank(
    ids: np.ndarray, vectors: np.ndarray, query_candidates: Iterator[tuple], k: int
) -> pa.Table:
    """Return the top ``k`` by exact score for each (query id, vector, candidate indices) tuple."""
    results = [(ids[:0], ids[:0], np.empty(0))]
    for query_id, query, indices in query_candidates:
        indices = indices[ids[indices] != query_id]
        # Unlike a matrix product, this gives identical vectors the same score at any row position.
        scores = np.einsum("ij,j->i", vectors.take(indices, axis=0), query) + 0.0
        kth_best = np.partition(scores, -k)[-k] if len(scores) > k else -math.inf
        shortlist = np.flatnonzero(scores >= kth_best)
        top_k = shortlist[np.lexsort((ids[indices[shortlist]], -scores[shortlist]))[:k]]
        results.append(
            (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "id", "score"],
    )


def _cells(
    buckets_of: Callable[[np.ndarray], np.ndarray],
    width: int,
    n_tables: int,
    n_ranges: int,
) -> Column:
    """Explode each vector into one row per distinct (table, bucket range) cell it hashes to."""

    @F.arrow_udf("array<bigint>")
    def compute_cell_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for offset in range(0, len(vectors), VECTOR_BATCH_SIZE):
                buckets = buckets_of(
                    to_matrix(vectors[offset : offset + VECTOR_BATCH_SIZE], width)
                )
                table_ids = np.arange(buckets.shape[1]) % n_tables
                yield to_lists(buckets % n_ranges * n_tables + table_ids, np.int64)

    return F.explode_outer(F.array_distinct(compute_cell_ids("vector")))


def _hash_partition_id(count_column: str) -> Column:
    return F.pmod(F.xxhash64("id"), count_column).cast("int")


def _explode_partition_ids(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column).cast("int") - 1))
