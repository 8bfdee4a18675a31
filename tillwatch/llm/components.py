"""Connected components by iterative graph contraction.

Each iteration partitions the edges evenly, regardless of shared endpoints, and every task finds the
components of its own edges. A node seen by several tasks creates edges between their local roots,
and only those edges go on to the next iteration. Roots are chosen in a new random order each time,
so even a long chain shrinks by a constant fraction per iteration. No executor ever has to hold an
entire component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.joins import attach, count_by_key
from tillwatch.operators.slices import choose_slice_count
from tillwatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the integer edges ``a``-``b`` to the ``root`` node of its component."""
    levels = []
    edges = materialize(edges)
    while n_edges := edges.count():
        local_roots = materialize(_contract(edges, n_edges, seed=len(levels)))
        parent = F.array_min("roots")
        levels.append(local_roots.select("node", parent.alias("root")))
        root_edges = local_roots.select(
            parent.alias("a"), F.explode("roots").alias("b")
        )
        edges = materialize(root_edges.filter("a != b").distinct())

    resolved = levels.pop() if levels else edges.toDF("node", "root")
    for parents in reversed(levels):
        parent = F.col("root")
        lookup = resolved.withColumnRenamed("node", "key")
        sizes = count_by_key(parents, parent)
        joined = attach(
            parents, parent, lookup, "later", spread_by=F.col("node"), sizes=sizes
        )
        root = F.coalesce("later.root", parent).alias("root")
        resolved = materialize(joined.select("node", root))
    return resolved


def find_local_roots(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and their roots (each component's node with the lowest hash)."""
    hashes = _splitmix64(endpoints := np.concatenate([a, b]), seed)
    _, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    left, right = np.split(node_indices, 2)
    while (needs_merge := parent[left] != parent[right]).any():
        left = parent[left[needs_merge]]
        right = parent[right[needs_merge]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return nodes, nodes[parent]


def _contract(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Return each ``node`` with its local ``roots``, at most one per partition of the edges."""

    def contract_partition(table: pa.Table) -> pa.Table:
        nodes, roots = find_local_roots(
            table["a"].to_numpy(), table["b"].to_numpy(), seed
        )
        return pa.table({"node": nodes, "root": roots})

    partition_id = F.pmod(
        F.xxhash64("a", "b"), choose_slice_count(edges.sparkSession, n_edges)
    )
    partitions = edges.withColumn("part", partition_id).groupBy("part")
    local_roots = partitions.applyInArrow(
        contract_partition, "node bigint, root bigint"
    )
    return local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))


def _splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded bijective hash to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
