"""Find similar 64-bit fingerprints with multi-index hashing (Norouzi et al., 2012).

The bits are split into segments, each with an index from segment value to fingerprints. Two
fingerprints within a given Hamming distance are within a smaller radius in at least one segment.
Each fingerprint therefore probes a small Hamming ball around its own value in every index, and each
candidate pair is verified using the full distance.

Skewed buckets are split into tiles of bounded size that are distributed across tasks. Each task
returns a spanning forest rather than all matching pairs, so its output is linear in its input.
"""

import json
import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import expand_ranges
from tillwatch.llm.components import find_local_roots
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.slices import SLICES_PER_CORE

BITS = 64
TILE_SIZE = 1_024
ROWS_PER_CELL = 250_000
COMPARISON_BATCH_SIZE = 2**21
# Shuffling a probe takes about as long as this many comparisons.
PROBE_COST = 50


@dataclass(frozen=True)
class Segment:
    """The bit range ``[start, stop)``, searched within a Hamming distance of ``radius``."""

    start: int
    stop: int
    radius: int

    @property
    def ball_size(self) -> int:
        """The number of buckets in the Hamming ball around a segment value."""
        return sum(math.comb(self.stop - self.start, n) for n in range(self.radius + 1))

    def flips(self) -> list[int]:
        """Return the XOR masks that map a segment value to each value in its Hamming ball."""
        bits = [1 << bit for bit in range(self.stop - self.start)]
        return [
            sum(subset)
            for n in range(self.radius + 1)
            for subset in combinations(bits, n)
        ]

    def value(self, fingerprint: Column) -> Column:
        """Extract this segment's bits from a fingerprint."""
        return F.shiftright(fingerprint, self.start).bitwiseAND(
            2 ** (self.stop - self.start) - 1
        )


def build_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Build segments whose ``radius + 1`` values sum to ``max_distance + 1``.

    By the pigeonhole principle, a pair outside the ball in every segment exceeds ``max_distance``.
    """
    radius, n_wider = divmod(max_distance + 1, n_segments)
    bounds = [BITS * i // n_segments for i in range(n_segments + 1)]
    segments = [
        Segment(bounds[i], bounds[i + 1], radius - (i >= n_wider))
        for i in range(n_segments)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def choose_optimal_segments(max_distance: int, n_fingerprints: int) -> list[Segment]:
    """Return the segmentation with the lowest estimated cost.

    Wider segments need more probes but give fewer false positives. All choices find the same pairs.
    """

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            segment.ball_size
            * (PROBE_COST + n_fingerprints / 2 ** (segment.stop - segment.start))
            for segment in segments
        )

    return min(
        (build_segments(max_distance, n) for n in range(2, BITS + 1)), key=estimate_cost
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    n_segments: int | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``a``-``b`` that form the same components as all pairs within ``max_distance``.

    Args:
        fingerprints: DataFrame with a unique ``fingerprint`` column. It is scanned more than once.
        n_segments: At least two. Defaults to the lowest-cost number for the input size.
        tile_side: Approximate number of entries, and of probes, per tile of a skewed bucket.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1} bits, not {max_distance}."
        )
    n_fingerprints = fingerprints.count()
    if n_segments is None:
        segments = choose_optimal_segments(max_distance, n_fingerprints)
    else:
        segments = build_segments(max_distance, n_segments)
    values = F.array(*[segment.value(F.col("fingerprint")) for segment in segments])
    entries = fingerprints.select(
        "fingerprint", F.posexplode(values).alias("segment", "value")
    )
    skewed = Lookup.of(_find_skewed_buckets(entries, segments, tile_side))
    bucketed = skewed.attach(
        _explode_probes(entries, segments), "bucket", "entry_blocks", "probe_blocks"
    )

    estimated_rows = n_fingerprints * sum(
        1 + (segment.ball_size + 1) / 2 for segment in segments
    )
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_cells = max(math.ceil(estimated_rows / ROWS_PER_CELL), SLICES_PER_CORE * cores)
    cells = (
        _assign_tiles(bucketed)
        .withColumn("cell", F.pmod("tile", n_cells))
        .groupBy("cell")
    )

    def verify_candidates(cell: pa.Table) -> pa.Table:
        return _build_verified_forest(cell, max_distance)

    return cells.applyInArrow(verify_candidates, "a bigint, b bigint").distinct()


def _explode_probes(entries: DataFrame, segments: list[Segment]) -> DataFrame:
    """Emit each entry to its own ``bucket``, plus an ``is_probe`` row to the buckets in its ball.

    Distance is symmetric, so for any two buckets only the lower-valued one probes the other.
    """
    masks_json = json.dumps([[None, *segment.flips()] for segment in segments])
    masks = F.from_json(F.lit(masks_json), "array<array<bigint>>")[F.col("segment")]
    probed_value = F.col("value").bitwiseXOR(F.coalesce("flip", F.lit(0)))
    return (
        entries.withColumn("flip", F.explode(masks))
        .filter(probed_value >= F.col("value"))
        .withColumn("bucket", probed_value * len(segments) + F.col("segment"))
        .withColumn("is_probe", F.col("flip").isNotNull())
    )


def _find_skewed_buckets(
    entries: DataFrame, segments: list[Segment], tile_side: int
) -> DataFrame:
    """Return the number of entry blocks and probe blocks for each bucket that needs splitting.

    Only frequent segment values are counted, as the rest add a bounded number of rows per bucket.
    """
    frequent = (
        entries.groupBy("segment", "value")
        .count()
        .filter(F.col("count") > tile_side / 8)
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("count"))) / tile_side)

    is_probe = F.col("is_probe")
    buckets = _explode_probes(frequent, segments).groupBy("bucket")
    counts = buckets.agg(
        count_blocks(~is_probe).alias("entry_blocks"),
        count_blocks(is_probe).alias("probe_blocks"),
    )
    return counts.filter(F.greatest("entry_blocks", "probe_blocks") > 1)


def _assign_tiles(bucketed: DataFrame) -> DataFrame:
    """Replicate rows so each (probe block, entry block) pair in a bucket gets its own ``tile``."""

    def when_probe(if_probe: Column, if_entry: Column) -> Column:
        return F.when(F.col("is_probe"), if_probe).otherwise(if_entry)

    entry_blocks, probe_blocks = (
        F.coalesce(n, F.lit(1)) for n in ("entry_blocks", "probe_blocks")
    )
    block = F.pmod(F.xxhash64("fingerprint"), when_probe(probe_blocks, entry_blocks))
    other_blocks = F.sequence(F.lit(0), when_probe(entry_blocks, probe_blocks) - 1)
    other_block = F.col("other")
    tile = F.xxhash64(
        "bucket", when_probe(block, other_block), when_probe(other_block, block)
    )
    replicated = bucketed.withColumn("other", F.explode(other_blocks))
    return replicated.select(tile.alias("tile"), "fingerprint", "is_probe")


def _build_verified_forest(cell: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with its tile's entries and return a spanning forest of the matches."""
    tiles = cell["tile"].to_numpy()
    fingerprints = cell["fingerprint"].to_numpy()
    is_probe = cell["is_probe"].to_numpy()
    entry_order = np.flatnonzero(~is_probe)[np.argsort(tiles[~is_probe])]
    entries = fingerprints[entry_order]
    probes = fingerprints[is_probe]
    starts = np.searchsorted(tiles[entry_order], tiles[is_probe], "left")
    counts = np.searchsorted(tiles[entry_order], tiles[is_probe], "right") - starts

    nodes = roots = np.empty(0, np.int64)
    batch_bounds = (
        np.flatnonzero(np.diff(np.cumsum(counts) // COMPARISON_BATCH_SIZE)) + 1
    )
    for batch in np.split(np.arange(len(probes)), batch_bounds):
        a = np.repeat(probes[batch], counts[batch])
        b = entries[expand_ranges(starts[batch], counts[batch])]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
            a != b
        )
        nodes, roots = find_local_roots(
            np.append(nodes, a[is_match]), np.append(roots, b[is_match])
        )
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
