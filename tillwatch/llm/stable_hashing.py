"""Multi-probe LSH with 2-stable projections (Datar et al., 2004; Lv et al., 2007).

Each hash quantizes a Gaussian projection into a cell, and a table's bucket is a tuple of cells.
The hashes are sensitive to Euclidean distance, so vectors are first mapped onto a unit sphere
where the nearest neighbour has the maximum inner product (Neyshabur and Srebro, 2015).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tillwatch.columns import SEED


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions. Tasks regenerate them from the seed, so only the settings are serialized.

    Attributes:
        n_hashes: Number of hashes per table. More hashes give fewer candidates and lower recall.
        n_probes: Number of buckets a query probes in each table.
        width: Cell width, relative to the radius of the sphere.
    """

    n_tables: int = 32
    n_hashes: int = 127
    n_probes: int = 32
    width: float = 4.0
    seed: int = SEED
    first_table: int = 0

    def only(self, table_index: int) -> "HashTables":
        """Return a copy containing only the given table."""
        return replace(self, n_tables=1, first_table=self.first_table + table_index)

    def buckets(self, items: np.ndarray, max_norm: float) -> np.ndarray:
        """Return each item's bucket id per table. Ids collide across tables only by chance."""
        scaled = items / max_norm
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        projections = self._project(np.column_stack([scaled, extra_dim]))
        return np.column_stack([bucket for bucket, _, _ in projections])

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe sequence: its own buckets, then others, most likely first."""
        normalized = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        perturbations = perturbation_sets(self.n_hashes, self.n_probes).T.astype(
            np.int64
        )
        # Crossing the far boundary is a step in the opposite direction. Few hashes are perturbed.
        deltas = perturbations[: self.n_hashes] - perturbations[self.n_hashes :][::-1]
        is_perturbed = deltas.any(axis=1)
        probe_buckets = []
        for bucket, offsets, multipliers in self._project(
            np.pad(normalized, ((0, 0), (0, 1)))
        ):
            nearest = np.argsort(np.minimum(offsets, 1 - offsets), axis=1)[
                :, is_perturbed
            ]
            near_boundary_sign = np.where(
                np.take_along_axis(offsets, nearest, axis=1) < 0.5, -1, 1
            )
            steps = near_boundary_sign * multipliers[nearest]
            probe_buckets.append(bucket[:, None] + steps @ deltas[is_perturbed])
        return np.stack(probe_buckets, axis=2).reshape(len(queries), -1)

    def _project(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each table's bucket ids, offsets within the cells, and per-hash multipliers.

        A bucket id is a random linear combination of cell indices plus a constant, modulo 2**64,
        so an adjacent bucket's id takes a single addition.
        """
        for table_index in range(self.n_tables):
            rng = np.random.default_rng([self.seed, self.first_table + table_index])
            directions = rng.standard_normal((points.shape[1], self.n_hashes))
            position = points @ directions / self.width + rng.random(self.n_hashes)
            coeffs = rng.integers(-(2**63) + 1, 2**63, self.n_hashes + 1)
            cells = np.floor(position)
            yield cells.astype(np.int64) @ coeffs[1:] + coeffs[
                0
            ], position - cells, coeffs[1:]


# With no hashes, all items share one bucket, so the search is exact.
EXHAUSTIVE = HashTables(n_tables=1, n_hashes=0)


def perturbation_sets(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return a mask of the cell boundaries each probe crosses, best first, starting with none.

    Boundaries are ranked by distance from the query, so the first and last belong to the same cell.
    The smaller a set's expected sum of squared distances, the more likely its bucket is to contain
    a neighbour.
    """
    rank = np.arange(1, n_hashes + 1)
    near_cost = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    cost = np.concatenate([near_cost, (1 - rank / (n_hashes + 1) + near_cost)[::-1]])
    n_boundaries = len(cost)
    selected: list[tuple[int, ...]] = []
    heap: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    while heap and len(selected) < n_probes:
        _, boundaries = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in boundaries for boundary in boundaries
        ):
            selected.append(boundaries)
        if (next_boundary := boundaries[-1] + 1 if boundaries else 0) < n_boundaries:
            for candidate in {
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            }:
                heapq.heappush(heap, (cost[list(candidate)].sum(), candidate))
    return np.array(
        [np.isin(np.arange(n_boundaries), boundaries) for boundaries in selected]
    )
