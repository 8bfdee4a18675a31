"""Find the leaf that each row reaches in each tree, for one Arrow batch inside a task.

Traversing trees node by node is slow in NumPy. As in QuickScorer (Lucchese et al., SIGIR 2015),
each input value instead selects a bitset of the leaves that remain reachable. The intersection
over all inputs contains exactly one leaf per tree.
"""

from collections.abc import Sequence
from functools import reduce
from operator import iand

import numpy as np
import pyarrow as pa

# Inputs with few bitsets share one lookup table, up to this many combinations.
MAX_JOINT_SETS = 256

_WORD_BITS = 64
_CACHE_BLOCK_ROWS = 128


class TreeArrays:
    """Array representation of complete trees, with nodes sorted by ``tree_no`` and ``node_no``."""

    def __init__(self, nodes: pa.Table):
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        self.tree_no = columns["tree_no"]
        self.feature_no = columns["feature_no"]
        self.threshold = columns["threshold"]
        self.missing_left = columns["missing_left"]
        self.value = columns["node_value"]
        tree_key = self.tree_no.astype(np.int64) << 32
        self.left = np.searchsorted(
            tree_key + columns["node_no"], tree_key + columns["left_no"]
        )
        self.right = np.searchsorted(
            tree_key + columns["node_no"], tree_key + columns["right_no"]
        )

        self.levels = []
        frontier = np.flatnonzero(columns["node_no"] == 0)
        while len(parents := frontier[self.feature_no[frontier] >= 0]):
            self.levels.append(parents)
            frontier = np.concatenate([self.left[parents], self.right[parents]])

    def credits(self, n_features: int) -> np.ndarray:
        """Return each feature's cumulative contribution on the path from the root to each node."""
        contributions = np.zeros((len(self.value), n_features))
        for parents in self.levels:
            for children in (self.left[parents], self.right[parents]):
                delta = self.value[children] - self.value[parents]
                contributions[children] = contributions[parents]
                contributions[children, self.feature_no[parents]] += delta
        return contributions

    def reachable(
        self, feature_nos: Sequence[int], goes_left: np.ndarray
    ) -> np.ndarray:
        """Return reachability per node and input value, using only splits on ``feature_nos``."""
        reachable = np.ones_like(goes_left)
        for parents in self.levels:
            skip_split = ~np.isin(self.feature_no[parents, None], feature_nos)
            reachable[self.left[parents]] = reachable[parents] & (
                skip_split | goes_left[parents]
            )
            reachable[self.right[parents]] = reachable[parents] & (
                skip_split | ~goes_left[parents]
            )
        return reachable


class LeafIndex:
    """Bitset index over the leaves. Trees are word-aligned, so each word has at most one match.

    A numeric feature has one bitset per bin between its thresholds and one for null. At most one
    flag is set per row, so the flags form a single input with one bitset per flag and a final one
    for no flag. Intersections of low-cardinality inputs are precomputed to reduce per-row work.
    """

    def __init__(
        self, trees: TreeArrays, numeric_nos: Sequence[int], flag_nos: Sequence[int]
    ):
        leaves = np.flatnonzero(trees.feature_no < 0)
        per_tree = np.split(leaves, np.flatnonzero(np.diff(trees.tree_no[leaves])) + 1)
        padded = [
            np.pad(part, (0, -len(part) % _WORD_BITS), constant_values=-1)
            for part in per_tree
        ]
        self._leaf_at_bit = np.concatenate(padded)

        self._cuts = [
            np.unique(trees.threshold[trees.feature_no == i]) for i in numeric_nos
        ]
        bitsets = []
        for feature_no, edges in zip(numeric_nos, self._cuts):
            goes_left = np.append(edges, np.inf) <= trees.threshold[:, None]
            goes_left = np.column_stack([goes_left, trees.missing_left])
            bitsets.append(self._bit_sets(trees.reachable([feature_no], goes_left)))
        splits_on_flag = trees.feature_no[:, None] == [*flag_nos, -1]
        goes_left = splits_on_flag <= trees.threshold[:, None]
        bitsets.append(self._bit_sets(trees.reachable(flag_nos, goes_left)))
        self._n_sets = np.array([*map(len, bitsets)])
        self._lookups = _build_joint_sets(bitsets)

    def total(
        self,
        numeric_values: Sequence[np.ndarray],
        active_flag: np.ndarray,
        node_values: np.ndarray,
    ) -> np.ndarray:
        """Sum ``node_values`` over the leaves that each row reaches.

        Args:
            numeric_values: One array of row values per numeric feature, with NaN for null.
            active_flag: Index of the flag set on each row, or -1 if none is set.
        """
        bins = [
            np.searchsorted(edges, x) + np.isnan(x)
            for edges, x in zip(self._cuts, numeric_values)
        ]
        bitset_nos = np.array([*bins, active_flag % self._n_sets[-1]])
        lookups = [
            (
                bitsets,
                np.ravel_multi_index(bitset_nos[input_nos], self._n_sets[input_nos]),
            )
            for input_nos, bitsets in self._lookups
        ]

        # popcount(word - 1) gives the index of the word's only set bit, or 64 for an empty word.
        # Each word therefore gets a 65th slot containing zero.
        slot_values = np.insert(
            node_values[self._leaf_at_bit.reshape(-1, _WORD_BITS)],
            _WORD_BITS,
            0,
            axis=1,
        )
        word_offsets = np.arange(len(slot_values)) * (_WORD_BITS + 1)
        slot_values = slot_values.reshape(-1, *node_values.shape[1:])

        totals = []
        for start in range(0, len(active_flag), _CACHE_BLOCK_ROWS):
            block = slice(start, start + _CACHE_BLOCK_ROWS)
            leaf_bits = reduce(
                iand, (bitsets.take(idx[block], axis=0) for bitsets, idx in lookups)
            )
            leaf_bits -= 1
            slots = word_offsets + np.bitwise_count(leaf_bits)
            totals.append(slot_values.take(slots, axis=0, mode="clip").sum(axis=1))
        return np.concatenate(totals)

    def _bit_sets(self, reachable: np.ndarray) -> np.ndarray:
        bits = reachable[self._leaf_at_bit].T & (self._leaf_at_bit >= 0)
        return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
            "<u8"
        )


def _build_joint_sets(
    input_bitsets: Sequence[np.ndarray],
) -> list[tuple[list[int], np.ndarray]]:
    """Group the inputs and precompute the intersection of every bitset combination per group."""
    groups = []
    for i, bitsets in sorted(enumerate(input_bitsets), key=lambda item: len(item[1])):
        if groups and len(groups[-1][1]) * len(bitsets) <= MAX_JOINT_SETS:
            input_nos, joint = groups[-1]
            groups[-1] = (
                [*input_nos, i],
                (joint[:, None] & bitsets).reshape(-1, bitsets.shape[1]),
            )
        else:
            groups.append(([i], bitsets))
    return groups
