"""Tests comparing LeafIndex with a reference tree traversal on synthetic trees and rows."""

from itertools import product

import numpy as np
import pyarrow as pa

from tillwatch.models.leaves import LeafIndex, TreeArrays

# Candidate split thresholds for amount, age, two binary features and three one-hot features.
THRESHOLDS = [range(40), range(40), *[[0.5]] * 5]
NUMBER_NOS, FLAG_NOS = range(4), range(4, 7)
SPLITS_PER_TREE = 255


def random_tree(tree_idx: int) -> list[dict]:
    rng, nodes = np.random.default_rng(tree_idx), []
    for node_idx in range(2 * SPLITS_PER_TREE + 1):
        feature_idx = (
            int(rng.integers(len(THRESHOLDS))) if node_idx < SPLITS_PER_TREE else -1
        )
        nodes.append(
            {
                "tree_no": tree_idx,
                "node_no": node_idx,
                "feature_no": feature_idx,
                "threshold": float(rng.choice(THRESHOLDS[feature_idx])),
                "left_no": 2 * node_idx + 1 if feature_idx >= 0 else -1,
                "right_no": 2 * node_idx + 2 if feature_idx >= 0 else -1,
                "missing_left": bool(rng.integers(2)),
                "node_value": float(rng.integers(10**6)),
            }
        )
    return nodes


def reference_tree_predict(
    tree: list[dict], numeric_values: list[float], category_idx: int
) -> float:
    features = [*numeric_values, *(category_idx == i for i in range(len(FLAG_NOS)))]
    node = tree[0]
    while node["feature_no"] >= 0:
        value = features[node["feature_no"]]
        goes_left = (
            node["missing_left"] if np.isnan(value) else value <= node["threshold"]
        )
        node = tree[node["left_no" if goes_left else "right_no"]]
    return node["node_value"]


def test_leaf_index_matches_traversal_and_shares_lookup_for_low_cardinality_inputs():
    forest = [random_tree(i) for i in range(3)]
    trees = TreeArrays(pa.Table.from_pylist([node for tree in forest for node in tree]))
    index = LeafIndex(trees, NUMBER_NOS, FLAG_NOS)
    continuous = [-1, 7, 20.5, 39, 40, np.nan]
    binary = [0, 1, np.nan]
    rows = list(
        product(continuous, continuous, binary, binary, range(-1, len(FLAG_NOS)))
    )
    *numeric_columns, category_indices = map(np.array, zip(*rows))
    expected = [
        sum(reference_tree_predict(tree, values, category_idx) for tree in forest)
        for *values, category_idx in rows
    ]
    assert (
        index.total(numeric_columns, category_indices, trees.value).tolist() == expected
    )
    assert sorted(input_indices for input_indices, _ in index._lookups) == [
        [0],
        [1],
        [2, 3, 4],
    ]
