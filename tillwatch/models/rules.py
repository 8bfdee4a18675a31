"""A shallow decision tree with exact thresholds, for interpretable fraud rules.

MLlib evaluates only a few dozen thresholds per feature. This module evaluates every distinct
value: each level counts rows per node, feature and value, and cumulative sums over the values give
the left and right counts of every candidate split.
"""

from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwatch.columns import LABEL, TIME
from tillwatch.functions import clock
from tillwatch.functions.labels import case_counts, is_labelled
from tillwatch.operators.ordered import add_cumulative_sums
from tillwatch.operators.reshape import create_literal_df
from tillwatch.operators.slices import KeySlices
from tillwatch.session import materialize

RULE_DEPTH = 3
MIN_LEAF_ROWS = 20

# Ties between splits are broken in favour of the feature listed first.
RULE_FEATURES = ("amt", "age", "is_night", "is_weekend")


@dataclass
class _Node:
    node_no: int
    n_rows: int
    fraud_cases: int
    feature: str | None = None
    threshold: float | None = None


def fit_rule_tree(
    transactions: DataFrame,
    max_depth: int = RULE_DEPTH,
    min_leaf_rows: int = MIN_LEAF_ROWS,
) -> DataFrame:
    """Fit the decision tree and return one row per node.

    Node k routes values at or below its threshold to node 2k, and all others to node 2k + 1.
    """
    features = F.array("amt", clock.age(), clock.is_night(), clock.is_weekend()).alias(
        "features"
    )
    valid_df = transactions.filter(is_labelled()).dropna(subset=["amt", TIME, "dob"])
    train_df = valid_df.select(LABEL, features)
    nodes = {1: _Node(1, *train_df.agg(*case_counts()).first())}
    slices = None
    for level in range(max_depth):
        impure_nodes = [
            n.node_no for n in nodes.values() if 0 < n.fraud_cases < n.n_rows
        ]
        nodes_to_split = [node_no for node_no in impure_nodes if node_no >= 2**level]
        if not nodes_to_split:
            break
        counts = (
            train_df.withColumn("node_no", _route_to_node(nodes))
            .filter(F.col("node_no").isin(nodes_to_split))
            .select(
                "node_no",
                LABEL,
                F.posexplode("features").alias("feature_no", "threshold"),
            )
            .groupBy("node_no", "feature_no", "threshold")
            .agg(*case_counts())
        )
        if slices is None:
            # Deeper nodes contain subsets of the root's values, so its key ranges can be reused.
            counts = materialize(counts)
            slices = KeySlices.sample(counts, "threshold")
        for node_no, best in _select_best_splits(
            _shortlist_splits(counts, slices, min_leaf_rows)
        ).items():
            nodes[node_no].feature = RULE_FEATURES[best.feature_no]
            nodes[node_no].threshold = best.threshold
            nodes[2 * node_no] = _Node(2 * node_no, best.left_rows, best.left_frauds)
            nodes[2 * node_no + 1] = _Node(
                2 * node_no + 1, best.right_rows, best.right_frauds
            )
    return create_literal_df(
        transactions.sparkSession,
        [astuple(nodes[node_no]) for node_no in sorted(nodes)],
        "node_no int, n_rows bigint, fraud_cases bigint, feature string, threshold double",
    )


def _route_to_node(nodes: dict[int, _Node], node_no: int = 1) -> Column:
    node = nodes[node_no]
    if node.feature is None:
        return F.lit(node_no)
    goes_left = F.get("features", RULE_FEATURES.index(node.feature)) <= node.threshold
    left = _route_to_node(nodes, 2 * node_no)
    right = _route_to_node(nodes, 2 * node_no + 1)
    return F.when(goes_left, left).otherwise(right)


def _shortlist_splits(
    counts: DataFrame, slices: KeySlices, min_leaf_rows: int
) -> DataFrame:
    """Return each node's splits whose gain is within floating-point tolerance of the best.

    Gains are bucketed in steps of one part in 10^12, far coarser than their rounding error, so the
    top two buckets contain every optimal split.
    """
    splits = add_cumulative_sums(
        counts,
        "threshold",
        groups=["node_no", "feature_no"],
        before={"rows_below": F.col("n_rows"), "frauds_below": F.col("fraud_cases")},
        after={"right_rows": F.col("n_rows"), "right_frauds": F.col("fraud_cases")},
        unique_keys=True,
        slices=slices,
    ).selectExpr(
        "*",
        "rows_below + n_rows AS left_rows",
        "frauds_below + fraud_cases AS left_frauds",
    )
    contrast = "double(left_frauds * 1BD * right_rows - right_frauds * 1BD * left_rows)"
    valid_splits = splits.filter(
        f"least(left_rows, right_rows) >= {min_leaf_rows} AND {contrast} != 0"
    )
    gain_bucket = F.expr(
        f"floor(1e12 * ln(pow({contrast}, 2) / left_rows / right_rows))"
    )
    rank = F.dense_rank().over(
        Window.partitionBy("node_no").orderBy(gain_bucket.desc())
    )
    return valid_splits.withColumn("place", rank).filter("place <= 2")


def _select_best_splits(candidates: DataFrame) -> dict[int, Row]:
    """Select each node's best split using exact arithmetic.

    Only one split per node is retained on the driver, regardless of the number of ties.
    """
    best: dict[int, Row] = {}
    for split in candidates.toLocalIterator():
        best[split.node_no] = min(
            best.get(split.node_no, split), split, key=_split_sort_key
        )
    return best


def _split_sort_key(split: Row) -> tuple:
    """Sort the best split first. Within a node, gain is proportional to the Gini decrease."""
    contrast = (
        split.left_frauds * split.right_rows - split.right_frauds * split.left_rows
    )
    gain = Fraction(contrast**2, split.left_rows * split.right_rows)
    return -gain, split.feature_no, split.threshold
