"""Forest and boosted tree ensembles, stored as two tables and evaluated as a column expression.

``saved_models`` has one row per model and ``model_nodes`` one per tree node. Imported and locally
trained models share this format, so every job works with either.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import ALERT_THRESHOLD, CATEGORY_PREFIX
from tillwatch.errors import MissingInputError, UnusableDataError
from tillwatch.features.layout import aligned_columns, has_category_text
from tillwatch.functions.numbers import round_half_up
from tillwatch.models.leaves import LeafIndex, TreeArrays
from tillwatch.operators.reshape import create_literal_df
from tillwatch.sources.tables import SCHEMAS

# The packaged models that the queries use by default.
FOREST_MODEL_NAME = "forest_2022"
BOOSTED_MODEL_NAME = "boosted_2022"

FOREST, BOOSTED = "forest", "boosted"

# Index size scales with leaves times thresholds, so a large model is split across several indexes.
NODES_PER_INDEX = 16_384

# Round scores so that floating-point summation order cannot change an alert or break a tie.
SCORE_DECIMALS = 9

NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature_no": pa.int32(),
        "threshold": pa.float64(),
        "left_no": pa.int32(),
        "right_no": pa.int32(),
        "missing_left": pa.bool_(),
        "n_samples": pa.int64(),
        "node_value": pa.float64(),
    }
)


def get_model_metadata(saved_models: DataFrame, name: str) -> Row:
    """Return the ``saved_models`` row for the named model."""
    metadata = saved_models.filter(F.col("model_name") == name).first()
    if metadata is None:
        raise MissingInputError(
            f"There is no saved model named {name}. Train or import it first."
        )
    return metadata


def normalize_nodes(nodes: pa.Table) -> pa.Table:
    """Cast to ``NODE_SCHEMA`` and sort by tree and node number, as ``TreeEnsemble`` requires."""
    typed_nodes = nodes.select(NODE_SCHEMA.names).cast(NODE_SCHEMA)
    return typed_nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of binary decision trees over named features.

    Values at or below a node's threshold go left, and nulls are routed by ``missing_left``.
    A forest's score is the mean of the leaf values reached. Boosted trees add their leaf values to
    ``base_margin`` to get the log-odds.
    """

    name: str
    kind: str
    feature_names: tuple[str, ...]
    base_margin: float
    nodes: pa.Table

    @classmethod
    def from_tables(
        cls, saved_models: DataFrame, nodes: DataFrame, name: str
    ) -> "TreeEnsemble":
        """Load a model, raising an error if it is missing, is of unknown kind or has no trees."""
        metadata = get_model_metadata(saved_models, name)
        if metadata.kind not in (FOREST, BOOSTED):
            raise UnusableDataError(
                f"The saved model {name} is of unknown kind {metadata.kind}."
            )
        model_nodes = nodes.filter(F.col("model_name") == name).toArrow()
        if model_nodes.num_rows == 0:
            raise MissingInputError(f"The saved model {name} has no trees.")
        feature_names = tuple(metadata.feature_names)
        return cls(
            name,
            metadata.kind,
            feature_names,
            metadata.base_margin,
            normalize_nodes(model_nodes),
        )

    def to_tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Serialize the model to ``saved_models`` and ``model_nodes`` rows."""
        metadata = (self.name, self.kind, list(self.feature_names), self.base_margin)
        node_ids = pa.array(np.arange(self.nodes.num_rows))
        nodes = spark.createDataFrame(self.nodes.append_column("node_id", node_ids))
        return (
            create_literal_df(spark, [metadata], SCHEMAS["saved_models"]),
            nodes.select(
                "node_id", F.lit(self.name).alias("model_name"), *NODE_SCHEMA.names
            ),
        )

    @cached_property
    def n_trees(self) -> int:
        return len(self.nodes["tree_no"].unique())

    def score(
        self, features: DataFrame, column_mapping: Mapping[str, str] | None = None
    ) -> Column:
        """Return each row's fraud probability. ``features`` has ``category`` or one-hot columns.

        ``column_mapping`` maps numeric feature names to column names where the two differ.
        """
        leaf_sum = self._sum_over_leaves(
            features, lambda trees: trees.value, "double", column_mapping
        )
        if self.kind == FOREST:
            return round_half_up(leaf_sum / self.n_trees, SCORE_DECIMALS)
        return 1 / (
            1 + F.exp(-round_half_up(leaf_sum + self.base_margin, SCORE_DECIMALS))
        )

    def contributions(self, features: DataFrame) -> Column:
        """Return each feature's contribution to the score, or to the log-odds for boosted trees."""
        n_features = len(self.feature_names)
        totals = self._sum_over_leaves(
            features, lambda trees: trees.credits(n_features), "array<double>"
        )
        divisor = self.n_trees if self.kind == FOREST else 1
        return F.transform(
            totals, lambda total: round_half_up(total / divisor, SCORE_DECIMALS)
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``score`` and the 0/1 ``prediction`` to a batch or a stream, without a shuffle."""
        scored = features.withColumn("score", self.score(features))
        return scored.withColumn(
            "prediction", F.expr(f"int(score > {ALERT_THRESHOLD})")
        )

    @cached_property
    def _tree_groups(self) -> list[TreeArrays]:
        roots = np.flatnonzero(self.nodes["node_no"].to_numpy() == 0)
        starts = roots[np.unique(roots // NODES_PER_INDEX, return_index=True)[1]]
        return [
            TreeArrays(self.nodes[start:end])
            for start, end in pairwise([*starts, self.nodes.num_rows])
        ]

    def _sum_over_leaves(
        self,
        features: DataFrame,
        get_node_values: Callable[[TreeArrays], np.ndarray],
        data_type: str,
        column_mapping: Mapping[str, str] | None = None,
    ) -> Column:
        """Sum the node values of the leaves that each row reaches.

        The category is passed to the UDF as a string, so the cost per row does not depend on the
        number of one-hot features.
        """
        has_category = has_category_text(features)
        names = dict(enumerate(self.feature_names))
        one_hot_indices = [
            i for i in names if has_category and names[i].startswith(CATEGORY_PREFIX)
        ]
        numeric_indices = sorted(names.keys() - one_hot_indices)
        groups = [
            (LeafIndex(trees, numeric_indices, one_hot_indices), get_node_values(trees))
            for trees in self._tree_groups
        ]
        categories = pa.array(
            [names[i].removeprefix(CATEGORY_PREFIX) for i in one_hot_indices],
            pa.string(),
        )

        def sum_over_leaves(category: pa.Array, *columns: pa.Array) -> pa.Array:
            category_index = pc.index_in(category, categories).fill_null(-1).to_numpy()
            inputs = [column.to_numpy(zero_copy_only=False) for column in columns]
            sums = sum(
                index.total(inputs, category_index, values) for index, values in groups
            )
            return pa.array(sums if sums.ndim == 1 else list(sums))

        category = F.col("category") if has_category else F.lit("")
        column_names = [
            (column_mapping or {}).get(names[i], names[i]) for i in numeric_indices
        ]
        columns = aligned_columns(features, column_names)
        return F.arrow_udf(sum_over_leaves, data_type)(category, *columns)
