"""Convert features between the internal, file and model input layouts.

Internally the category stays a string column, which is cheaper to shuffle. It is one-hot encoded
only at the boundaries: in feature files and model inputs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import CATEGORY_PREFIX, LABEL, RATIO
from tillwatch.functions.encoding import one_hot_columns, one_hot_names, indicator
from tillwatch.functions.names import exact_column
from tillwatch.operators.reshape import booleans_to_int

# Feature file columns that precede the one-hot category columns.
FILE_COLUMNS = ("row_id", "amt", LABEL, "age", "is_night", "is_weekend", RATIO)


def to_file_layout(features: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Convert to the numeric file schema: drop timestamps and one-hot encode ``categories``."""
    indicators = one_hot_columns(F.col("category"), categories)
    return booleans_to_int(features.select(*FILE_COLUMNS, *indicators))


def stored_one_hot_array(categories: Sequence[str]) -> Column:
    """Combine a feature file's one-hot columns into a single array."""
    return F.array(*map(exact_column, one_hot_names(categories))).cast("array<int>")


def from_file_layout(
    stored_features: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Decode the one-hot columns into ``category``, which is null if none is set."""
    category_index = (
        F.array_position(stored_one_hot_array(categories), 1).cast("int") - 1
    )
    category = F.get(F.lit(list(categories)).cast("array<string>"), category_index)
    return stored_features.select(*FILE_COLUMNS, category.alias("category"))


def has_category_text(features: DataFrame) -> bool:
    """Return whether the category is a string column rather than one-hot encoded."""
    return ("category", "string") in features.dtypes


def aligned_columns(features: DataFrame, feature_names: Sequence[str]) -> list[Column]:
    """Return feature columns in the order of a model's ``feature_names``.

    Extra columns are dropped, missing features default to 0, and nulls are preserved. Names must
    match exactly. The input may have either a ``category`` column or one-hot columns.
    """
    available_columns = set(features.columns) - {LABEL}
    category = F.col("category")
    needs_encoding = has_category_text(features)

    def resolve_feature(name: str) -> Column:
        if needs_encoding and name.startswith(CATEGORY_PREFIX):
            return indicator(category, name.removeprefix(CATEGORY_PREFIX))
        return exact_column(name) if name in available_columns else F.lit(0)

    return [resolve_feature(name) for name in feature_names]


def aligned_features(features: DataFrame, feature_names: Sequence[str]) -> Column:
    """Return ``aligned_columns`` as a single array of doubles."""
    return F.array(*aligned_columns(features, feature_names)).cast("array<double>")
