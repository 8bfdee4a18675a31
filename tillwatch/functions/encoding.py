"""One-hot encoding with plain column expressions.

MLlib's encoder drops the last category and packs the rest into a vector. These functions return
named columns or an array, and encode null and unknown values as all zeros.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.columns import CATEGORY_PREFIX
from tillwatch.functions.names import sanitise_column_names


def indicator(value: Column, category: str) -> Column:
    """Return 1 if the value equals ``category``, otherwise 0."""
    return value.eqNullSafe(category).cast("int")


def one_hot_names(
    vocabulary: Sequence[str], prefix: str = CATEGORY_PREFIX
) -> list[str]:
    """Return the indicator column name for each vocabulary entry."""
    return list(sanitise_column_names(prefix + entry for entry in vocabulary).values())


def one_hot_columns(
    value: Column, vocabulary: Sequence[str], prefix: str = CATEGORY_PREFIX
) -> list[Column]:
    """Return one named 0/1 column per vocabulary entry."""
    names = one_hot_names(vocabulary, prefix)
    return [
        indicator(value, entry).alias(name) for entry, name in zip(vocabulary, names)
    ]


def one_hot_array(index: Column, size: int) -> Column:
    """One-hot encode a zero-based ``index`` as ``size`` values; all zeros if null or negative."""
    zero = F.lit(0)
    encoded = F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1)),
        F.array_repeat(zero, size - 1 - index),
    )
    return F.when(index >= 0, encoded).otherwise(F.array_repeat(zero, size))
