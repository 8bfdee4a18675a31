"""Rounding, bucketing and null-safe arithmetic."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_half_up(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` decimal places, with ties rounded away from zero.

    Spark's ``round`` converts every double to a decimal via a string, which is many times slower.
    """
    scale = 10.0**decimals
    shifted = value * scale + F.signum(value) / 2
    return (shifted - shifted % 1) / scale


def bucket_index(value: str, edges: Sequence[float]) -> Column:
    """Return the number of ascending ``edges`` at or below the value, or null for a null value.

    Direct comparison is exact, whereas scaling and flooring can put a value in the wrong bucket.
    """
    return F.expr(" + ".join(f"int({value} >= {float(edge)!r}D)" for edge in edges))


def bucket_label(value: str, edges: Sequence[float]) -> Column:
    """Return 'under a', 'a to b', ..., 'z and over' or 'unknown'. Lower bounds are inclusive."""
    inner_labels = [f"{low:g} to {high:g}" for low, high in pairwise(edges)]
    labels = [f"under {edges[0]:g}", *inner_labels, f"{edges[-1]:g} and over"]
    return F.coalesce(
        F.get(F.lit(labels), bucket_index(value, edges)), F.lit("unknown")
    )
