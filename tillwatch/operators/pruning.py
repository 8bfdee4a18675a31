"""File-pruning filters for joining a small batch with a large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
MAX_CELLS = 4_096


def build_range_filter(
    batch: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a selective predicate on the integer ``key`` that covers the batch's non-null values.

    The predicate is a union of ranges that excludes the widest gaps and can be checked against
    Parquet statistics. A late-arriving row gets its own range instead of widening another one.
    """
    for bucket_bits in (10, 16, 22, 30, 40, 52):
        buckets = batch.filter(F.col(key).isNotNull()).groupBy(
            F.shiftright(key, bucket_bits)
        )
        ranges = sorted(
            row[1:] for row in buckets.agg(F.min(key), F.max(key)).take(MAX_CELLS + 1)
        )
        if len(ranges) <= MAX_CELLS:
            break
    if not ranges:
        return F.lit(False)
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: max_ranges - 1])]
    stops = [*starts[1:], len(ranges)]
    return F.expr(
        _ranges_to_sql(
            key, [(ranges[a][0], ranges[b - 1][1]) for a, b in zip(starts, stops)]
        )
    )


def _ranges_to_sql(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    return " OR ".join(
        f"({key} >= {low}L AND {key} <= {high}L)" for low, high in ranges
    )
