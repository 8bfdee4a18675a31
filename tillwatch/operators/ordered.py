"""Exact cumulative sums, row numbers and ranks without a window over an entire group.

A window partitioned by category, card or model sorts the largest group in a single task. Here the
sort key is range-partitioned into slices, and each window covers one slice of one group. Offsets
from the other slices are computed from a small table of slice totals and added to each window as
one extra leading row. The data is shuffled once, and no join is needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwatch.functions.names import exact_column
from tillwatch.operators.slices import SALT, SLICE, KeySlices


def add_cumulative_sums(
    df: DataFrame,
    key: str,
    *,
    groups: Sequence[str] = (),
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
    unique_keys: bool = False,
    slices: KeySlices | None = None,
    large_groups: Column | None = None,
) -> DataFrame:
    """Add sums over the rows of the same group that have a strictly smaller or larger key.

    ``df`` is scanned more than once, so materialize it first if it is expensive to compute. Rows
    with a null key are excluded from all sums, and their own sums are 0.

    Args:
        key: The numeric column to order by.
        groups: Columns to group by. Null is treated as a regular group value.
        before: Maps each output column to the expression to sum over rows with smaller keys.
        after: Like ``before``, but over rows with larger keys.
        unique_keys: Whether keys are guaranteed unique within each group, which skips tie handling.
        slices: Precomputed key ranges, to avoid sampling the key.
        large_groups: A predicate on the group columns. If given, only matching groups are sliced.
            This keeps the table of slice totals small when there are many small groups.
    """
    values = {**(before or {}), **(after or {})}
    sort_orders = dict.fromkeys(before or (), F.asc_nulls_first)
    sort_orders |= dict.fromkeys(after or (), F.desc_nulls_first)
    has_key = F.col(key).isNotNull()
    is_large = F.lit(True) if large_groups is None else large_groups
    slices = slices or KeySlices.sample(df.filter(is_large), key)

    sliced_df = slices.assign(df, key)
    salt = 0 if unique_keys else slices.salt(F.xxhash64(*map(exact_column, df.columns)))
    skip_slicing = has_key & ~is_large
    sliced_df = sliced_df.withColumns(
        {
            SLICE: F.when(skip_slicing, 0).otherwise(F.col(SLICE)),
            SALT: F.when(skip_slicing, 0).otherwise(salt),
            "_is_row": F.lit(True),
            **{name: F.when(has_key, value) for name, value in values.items()},
        }
    )
    if slices.count > 1:
        large_groups_df = sliced_df.filter(
            is_large if unique_keys else is_large & has_key
        )
        offsets = _compute_slice_offsets(large_groups_df, groups, sort_orders)
        sliced_df = sliced_df.unionByName(offsets, allowMissingColumns=True)

    slice_window = Window.partitionBy(*groups, SLICE, SALT)
    windows = {
        name: slice_window.orderBy(order(key)) for name, order in sort_orders.items()
    }
    summed = _sum_preceding_keys(sliced_df, key, windows, unique_keys)
    totals = {name: F.coalesce(name, F.lit(0)) for name in values}
    return summed.filter("_is_row").withColumns(totals).drop(SLICE, SALT, "_is_row")


def _sum_preceding_keys(
    df: DataFrame, key: str, windows: Mapping[str, WindowSpec], unique_keys: bool
) -> DataFrame:
    """Replace each named column with its sum over the strictly preceding keys of its window."""
    start = Window.unboundedPreceding
    if isinstance(df.schema[key].dataType, IntegralType) and not unique_keys:
        frames = {
            name: window.rangeBetween(start, -1) for name, window in windows.items()
        }
        return df.withColumns(
            {name: F.sum(name).over(frame) for name, frame in frames.items()}
        )
    frames = {name: window.rowsBetween(start, -1) for name, window in windows.items()}
    summed = df.withColumns(
        {name: F.sum(name).over(frame) for name, frame in frames.items()}
    )
    if unique_keys:
        return summed
    # Range frames have no exclusive bound for fractional keys, so ties use the first tied row's sum.
    ties = {name: window.rangeBetween(0, 0) for name, window in windows.items()}
    return summed.withColumns(
        {name: F.first(name).over(frame) for name, frame in ties.items()}
    )


def _compute_slice_offsets(
    df: DataFrame, groups: Sequence[str], sort_orders: Mapping
) -> DataFrame:
    """Return one row per window partition with the sums of preceding slices in each sort order."""
    slice_totals = df.groupBy(*groups, SLICE, SALT).agg(
        *[F.sum(n).alias(n) for n in sort_orders]
    )
    preceding = Window.partitionBy(*groups).rangeBetween(Window.unboundedPreceding, -1)
    return slice_totals.withColumns(
        {
            name: F.sum(name).over(preceding.orderBy(order(SLICE)))
            for name, order in sort_orders.items()
        }
    )


def add_row_index(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a contiguous, zero-based row index ordered by a unique numeric key."""
    return add_cumulative_sums(df, key, before={name: F.lit(1)}, unique_keys=True)


def rank_descending(df: DataFrame, key: str, name: str = "place") -> DataFrame:
    """Add a one-based rank by descending key. Ties share a rank and leave gaps, as in SQL RANK."""
    ranked = add_cumulative_sums(df, key, after={name: F.lit(1)})
    return ranked.withColumn(name, F.col(name) + 1)
