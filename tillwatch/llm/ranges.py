"""Scalable range partitioning and prefix sums, using only DataFrame operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.session import materialize

SLICE_COLUMN = "slice_no"


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into similarly sized slices, numbered in ``SLICE_COLUMN``.

    The boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    *,
    group: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``sums`` within ``group``, which must not be null.

    Windows are partitioned by group and slice, so a large group is spread over many tasks. Only
    the first group in a slice can start in an earlier one, so the carry-over offsets have at most
    one row per slice and are broadcast.
    """
    sliced = with_range_slices(
        df.withColumns({**sums, "sum_group": group}), ["sum_group", *order_by]
    )
    keys = ["sum_group", SLICE_COLUMN]
    preceding_slices = _preceding_rows_window(
        Window.partitionBy("sum_group").orderBy(SLICE_COLUMN)
    )
    offsets = (
        sliced.groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in sums])
        .select(
            *keys,
            *[F.sum(name).over(preceding_slices).alias(f"{name}_in") for name in sums],
        )
        .dropna()
    )
    preceding_rows = _preceding_rows_window(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    totals = {
        name: _coalesce_zero(F.sum(name).over(preceding_rows))
        + _coalesce_zero(F.col(f"{name}_in"))
        for name in sums
    }
    summed = sliced.join(F.broadcast(offsets), keys, "left").withColumns(totals)
    return summed.select(*df.columns, *sums)


def _preceding_rows_window(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
