"""A sort-merge range join that matches keys to their prefixes.

The keys that start with a prefix form an interval, and two such intervals are nested or disjoint.
Keys and interval endpoints are sorted together and processed in one sweep-line pass: an interval is
pushed onto a stack at its start and popped at its end, and each key reads the stack. Neither side
is broadcast.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.llm.ranges import SLICE_COLUMN, with_range_slices

# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_BYTE = b"\xff"
_PUSH, _READ, _POP = 1, 0, -1


def enclosing_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with a ``stack`` of each matching ``rule``, shortest prefix first.

    Args:
        points: A binary ``key`` that must not contain 0xFF, and a ``point`` of any type. Rows with
            the same key are distributed across tasks by ``point``.
        prefixes: A unique binary ``key``, and a non-null ``rule`` of any type.
    """
    events = _build_sweep_events(points, prefixes)
    max_depth = (
        _with_depth(events.filter(F.col("step") != _READ))
        .agg(F.max("depth"))
        .first()[0]
    )
    levels = [
        F.last(
            F.when(F.col("depth") == level + 1, _pushed_rule()), ignorenulls=True
        ).over(_running_window())
        for level in range(max_depth or 1)
    ]
    return (
        _with_depth(events)
        .withColumn("stack", F.slice(F.array(*levels), 1, F.col("depth")))
        .filter(F.col("step") == _READ)
        .select("point", "stack")
    )


def longest_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each matched ``point`` with the ``rule`` of its longest matching prefix.

    This is the top of the stack: the last rule pushed at the point's depth. Unlike the full stack
    in ``enclosing_prefixes``, its cost does not depend on how deeply the prefixes nest.
    """
    top_rule = F.last(_pushed_rule(), ignorenulls=True).over(_running_window("depth"))
    events = (
        _with_depth(_build_sweep_events(points, prefixes))
        .filter("depth > 0")
        .withColumn("rule", top_rule)
    )
    return events.filter(F.col("step") == _READ).select("point", "rule")


def _build_sweep_events(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Build the push, read and pop events, range-partitioned into self-contained slices."""
    endpoints = prefixes.select(
        "key", "rule", F.explode(F.lit([_PUSH, _POP])).alias("step")
    )
    events = endpoints.unionByName(
        points.withColumn("step", F.lit(_READ)), allowMissingColumns=True
    )
    sliced = with_range_slices(events, [*_order(), F.xxhash64("point")])
    return sliced.unionByName(_carry_over_intervals(sliced), allowMissingColumns=True)


def _carry_over_intervals(sliced: DataFrame) -> DataFrame:
    """Emit a push in each later slice an interval spans, so slices can be swept independently."""
    spans = sliced.filter(F.col("step") != _READ).groupBy("key", "rule")
    spans = spans.agg(
        F.min(SLICE_COLUMN).alias("opens"), F.max(SLICE_COLUMN).alias("closes")
    )
    later_slices = F.explode(F.sequence(F.col("opens") + 1, "closes")).alias(
        SLICE_COLUMN
    )
    return spans.filter("opens < closes").select(
        "key", "rule", F.lit(_PUSH).alias("step"), later_slices
    )


def _with_depth(events: DataFrame) -> DataFrame:
    return events.withColumn("depth", F.sum("step").over(_running_window()).cast("int"))


def _order() -> list[Column]:
    upper_bound = F.concat("key", F.lit(_UPPER_BOUND_BYTE))
    return [
        F.when(F.col("step") == _POP, upper_bound).otherwise(F.col("key")),
        F.desc("step"),
    ]


def _running_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy(SLICE_COLUMN, *partition_cols).orderBy(*_order())
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _pushed_rule() -> Column:
    return F.when(F.col("step") == _PUSH, F.col("rule"))
