"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Each source is first repeated for as many full epochs as fit into its target. For the remainder,
every document gets an exponential key divided by its quality weight, and documents are selected in
key order until the target is met. This is weighted sampling without replacement (Efraimidis and
Spirakis, 2006). Keys come from row hashes, so the mix is stable across reruns and repartitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import SEED
from tillwatch.functions.names import exact_column
from tillwatch.llm.frames import row_key, temp_column_names
from tillwatch.llm.joins import attach
from tillwatch.llm.ranges import prefix_sums
from tillwatch.session import materialize

_UNIFORM_BITS = 52


@dataclass(frozen=True, eq=False)
class SamplingSpec:
    """Document size and weight settings for sampling. Both expressions must be deterministic.

    Attributes:
        size: The size of a document in tokens, words or any other unit.
        quality: The sampling weight. Documents without a positive weight are sampled last.
    """

    size: Column
    quality: Column
    seed: int = SEED
    id_column: str = "doc_id"
    source_column: str = "source"

    @property
    def counted_size(self) -> Column:
        """The size as an integer, or zero if it is null or negative."""
        return F.greatest(self.size.cast("bigint"), F.lit(0))

    def turn(self, docs: DataFrame) -> Column:
        """Return the sampling sort key: an exponential ``key``, with ``row_key`` as tiebreaker."""
        tiebreaker = row_key(docs, self.id_column)
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), tiebreaker), 64 - _UNIFORM_BITS
        )
        key = -F.log((bits + 0.5) / 2**_UNIFORM_BITS) / _positive_or_null(self.quality)
        return F.struct(
            F.coalesce(key, F.lit(math.inf)).alias("key"), tiebreaker.alias("row_key")
        )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating the values in ``cycle``.

    Sources are sorted in code point order, with null last.
    """
    sources = docs.select(exact_column(source_column).alias("source")).distinct()
    ranked = prefix_sums(
        sources, [F.asc_nulls_last("source")], {"place": F.lit(1)}, group=F.lit(0)
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select("source", weights[F.col("place") % len(cycle)].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    spec: SamplingSpec,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns one row per input row, including duplicates: its id and source, ``size``, ``turn`` (the
    sort key) and ``copies``, and its source's ``source_size``, ``target`` and full ``epochs``. Each
    source's sampled size is within half a document of its target. Null is treated as a regular
    source. Rows with a zero or null size appear only in full epochs. Empty input gives an empty
    plan.

    Args:
        weights: ``source`` and ``weight``. Sources without a positive weight are excluded.
        budget_share: The size of the mix, as a multiple of the total size of all documents.
        max_epochs: Caps each target at this multiple of the source size. The excess is
            redistributed to the other sources.
    """
    doc_sizes = materialize(
        docs.select(
            spec.turn(docs).alias("turn"),
            exact_column(spec.source_column).alias("source"),
            spec.counted_size.alias("size"),
        )
    )
    source_key = F.struct("source")
    order_by = ["turn.key", "turn.row_key"]
    ranked = prefix_sums(
        doc_sizes, order_by, {"size_before": F.col("size")}, group=source_key
    )
    targets = _compute_source_targets(doc_sizes, weights, budget_share, max_epochs)
    joined = attach(ranked, source_key, targets, "share", spread_by=F.col("turn"))

    size, quota = F.col("size"), F.col("share")
    epochs = F.coalesce(
        F.floor(F.try_divide(quota.target, quota.source_size)), F.lit(0)
    )
    remainder = quota.target - epochs * quota.source_size
    is_sampled = (size > 0) & (F.col("size_before") + size / 2 < remainder)
    return joined.select(
        F.col("turn.row_key.id").alias(spec.id_column),
        F.col("source").alias(spec.source_column),
        "size",
        "turn",
        (epochs + is_sampled.cast("int")).alias("copies"),
        quota.source_size.alias("source_size"),
        quota.target.alias("target"),
        epochs.alias("epochs"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame, spec: SamplingSpec) -> DataFrame:
    """Replicate the rows of ``docs``, unchanged, as planned by ``plan_mix`` with the same ``spec``.

    The plan is reduced to one sort key cutoff per source. Each row's sort key is compared with that
    cutoff, so no text is shuffled unless there are too many sources to broadcast.
    """
    sort_col, cutoff_col, copy_col = temp_column_names(docs, "turn", "cut", "copy")
    source_key = F.struct(exact_column(spec.source_column).alias("source"))
    cutoffs = materialize(_cuts(plan, source_key))
    keyed = docs.withColumn(sort_col, spec.turn(docs))
    keyed = attach(keyed, source_key, cutoffs, cutoff_col, spread_by=F.col(sort_col))

    def replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
        copies = F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
        return df.withColumn(copy_col, copies).drop(sort_col, cutoff_col, copy_col)

    cutoff = F.col(cutoff_col).stop
    is_sampled = (cutoff.isNull() | (F.col(sort_col) < cutoff.turn)) & (
        spec.counted_size > 0
    )
    mixed = replicate_rows(keyed, F.col(cutoff_col).epochs + is_sampled.cast("int"))
    if cutoffs.filter("stop.n_drawn > 0").isEmpty():
        return mixed
    # Duplicate rows share a sort key, so only some of the duplicates at the cutoff may be sampled.
    boundary_rows = keyed.filter(F.col(sort_col) == cutoff.turn).dropDuplicates(
        [sort_col]
    )
    return mixed.union(replicate_rows(boundary_rows, cutoff.n_drawn))


def _cuts(plan: DataFrame, source_key: Column) -> DataFrame:
    """Return each source's ``epochs`` and cutoff ``stop``, the first sort key not fully sampled."""
    is_sampled = F.col("copies") > F.col("epochs")
    counts = plan.groupBy(source_key.alias("key"), "epochs", "turn").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_sampled).alias("n_drawn"),
        F.bool_or(~is_sampled & (F.col("size") > 0)).alias("is_left"),
    )
    cutoff = F.min(F.when(F.col("is_left"), F.struct("turn", "n_drawn")))
    return counts.groupBy("key", "epochs").agg(
        F.sum("n_rows").alias("n_rows"), cutoff.alias("stop")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``: its weight times a shared scale, capped at its capacity.

    The uncapped sources are those with the highest capacity-to-weight ratio. Treating any prefix of
    that ordering as uncapped gives a lower bound on the scale, and one prefix gives the exact
    value. The scale is therefore the maximum over all prefixes, and no iteration is needed.
    """
    key = F.struct("source").alias("key")
    source_sizes = doc_sizes.groupBy(key).agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(key).agg(
        F.sum(_positive_or_null(F.col("weight"))).alias("weight")
    )
    sources = materialize(source_sizes.join(source_weights, "key", "left"))

    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    total_capacity = F.sum(F.when(weight.isNotNull(), capacity))
    slack = (
        sources.agg(total_capacity - F.sum("source_size") * budget_share).first()[0]
        or 0.0
    )
    cumulative = prefix_sums(
        sources.filter(weight.isNotNull()),
        [F.desc(capacity / weight), "key"],
        {"capacity_before": capacity, "weight_before": weight},
        group=F.lit(0),
    )
    scales = (F.col("capacity_before") + capacity - slack) / (
        F.col("weight_before") + weight
    )
    scale = cumulative.agg(F.max(scales)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(capacity, F.coalesce(weight * scale, F.lit(0.0)))
    )


def _positive_or_null(value: Column) -> Column:
    """Return the value if it is positive and finite, otherwise null."""
    number = value.cast("double")
    return F.when((number > 0) & (number < math.inf), number)
