"""Broadcast and skew-aware joins against lookup tables with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.names import exact_column
from tillwatch.operators.ordered import add_row_index
from tillwatch.operators.slices import find_hot_keys
from tillwatch.session import materialize

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Wider rows are not collected to the driver until the table's total size has been checked.
NARROW_ROW_BYTES = 256
# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_CORE = 16


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is materialized and sized before it is joined.

    By default, Spark learns that an aggregate is small only after it has started to shuffle the
    other side of the join. A lookup within the broadcast limits is broadcast, which avoids that
    shuffle. A larger one is written out and joined with ``join_skew_aware``.

    Attributes:
        table: The lookup data, cheap to rescan.
        held: An in-memory Arrow copy if the data is within the broadcast limits, otherwise None.
    """

    table: DataFrame
    held: pa.Table | None

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and check whether it is small enough to broadcast."""
        flagged = df.withColumn("_narrow", _row_bytes() <= NARROW_ROW_BYTES)
        values = [
            F.when(F.col("_narrow"), exact_column(name)).alias(name)
            for name in df.columns
        ]
        head = (
            flagged.select("_narrow", *values).limit(MAX_BROADCAST_ROWS + 1).toArrow()
        )
        if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
            return cls(materialize(df), None)
        if not head["_narrow"].to_numpy().all():
            df = materialize(df)
            return cls(df, df.toArrow() if _fits_broadcast(df) else None)
        arrow_table = head.drop_columns("_narrow")
        return cls(df.sparkSession.createDataFrame(arrow_table, df.schema), arrow_table)

    def count(self) -> int:
        """Return the number of rows."""
        return self.table.count() if self.held is None else self.held.num_rows

    def numbered(self, key: str, name: str) -> "Lookup":
        """Add a zero-based row index ordered by a unique key. Strings sort by code point."""
        if self.held is None:
            ordered = self.table.orderBy(key).withColumn(
                "_order", F.monotonically_increasing_id()
            )
            indexed = add_row_index(materialize(ordered), "_order", name).drop("_order")
            return Lookup(
                materialize(indexed.withColumn(name, F.col(name).cast("int"))), None
            )
        indices = pa.array(range(self.held.num_rows), pa.int32())
        arrow_table = self.held.sort_by(key).append_column(name, indices)
        return Lookup(self.table.sparkSession.createDataFrame(arrow_table), arrow_table)

    def unique_by(self, key: str) -> "Lookup":
        """Tell the optimizer that ``key`` is unique, so it can eliminate unused left joins."""
        return Lookup(self.table.dropDuplicates([key]), self.held)

    def attach(
        self, df: DataFrame, key: str, *columns: Column | str, how: str = "left"
    ) -> DataFrame:
        """Join ``columns`` of this table onto ``df``."""
        lookup_df = self.table.select(key, *columns)
        if self.held is None:
            return join_skew_aware(df, lookup_df, [key], how)
        return df.join(F.broadcast(lookup_df), key, how)


def join_skew_aware(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with a large ``table`` that is unique on ``keys``.

    A shuffle would send all rows of a hot key to one task, so those rows use a broadcast join with
    the matching rows of ``table``. ``find_hot_keys`` bounds the number of hot keys. If the matching
    rows exceed ``MAX_BROADCAST_BYTES``, the hot keys are salted instead.
    Streams cannot be sampled for hot keys, so join their micro-batches to get skew handling.
    """
    key_types = [df.schema[key].dataType for key in keys]
    key_hash = F.xxhash64(
        *[F.col(key).cast(dtype) for key, dtype in zip(keys, key_types)]
    )
    hot_hashes = (
        []
        if df.isStreaming
        else find_hot_keys(df.select(key_hash.alias("hash")), "hash")
    )
    if not hot_hashes:
        return df.join(table, list(keys), how)
    is_hot = key_hash.isin(hot_hashes)
    if _fits_broadcast(hot_lookup := table.filter(is_hot)):
        hot_joined = df.filter(is_hot).join(F.broadcast(hot_lookup), list(keys), how)
    else:
        hot_joined = _join_salted(df.filter(is_hot), hot_lookup, keys, how)
    return df.filter(~is_hot).join(table, list(keys), how).unionByName(hot_joined)


def _join_salted(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    n_salts = SALTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(_row_text()), n_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    return (df.agg(F.sum(_row_bytes())).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _row_bytes() -> Column:
    return F.octet_length(_row_text())


def _row_text() -> Column:
    return F.struct("*").cast("string")
