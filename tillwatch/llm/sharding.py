"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference list over the slots of a prime-sized lookup table, and shards
claim their preferred free slot in round-robin order. Slot counts differ by at most one, and adding
or removing a shard reassigns few other slots. A document's slot is the hash of its id, so its
shard assignment stays stable as the corpus grows.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.names import exact_column
from tillwatch.llm.frames import temp_column_names

TABLE_SIZE = 65_537
# The table is broadcast, so its size is capped. This is enough to balance 40,000 shards within 1%.
MAX_TABLE_SIZE = 2**22


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard that owns each slot. 100 slots per shard keep the imbalance within 1%."""
    shards = sorted(set(shards))
    if not 1 <= len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"Need a shard, a slot for each, and at most {MAX_TABLE_SIZE} slots."
        )
    if size < 2 or any(size % factor == 0 for factor in range(2, math.isqrt(size) + 1)):
        raise ValueError(f"The table size must be a prime, not {size}.")
    owners: dict[int, int] = {}
    preferences = {shard: _slot_permutation(shard, size) for shard in shards}
    for shard in islice(cycle(shards), size):
        owners[next(slot for slot in preferences[shard] if slot not in owners)] = shard
    return [owners[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int],
    *,
    size: int = TABLE_SIZE,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the id, which is cast to string so its type does not affect the hash.
    Rows with the same id share a shard, as do all rows with a null id. Empty input returns an empty
    result.
    """
    slot_col, shard_col = temp_column_names(docs, "slot", "owner")
    owners = pa.array(build_lookup_table(shards, size), pa.int32())
    table = pa.table({slot_col: pa.array(range(size), pa.int32()), shard_col: owners})
    doc_slot = F.pmod(F.xxhash64(exact_column(id_column).cast("string")), size).cast(
        "int"
    )
    lookup = F.broadcast(docs.sparkSession.createDataFrame(table))
    joined = docs.join(lookup, doc_slot == F.col(slot_col), "left")
    return joined.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory and read it back.

    Each shard is a ``shard=N`` Parquet partition. A large shard is written by several tasks.
    """
    writer = sharded.hint("rebalance", "shard").write.option("compression", "zstd")
    writer.partitionBy("shard").parquet(path)
    stored = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return stored.select(*map(exact_column, sharded.columns))


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return a shard's slot permutation. Any stride visits every slot because ``size`` is prime."""
    offset, stride = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
    )
    return ((offset + i * (stride % (size - 1) + 1)) % size for i in range(size))
