"""Join helpers for skewed keys and large rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import temp_column_names

MAX_BROADCAST_BYTES = 2**22
# A key is hot if it has over 1/10,000 of the rows, so fewer than 10,000 hashes are broadcast.
MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 100

# The Bloom filter in ``with_bloom_flag`` uses at most 2**20 words of 64 bits.
BLOOM_FILTER_BITS = 2**26


def attach(
    df: DataFrame,
    key: Column,
    table: DataFrame,
    output_col: str,
    *,
    spread_by: Column,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Left join ``table`` on ``key``, adding the matching row as struct ``output_col``, or null.

    If ``table`` is estimated at no more than ``MAX_BROADCAST_BYTES``, it is broadcast and ``df`` is
    not shuffled. Otherwise hot keys are salted in proportion to their row counts, and any matching
    ``table`` row is replicated for each salt. Either way ``df`` is scanned only once.

    Args:
        table: Lookup table with a unique ``key`` column of the same type. Scanned more than once.
        spread_by: Expression hashed to choose the salt. It should vary among rows that share a key.
        sizes: Row counts per key, as ``key`` and ``n_rows``. Defaults to ``table``, which must then
            have both columns.
    """
    salt, n_salts, hot_hash, table_key, table_salt, table_row = temp_cols = (
        temp_column_names(
            df.withColumn(output_col, F.lit(None)),
            *("salt", "n_salts", "hot_hash", "table_key", "table_salt", "found"),
        )
    )
    lookup = table.select(F.col("key").alias(table_key), F.struct("*").alias(table_row))
    keys_match = key == F.col(table_key)
    if _estimate_size_bytes(table) <= MAX_BROADCAST_BYTES:
        joined = df.join(F.broadcast(lookup), keys_match, "left")
    else:
        hot_keys = F.broadcast(
            _salt_counts(table if sizes is None else sizes).toDF(hot_hash, n_salts)
        )
        salt_count = F.coalesce(n_salts, F.lit(1))
        salted = df.join(hot_keys, F.xxhash64(key) == F.col(hot_hash), "left")
        salted = salted.withColumn(salt, F.pmod(F.xxhash64(spread_by), salt_count))
        replicated = lookup.join(
            hot_keys, F.xxhash64(table_key) == F.col(hot_hash), "left"
        )
        all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1)).alias(table_salt)
        replicated = replicated.select(table_key, table_row, all_salts)
        joined = salted.join(
            replicated, keys_match & (F.col(salt) == F.col(table_salt)), "left"
        )
    return joined.withColumn(output_col, F.col(table_row)).drop(*temp_cols)


def with_bloom_flag(
    df: DataFrame, key: Column, members: DataFrame, output_col: str
) -> DataFrame:
    """Add the flag ``output_col``: true for every ``key`` in ``members.key``, plus false positives.

    Uses a fixed-size Bloom filter with one hash function to keep most large rows out of a shuffle
    that only members need. With very many members the filter saturates and every row is flagged.
    """
    word_index, word = temp_column_names(
        df.withColumn(output_col, F.lit(None)), "word_no", "word"
    )
    member_word, member_bit = _bloom_bit_position(F.col("key"))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), member_bit)
    bitmap = members.groupBy(member_word.alias(word_index)).agg(
        F.bit_or(bit_mask).alias(word)
    )
    probe_word, probe_bit = _bloom_bit_position(key)
    return (
        df.join(F.broadcast(bitmap), probe_word == F.col(word_index), "left")
        .withColumn(output_col, F.getbit(F.coalesce(word, F.lit(0)), probe_bit) == 1)
        .drop(word_index, word)
    )


def count_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Return each ``key`` with its row count as ``n_rows``."""
    return df.groupBy(key.alias("key")).agg(F.count("*").alias("n_rows"))


def _estimate_size_bytes(table: DataFrame) -> int:
    return (
        table.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    )


def _salt_counts(sizes: DataFrame) -> DataFrame:
    """Return the hash of each hot key and the number of salts to use for it."""
    rows_per_salt = sizes.agg(F.sum("n_rows") / MAX_HOT_KEYS).scalar()
    n_salts = F.ceil(F.col("n_rows") / F.greatest(rows_per_salt, F.lit(MIN_HOT_ROWS)))
    salt_counts = sizes.select(
        F.xxhash64("key").alias("key_hash"), n_salts.alias("n_salts")
    )
    return salt_counts.filter("n_salts > 1").groupBy("key_hash").agg(F.max("n_salts"))


def _bloom_bit_position(key: Column) -> tuple[Column, Column]:
    position = F.xxhash64(key).bitwiseAND(BLOOM_FILTER_BITS - 1)
    return F.shiftright(position, 6), position.bitwiseAND(63).cast("int")
