"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are fingerprinted in one scan, and only distinct fingerprints are searched. A group is a
connected component of fingerprints, linked when they are within the maximum Hamming distance.

Null, empty or blank text has fingerprint zero, which is matched like any other. Empty input
returns an empty result.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.components import connected_components
from tillwatch.llm.frames import row_key, temp_column_names, text_or_empty
from tillwatch.llm.hamming import BITS, find_spanning_edges
from tillwatch.llm.joins import attach, with_bloom_flag
from tillwatch.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint: the bits set in more than half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time,
    and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id`` and ``component_size``.

    ``component_id`` is the smallest id in the row's group, and is null only if every id in the
    group is null. Duplicate rows are all returned and counted.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, id_column, text_column)
    return grouped.select(
        F.col("row_key.id").alias(id_column),
        "fingerprint",
        F.col("group.first.id").alias("component_id"),
        F.col("group.size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the whole row. A Bloom filter lets most documents without
    near duplicates skip the shuffle.
    """
    key_col, flag_col = temp_column_names(docs, "key", "flag")
    grouped = _assign_groups(docs, shingle_words, max_distance, id_column, text_column)
    is_first = (F.col("row_key") == F.col("group.first")).alias("is_first")
    duplicates = grouped.filter("group.size > 1").select(
        F.col("row_key").alias("key"), is_first
    )
    duplicates = materialize(duplicates)
    keys_to_drop = (
        duplicates.filter(~F.col("is_first"))
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    flagged = with_bloom_flag(
        docs.withColumn(key_col, row_key(docs, id_column)),
        F.col(key_col),
        duplicates,
        flag_col,
    )
    deduplicated = (
        flagged.filter(F.col(flag_col))
        .dropDuplicates([key_col])
        .join(keys_to_drop, key_col, "anti")
    )
    return (
        flagged.filter(~F.col(flag_col))
        .drop(key_col, flag_col)
        .union(deduplicated.drop(key_col, flag_col))
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each ``row_key`` and ``fingerprint`` with its ``group`` (``first`` key, ``size``)."""
    fingerprint = simhash(text_or_empty(text_column), shingle_words).alias(
        "fingerprint"
    )
    fingerprinted = materialize(
        docs.select(row_key(docs, id_column).alias("row_key"), fingerprint)
    )
    distinct = fingerprinted.groupBy("fingerprint")
    distinct = distinct.agg(
        F.min("row_key").alias("first"), F.count("*").alias("n_rows")
    )
    distinct = materialize(distinct)

    components = connected_components(find_spanning_edges(distinct, max_distance))
    nodes = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = materialize(nodes.withColumnRenamed("fingerprint", "key"))
    connected = nodes.filter("root IS NOT NULL")
    component_stats = connected.groupBy(F.col("root").alias("key")).agg(
        F.min("first").alias("first"),
        F.sum("n_rows").alias("size"),
        F.count("*").alias("n_rows"),
    )
    connected = attach(
        connected, F.col("root"), component_stats, "group", spread_by=F.col("key")
    )
    isolated = nodes.filter("root IS NULL").select(
        "key", "n_rows", "first", F.col("n_rows")
    )
    groups = materialize(
        connected.select("key", "n_rows", "group.first", "group.size").union(isolated)
    )
    return attach(
        fingerprinted, F.col("fingerprint"), groups, "group", spread_by=F.col("row_key")
    )


def _compute_fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])
