"""Exact deduplication: group by a 128-bit content hash, then compare the bytes.

The first pass shuffles only hashes. Text is shuffled only if its hash may be duplicated, and
map-side aggregation means that even a text with a billion copies is sent only once per task.

Null text is treated as an empty string, and empty input produces an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.names import exact_column
from tillwatch.llm.frames import row_key, temp_column_names, text_or_empty
from tillwatch.llm.joins import attach, count_by_key, with_bloom_flag
from tillwatch.session import materialize

ColumnFunction = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """Return the 16-byte MD5 digest of the content."""
    return F.unhex(F.md5(content))


def unchanged(value: Column) -> Column:
    """Return the value unchanged (the identity function)."""
    return value


def mark_duplicates(
    docs: DataFrame,
    *,
    normalise: ColumnFunction = unchanged,
    stable_id: ColumnFunction = unchanged,
    content_hash: ColumnFunction = md5_bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows that share an id all count towards ``group_size``, and are all ``kept`` if that id is
    selected. A null id is selected only if its group has no non-null id.

    Args:
        normalise: Maps the text to the content that is compared.
        stable_id: Maps the integer id to an integer sort key. The id with the smallest key is kept,
            so ``bitwise_not`` keeps the largest id.
        content_hash: Hashes the content for grouping. Collisions affect speed but not results.
    """
    content, digest, flag, group = temp_column_names(
        docs, "content", "digest", "flag", "group"
    )
    doc_id = exact_column(id_column)
    hashed = docs.withColumn(content, normalise(text_or_empty(text_column)))
    hashed = hashed.withColumn(digest, content_hash(F.col(content)))
    candidate_groups = materialize(
        _flag_candidate_duplicates(hashed, digest, flag)
        .filter(F.col(flag))
        .groupBy(digest, content)
        .agg(
            F.min_by(doc_id, stable_id(doc_id)).alias("keep_id"),
            F.count("*").alias("n_rows"),
        )
    )

    # The hash alone identifies a group. Add the content to the join key only for hash collisions.
    collisions = materialize(
        count_by_key(candidate_groups, F.col(digest)).filter("n_rows > 1")
    )
    join_key = F.struct(
        digest, F.when(F.col(flag), F.col(content)).otherwise("").alias("content")
    )
    groups = with_bloom_flag(candidate_groups, F.col(digest), collisions, flag)
    groups = materialize(groups.select(join_key.alias("key"), "keep_id", "n_rows"))
    flagged = with_bloom_flag(hashed, F.col(digest), collisions, flag)
    joined = attach(flagged, join_key, groups, group, spread_by=doc_id)

    keep_id = F.coalesce(F.col(group).keep_id, doc_id)
    output_columns = {
        "keep_id": keep_id,
        "group_size": F.coalesce(F.col(group).n_rows, F.lit(1)),
        "kept": keep_id.eqNullSafe(doc_id),
    }
    return joined.withColumns(output_columns).drop(content, digest, flag, group)


def drop_duplicates(
    docs: DataFrame,
    *,
    normalise: ColumnFunction = unchanged,
    stable_id: ColumnFunction = unchanged,
    content_hash: ColumnFunction = md5_bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one unmodified row per distinct content, one that ``mark_duplicates`` marks ``kept``.

    Ties on id and content are broken by a hash of the whole row, so the result is deterministic.
    """
    content, digest, flag, row = temp_column_names(
        docs, "content", "digest", "flag", "row"
    )
    key = row_key(docs, id_column)
    sort_key = F.struct(key.no_id, stable_id(key.id), key.digest)
    hashed = docs.withColumn(content, normalise(text_or_empty(text_column)))
    flagged = _flag_candidate_duplicates(
        hashed.withColumn(digest, content_hash(F.col(content))), digest, flag
    )
    columns = [exact_column(name) for name in docs.columns]
    deduped = flagged.filter(F.col(flag)).groupBy(digest, content)
    deduped = deduped.agg(F.min_by(F.struct(*columns), sort_key).alias(row)).select(
        f"{row}.*"
    )
    return flagged.filter(~F.col(flag)).select(*columns).union(deduped)


def _flag_candidate_duplicates(
    hashed: DataFrame, digest_col: str, flag_col: str
) -> DataFrame:
    duplicate_hashes = materialize(
        count_by_key(hashed, F.col(digest_col)).filter("n_rows > 1")
    )
    return with_bloom_flag(hashed, F.col(digest_col), duplicate_hashes, flag_col)
