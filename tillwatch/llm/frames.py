"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.names import exact_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Return the named column as a string, replacing null with an empty string."""
    return F.coalesce(exact_column(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with those of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def row_key(df: DataFrame, id_column: str) -> Column:
    """Build a compact key that distinguishes rows even when ids are null or duplicated.

    Keys sort by id (nulls last), then by a hash of the whole row. Identical rows have equal keys.
    """
    values = [exact_column(name).cast("string") for name in df.columns]
    digest = F.xxhash64(*values, *[value.isNull() for value in values])
    doc_id = exact_column(id_column)
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("id"), digest.alias("digest")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often array functions use it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
