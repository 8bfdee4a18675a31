"""Read CSV files without validation, inferring each column's type from all of its values."""

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions import parsing
from tillwatch.sources.delivery import Delivery
from tillwatch.sources.files import Location
from tillwatch.sources.inbox import NamedFiles

_TYPE_PATTERNS = {"bigint": parsing.BIGINT_PATTERN, "double": parsing.DECIMAL_PATTERN}


def infer_column_types(delivery: Delivery) -> DataFrame:
    """Infer each column's type from all of its values and report the value counts per type.

    Where Spark's schema inference would only report 'string', the counts show whether the cause
    is a few malformed values or a non-numeric column.
    """
    value = F.col("value")
    value_kind = (
        F.when(value == "", "n_empty")
        .when(parsing.matches_pattern(value, parsing.BIGINT_PATTERN), "n_integer")
        .when(parsing.matches_pattern(value, parsing.DECIMAL_PATTERN), "n_decimal")
        .otherwise("n_other")
    )
    keys = ["dataset", "column_name"]
    files_df = delivery.header_names().select(*keys, "file_name").distinct()
    files_df = files_df.select(*keys, F.lit("n_files").alias("kind"))
    kinds_df = (
        delivery.values().select(*keys, value_kind.alias("kind")).unionByName(files_df)
    )
    kinds = ["n_files", "n_empty", "n_integer", "n_decimal", "n_other"]
    counts = kinds_df.groupBy(*keys).agg(
        *[F.expr(f"count_if(kind = '{k}') AS {k}") for k in kinds]
    )
    inferred_type = (
        F.when(F.expr("n_other > 0 OR n_integer + n_decimal = 0"), "string")
        .when(F.expr("n_decimal > 0"), "double")
        .otherwise("bigint")
    )
    return counts.withColumn("inferred_type", inferred_type)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-empty data lines from a CSV file or directory, inferring the schema.

    The first column, ``row_no``, numbers the lines from 1 in file path order. The second,
    ``misfit``, flags repeated headers and lines with the wrong field count. Their fields are
    mapped by position, and missing values or values that do not match the column type become null.

    Source columns follow in order of first appearance. A blank name becomes ``Unnamed: `` plus
    its position. Duplicate names (case-insensitive) get the first unused suffix of ``.1``,
    ``.2`` and so on; source column names take precedence over the two generated ones.
    """
    delivery = NamedFiles({"all": Location(spark, path)}).delivery()
    first_seen = delivery.header_names().groupBy("column_name")
    first_seen = first_seen.agg(F.min(F.struct("source", "position")).alias("seen"))
    columns = (
        first_seen.join(infer_column_types(delivery), "column_name")
        .orderBy("seen")
        .collect()
    )
    source_names = [
        column.column_name or f"Unnamed: {column.seen.position}" for column in columns
    ]
    *names, row_no_col, malformed_col = _deduplicate_column_names(
        [*source_names, "row_no", "misfit"]
    )
    values = [
        _cast_to_type(F.col(f"text_{i}"), column.inferred_type)
        for i, column in enumerate(columns)
    ]
    return delivery.texts([column.column_name for column in columns]).select(
        F.col("dataset_row_no").alias(row_no_col),
        F.expr("is_header_text OR misfits").alias(malformed_col),
        *[value.alias(name) for value, name in zip(values, names)],
    )


def unpivot_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot a ``scan_csv`` result to one row per cell, for comparing tables of any schema."""
    fields = df.schema.fields[2:]
    dtypes = [field.dataType.simpleString() for field in fields]
    renamed_df = df.toDF(
        "row_no", "misfit", *[f"value_{i}" for i in range(len(fields))]
    )

    def to_typed_array(values: list[Column], dtype: str) -> Column:
        return F.array(*values).cast(f"array<{dtype}>")

    def build_value_array(dtype: str) -> Column:
        values = [
            F.col(f"value_{i}") if dtypes[i] == dtype else F.lit(None)
            for i in range(len(dtypes))
        ]
        return to_typed_array(values, dtype).alias(f"{dtype}_value")

    cells = F.arrays_zip(
        to_typed_array([F.lit(i + 1) for i in range(len(fields))], "int").alias(
            "column_no"
        ),
        to_typed_array([F.lit(field.name) for field in fields], "string").alias(
            "column_name"
        ),
        to_typed_array([F.lit(dtype) for dtype in dtypes], "string").alias(
            "column_type"
        ),
        F.array_repeat("misfit", len(fields)).alias("misfit"),
        *map(build_value_array, ("bigint", "double", "string")),
    )
    return renamed_df.select("row_no", F.inline(cells))


def _cast_to_type(text: Column, dtype: str) -> Column:
    if dtype not in _TYPE_PATTERNS:
        return text
    return F.when(
        parsing.matches_pattern(text, _TYPE_PATTERNS[dtype]), text.try_cast(dtype)
    )


def _deduplicate_column_names(names: Iterable[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        candidates = chain([name], (f"{name}.{suffix}" for suffix in count(1)))
        unique_name = next(c for c in candidates if c.lower() not in used_names)
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())
