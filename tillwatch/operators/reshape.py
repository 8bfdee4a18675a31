"""DataFrame reshaping utilities shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from tillwatch.functions.names import exact_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(dfs: Mapping[object, DataFrame], key_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``key_col`` column that holds each one's mapping key."""
    return union_all(
        df.select(F.lit(key).alias(key_col), "*") for key, df in dfs.items()
    )


def build_dimension_entries(dimensions: Mapping[str, Column]) -> Column:
    """Build an array of (``dimension``, ``bucket``) structs, with each bucket cast to string."""
    entries = [
        F.struct(
            F.lit(dimension).alias("dimension"), bucket.cast("string").alias("bucket")
        )
        for dimension, bucket in dimensions.items()
    ]
    return F.array(*entries)


def explode_dimensions(
    df: DataFrame, dimensions: Mapping[str, Column], *keep_cols: Column | str
) -> DataFrame:
    """Explode each row into one row per entry of ``build_dimension_entries``.

    Grouping the result aggregates every dimension with one scan and one shuffle of partial counts.
    """
    return df.select(F.inline(build_dimension_entries(dimensions)), *keep_cols)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``.

    Map-side partial aggregation keeps the shuffle small even for keys with many versions.
    The aggregation is sort-based, so it is fastest with the highest-cardinality key first.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*map(exact_column, value_cols)), F.struct(*order_cols))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def booleans_to_int(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 0/1 so that a feature table is fully numeric."""
    bool_cols = [
        field.name for field in df.schema if isinstance(field.dataType, BooleanType)
    ]
    return df.withColumns({name: exact_column(name).cast("int") for name in bool_cols})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted coefficients, via Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
