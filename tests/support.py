"""Shared test helpers for running SQL in DuckDB and comparing tables."""

import math
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import arrow_table
from tillwatch.sources.tables import SCHEMAS


def run_duckdb(query: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(got, wanted), f"{actual.column_names}: {got} != {wanted}"


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, preserving timestamps exactly as Spark stores them."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect records indexed by ``key_columns``, asserting that the key is unique."""
    records = collect_records(df)
    by_key = {itemgetter(*key_columns)(record): record for record in records}
    assert len(by_key) == len(records)
    return by_key


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def pairwise_auc(labels, scores) -> float:
    """Compute ROC-AUC by comparing every positive case with every negative case."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    difference = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(difference).mean() + 1) / 2)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"[{field.type.value_type}]"
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by exact columns, then rounded floats, so float error does not affect the order."""
    is_float = ["double" in str(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return True, [_sort_key(item) for item in value]
    return value is not None, (
        float(f"{value:.10g}") if isinstance(value, float) else value
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
