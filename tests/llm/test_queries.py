import inspect

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENTS, EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows
from tillwatch.llm import queries
from tillwatch.sql_text import has_sql, load_sql

TABLES = ("documents", "embeddings", "labels", "pages")
QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    edge_case_dir = tmp_path_factory.mktemp("odd")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), empty_dir / f"{name}.parquet")
    pq.write_table(
        pa.table(list(zip(*EDGE_CASE_DOCUMENTS)), DOCUMENTS.names),
        edge_case_dir / "documents.parquet",
    )
    urls = [
        None,
        "",
        "://",
        "http://A.Example.com/de/?q",
        "http://a.net/",
        "http://a.net/",
    ]
    pq.write_table(
        pa.table({"page_id": [1, 2, None, 4, 5, 5], "url": urls}),
        edge_case_dir / "pages.parquet",
    )
    return {"sample": sample_dir, "odd": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_query_matches_reference_sql(spark, folders, name, tables):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folders[tables]}/{table}.parquet'"
            )
        expected = connection.sql(load_sql(name)).to_arrow_table()
    assert_same_rows(QUERIES[name](spark, folders[tables]).toArrow(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(spark, folders, name):
    assert QUERIES[name](spark, folders["empty"]).collect() == []
