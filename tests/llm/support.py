"""Synthetic documents and single-node reference implementations shared across tests."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.byte_bpe import SPLIT_PATTERN

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

LONG_TEXT = " ".join(f"word{i % 9973} é{i % 31}" for i in range(60_000))

# Synthetic edge cases: nulls in every column, blank and long texts, and duplicate ids and rows.
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, "One two three four five six", "b"),
    (4, "One two three four five six", "b"),
    (4, "The same id with another text", "b"),
    (None, "A row without any id at all", "a"),
    (None, "one TWO three four five six", None),
    (None, None, None),
    (-7, "Été İ K 😀 \x00 \u00a0 x", "é"),
    (2**63 - 1, "été İ K 😀 \x00 \u00a0 x", "é"),
    (9, LONG_TEXT, "B"),
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "_key",
        "_KEY2",
        "n_rows",
        "_content",
        "_Digest",
        "_flag",
        "_group",
        "_row",
        "_salt",
    ),
    *(
        "_hot",
        "_cold",
        "_own_key",
        "_word",
        "_word_no",
        "_match",
        "_counts",
        "_slot",
        "_owner",
    ),
    *(
        "_copies",
        "id",
        "features",
        "is_trusted",
        "fingerprint",
        "size",
        "quality",
        "row_key",
    ),
    *(
        "_n_salts",
        "_hot_hash",
        "_table_key",
        "_table_salt",
        "_found",
        "_turn",
        "_cut",
        "_copy",
    ),
    *("turn", "epochs", "slice_no", "root", "vector", "score", "a.b", "back`tick"),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def count_rows_by(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def reference_lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(reference_lower_ascii(text))
    offsets = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in offsets
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force BFS."""
    component_ids, unvisited = {}, set(nodes)
    while unvisited:
        frontier = [root := min(unvisited)]
        unvisited.remove(root)
        for node in frontier:
            component_ids[node] = root
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            frontier += neighbours
    return component_ids


def within_hamming_distance(max_distance: int):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def assert_native_plan(plan: str) -> None:
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan), plan
