"""Versioned output tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new one, and a retried append duplicates
rows. Here Spark always writes to a new directory, and a small JSON manifest then records which
directories make up each table. A job that fails at any point leaves the previous state intact, and
progress markers are committed atomically with the rows they describe.

Commit cost does not grow with the number of earlier commits: the latest version is found by probing
rather than listing, and directories are numbered so consecutive appends are stored as one range.

A warehouse supports a single writer and any number of readers. Files are never deleted:
``unused_folders`` lists the directories that a retention job can clean up.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.errors import MissingInputError
from tillwatch.operators.reshape import create_literal_df, stack
from tillwatch.session import new_scratch_path
from tillwatch.sources.files import Location

# Reserved for partition directory names, so no stored column may use this name.
PARTITION_COLUMN = "partition_name"
_UNPARTITIONED = ""

FORMAT_OPTIONS = {
    "parquet": {},
    # By default Spark trims whitespace from column names and escapes quotes with a backslash.
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class _DataDir(NamedTuple):
    """Components of the directory path ``data/<label>/<number><part>``."""

    label: str
    number: int
    part: str = ""


def partition_name(value: Column) -> Column:
    """Return the partition name for a value such as a month or a date."""
    return F.coalesce(value.cast("string"), F.lit("none"))


def collect_partition_values(df: DataFrame, partition_col: Column) -> set[str]:
    """Collect the distinct partition names in ``df``. Date partitioning keeps the result small."""
    return {
        row[0] for row in df.select(partition_name(partition_col)).distinct().collect()
    }


class Snapshot:
    """A warehouse's tables and progress markers at a given ``version``."""

    def __init__(self, spark: SparkSession, root: Location, version: int):
        self.spark = spark
        self._root = root
        self.version = version
        manifest = (
            json.loads(_version_file(root, version).read_text()) if version else {}
        )
        self._last_folder_nos: dict[str, int] = manifest.get("last_folder_nos", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, table: str) -> bool:
        return table in self._tables

    def require(self, table: str) -> None:
        """Raise ``MissingInputError`` if the table does not exist."""
        if not self.has(table):
            raise MissingInputError(
                f"{self._root.path} holds no table {table}. Run the job that writes it first."
            )

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        return [
            f"{self._root.path}/data/{label}/{dir_number}{subdir}"
            for name, ranges in self._entry(table)["folders"].items()
            if partitions is None or name in partitions
            for label, subdir, first, last in ranges
            for dir_number in range(first, last + 1)
        ]

    def changed_in(self, table: str) -> int | None:
        """Return the version that last modified a table, or None if the table does not exist."""
        return self._tables.get(table, {}).get("changed_in")

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        paths = self.folders(table, partitions)
        schema = self.schema(table)
        if not paths:
            return create_literal_df(self.spark, [], schema)
        file_format = self._entry(table)["format"]
        return self.spark.read.load(
            paths, file_format, schema, **FORMAT_OPTIONS[file_format]
        )

    def row_counts(self, *tables: str) -> dict[str, int]:
        """Return the row count of each given table."""
        stacked_df = stack(
            {table: self.read(table).select() for table in tables}, "table"
        )
        return dict.fromkeys(tables, 0) | dict(
            stacked_df.groupBy("table").count().collect()
        )

    def _entry(self, table: str) -> dict:
        self.require(table)
        return self._tables[table]


class WriteTransaction(Snapshot):
    """Writes that commit atomically. Reads within the transaction see its uncommitted writes."""

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the table with ``df``, partitioned by ``partition_col`` if given."""
        data_dirs = self._write(table, df, partition_col, file_format)
        self.drop(table)
        self._add(table, df.schema, data_dirs, file_format)

    def append(
        self, table: str, df: DataFrame, partition_col: Column | None = None
    ) -> None:
        """Append ``df`` without rewriting existing files. Columns are matched by name."""
        self._add(table, df.schema, self._write(table, df, partition_col))

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        partitions: Collection[str],
    ) -> None:
        """Overwrite the given partitions with ``df``, dropping any that receive no rows."""
        data_dirs = self._write(table, df, partition_col)
        if self.has(table):
            for name in partitions:
                self._entry(table)["folders"].pop(name, None)
        self._add(table, df.schema, data_dirs)

    def create(self, table: str, schema: str) -> None:
        """Create an empty table from a DDL schema, replacing any table with the same name."""
        self.drop(table)
        self._add(table, StructType.fromDDL(schema), {})

    def drop(self, table: str) -> None:
        """Remove a table from the manifest if it exists."""
        self._tables.pop(table, None)

    def route(
        self, df: DataFrame, target: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Append each row to the table named by ``target``, in one pass and without a shuffle.

        ``tables`` maps each possible target table to its columns.
        """
        data_dir, location = self._new_folder("-".join(tables))
        subdirs = _write_partitioned(
            df.withColumn(PARTITION_COLUMN, partition_name(target)), location
        )
        if unknown_tables := set(subdirs) - set(tables):
            raise ValueError(
                f"Rows were routed to unknown tables: {sorted(unknown_tables)}."
            )
        for table, columns in tables.items():
            # Create an empty directory for a table with no new rows to keep its range contiguous.
            subdir = subdirs.get(table, f"{PARTITION_COLUMN}={table}")
            (location / subdir).make_folder()
            schema = StructType([df.schema[name] for name in columns])
            self._add(
                table, schema, {_UNPARTITIONED: data_dir._replace(part=f"/{subdir}")}
            )

    def _write(
        self,
        label: str,
        df: DataFrame,
        partition_col: Column | None,
        file_format: str = "parquet",
    ) -> dict[str, _DataDir]:
        """Write ``df`` to a new directory and return the location of each partition.

        Rows are rebalanced by partition first, or every task would write a file to each partition.
        """
        data_dir, location = self._new_folder(label)
        if partition_col is None:
            df.write.save(location.path, file_format, **FORMAT_OPTIONS[file_format])
            return {_UNPARTITIONED: data_dir}
        partitioned_df = df.withColumn(PARTITION_COLUMN, partition_name(partition_col))
        subdirs = _write_partitioned(
            partitioned_df.hint("rebalance", PARTITION_COLUMN), location, file_format
        )
        return {
            name: data_dir._replace(part=f"/{subdir}")
            for name, subdir in subdirs.items()
        }

    def _new_folder(self, label: str) -> tuple[_DataDir, Location]:
        """Reserve the next directory not claimed by any committed or uncommitted transaction."""
        dir_number = self._last_folder_nos.get(label, 0) + 1
        while not (self._root / f"data/{label}/{dir_number}.claim").claim():
            dir_number += 1
        self._last_folder_nos[label] = dir_number
        return _DataDir(label, dir_number), self._root / f"data/{label}/{dir_number}"

    def _add(
        self,
        table: str,
        schema: StructType,
        data_dirs: Mapping[str, _DataDir],
        file_format: str = "parquet",
    ) -> None:
        empty_entry = {
            "format": file_format,
            "schema": StructType().jsonValue(),
            "folders": {},
        }
        entry = self._tables.setdefault(table, empty_entry)
        if entry["format"] != file_format:
            raise ValueError(
                f"The {entry['format']} table {table} can only be replaced."
            )
        entry["changed_in"] = self.version + 1
        entry["schema"] = _merge_schemas(self.schema(table), schema).jsonValue()
        for name, (label, dir_number, subdir) in data_dirs.items():
            ranges = entry["folders"].setdefault(name, [])
            first = dir_number
            if (
                ranges
                and ranges[-1][:2] == [label, subdir]
                and ranges[-1][3] == dir_number - 1
            ):
                first = ranges.pop()[2]
            ranges.append([label, subdir, first, dir_number])

    def _publish(self) -> None:
        self.version += 1
        manifest = {"marks": self.marks, "tables": self._tables}
        manifest_json = json.dumps(
            manifest | {"last_folder_nos": self._last_folder_nos}
        )
        _version_file(self._root, self.version).publish_text(manifest_json)


class Warehouse:
    """A collection of named tables under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self._seen_version = 0

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, for jobs that are not given one."""
        return cls(spark, new_scratch_path(spark, purpose))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, isolated from later commits."""
        return Snapshot(self.spark, self.root, self._latest_version())

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[WriteTransaction]:
        """Open a write transaction that commits on exit, unless the block raises."""
        write_txn = WriteTransaction(self.spark, self.root, self._latest_version())
        yield write_txn
        write_txn._publish()

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return a DataFrame that reads the stored result."""
        with self.change() as write_txn:
            write_txn.replace(table, df)
        return write_txn.read(table)

    def unused_folders(self) -> list[str]:
        """List directories no current table references, including those of in-progress writes."""
        snapshot = self.snapshot()
        data_root = self.root / "data"
        referenced_dirs = {
            path.partition(f"/{PARTITION_COLUMN}=")[0]
            for table in snapshot.table_names()
            for path in snapshot.folders(table)
        }
        all_dirs = [
            f"{data_root.path}/{label}/{dir_number}"
            for label in data_root.names("*")
            for dir_number in (data_root / label).names("*[0-9]")
        ]
        return [path for path in all_dirs if path not in referenced_dirs]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search from the last one seen.

        This relies on version numbers being contiguous.
        """
        version, step = self._seen_version, 1
        while _version_file(self.root, version + step).exists():
            version, step = version + step, 2 * step
        while step := step // 2:
            if _version_file(self.root, version + step).exists():
                version += step
        self._seen_version = version
        return version


def _version_file(root: Location, version: int) -> Location:
    return root / f"versions/{version:012d}.json"


def _write_partitioned(
    df: DataFrame, location: Location, file_format: str = "parquet"
) -> dict[str, str]:
    """Write ``df`` partitioned by ``PARTITION_COLUMN`` and map each value to its directory name."""
    options = FORMAT_OPTIONS[file_format]
    df.write.save(location.path, file_format, partitionBy=PARTITION_COLUMN, **options)
    subdirs = location.names(f"{PARTITION_COLUMN}=*")
    return {
        unquote(subdir.removeprefix(f"{PARTITION_COLUMN}=")): subdir
        for subdir in subdirs
    }


def _merge_schemas(existing_schema: StructType, new_schema: StructType) -> StructType:
    """Append new columns to the existing schema. Raise ``TypeError`` if a column's type differs."""
    existing_types = {field.name.lower(): field.dataType for field in existing_schema}
    for field in new_schema:
        if field.name.lower() not in existing_types:
            existing_schema.add(field.name, field.dataType)
        elif (
            existing_types[field.name.lower()].simpleString()
            != field.dataType.simpleString()
        ):
            raise TypeError(f"The column {field.name} is stored with another type.")
    return existing_schema
