"""Bulk loads and parallel reads for relational databases over JDBC."""

import logging
import math
import tempfile
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tillwatch.errors import LoadError, MissingInputError
from tillwatch.functions.names import exact_column
from tillwatch.session import is_local

log = logging.getLogger(__name__)

# Spark config keys with this prefix set url, maxConnections and JDBC options such as user.
JDBC_SETTINGS_PREFIX = "spark.tillwatch.jdbc."

WRITE_BATCH_SIZE = 50_000
FETCH_SIZE = 200_000
MAX_LOAD_ATTEMPTS = 3
STRIDES_PER_READER = 4

# Dialects that use a non-standard type name for a timestamp without time zone.
_TIMESTAMP_TYPES = {
    "mariadb": "DATETIME(6)",
    "mysql": "DATETIME(6)",
    "sqlserver": "DATETIME2",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from the executors.

    Attributes:
        url: The JDBC URL.
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        max_connections: Maximum number of tasks connected to the database concurrently.
        min_rows_per_reader: Rows per read partition needed to justify a separate connection.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32
    min_rows_per_reader: int = 5_000

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Create an instance from the session's JDBC settings."""
        options = {
            name.removeprefix(JDBC_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise MissingInputError(
                f"Set {JDBC_SETTINGS_PREFIX}url to a database that executors reach."
            )
        max_connections = int(options.pop("maxConnections", cls.max_connections))
        return cls(spark, options.pop("url"), options, max_connections)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the configured database, falling back to an embedded one in local mode."""
        if (
            is_local(spark)
            and spark.conf.get(f"{JDBC_SETTINGS_PREFIX}url", None) is None
        ):
            return cls.embedded(spark)
        return cls.configured(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in the driver JVM for trying out the jobs locally."""
        db_dir = tempfile.mkdtemp(prefix="tillwatch-derby-")
        properties = spark._jvm.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{db_dir}/derby.log")
        properties.putIfAbsent("derby.system.durability", "test")
        return cls(
            spark, f"jdbc:derby:{db_dir}/payments;create=true", max_connections=4
        )

    def load(
        self,
        table: str,
        df: DataFrame,
        key: str = "row_id",
        append: bool = False,
        batch_rows: int = WRITE_BATCH_SIZE,
    ) -> int:
        """Overwrite or append to a table and return its final row count.

        Column types come from Spark's JDBC dialect. Each task writes in one transaction, so a
        failed task rolls back completely. A task lost just after committing is retried and writes
        duplicates, which the row count check detects; only overwrites are then retried. New tables
        are indexed on ``key`` to avoid a full table scan by each parallel reader.
        """
        expected_count = df.count() + (self.count(table) if append else 0)
        for _ in range(1 if append else MAX_LOAD_ATTEMPTS):
            try:
                if not append:
                    self._write(table, df.limit(0), "overwrite", batch_rows)
                self._insert(table, df, batch_rows)
            except (Py4JJavaError, PySparkException) as error:
                raise LoadError(
                    f"The database did not take the rows for {table}."
                ) from error
            if (actual_count := self.count(table)) == expected_count:
                break
        else:
            raise LoadError(
                f"The database table {table} holds {actual_count} rows, not {expected_count}."
            )
        if not append and key in df.columns:
            index_name = f"{table.split('.')[-1]}_by_key"
            self.execute(f"CREATE INDEX {index_name} ON {table} ({self._quoted(key)})")
        log.info("The database table %s holds %d rows.", table, actual_count)
        return actual_count

    def scan(
        self,
        table: str,
        schema: StructType,
        key: str = "row_id",
        fetch_rows: int = FETCH_SIZE,
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer or timestamp key.

        Only the columns in ``schema`` are fetched. They are cast to its types, so tables that
        store timestamps as strings are also supported.
        """
        table_schema = self.schema(table)
        if missing := [
            name for name in (key, *schema.names) if name not in table_schema.names
        ]:
            raise MissingInputError(
                f"The database table {table} has no column {missing[0]}."
            )
        col_exprs = {name: exact_column(name) for name in schema.names}
        select_list = ["t.*"]
        for i, name in enumerate(self._unsafe_times(table_schema)):
            sql_parts, col_exprs[name] = _decompose_timestamp(
                self._quoted(name), f"time_{i}"
            )
            select_list += sql_parts

        partition_expr = self._quoted(key)
        if isinstance(table_schema[key].dataType, TimestampNTZType):
            partition_expr = f"({{fn HOUR({partition_expr})}} * 60 + {{fn MINUTE({partition_expr})}})"
        reader = self.spark.read.options(fetchsize=fetch_rows, **self._options())
        subquery = f"(SELECT {', '.join(select_list)} FROM {table} t) fetched"
        df = reader.jdbc(
            self.url, subquery, predicates=self._key_ranges(table, partition_expr)
        )
        return df.select(
            *[col_exprs[c.name].cast(c.dataType).alias(c.name) for c in schema]
        )

    def schema(self, table: str) -> StructType:
        """Return a table's schema, raising ``MissingInputError`` if it cannot be read."""
        try:
            return (
                self.spark.read.options(**self._options()).jdbc(self.url, table).schema
            )
        except (Py4JJavaError, PySparkException) as error:
            raise MissingInputError(
                f"The database table {table} cannot be read."
            ) from error

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self.query(f"SELECT COUNT(*) AS n_rows FROM {table}").first()[0])

    def greatest(self, table: str, key: str) -> int:
        """Return the maximum of an integer column, or 0 if it has no non-null values."""
        [max_key] = self.query(
            f"SELECT MAX({self._quoted(key)}) AS top_key FROM {table}"
        ).first()
        return int(max_key or 0)

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and read its result as a single partition."""
        return self.spark.read.load(format="jdbc", query=statement, **self._options())

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(statement)

    def _insert(self, table: str, df: DataFrame, batch_rows: int) -> None:
        """Append rows, staging timestamps as strings if JDBC would apply a time zone shift."""
        timestamp_cols = self._unsafe_times(df.schema)
        if not timestamp_cols:
            self._write(table, df, "append", batch_rows)
            return
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        string_casts = {
            name: exact_column(name).cast("string") for name in timestamp_cols
        }
        self._write(staging_table, df.withColumns(string_casts), "error", batch_rows)
        columns = {name: self._quoted(name) for name in df.columns}
        select_exprs = columns | {
            name: self._parsed_time(columns[name]) for name in timestamp_cols
        }
        try:
            self.execute(
                f"INSERT INTO {table} ({', '.join(columns.values())})"
                f" SELECT {', '.join(select_exprs.values())} FROM {staging_table}"
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _write(self, table: str, df: DataFrame, mode: str, batch_rows: int) -> None:
        options = {
            "dbtable": table,
            "batchsize": batch_rows,
            "numPartitions": self.max_connections,
        }
        df.write.save(format="jdbc", mode=mode, **(options | self._options()))

    def _parsed_time(self, column: str) -> str:
        """Build SQL that casts a string column to a timestamp without time zone."""
        text = f"RTRIM(CAST({column} AS CHAR(32)))"
        dialect = self.url.split(":")[1]
        parsed = f"CAST({text} AS {_TIMESTAMP_TYPES.get(dialect, 'TIMESTAMP')})"
        if dialect != "derby":
            return parsed
        # Derby's parser shifts timestamps that fall in a DST gap. TIMESTAMP(date, time) does not.
        from_parts = f"TIMESTAMP(SUBSTR({text}, 1, 10), SUBSTR({text}, 12))"
        hour_matches = f"HOUR({parsed}) = CAST(SUBSTR({text}, 12, 2) AS INT)"
        return f"CASE WHEN {hour_matches} THEN {parsed} ELSE {from_parts} END"

    def _key_ranges(self, table: str, key: str) -> list[str]:
        """Build disjoint predicates that cover all rows in partitions of roughly equal size.

        With equal-width strides from the minimum to the maximum key, one outlier could send the
        whole table to a single reader. Instead, the database counts the rows per stride and
        skewed strides are split further.
        """
        bounds: set[int] = set()
        strides = self._count_strides(table, key, bounds)
        n_rows = sum(n for _, _, n in strides)
        n_readers = self._readers(n_rows)
        n_splits = STRIDES_PER_READER * n_readers
        while skewed := [
            (lo, hi) for lo, hi, n in strides if lo < hi and n * n_readers > n_rows
        ]:
            bounds |= {
                lo + 1 + (hi - lo) * i // n_splits
                for lo, hi in skewed
                for i in range(n_splits)
            }
            strides = self._count_strides(table, key, bounds)

        max_key_by_partition, cumulative_rows = {}, 0
        for _, hi, n in strides:
            max_key_by_partition[cumulative_rows * n_readers // n_rows] = hi
            cumulative_rows += n
        upper_bounds = list(max_key_by_partition.values())[:-1]
        if not upper_bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{key} > {lo} AND {key} <= {hi}" for lo, hi in pairwise(upper_bounds)
        ]
        return [
            f"{key} IS NULL OR {key} <= {upper_bounds[0]}",
            *inner_ranges,
            f"{key} > {upper_bounds[-1]}",
        ]

    def _count_strides(
        self, table: str, key: str, bounds: set[int]
    ) -> list[tuple[int, ...]]:
        """Return sorted (min key, max key, row count) tuples for the strides split at ``bounds``."""
        cases = " ".join(
            f"WHEN {key} < {bound} THEN {i}" for i, bound in enumerate(sorted(bounds))
        )
        stride_stats = self.query(
            f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM (SELECT {key} AS k,"
            f" CASE WHEN {key} IS NULL THEN -1 {cases} ELSE {len(bounds)} END AS stride_no"
            f" FROM {table}) keyed WHERE stride_no >= 0 GROUP BY stride_no"
        )
        return sorted(tuple(map(int, row)) for row in stride_stats.collect())

    def _readers(self, n_rows: int) -> int:
        return min(self.max_connections, math.ceil(n_rows / self.min_rows_per_reader))

    def _unsafe_times(self, schema: StructType) -> list[str]:
        """Return the timestamp columns that JDBC could shift when the JVM time zone is not UTC."""
        jvm_zone = self.spark._jvm.java.time.ZoneId.systemDefault().normalized().getId()
        timestamp_cols = [
            c.name for c in schema if isinstance(c.dataType, TimestampNTZType)
        ]
        return [] if jvm_zone == "Z" else timestamp_cols

    def _options(self) -> dict:
        return {"url": self.url, "preferTimestampNTZ": True, **self.options}

    def _quoted(self, name: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(name)


def compute_control_totals(transactions: DataFrame) -> DataFrame:
    """Compute control totals per dataset and category to detect data lost or altered in transfer.

    Grouping runs in Spark, so the database's collation cannot merge similar categories.
    """
    return transactions.groupBy("dataset", "category").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(is_fraud = 1) AS fraud_rows"),
        F.expr("sum(amt) AS amt_total"),
        F.expr("min(trans_date_trans_time) AS first_time"),
        F.expr("max(trans_date_trans_time) AS last_time"),
        F.expr("coalesce(sum(length(memo)), 0) AS memo_chars"),
    )


def _decompose_timestamp(column: str, prefix: str) -> tuple[list[str], Column]:
    """Return SQL that splits a timestamp in the database and a Spark expression to rebuild it.

    Some databases format timestamps in local time, so the hour and minute are fetched separately.
    """
    text, hour, minute = (f"{prefix}_{part}" for part in ("text", "hour", "minute"))
    sql_parts = [
        f"CAST({column} AS CHAR(32)) AS {text}",
        f"{{fn HOUR({column})}} AS {hour}",
        f"{{fn MINUTE({column})}} AS {minute}",
    ]
    concat_expr = (
        f"left({text}, 11) || int({hour}) || ':' || int({minute}) || substr({text}, 17)"
    )
    return sql_parts, F.expr(f"CAST({concat_expr} AS timestamp_ntz)")
