"""Report tables that a streaming job keeps: in a database through a client that the
caller supplies, or in the run folder.

Both kinds have the same two ways to write. ``upsert`` merges rows by key and
``replace`` exchanges a small table as a whole; doing either again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from tidemark.sinks.tables import KeyedTable, VersionedTable


class FolderDatabase:
    """Report tables as parquet tables below a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def upsert(self, table: str, key: list[str], rows: DataFrame, version: int) -> None:
        KeyedTable(self.spark, f"{self.folder}/{table}", key).upsert(rows, version)

    def replace(self, table: str, rows: DataFrame) -> None:
        VersionedTable(self.spark, f"{self.folder}/{table}").replace(rows)

    def read(self, table: str, key: list[str] | None, schema: str) -> DataFrame:
        """The current rows; ``key`` is None for a table that is replaced as a whole."""
        if key:
            return KeyedTable(self.spark, f"{self.folder}/{table}", key).read(schema)
        kept = VersionedTable(self.spark, f"{self.folder}/{table}")
        return self.spark.createDataFrame([], schema) if kept.latest() is None else kept.read()


class ClientDatabase:
    """Report tables in a relational database.

    ``connect`` opens a DB-API connection, on an executor for merges. Values are always
    passed as parameters, never as part of a statement; ``mark`` is the driver's
    placeholder. ``dialect`` is ``standard`` (``ON CONFLICT``) or ``mysql``. The key columns
    need a unique index."""

    def __init__(self, spark: SparkSession, connect: Callable[[], object], mark: str = "?", dialect: str = "standard"):
        self.spark, self.connect, self.mark, self.dialect = spark, connect, mark, dialect

    def _insert(self, table: str, columns: list[str]) -> str:
        return f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([self.mark] * len(columns))})"

    def upsert(self, table: str, key: list[str], rows: DataFrame, version: int | None = None) -> None:
        """Merge ``rows`` by ``key``, one transaction per partition."""
        values = [c for c in rows.columns if c not in key]
        if self.dialect == "mysql":
            on = "ON DUPLICATE KEY UPDATE " + ", ".join(f"{c} = VALUES({c})" for c in values)
        else:
            on = f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET " + ", ".join(f"{c} = excluded.{c}" for c in values)
        statement, connect = f"{self._insert(table, rows.columns)} {on}", self.connect

        def write(part: Iterable[Row]) -> None:
            found = [tuple(row) for row in part]
            if found:
                connection = connect()
                connection.cursor().executemany(statement, found)
                connection.commit()
                connection.close()
        rows.foreachPartition(write)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Exchange the rows of a small table (a ranking) in one transaction, so readers
        find the old rows or the new ones."""
        found = [tuple(row) for row in rows.collect()]
        connection = self.connect()
        cursor = connection.cursor()
        cursor.execute(f"DELETE FROM {table}")
        if found:
            cursor.executemany(self._insert(table, rows.columns), found)
        connection.commit()
        connection.close()

    def read(self, table: str, key: list[str] | None, schema: str) -> DataFrame:
        """An empty frame: the contents are read from the database itself."""
        return self.spark.createDataFrame([], schema)
