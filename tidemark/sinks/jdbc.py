"""Report tables in a relational database, through Spark's JDBC data source.

Values always travel through Spark's JDBC writer (prepared statements);
statements built here contain only table and column names.

* :func:`upsert` writes the rows to a staging table and merges them into the
  target by key in one set-based statement, so repeating it is harmless.
* :func:`replace` writes a new table under a staging name and swaps it in.
* :func:`scan` reads a table with the filter pushed into the database query.

The merge and swap statements are run by ``execute``, a callable the caller
supplies (for example a DB-API cursor's ``execute``); Spark's JDBC writer has
no upsert of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession


def merge_statement(table: str, staging: str, key: list[str], columns: list[str],
                    dialect: str = "standard") -> str:
    """The statement merging ``staging`` into ``table`` by ``key``."""
    values = [c for c in columns if c not in key]
    if dialect == "mysql":
        cols = ", ".join(columns)
        updates = ", ".join(f"{c} = VALUES({c})" for c in values)
        return (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {updates}")
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    sets = ", ".join(f"{c} = s.{c}" for c in values)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def upsert(df: DataFrame, url: str, table: str, key: list[str], properties: dict,
           execute: Callable[[str], object], dialect: str = "standard",
           column_types: str | None = None) -> None:
    """Merge ``df`` into ``table`` by ``key`` (absolute values, safe to repeat)."""
    staging = f"{table}_staging"
    writer = df.write.mode("overwrite").option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=properties)
    execute(merge_statement(table, staging, key, df.columns, dialect))


def replace(df: DataFrame, url: str, table: str, properties: dict,
            execute: Callable[[str], object], dialect: str = "standard") -> None:
    """Replace the contents of ``table`` with ``df``; readers never see a half-written
    table. With the ``mysql`` dialect the exchange is one statement. Otherwise it takes two, and
    readers can miss the table in between unless ``execute`` runs them in one transaction."""
    fresh, old = f"{table}_fresh", f"{table}_old"
    df.write.mode("overwrite").jdbc(url, fresh, properties=properties)
    if dialect == "mysql":
        execute(f"RENAME TABLE {table} TO {old}, {fresh} TO {table}")
    else:
        execute(f"ALTER TABLE {table} RENAME TO {old}")
        execute(f"ALTER TABLE {fresh} RENAME TO {table}")
    execute(f"DROP TABLE {old}")


def scan(spark: SparkSession, url: str, table: str, properties: dict,
         where: Column | None = None) -> DataFrame:
    """Read ``table``; a filter given here is pushed into the database query."""
    df = spark.read.jdbc(url, table, properties=properties)
    return df.where(where) if where is not None else df
