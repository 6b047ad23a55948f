"""Reading the log and dimension tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import ENVELOPE, RECORD_KEY


def table_path(root: str, name: str) -> str:
    """The path of table ``name`` in the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A log table with the envelope schema (value, topic, partition, offset, timestamp)."""
    return spark.read.schema(ENVELOPE).parquet(table_path(root, name))


def distinct_records(df: DataFrame, *columns: str) -> DataFrame:
    """One row per record (topic, partition, offset), for batch jobs.

    Rows with the same position are exact copies (a record read twice), so
    dropping duplicates of the key with the requested columns is the same as
    ``distinct()`` over key and columns. ``distinct`` plans as a hash
    aggregate with map-side partial de-duplication, where keeping one copy's
    text columns per key would need a sort-based aggregate. Pass the columns
    the caller needs, so the shuffle carries only those.
    """
    if columns:
        wanted = list(dict.fromkeys([*RECORD_KEY, *columns]))
        df = df.select(*wanted)
    return df.distinct()
