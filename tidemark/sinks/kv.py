"""Key-value entries and the stores that receive them.

Metrics are published as ``(key, field, value)`` rows: ``field`` is ``''``
for a plain key and the hash field otherwise. Writers set absolute values, so
re-delivering a batch leaves the store unchanged.

Two stores are provided: :func:`table_store`, a keyed parquet table (the
default of the jobs), and :class:`ClientStore`, which sends entries to a running
store through a partition writer such as :func:`redis_partition_writer`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession

from tidemark.sinks.tables import KeyedTable

KV_KEY = ["key", "field"]


def entries(df: DataFrame, key: Column, field: Column, value: Column,
            value_type: str = "bigint") -> DataFrame:
    """Shape rows as (key, field, value) from three column expressions."""
    return df.select(key.alias("key"), field.alias("field"),
                     value.cast(value_type).alias("value"))


def table_store(spark: SparkSession, path: str) -> KeyedTable:
    """A key-value store kept as a parquet table keyed by (key, field)."""
    return KeyedTable(spark, path, KV_KEY)


class ClientStore:
    """A running key-value store that the jobs write to and others read.

    ``write_partition`` receives the entries of one partition on an executor, and
    ``remove_partition`` those to take out of the store."""

    def __init__(self, spark: SparkSession, write_partition: Callable[[Iterable[Row]], None],
                 remove_partition: Callable[[Iterable[Row]], None] | None = None):
        self.spark, self.write_partition, self.remove_partition = spark, write_partition, remove_partition

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Set the given entries; ``version`` is not needed, as values are absolute."""
        rows.foreachPartition(self.write_partition)

    def delete(self, keys: DataFrame, version: int | None = None) -> None:
        """Take the entries with the given key and field out of the store."""
        if self.remove_partition is None:
            raise ValueError("this store was made without a way to remove entries")
        keys.foreachPartition(self.remove_partition)

    def read(self, schema) -> DataFrame:
        """An empty frame: the contents are read from the store itself."""
        return self.spark.createDataFrame([], schema)


def keep_only(store: KeyedTable | ClientStore, wanted: DataFrame, known: DataFrame, part: Column) -> None:
    """Set the entries ``wanted`` and remove all others of the same ``part`` of the store.

    ``part`` is a condition on key and field. Entries to remove are looked for in the store,
    if it can be read, and among ``known``, those that earlier runs have written."""
    held = store.read(wanted.schema).where(part).select(*KV_KEY).unionAll(known.select(*KV_KEY)).distinct()
    stale = held.join(wanted.select(*KV_KEY), KV_KEY, "left_anti").checkpoint()
    store.upsert(wanted)
    if not stale.isEmpty():
        store.delete(stale)


def redis_partition_writer(client_factory: Callable[[], object],
                           pipeline_size: int = 500) -> Callable[[Iterable[Row]], None]:
    """A function for ``DataFrame.foreachPartition`` that writes entries to Redis.

    ``client_factory`` returns a client with a ``pipeline()`` supporting
    ``set`` and ``hset``; one client is opened per partition, commands are sent
    in pipelines of ``pipeline_size``, and values are set, never incremented.
    """
    def command(pipe, r: Row) -> None:
        if r["field"] == "":
            pipe.set(r["key"], r["value"])
        else:
            pipe.hset(r["key"], r["field"], r["value"])
    return _redis_commands(client_factory, pipeline_size, command)


def redis_partition_remover(client_factory: Callable[[], object],
                            pipeline_size: int = 500) -> Callable[[Iterable[Row]], None]:
    """Like :func:`redis_partition_writer`, but takes entries out (``delete`` and ``hdel``)."""
    def command(pipe, r: Row) -> None:
        if r["field"] == "":
            pipe.delete(r["key"])
        else:
            pipe.hdel(r["key"], r["field"])
    return _redis_commands(client_factory, pipeline_size, command)


def _redis_commands(client_factory, pipeline_size, command) -> Callable[[Iterable[Row]], None]:
    def run(rows: Iterable[Row]) -> None:
        client = client_factory()
        pipe, pending = client.pipeline(), 0
        for r in rows:
            command(pipe, r)
            pending += 1
            if pending >= pipeline_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()
        close = getattr(client, "close", None)
        if close:
            close()
    return run
