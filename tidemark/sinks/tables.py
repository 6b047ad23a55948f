"""File-backed result tables with the write semantics the jobs need.

* :class:`KeyedTable` keeps one current row per key. An upsert sets the rows
  of the keys it carries to absolute values by adding a version that holds
  only those rows, so writing the same batch twice changes nothing and a
  write never rewrites rows it does not set.
* :class:`VersionedTable` is replaced as a whole: each write adds a complete
  new version and readers always read the newest committed one, so nobody sees
  a half-written table.

Both live under a path the caller supplies (normally inside the shared work
folder); they never delete anything outside that path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


VERSION = "version"
DELETED = "deleted"


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table that can be read."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as err:  # nothing there, or a folder without a file so far
        if err.getCondition() == "PATH_NOT_FOUND" or "Unable to infer schema" in str(err):
            return False
        raise


class KeyedTable:
    """A parquet table with one current row per ``key``, updated by upsert.

    Each upsert writes only the rows it sets, as a new version folder, and
    then records the version in a small log; the current row of a key is the
    one in its newest logged version. A write therefore costs the rows
    written, not the size of the table, and writing a version again (a
    replayed micro-batch passes its batch id) overwrites just that version.
    Readers see only logged versions, so a write in progress is invisible.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark, self.path, self.key = spark, path, list(key)
        self.log_path = f"{path}/_log"

    def latest(self) -> int | None:
        if not has_table(self.spark, self.log_path):
            return None
        return self.spark.read.parquet(self.log_path).agg(F.max(VERSION)).first()[0]

    def exists(self) -> bool:
        return self.latest() is not None

    def upsert(self, rows: DataFrame, version: int | None = None) -> int:
        """Set the given rows (unique per key) as absolute values; returns the
        version written. Without ``version`` the next free one is used."""
        return self._write(rows.withColumn(DELETED, F.lit(False)), version)

    def delete(self, keys: DataFrame, version: int | None = None) -> None:
        """Remove the rows with the given keys; keys that are absent do no harm."""
        if self.exists():
            columns = [F.col(f.name) if f.name in self.key else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in self.read().schema]
            self._write(keys.select(*columns, F.lit(True).alias(DELETED)), version)

    def _write(self, rows: DataFrame, version: int | None) -> int:
        if version is None:
            latest = self.latest()
            version = 0 if latest is None else latest + 1
        rows.write.mode("overwrite").parquet(f"{self.path}/{VERSION}={version}")
        log = self.spark.createDataFrame([(version,)], f"{VERSION} long")
        log.coalesce(1).write.mode("append").parquet(self.log_path)
        return version

    def read(self, schema=None) -> DataFrame:
        """The current row of every key; an empty frame of ``schema`` before
        any write."""
        latest = self.latest()
        if latest is None:
            if schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return self.spark.createDataFrame([], schema)
        versions = self.spark.read.parquet(self.path).where(F.col(VERSION) <= latest)
        newest = Window.partitionBy(*self.key).orderBy(F.desc(VERSION))
        return (versions.withColumn("_rank", F.row_number().over(newest))
                .where((F.col("_rank") == 1) & ~F.col(DELETED)).drop("_rank", VERSION, DELETED))


class VersionedTable:
    """A parquet table replaced as a whole, one committed version per write.

    Version ``n`` is written to its own folder; only after that write has
    committed is ``n`` appended to the version log, and readers read the
    folder of the newest logged version. An empty replacement is a version
    too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.log_path = f"{path}/_log"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION}={version}"

    def latest(self) -> int | None:
        if not has_table(self.spark, self.log_path):
            return None
        return self.spark.read.parquet(self.log_path).agg(F.max(VERSION)).first()[0]

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows`` as the new contents; returns the version number."""
        latest = self.latest()
        version = 0 if latest is None else latest + 1
        # A folder of an unlogged version is a failed earlier attempt that no
        # reader can see, so it is overwritten.
        rows.write.mode("overwrite").parquet(self._version_path(version))
        log = self.spark.createDataFrame([(version,)], f"{VERSION} long")
        log.coalesce(1).write.mode("append").parquet(self.log_path)
        return version

    def read(self) -> DataFrame:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no version of {self.path} has been written")
        return self.spark.read.parquet(self._version_path(latest))

    def stream(self) -> DataFrame:
        """The newest version as a stream that delivers its rows once."""
        return self.spark.readStream.schema(self.read().schema).parquet(self._version_path(self.latest()))


def written_once(table: VersionedTable, rows: DataFrame) -> DataFrame:
    """The contents of ``table``, which are ``rows`` if nothing has been written to it before.

    For what a job takes over at its very first start: later starts see the same rows,
    and a write that was cut short counts as none."""
    if table.latest() is None:
        table.replace(rows)
    return table.read()
