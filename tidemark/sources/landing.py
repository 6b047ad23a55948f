"""The raw-log landing table: one row per record, partitioned by topic and
arrival date, safe to rerun.

Copies of a record are exact, so they share an arrival date and land in the
same partition. A run appends only records whose key is not already in the
table. The existing table is read only in the (topic, arrival date)
partitions the new records fall in: that list (topics x days of the input, a
small set) is collected first and applied as a partition filter. Rows are
gathered by topic and arrival date before writing, so a folder gets a few files
of good size instead of one from every task; large folders are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.tables import has_table
from tidemark.sources.tables import distinct_records

PARTITIONS = ["topic", "arrival_date"]
COLUMNS = ["topic", "partition", "offset", "timestamp", "value", "arrival_date"]


def with_arrival_date(raw: DataFrame) -> DataFrame:
    """Add ``arrival_date``, the date of the arrival time as yyyy-MM-dd."""
    return raw.withColumn("arrival_date", F.date_format("timestamp", "yyyy-MM-dd"))


def land(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Append the records of ``raw`` that the table at ``path`` lacks."""
    fresh = with_arrival_date(distinct_records(raw)).select(*COLUMNS)
    if has_table(spark, path):
        touched = with_arrival_date(raw).select(*PARTITIONS).distinct().collect()
        days = sorted({r.arrival_date for r in touched})
        topics = sorted({r.topic for r in touched})
        landed = (spark.read.parquet(path)
                  .select(F.col("topic").cast("string").alias("topic"),
                          F.col("arrival_date").cast("string").alias("arrival_date"),
                          "partition", "offset")
                  .where(F.col("arrival_date").isin(days) & F.col("topic").isin(topics)))
        fresh = fresh.join(landed, [*PARTITIONS, "partition", "offset"], "left_anti")
    fresh.hint("rebalance", *map(F.col, PARTITIONS)).write.mode("append").partitionBy(*PARTITIONS).parquet(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed rows; partition values are read back as the text they were
    written from."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) if c in PARTITIONS else F.col(c)
                       for c in COLUMNS])
