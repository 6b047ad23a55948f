"""Reading topics as streams and publishing log files to topics.

A topic is read either from Kafka or, offline, from a folder of envelope
files (value, topic, partition, offset, timestamp). Both are capped per
micro-batch: Kafka by ``maxOffsetsPerTrigger`` (a cap on the whole topic),
files by ``maxFilesPerTrigger``; :func:`publish` writes files of at most
``max_records_per_file`` records, so the two caps together bound records per
batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.schemas import ENVELOPE, RECORD_KEY
from tidemark.session import workspace
from tidemark.sources.tables import distinct_records

FILE_ORDER = ["timestamp", "partition", "offset"]
LOCAL_INDEX_BITS = 33


def file_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of envelope rows from a folder of parquet files,
    read from the earliest file, at most ``max_files_per_trigger`` files (or
    ``max_bytes_per_trigger`` bytes, when given) per batch.

    A file stream only takes a single file by a pattern, so the path's last
    character is given as one; it matches a file and a folder alike.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       max_offsets_per_trigger: int, starting_offsets: str = "earliest",
                       options: dict | None = None) -> DataFrame:
    """A streaming DataFrame of envelope rows from a Kafka topic.

    Needs the Kafka connector on the classpath. ``starting_offsets`` only
    applies to a new query; a restarted query resumes from its checkpoint.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("maxOffsetsPerTrigger", max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("value").cast("string").alias("value"), "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))


def max_offsets_per_trigger(records_per_second_per_partition: int, batch_seconds: int,
                            partitions: int) -> int:
    """The ``maxOffsetsPerTrigger`` matching a per-partition ingest rate:
    Kafka applies the option to the whole topic, so it is rate x batch length
    x partitions (100 records/s/partition in 3 s batches on 3 partitions is
    900)."""
    return records_per_second_per_partition * batch_seconds * partitions


def starting_offsets(saved: DataFrame, topic: str) -> str:
    """Kafka ``startingOffsets`` JSON for ``topic`` from saved positions
    (topic, partition, until_offset). Partitions without a saved position are
    left out, which Kafka reads from the earliest offset. The positions of one
    topic are one row per partition, a small bounded set."""
    rows = (saved.where(F.col("topic") == topic)
            .select("partition", "until_offset").collect())
    return json.dumps({topic: {str(r["partition"]): int(r["until_offset"]) for r in rows}})


def log_lines(raw: DataFrame) -> DataFrame:
    """The line file of a log: the value of each distinct record with the
    columns that define file order (timestamp, partition, offset)."""
    return distinct_records(raw, "timestamp", "value").select("value", *FILE_ORDER)


def publish(lines: DataFrame, topic: str, partitions: int = 3,
            chunks: int | None = None) -> DataFrame:
    """Assign each line a topic partition and a gap-free offset.

    Lines are range-partitioned by file order into ``chunks`` balanced chunks
    and sorted inside each; a line's position in its chunk comes from
    ``monotonically_increasing_id`` (whose lower 33 bits count rows within a
    partition). Lines go round-robin to topic partitions by that position, and
    the offset adds the number of earlier-chunk lines of the same partition,
    from a table of chunks x partitions rows. No step holds more than one chunk.
    Columns: value, topic, partition, offset.
    """
    spark = lines.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mask = (1 << LOCAL_INDEX_BITS) - 1
    ids = (lines.repartitionByRange(n, *FILE_ORDER).sortWithinPartitions(*FILE_ORDER)
           .withColumn("_id", F.monotonically_increasing_id()))
    ids = ids.select("value", F.shiftright("_id", LOCAL_INDEX_BITS).alias("_chunk"),
                     F.col("_id").bitwiseAND(F.lit(mask)).alias("_pos"))
    workspace(spark)
    ids = ids.checkpoint()  # range bounds are sampled, so sizes and rows must see one partitioning
    sizes = ids.groupBy("_chunk").agg((F.max("_pos") + 1).alias("_n"))
    parts = sizes.select("_chunk", "_n", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1)))
                         .alias("partition"))
    per = F.floor((F.col("_n") - F.col("partition") + partitions - 1) / partitions)
    w = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = parts.select("_chunk", "partition",
                         F.coalesce(F.sum(per).over(w), F.lit(0)).cast("bigint").alias("_base"))
    placed = ids.select("value", "_chunk", (F.col("_pos") % partitions).cast("int").alias("partition"),
                        F.floor(F.col("_pos") / partitions).cast("bigint").alias("_rank"))
    out = placed.join(F.broadcast(bases), ["_chunk", "partition"])
    return out.select("value", F.lit(topic).alias("topic"), "partition",
                      (F.col("_base") + F.col("_rank")).alias("offset"))


def write_topic_files(published: DataFrame, path: str, max_records_per_file: int) -> None:
    """Write published envelope rows as parquet files of bounded size, the
    offline stand-in for a topic that :func:`file_topic_stream` reads."""
    stamped = published
    if "timestamp" not in published.columns:
        stamped = published.withColumn("timestamp", F.localtimestamp())
    (stamped.select(*[f.name for f in ENVELOPE.fields])
     .repartitionByRange("partition", "offset").sortWithinPartitions(*RECORD_KEY)
     .write.mode("append").option("maxRecordsPerFile", max_records_per_file).parquet(path))


def write_kafka(published: DataFrame, servers: str, options: dict | None = None) -> None:
    """Send published rows to Kafka, unkeyed, to their assigned partitions."""
    writer = (published.select("value", "topic", "partition").write.format("kafka")
              .option("kafka.bootstrap.servers", servers))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
