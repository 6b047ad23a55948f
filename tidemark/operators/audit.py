"""Ingest audits over the raw logs: rejects, replays, consumer lag and
arrival rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.enrich import broadcast_if_small
from tidemark.schemas import RECORD_KEY, TOPIC_GROUPS
from tidemark.sources.tables import distinct_records


def group_of(topic: str = "topic") -> F.Column:
    """The consumer group that reads a topic; a topic without one is its own group."""
    groups = F.create_map(*[F.lit(x) for pair in TOPIC_GROUPS.items() for x in pair])
    return F.coalesce(F.try_element_at(groups, F.col(topic)), F.col(topic))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """The rows of several frames with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def reject_summary(parsed_logs: list[DataFrame]) -> DataFrame:
    """Per (topic, reject_reason): rejected records, all records of the topic
    and the value of the rejected record with the smallest (partition, offset).

    Valid records are counted as one bit per offset, in blocks of 64, so neighbouring
    records share a row before anything is shuffled. Only rejected rows carry their text.
    """
    rows = union_all([p.select(*RECORD_KEY, "reject_reason",
                               F.when(F.col("reject_reason").isNotNull(), F.col("value"))
                               .alias("value")) for p in parsed_logs])
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("offset").bitwiseAND(63).cast("int"))
    blocks = rows.groupBy("topic", "partition", F.shiftright("offset", 6).alias("_block"), "reject_reason", "value").agg(
        F.bit_or(bit).alias("_seen"), F.min("offset").alias("offset"))
    records = F.coalesce(F.bit_count("_seen"), F.lit(1))  # rows without an offset are one record
    per_reason = blocks.groupBy("topic", "reject_reason").agg(
        F.sum(records).alias("rejected"),
        F.min_by("value", F.struct("partition", "offset")).alias("example_value"))
    totals = per_reason.withColumn(
        "records", F.sum("rejected").over(Window.partitionBy("topic")))
    return (totals.where(F.col("reject_reason").isNotNull())
            .select("topic", "reject_reason", "rejected", "records", "example_value"))


def duplicate_payloads(logs: list[DataFrame]) -> DataFrame:
    """Per topic: rows, distinct records, replayed rows, distinct value texts
    among records, records re-sent with an existing text, and texts carried by
    more than one record.

    Each log is read once, and texts are replaced by their digest at the scan.
    """
    raw = union_all([l.select(*RECORD_KEY, F.unhex(F.sha2("value", 256)).alias("digest")) for l in logs])
    records = raw.groupBy(*RECORD_KEY, "digest").agg(F.count("*").alias("_rows"))
    per_value = records.groupBy("topic", "digest").agg(F.count("*").alias("_n"), F.sum("_rows").alias("_rows"))
    return per_value.groupBy("topic").agg(
        F.sum("_rows").alias("rows"), F.sum("_n").alias("records"),
        (F.sum("_rows") - F.sum("_n")).alias("replayed_rows"),
        F.count("*").alias("distinct_values"), (F.sum("_n") - F.count("*")).alias("resent_records"),
        F.count_if(F.col("_n") > 1).alias("repeated_values"))


def consumer_lag(offsets: DataFrame, logs: list[DataFrame]) -> DataFrame:
    """Per saved consumer position: the partition's end offset in the logs,
    the lag and the number of distinct records at or after the position.

    The saved positions (one row per group, topic and partition) are the
    small side; they are broadcast to the de-duplicated records when their
    counted size allows. One aggregate gives both figures, so each log is read
    once.
    """
    position = ["group_id", "topic", "partition", "until_offset"]
    recs = distinct_records(union_all([l.select(*RECORD_KEY) for l in logs]))
    saved = offsets.select(*position)
    found = (recs.join(broadcast_if_small(saved.distinct()), ["topic", "partition"]).groupBy(*position)
             .agg((F.max("offset") + 1).alias("end_offset"),
                  F.count_if(F.col("offset") >= F.col("until_offset")).alias("pending_records")))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in position]
    out = saved.alias("s").join(found.alias("f"), same, "left")
    return out.select(
        *[F.col(f"s.{c}") for c in position], "end_offset",
        (F.col("end_offset") - F.col("s.until_offset")).alias("lag"),
        F.coalesce("pending_records", F.lit(0)).cast("bigint").alias("pending_records"))


def minute_of(ts: str) -> F.Column:
    """A zone-free timestamp truncated to the minute (no session time zone
    is involved, unlike ``date_trunc``)."""
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                                F.lit(0))


def arrival_rate_by_minute(logs: list[DataFrame]) -> DataFrame:
    """Records and UTF-8 bytes per topic and arrival minute, rejects included."""
    rows = union_all([l.select(*RECORD_KEY, minute_of("timestamp").alias("minute"),
                               F.octet_length("value").alias("_bytes")) for l in logs])
    return (distinct_records(rows).groupBy("topic", "minute")
            .agg(F.count("*").alias("records"),
                 F.sum("_bytes").cast("bigint").alias("value_bytes")))
