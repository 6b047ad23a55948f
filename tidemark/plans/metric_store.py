"""Care for the metric store: audit it against the logs, set it back to a moment, and
correct it for records that producers sent twice.

A saved position is the next offset to read in a topic partition; records below it
have been processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.audit import group_of, union_all
from tidemark.operators.enrich import broadcast_if_small
from tidemark.operators.parse import parse_orders, parse_payments, parse_recharges
from tidemark.plans.kv import metric_entries
from tidemark.plans.orders import ranges
from tidemark.schemas import CONSUMER_OFFSETS, METRIC_STORE, ORDER_LOG, PAYMENT_LOG, RECHARGE_LOG, RECORD_KEY
from tidemark.session import fresh_dir, workspace
from tidemark.sinks.kv import KV_KEY, ClientStore, keep_only, table_store
from tidemark.sinks.tables import KeyedTable
from tidemark.sources.tables import distinct_records, read_log, read_table

PARSERS = {ORDER_LOG: parse_orders, PAYMENT_LOG: parse_payments, RECHARGE_LOG: parse_recharges}
MOMENT = dt.datetime(2024, 7, 1)
RESEND_SECONDS = 10


def saved_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions (topic, partition, until_offset) that each topic's own group has saved."""
    saved = read_table(spark, root, CONSUMER_OFFSETS)
    return saved.where(F.col("group_id") == group_of()).select("topic", "partition", "until_offset").distinct()


def summed(entries: DataFrame, value: str) -> DataFrame:
    """One row per key and field; entries that share both are added."""
    return entries.groupBy(*KV_KEY).agg(F.sum("value").alias(value))


def _entries_of(spark: SparkSession, root: str, keep, without: str | None = None) -> DataFrame:
    """The metric entries over the parsed records that ``keep`` leaves of each log."""
    return metric_entries(*[keep(parse(read_log(spark, root, log))) for log, parse in PARSERS.items()], ranges(spark, root),
                          without=without)


def metric_store_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the metric store with the metrics of the records that the saved positions
    count as processed. Every entry of either side is listed, right or wrong."""
    positions = broadcast_if_small(saved_positions(spark, root))
    expected = summed(_entries_of(spark, root, lambda parsed: parsed.join(positions, ["topic", "partition"]).where(
        "offset < until_offset").drop("until_offset")), "expected_value")
    stored = read_table(spark, root, METRIC_STORE).select(*KV_KEY, F.col("value").alias("stored_value")).dropDuplicates(KV_KEY)
    both = stored.join(expected, KV_KEY, "full").na.fill(0.0, ["stored_value", "expected_value"])
    return both.select(*KV_KEY, "stored_value", "expected_value",
                       (F.abs(F.col("stored_value") - F.col("expected_value")) <= 0.001).alias("matches"))


def positions_at(logs: DataFrame, moment: dt.datetime) -> DataFrame:
    """Per topic partition the smallest offset that arrived at ``moment`` or later, else the
    end of the partition."""
    late = F.col("timestamp") >= F.lit(moment).cast("timestamp_ntz")
    return logs.groupBy("topic", "partition").agg(
        F.coalesce(F.min(F.when(late, F.col("offset"))), F.max("offset") + 1).alias("until_offset"))


def metric_store_restore_job(spark: SparkSession, root: str, moment: dt.datetime = MOMENT,
                             store: KeyedTable | ClientStore | None = None) -> DataFrame:
    """Set the store back to ``moment``: metrics of the records below each partition's
    position, and the positions themselves (key: the consumer group, field:
    ``<topic>-<partition>``), so that streaming jobs can restart there. Other entries are removed."""
    logs = union_all([read_log(spark, root, log).select(*RECORD_KEY, "timestamp") for log in PARSERS])
    positions = positions_at(logs, moment).checkpoint()
    below = broadcast_if_small(positions)
    found = summed(_entries_of(spark, root, lambda parsed: parsed.join(below, ["topic", "partition"]).where(
        "offset < until_offset").drop("until_offset")), "value")
    restored = found.unionAll(positions.select(
        group_of().alias("key"), F.concat_ws("-", "topic", F.col("partition").cast("string")).alias("field"),
        F.col("until_offset").cast("double").alias("value"))).checkpoint()
    store = store or table_store(spark, fresh_dir(spark, "kv-restored"))
    keep_only(store, restored, restored, F.lit(True))
    return restored


def microseconds(ts: str) -> F.Column:
    """A zone-free timestamp as microseconds since 1970."""
    t = F.col(ts)
    seconds = (F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")


def first_sends(logs: DataFrame, seconds: int = RESEND_SECONDS) -> DataFrame:
    """The records that are no re-send: no record of the topic with the same value
    arrived before, at most ``seconds`` earlier.

    Time is cut into stretches of that length. Inside a stretch only the first record
    of a value can be no re-send, and it is one if the value's last arrival in the
    stretch before is near enough. So a value that fills a log is reduced to one row per
    stretch before it is shuffled."""
    length = seconds * 1_000_000
    rows = logs.select(*RECORD_KEY, "timestamp", F.unhex(F.sha2("value", 256)).alias("digest"), microseconds("timestamp").alias("_at"))
    stretches = rows.groupBy("topic", "digest", F.floor(F.col("_at") / length).alias("_stretch")).agg(
        F.min(F.struct("timestamp", "partition", "offset", "_at")).alias("first"), F.max("_at").alias("_last"))
    before = stretches.select("topic", "digest", (F.col("_stretch") + 1).alias("_stretch"), F.col("_last").alias("_before"))
    fresh = stretches.join(before, ["topic", "digest", "_stretch"], "left").where(
        F.col("_before").isNull() | (F.col("first._at") - F.col("_before") > length))
    return fresh.select("topic", "first.partition", "first.offset")


def repeated_records(logs: DataFrame, seconds: int = RESEND_SECONDS) -> DataFrame:
    """The rows of every record whose value another record of the topic has at about the
    same time: all re-sends and what they repeat, and few others.

    Time is cut into spans, and the last records of a span also count in the next one, so
    records at most ``seconds`` apart share a span. Only hashes are shuffled to find the
    values that several records of a span have. Records without a full position are kept."""
    length = seconds * 1_000_000
    at = microseconds("timestamp")
    spans = F.array_distinct(F.array(F.floor(at / (10 * length)), F.floor((at + length) / (10 * length))))
    rows = logs.withColumn("_span", F.explode(spans)).withColumn("_group", F.xxhash64("topic", "value", "_span")).drop("_span")
    position = F.xxhash64("partition", "offset")
    unplaced = F.col("topic").isNull() | F.col("partition").isNull() | F.col("offset").isNull()
    groups = rows.groupBy("_group").agg(F.min(position).alias("_low"), F.max(position).alias("_high"), F.bool_or(unplaced).alias("_unplaced"))
    repeated = groups.where((F.col("_low") < F.col("_high")) | F.col("_unplaced")).select("_group").checkpoint()
    return rows.join(broadcast_if_small(repeated), "_group", "left_semi").drop("_group")


def metric_resend_correction_job(spark: SparkSession, root: str, store: KeyedTable | ClientStore | None = None,
                                 resends_path: str | None = None) -> DataFrame:
    """Correct the stored metrics for records that producers sent twice.

    The re-sent records are looked for among the few whose value is repeated nearby. Their
    keys are a short list that the parsed records are compared with, and both values of an
    entry come from one reading of the logs.
    Returns every entry as counted over all records and as corrected. The re-sent records
    are written to ``resends_path`` and the corrected entries to the store."""
    workspace(spark)
    logs = repeated_records(union_all([read_log(spark, root, log) for log in PARSERS])).checkpoint()
    keys = distinct_records(logs, *RECORD_KEY).join(first_sends(logs), RECORD_KEY, "left_anti")
    resent = broadcast_if_small(keys.select(*[F.col(c).alias(f"_{c}") for c in RECORD_KEY], F.lit(True).alias("_resent")).checkpoint())
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RECORD_KEY]
    distinct_records(logs.join(resent, same, "left_semi")).write.mode("overwrite").parquet(
        resends_path or fresh_dir(spark, "resends"))
    found = _entries_of(spark, root, lambda parsed: parsed.join(resent, same, "left").withColumn(
        "resent", F.col("_resent").isNotNull()), without="resent")
    counted = summed(found.where("complete"), "counted_value")
    corrected = summed(found.where("not complete"), "corrected_value")
    both = counted.join(corrected, KV_KEY, "full").checkpoint()
    (store or table_store(spark, fresh_dir(spark, "kv-corrected"))).upsert(both.select(*KV_KEY, F.col("corrected_value").alias("value")))
    return both
