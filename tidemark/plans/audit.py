"""Ingest audit jobs over the three logs, the raw-log landing table and
publishing a log file to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import audit as ops
from tidemark.operators.parse import parse_orders, parse_payments, parse_recharges
from tidemark.schemas import CONSUMER_OFFSETS, ORDER_LOG, PAYMENT_LOG, RECHARGE_LOG
from tidemark.session import fresh_dir
from tidemark.sources import landing, topics
from tidemark.sources.tables import read_log, read_table

LOGS = [ORDER_LOG, PAYMENT_LOG, RECHARGE_LOG]


def logs(spark: SparkSession, root: str) -> list[DataFrame]:
    """The three log tables of the data folder."""
    return [read_log(spark, root, name) for name in LOGS]


def parsed_logs(spark: SparkSession, root: str) -> list[DataFrame]:
    """The three logs, each parsed by its own parser."""
    order, payment, recharge = logs(spark, root)
    return [parse_orders(order), parse_payments(payment), parse_recharges(recharge)]


def log_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per topic and reason, with an example of each."""
    return ops.reject_summary(parsed_logs(spark, root))


def duplicate_payload_report(spark: SparkSession, root: str) -> DataFrame:
    """Replayed rows and re-sent values per topic."""
    return ops.duplicate_payloads(logs(spark, root))


def consumer_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each saved consumer position is behind its partition's end."""
    return ops.consumer_lag(read_table(spark, root, CONSUMER_OFFSETS), logs(spark, root))


def topic_arrival_rate_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Records and bytes per topic and arrival minute."""
    return ops.arrival_rate_by_minute(logs(spark, root))


def raw_log_landing(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Land the three logs in one table partitioned by topic and arrival date;
    records already landed are skipped, so reruns add nothing."""
    path = table_path or fresh_dir(spark, "landing")
    landing.land(spark, ops.union_all(logs(spark, root)), path)
    return landing.read_landed(spark, path)


def publish_lines(spark: SparkSession, root: str, topic: str = "topup-replay",
                  partitions: int = 3) -> DataFrame:
    """Publish the recharge log's records, in arrival order, as a new topic of
    ``partitions`` partitions with gap-free offsets per partition."""
    lines = topics.log_lines(read_log(spark, root, RECHARGE_LOG))
    return topics.publish(lines, topic, partitions)


DISTINCT_LOGS_CTE = """
WITH all_rows AS (
  SELECT topic, "partition", "offset", "timestamp", value FROM order_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM payment_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM recharge_log
), recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM all_rows)
"""

DUPLICATE_PAYLOAD_REPORT_SQL = DISTINCT_LOGS_CTE + """
, r AS (SELECT topic, count(*) AS rows FROM all_rows GROUP BY topic),
v AS (SELECT topic, value, count(*) AS n FROM recs GROUP BY topic, value),
t AS (SELECT topic, sum(n) AS records, count(*) AS distinct_values,
             count(*) FILTER (WHERE n > 1) AS repeated_values FROM v GROUP BY topic)
SELECT r.topic, CAST(r.rows AS BIGINT) AS rows, CAST(t.records AS BIGINT) AS records,
       CAST(r.rows - t.records AS BIGINT) AS replayed_rows,
       CAST(t.distinct_values AS BIGINT) AS distinct_values,
       CAST(t.records - t.distinct_values AS BIGINT) AS resent_records,
       CAST(t.repeated_values AS BIGINT) AS repeated_values
FROM r JOIN t ON r.topic = t.topic
"""

CONSUMER_LAG_REPORT_SQL = DISTINCT_LOGS_CTE + """
, ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY 1, 2)
SELECT c.group_id, c.topic, c."partition", c.until_offset, e.end_offset,
       e.end_offset - c.until_offset AS lag,
       CAST((SELECT count(*) FROM recs r WHERE r.topic = c.topic AND r."partition" = c."partition"
             AND r."offset" >= c.until_offset) AS BIGINT) AS pending_records
FROM consumer_offsets c LEFT JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition"
"""

TOPIC_ARRIVAL_RATE_BY_MINUTE_SQL = DISTINCT_LOGS_CTE + """
SELECT topic, date_trunc('minute', "timestamp") AS minute, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(octet_length(encode(value))) AS BIGINT) AS value_bytes
FROM recs GROUP BY 1, 2
"""

RAW_LOG_LANDING_SQL = DISTINCT_LOGS_CTE + """
SELECT topic, "partition", "offset", "timestamp", value,
       strftime("timestamp", '%Y-%m-%d') AS arrival_date
FROM recs
"""
