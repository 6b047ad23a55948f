"""Payment jobs, one function per job, each taking ``(spark, root)`` where
``root`` holds the ``payment_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import payments as ops
from tidemark.operators.parse import PAYMENT_FIELDS, parse_payments, records, valid
from tidemark.schemas import ENVELOPE_COLUMNS, PAYMENT_LOG
from tidemark.session import workspace
from tidemark.sources.tables import read_log


def parsed_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every payment log row parsed, before de-duplication."""
    return parse_payments(read_log(spark, root, PAYMENT_LOG))


def payment_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct payment record, typed when valid, with its reject reason."""
    return records(parsed_payments(spark, root)).select(
        *ENVELOPE_COLUMNS, *PAYMENT_FIELDS, "reject_reason")


def payment_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Valid payments with their day and month labels."""
    return ops.with_buckets(valid(parsed_payments(spark, root), "paid_at")).select(
        "topic", "partition", "offset", "paid_at", "day", "month")


def payment_daily_total(spark: SparkSession, root: str) -> DataFrame:
    """Takings per day label; late payments count in their own day."""
    return ops.daily_total(parsed_payments(spark, root))


def payment_phone_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Money and number of payments per phone and month."""
    return ops.phone_month_totals(parsed_payments(spark, root))


def payment_phone_month_avg(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean payment per phone and month."""
    return ops.phone_month_avg(parsed_payments(spark, root))


def payment_current_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per phone, the mean of the month of its last-arrived payment."""
    return ops.current_avg(parsed_payments(spark, root))


def payment_phone_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every phone scored by how recently, how often and how much it paid, to find
    loyal and lapsing customers."""
    workspace(spark)
    return ops.phone_segments(parsed_payments(spark, root))


def payment_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per payment day, how many payments arrived on a later day and how late."""
    return ops.late_arrivals(parsed_payments(spark, root))


def payment_distinct_phones_by_month_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paying phones per month."""
    return ops.distinct_phones_by_month(parsed_payments(spark, root))


def payment_amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment per month."""
    return ops.amount_quantiles(parsed_payments(spark, root))


def payment_channel_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Takings and payment count per payment channel and day."""
    return ops.channel_daily_totals(parsed_payments(spark, root))


def payment_takings_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Takings per payment day as they were known at the end of each arrival day."""
    return ops.takings_as_of(parsed_payments(spark, root))


def payment_takings_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Forecast takings for the ``horizon`` days after the last payment day."""
    return ops.takings_forecast(parsed_payments(spark, root), horizon)


PAYMENTS_CTE = r"""
WITH pay_rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM payment_log
), pay_obj AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj
  FROM pay_rec
), pay_fields AS (
  SELECT *, CASE WHEN obj THEN json_extract_string(value, '$.date') END AS d,
            CASE WHEN obj THEN json_extract_string(value, '$.phoneNum') END AS p,
            CASE WHEN obj THEN json_extract_string(value, '$.money') END AS m,
            CASE WHEN obj THEN json_extract_string(value, '$.channel') END AS ch
  FROM pay_obj
), pay_parsed AS (
  SELECT *, CASE WHEN NOT obj THEN 'bad_json'
                 WHEN d IS NULL OR p IS NULL OR m IS NULL THEN 'missing_field'
                 WHEN length(d) < 10 THEN 'short_date'
                 WHEN NOT regexp_full_match(m, '-?[0-9]+') OR TRY_CAST(m AS BIGINT) IS NULL
                   THEN 'bad_amount' END AS reject_reason
  FROM pay_fields
), payments AS (
  SELECT topic, "partition", "offset", "timestamp", d AS paid_at, p AS phone,
         TRY_CAST(m AS BIGINT) AS money, substr(d, 1, 10) AS day, substr(d, 1, 7) AS month,
         ch AS channel
  FROM pay_parsed WHERE reject_reason IS NULL
)
"""

PAYMENT_LOG_PARSE_SQL = PAYMENTS_CTE + """
SELECT topic, "partition", "offset", "timestamp", value,
  CASE WHEN reject_reason IS NULL THEN d END AS paid_at,
  CASE WHEN reject_reason IS NULL THEN p END AS phone,
  CASE WHEN reject_reason IS NULL THEN TRY_CAST(m AS BIGINT) END AS money,
  reject_reason
FROM pay_parsed
"""

PAYMENT_TIME_BUCKETS_SQL = PAYMENTS_CTE + """
SELECT topic, "partition", "offset", paid_at, day, month FROM payments
"""

PAYMENT_DAILY_TOTAL_SQL = PAYMENTS_CTE + """
SELECT day, CAST(sum(money) AS BIGINT) AS total_money FROM payments GROUP BY day
"""

PAYMENT_PHONE_MONTH_TOTALS_SQL = PAYMENTS_CTE + """
SELECT phone, month, CAST(sum(money) AS BIGINT) AS total_money,
       CAST(count(*) AS BIGINT) AS payment_count
FROM payments GROUP BY phone, month
"""

PAYMENT_PHONE_MONTH_AVG_SQL = PAYMENTS_CTE + """
SELECT phone, month, CAST(sum(money) AS DOUBLE) / count(*) AS avg_money
FROM payments GROUP BY phone, month
"""

PAYMENT_CURRENT_AVG_SQL = PAYMENTS_CTE + """
, last_month AS (
  SELECT phone, arg_max(month, ("timestamp", "partition", "offset")) AS month
  FROM payments GROUP BY phone
)
SELECT l.phone, l.month, CAST(sum(p.money) AS DOUBLE) / count(*) AS avg_money
FROM last_month l JOIN payments p ON p.phone = l.phone AND p.month = l.month
GROUP BY l.phone, l.month
"""

PAYMENT_LATE_ARRIVALS_SQL = PAYMENTS_CTE + """
, dated AS (
  SELECT day, date_diff('day', TRY_CAST(day AS DATE), CAST("timestamp" AS DATE)) AS late
  FROM payments
  WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL
)
SELECT day, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(count(*) FILTER (WHERE late > 0) AS BIGINT) AS late_count,
       CAST(max(late) FILTER (WHERE late > 0) AS INTEGER) AS max_late_days
FROM dated GROUP BY day
"""

PAYMENT_TAKINGS_AS_OF_SQL = PAYMENTS_CTE + """
, pairs AS (
  SELECT day, CAST("timestamp" AS DATE) AS arrival_day, sum(money) AS added, count(*) AS n
  FROM payments GROUP BY 1, 2
)
SELECT day, arrival_day, CAST(added AS BIGINT) AS added_money,
       CAST(sum(added) OVER so_far AS BIGINT) AS known_money,
       CAST(sum(n) OVER so_far AS BIGINT) AS known_count
FROM pairs WINDOW so_far AS (PARTITION BY day ORDER BY arrival_day)
"""

PAYMENT_CHANNEL_DAILY_TOTALS_SQL = PAYMENTS_CTE + """
SELECT coalesce(channel, 'UNKNOWN') AS channel, day, CAST(sum(money) AS BIGINT) AS total_money,
       CAST(count(*) AS BIGINT) AS payment_count
FROM payments GROUP BY 1, 2
"""

PAYMENT_PHONE_SEGMENTS_SQL = PAYMENTS_CTE + """
, phones AS (
  SELECT phone, max(day) AS last_day, count(*) AS payment_count, CAST(sum(money) AS BIGINT) AS total_money
  FROM payments GROUP BY phone
)
SELECT phone, last_day, payment_count, total_money,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY payment_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_money) - 1) // count(*) OVER () AS INTEGER) AS money_score
FROM phones
"""
