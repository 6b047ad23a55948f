"""Recharge jobs, one function per job, each taking ``(spark, root)`` where
``root`` holds the ``recharge_log`` and ``province_codes`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import recharges as ops
from tidemark.operators.enrich import locate_by_code
from tidemark.operators.parse import RECHARGE_FIELDS, parse_recharges, records, valid
from tidemark.schemas import ENVELOPE_COLUMNS, PROVINCE_CODES, RECHARGE_LOG
from tidemark.session import workspace
from tidemark.sources.dims import province_dim
from tidemark.sources.tables import read_log, read_table


def parsed_recharges(spark: SparkSession, root: str) -> DataFrame:
    """Every recharge log row parsed, before de-duplication."""
    return parse_recharges(read_log(spark, root, RECHARGE_LOG))


def provinces(spark: SparkSession, root: str) -> DataFrame:
    """The province dictionary of the data folder, one name per code."""
    return province_dim(read_table(spark, root, PROVINCE_CODES))


def recharge_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct recharge record, typed when valid, with its reject reason."""
    return records(parsed_recharges(spark, root)).select(
        *ENVELOPE_COLUMNS, *RECHARGE_FIELDS, "reject_reason")


def recharge_outage_report(spark: SparkSession, root: str, least_failures: int = 5) -> DataFrame:
    """Recharge outages per province: unbroken runs of failed requests with their start,
    end, recovery and the money that failed."""
    workspace(spark)
    return ops.outages(parsed_recharges(spark, root), provinces(spark, root), least_failures)


def recharge_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Valid recharge records with their day, hour and minute labels."""
    return ops.with_buckets(valid(parsed_recharges(spark, root), "log_time")).select(
        "topic", "partition", "offset", "log_time", "day", "hour", "minute")


def recharge_request_filter(spark: SparkSession, root: str) -> DataFrame:
    """Valid recharge requests with their typed columns."""
    return ops.typed_requests(parsed_recharges(spark, root))


def recharge_outcome_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every valid recharge record flagged as request, success or failure."""
    return ops.with_flags(valid(parsed_recharges(spark, root), "service", "result_code")).select(
        "topic", "partition", "offset", "service", "result_code", "is_request", "ok", "failed")


def recharge_province_join(spark: SparkSession, root: str) -> DataFrame:
    """Every valid recharge record with its province name (UNKNOWN when not found)."""
    recs = valid(parsed_recharges(spark, root), "province_code")
    return locate_by_code(recs, provinces(spark, root)).select(
        "topic", "partition", "offset", "province_code", "province")


def recharge_overall_kpis(spark: SparkSession, root: str) -> DataFrame:
    """All-time request, success, failure and money counters."""
    return ops.kpis(parsed_recharges(spark, root))


def recharge_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Request, success, failure and money counters per day."""
    return ops.kpis(parsed_recharges(spark, root), "day")


def recharge_minute_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Request, success, failure and money counters per minute."""
    return ops.kpis(parsed_recharges(spark, root), "minute")


def recharge_hourly_success(spark: SparkSession, root: str) -> DataFrame:
    """Money and number of successful requests per hour."""
    return ops.hourly_success(parsed_recharges(spark, root))


def recharge_province_daily_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests per province and day."""
    return ops.province_failures(parsed_recharges(spark, root), provinces(spark, root), "day")


def recharge_province_hourly_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests per province and hour."""
    return ops.province_failures(parsed_recharges(spark, root), provinces(spark, root), "hour")


def recharge_province_minute_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Request counters per province and minute."""
    return ops.province_minute_kpis(parsed_recharges(spark, root), provinces(spark, root))


def recharge_province_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Records of every service, and successes, per province and day."""
    return ops.province_daily_volume(parsed_recharges(spark, root), provinces(spark, root))


def recharge_top10_by_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """The ten province-days with the highest success rate."""
    return ops.top_by_success_rate(recharge_province_daily_volume(spark, root))


def recharge_top10_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """The ten provinces with most requests and their success percentage."""
    return ops.top_by_volume(parsed_recharges(spark, root), provinces(spark, root))


def recharge_kpi_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day, whether minute counters and outcomes add up to the requests."""
    return ops.kpi_reconciliation(parsed_recharges(spark, root))


def recharge_failure_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Province-hours whose failure rate is abnormal for their province."""
    return ops.failure_anomalies(parsed_recharges(spark, root), provinces(spark, root))


RECHARGES_CTE = r"""
WITH rc_rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM recharge_log
), rc_obj AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj
  FROM rc_rec
), rc_fields AS (
  SELECT *, CASE WHEN obj THEN json_extract_string(value, '$.logOutTime') END AS lt,
            CASE WHEN obj THEN json_extract_string(value, '$.serviceName') END AS sv,
            CASE WHEN obj THEN json_extract_string(value, '$.bussinessRst') END AS rs,
            CASE WHEN obj THEN json_extract_string(value, '$.provinceCode') END AS pc,
            CASE WHEN obj THEN json_extract_string(value, '$.chargefee') END AS fe
  FROM rc_obj
), rc_parsed AS (
  SELECT *, CASE WHEN NOT obj THEN 'bad_json'
                 WHEN lt IS NULL OR sv IS NULL OR fe IS NULL
                      OR (sv = 'sendRechargeReq' AND rs IS NULL) THEN 'missing_field'
                 WHEN length(lt) < 12 THEN 'short_time'
                 WHEN NOT regexp_full_match(fe, '-?[0-9]+') OR TRY_CAST(fe AS BIGINT) IS NULL
                   THEN 'bad_amount' END AS reject_reason
  FROM rc_fields
), recharges AS (
  SELECT topic, "partition", "offset", lt AS log_time, sv AS service, rs AS result_code,
         pc AS province_code, TRY_CAST(fe AS BIGINT) AS fee,
         substr(lt, 1, 8) AS day, substr(lt, 1, 10) AS hour, substr(lt, 1, 12) AS minute,
         coalesce(sv = 'sendRechargeReq', false) AS is_request,
         coalesce(sv = 'sendRechargeReq' AND rs = '0000', false) AS ok,
         coalesce(sv = 'sendRechargeReq' AND NOT (rs = '0000'), false) AS failed
  FROM rc_parsed WHERE reject_reason IS NULL
), pf AS (SELECT string_split(line, ' ') AS f FROM province_codes),
dict AS (
  SELECT f[1] AS province_code, max(f[2]) AS province FROM pf
  WHERE len(f) >= 2 AND f[1] <> '' GROUP BY f[1]
), located AS (
  SELECT r.*, coalesce(d.province, 'UNKNOWN') AS province
  FROM recharges r LEFT JOIN dict d ON r.province_code = d.province_code
), requests AS (SELECT * FROM recharges WHERE is_request)
"""

KPIS_SQL = """CAST(count(*) AS BIGINT) AS order_count,
  CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS success_count,
  CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS fail_count,
  CAST(coalesce(sum(fee) FILTER (WHERE ok), 0) AS BIGINT) AS success_money"""

RECHARGE_LOG_PARSE_SQL = RECHARGES_CTE + """
SELECT topic, "partition", "offset", "timestamp", value,
  CASE WHEN reject_reason IS NULL THEN lt END AS log_time,
  CASE WHEN reject_reason IS NULL THEN sv END AS service,
  CASE WHEN reject_reason IS NULL THEN rs END AS result_code,
  CASE WHEN reject_reason IS NULL THEN pc END AS province_code,
  CASE WHEN reject_reason IS NULL THEN TRY_CAST(fe AS BIGINT) END AS fee,
  reject_reason
FROM rc_parsed
"""

RECHARGE_TIME_BUCKETS_SQL = RECHARGES_CTE + """
SELECT topic, "partition", "offset", log_time, day, hour, minute FROM recharges
"""

RECHARGE_REQUEST_FILTER_SQL = RECHARGES_CTE + """
SELECT topic, "partition", "offset", log_time, service, result_code, province_code, fee
FROM requests
"""

RECHARGE_OUTCOME_FLAGS_SQL = RECHARGES_CTE + """
SELECT topic, "partition", "offset", service, result_code, is_request, ok, failed FROM recharges
"""

RECHARGE_PROVINCE_JOIN_SQL = RECHARGES_CTE + """
SELECT topic, "partition", "offset", province_code, province FROM located
"""

RECHARGE_OVERALL_KPIS_SQL = RECHARGES_CTE + f"SELECT {KPIS_SQL} FROM requests"

RECHARGE_DAILY_KPIS_SQL = RECHARGES_CTE + f"SELECT day, {KPIS_SQL} FROM requests GROUP BY day"

RECHARGE_MINUTE_KPIS_SQL = RECHARGES_CTE + (
    f"SELECT minute, {KPIS_SQL} FROM requests GROUP BY minute")

RECHARGE_HOURLY_SUCCESS_SQL = RECHARGES_CTE + """
SELECT hour, CAST(sum(fee) AS BIGINT) AS success_money, CAST(count(*) AS BIGINT) AS success_count
FROM recharges WHERE ok GROUP BY hour
"""

RECHARGE_PROVINCE_DAILY_FAILURES_SQL = RECHARGES_CTE + """
SELECT province, day, CAST(count(*) AS BIGINT) AS fail_count
FROM located WHERE failed GROUP BY province, day
"""

RECHARGE_PROVINCE_HOURLY_FAILURES_SQL = RECHARGES_CTE + """
SELECT province, hour, CAST(count(*) AS BIGINT) AS fail_count
FROM located WHERE failed GROUP BY province, hour
"""

VOLUME_SQL = """
SELECT province, day, CAST(count(*) AS BIGINT) AS record_count,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS success_count
FROM located GROUP BY province, day
"""

RECHARGE_PROVINCE_DAILY_VOLUME_SQL = RECHARGES_CTE + VOLUME_SQL

RECHARGE_TOP10_BY_SUCCESS_RATE_SQL = RECHARGES_CTE + f"""
, volume AS ({VOLUME_SQL})
SELECT province, day, CAST(success_count AS DOUBLE) / record_count AS success_rate
FROM volume ORDER BY success_rate DESC, province, day LIMIT 10
"""

RECHARGE_TOP10_BY_VOLUME_SQL = RECHARGES_CTE + """
, per AS (
  SELECT province, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS s
  FROM located WHERE is_request GROUP BY province
)
SELECT province, n AS order_count, CAST((2000 * s + n) // (2 * n) AS DOUBLE) / 10 AS success_pct
FROM per ORDER BY n DESC, province LIMIT 10
"""

RECHARGE_KPI_RECONCILIATION_SQL = RECHARGES_CTE + f"""
, d AS (SELECT day, {KPIS_SQL} FROM requests GROUP BY day),
m AS (SELECT substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS n FROM requests GROUP BY 1)
SELECT d.day, d.order_count, CAST(coalesce(m.n, 0) AS BIGINT) AS minute_order_sum,
       d.success_count + d.fail_count AS outcome_sum,
       coalesce(m.n, 0) = d.order_count AND d.success_count + d.fail_count = d.order_count
         AS balanced
FROM d LEFT JOIN m ON d.day = m.day
"""

RECHARGE_PROVINCE_MINUTE_KPIS_SQL = RECHARGES_CTE + f"""
SELECT province, minute, {KPIS_SQL} FROM located WHERE is_request GROUP BY province, minute
"""

RECHARGE_OUTAGE_REPORT_SQL = RECHARGES_CTE + """
, asked AS (
  SELECT l.*, r."timestamp" FROM located l JOIN rc_rec r USING (topic, "partition", "offset") WHERE is_request
), marked AS (
  SELECT *, lead(log_time) OVER w AS next_time,
         count(*) FILTER (WHERE ok) OVER (w ROWS UNBOUNDED PRECEDING) AS run
  FROM asked WINDOW w AS (PARTITION BY province ORDER BY log_time, "timestamp", topic, "partition", "offset")
), runs AS (
  SELECT province, run, min(log_time) AS started_at, max(log_time) AS ended_at, count(*) AS failed_count,
         CAST(sum(fee) AS BIGINT) AS failed_money,
         arg_max_null(next_time, struct_pack(a := log_time, b := "timestamp", c := topic, d := "partition", e := "offset")) AS recovered_at
  FROM marked WHERE failed GROUP BY province, run HAVING count(*) >= 5
)
SELECT province, row_number() OVER (PARTITION BY province ORDER BY run) AS outage_no, started_at, ended_at, failed_count,
       failed_money, recovered_at
FROM runs
"""
