"""Order jobs, one function per job, each taking ``(spark, root)`` where
``root`` is the folder holding the ``order_log`` and ``ip_ranges`` tables.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their names; tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import orders as ops
from tidemark.operators.parse import ORDER_FIELDS, parse_orders, records
from tidemark.plans.dims import updated_ranges
from tidemark.schemas import ENVELOPE_COLUMNS, IP_RANGES, ORDER_LOG
from tidemark.session import fresh_dir
from tidemark.sinks.kv import ClientStore, entries, keep_only, table_store
from tidemark.sinks.tables import KeyedTable
from tidemark.sources.dims import validated_ip_ranges
from tidemark.sources.tables import read_log, read_table


def parsed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order log row parsed, before de-duplication."""
    return parse_orders(read_log(spark, root, ORDER_LOG))


def ranges(spark: SparkSession, root: str) -> DataFrame:
    """The validated address ranges of the data folder."""
    return validated_ip_ranges(read_table(spark, root, IP_RANGES))


def order_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct order record, typed when valid, with its reject reason."""
    return records(parsed_orders(spark, root)).select(
        *ENVELOPE_COLUMNS, *ORDER_FIELDS, "reject_reason")


def order_ip_encode(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders with their numeric buyer address."""
    return ops.encoded_orders(parsed_orders(spark, root)).select(
        "topic", "partition", "offset", "ip", "ip_num")


def order_ip_range_join(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders with the province of the range holding their address."""
    return ops.located_orders(parsed_orders(spark, root), ranges(spark, root)).select(
        "topic", "partition", "offset", "ip_num", "province", "money")


def order_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """One row: the money of all valid orders (negative amounts included), 0 when none."""
    return ops.total_revenue(parsed_orders(spark, root))


def order_count_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per product, products compared as exact text."""
    return ops.count_by(parsed_orders(spark, root), "product")


def order_count_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per category, categories compared as exact text."""
    return ops.count_by(parsed_orders(spark, root), "category")


def order_revenue_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by the buyer's province; the flagship order metric."""
    return ops.revenue_by_province(ops.located_orders(parsed_orders(spark, root),
                                                      ranges(spark, root)))


def order_batch_preview(spark: SparkSession, root: str) -> DataFrame:
    """The ten valid orders with the smallest (partition, offset), in that order."""
    return ops.batch_preview(parsed_orders(spark, root))


def order_unmatched_ip_report(spark: SparkSession, root: str) -> DataFrame:
    """Count, money and distinct addresses of orders that could not be located, per reason."""
    return ops.unmatched_report(ops.located_orders(parsed_orders(spark, root),
                                                   ranges(spark, root), label=None))


def order_revenue_by_province_category(spark: SparkSession, root: str) -> DataFrame:
    """Order count and revenue per buyer province and category."""
    return ops.revenue_by_province_category(parsed_orders(spark, root), ranges(spark, root))


def order_daily_revenue_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per order day (yyyy-MM-dd) and buyer province."""
    return ops.daily_revenue_by_province(parsed_orders(spark, root), ranges(spark, root))


def order_revenue_restatement_job(spark: SparkSession, root: str,
                                  store: KeyedTable | ClientStore | None = None) -> DataFrame:
    """Restate province revenue for all past orders after a delivery of range corrections.

    Returns which revenue moved from which province to which, orders that stay
    included. The restated revenue per province replaces the hash ``城市`` in the store, and
    provinces left without orders are removed from it."""
    moves = ops.revenue_moves(parsed_orders(spark, root), updated_ranges(spark, root)).checkpoint()

    def province_entries(column: str) -> DataFrame:
        revenue = moves.groupBy(column).agg(F.sum("revenue").alias("revenue"))
        return entries(revenue, F.lit("城市"), F.col(column), F.col("revenue"))

    keep_only(store or table_store(spark, fresh_dir(spark, "kv-restated")), province_entries("new_province"),
              province_entries("old_province"), F.col("key") == "城市")
    return moves


class UnbalancedOrdersError(RuntimeError):
    """Order records, rejects and the province breakdown do not add up."""


def order_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation row; the run fails when it is not balanced."""
    check = ops.reconciliation(parsed_orders(spark, root), ranges(spark, root))
    row = check.first()
    if not row["balanced"]:
        raise UnbalancedOrdersError(f"order totals do not reconcile: {row.asDict()}")
    return spark.createDataFrame([row], check.schema)


def order_top_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """The ten most ordered products with their counts."""
    return ops.top_products(parsed_orders(spark, root))


def order_distinct_ips_by_province_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyer addresses per province."""
    return ops.distinct_ips_by_province(parsed_orders(spark, root), ranges(spark, root))


# DuckDB statements of the same results. ORDERS_CTE parses the log and the
# range file and locates every valid order.
ORDERS_CTE = r"""
WITH order_rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM order_log
), order_split AS (
  SELECT *, string_split(value, ' ') AS f FROM order_rec
), order_parsed AS (
  SELECT *,
    CASE WHEN len(f) < 5 THEN 'short_line'
         WHEN NOT regexp_full_match(f[5], '-?[0-9]+') OR TRY_CAST(f[5] AS BIGINT) IS NULL
           THEN 'bad_amount' END AS reject_reason
  FROM order_split
), orders AS (
  SELECT topic, "partition", "offset", f[1] AS order_date, f[2] AS ip, f[3] AS category,
         f[4] AS product, TRY_CAST(f[5] AS BIGINT) AS money
  FROM order_parsed WHERE reject_reason IS NULL
), range_lines AS (
  SELECT DISTINCT line, string_split(line, '|') AS f FROM ip_ranges
), ranges AS (
  SELECT TRY_CAST(f[3] AS BIGINT) AS ip_start, TRY_CAST(f[4] AS BIGINT) AS ip_end, f[7] AS province
  FROM range_lines
  WHERE len(f) >= 7 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
), octets AS (
  SELECT *, regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AS dotted,
         TRY_CAST(string_split(ip, '.')[1] AS BIGINT) AS o1,
         TRY_CAST(string_split(ip, '.')[2] AS BIGINT) AS o2,
         TRY_CAST(string_split(ip, '.')[3] AS BIGINT) AS o3,
         TRY_CAST(string_split(ip, '.')[4] AS BIGINT) AS o4
  FROM orders
), encoded AS (
  SELECT * EXCLUDE (dotted, o1, o2, o3, o4),
    CASE WHEN dotted AND greatest(o1, o2, o3, o4) <= 255
         THEN o1 * 16777216 + o2 * 65536 + o3 * 256 + o4 END AS ip_num
  FROM octets
), located AS (
  SELECT e.*, coalesce(r.province, 'UNKNOWN') AS province
  FROM encoded e LEFT JOIN ranges r ON e.ip_num BETWEEN r.ip_start AND r.ip_end
)
"""

ORDER_LOG_PARSE_SQL = ORDERS_CTE + r"""
SELECT topic, "partition", "offset", "timestamp", value,
  CASE WHEN reject_reason IS NULL THEN f[1] END AS order_date,
  CASE WHEN reject_reason IS NULL THEN f[2] END AS ip,
  CASE WHEN reject_reason IS NULL THEN f[3] END AS category,
  CASE WHEN reject_reason IS NULL THEN f[4] END AS product,
  CASE WHEN reject_reason IS NULL THEN TRY_CAST(f[5] AS BIGINT) END AS money,
  reject_reason
FROM order_parsed
"""

ORDER_IP_ENCODE_SQL = ORDERS_CTE + """
SELECT topic, "partition", "offset", ip, ip_num FROM encoded
"""

ORDER_IP_RANGE_JOIN_SQL = ORDERS_CTE + """
SELECT topic, "partition", "offset", ip_num, province, money FROM located
"""

ORDER_TOTAL_REVENUE_SQL = ORDERS_CTE + """
SELECT CAST(coalesce(sum(money), 0) AS BIGINT) AS revenue FROM orders
"""

ORDER_COUNT_BY_PRODUCT_SQL = ORDERS_CTE + """
SELECT product, CAST(count(*) AS BIGINT) AS order_count FROM orders GROUP BY product
"""

ORDER_COUNT_BY_CATEGORY_SQL = ORDERS_CTE + """
SELECT category, CAST(count(*) AS BIGINT) AS order_count FROM orders GROUP BY category
"""

ORDER_REVENUE_BY_PROVINCE_SQL = ORDERS_CTE + """
SELECT province, CAST(sum(money) AS BIGINT) AS revenue FROM located GROUP BY province
"""

ORDER_BATCH_PREVIEW_SQL = ORDERS_CTE + """
SELECT "partition", "offset", ip, money FROM orders ORDER BY "partition", "offset" LIMIT 10
"""

ORDER_UNMATCHED_IP_REPORT_SQL = ORDERS_CTE + """
SELECT CASE WHEN ip_num IS NULL THEN 'invalid_ip' ELSE 'no_range' END AS reason,
       CAST(count(*) AS BIGINT) AS order_count, CAST(sum(money) AS BIGINT) AS revenue,
       CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ips
FROM located WHERE ip_num IS NULL OR province = 'UNKNOWN' GROUP BY 1
"""

ORDER_REVENUE_BY_PROVINCE_CATEGORY_SQL = ORDERS_CTE + """
SELECT province, category, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(money) AS BIGINT) AS revenue
FROM located GROUP BY province, category
"""

ORDER_REVENUE_RECONCILIATION_SQL = ORDERS_CTE + """
, c AS (
  SELECT CAST(count(*) AS BIGINT) AS records,
         CAST(count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT) AS valid_orders,
         CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT) AS rejected_orders
  FROM order_parsed
), r AS (SELECT CAST(coalesce(sum(money), 0) AS BIGINT) AS revenue FROM orders),
p AS (
  SELECT CAST(coalesce(sum(money), 0) AS BIGINT) AS province_revenue,
         CAST(coalesce(sum(money) FILTER (WHERE province = 'UNKNOWN'), 0) AS BIGINT) AS unknown_revenue
  FROM located
)
SELECT records, valid_orders, rejected_orders, revenue, province_revenue, unknown_revenue,
       (valid_orders + rejected_orders = records) AND (province_revenue = revenue) AS balanced
FROM c, r, p
"""

ORDER_DAILY_REVENUE_BY_PROVINCE_SQL = ORDERS_CTE + r"""
SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{8}')
            THEN substr(order_date, 1, 4) || '-' || substr(order_date, 5, 2) || '-' || substr(order_date, 7, 2)
            ELSE order_date END AS order_day,
       province, CAST(count(*) AS BIGINT) AS order_count, CAST(sum(money) AS BIGINT) AS revenue
FROM located GROUP BY 1, 2
"""
