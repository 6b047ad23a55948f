"""Dimension jobs: typed address ranges and province dictionary, their
validation reports, and the batch loads into the key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import IP_RANGE_UPDATES, IP_RANGES, PROVINCE_CODES
from tidemark.session import fresh_dir
from tidemark.sinks.kv import ClientStore, entries, keep_only, table_store
from tidemark.sinks.tables import KeyedTable
from tidemark.sources import dims
from tidemark.sources.tables import read_table

KV_SCHEMA = "key string, field string, value string"


def ip_range_dim(spark: SparkSession, root: str) -> DataFrame:
    """Validated ranges; raises when any is inverted, out of bounds or overlapping."""
    return dims.validated_ip_ranges(read_table(spark, root, IP_RANGES))


def ip_range_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every problem line of the range file with the kind of problem."""
    return dims.ip_range_problems(read_table(spark, root, IP_RANGES))


def ip_range_coalesce(spark: SparkSession, root: str) -> DataFrame:
    """Touching ranges of the same province merged into maximal blocks."""
    return dims.coalesce_ranges(ip_range_dim(spark, root))


def province_dim(spark: SparkSession, root: str) -> DataFrame:
    """The province dictionary, one name (the greatest) per code."""
    return dims.province_dim(read_table(spark, root, PROVINCE_CODES))


def province_dim_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes with several names, the sorted names and the one kept."""
    return dims.province_conflicts(read_table(spark, root, PROVINCE_CODES))


def ip_range_entries(ranges: DataFrame) -> DataFrame:
    """One entry per range: key ``city:<start>:<end>``, empty field, the province."""
    key = F.concat(F.lit("city:"), F.col("ip_start").cast("string"), F.lit(":"),
                   F.col("ip_end").cast("string"))
    return entries(ranges, key, F.lit(""), F.col("province"), "string")


def province_entries(provinces: DataFrame) -> DataFrame:
    """The dictionary as one hash ``citydir``: code -> name."""
    return entries(provinces, F.lit("citydir"), F.col("province_code"), F.col("province"),
                   "string")


def ip_range_load_job(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Validate the range file, then write one entry per range to the store.

    Validation runs first, so an invalid file writes nothing. Rerunning writes
    the same entries. Returns the store contents.
    """
    store = table_store(spark, store_path or fresh_dir(spark, "kv-ranges"))
    store.upsert(ip_range_entries(ip_range_dim(spark, root)))
    return store.read(KV_SCHEMA)


def updated_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The validated ranges with the delivered corrections laid over them, as
    stretches with their old and new province. Kept as a snapshot for several uses."""
    updates = dims.usable_updates(read_table(spark, root, IP_RANGE_UPDATES))
    return dims.overlay_ranges(ip_range_dim(spark, root), updates).checkpoint()


def ip_range_update_job(spark: SparkSession, root: str, store: KeyedTable | ClientStore | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Apply a delivery of overlapping corrections to the address ranges.

    Where corrections overlap, the narrowest one holds. The new ranges are maximal blocks
    of one province; they replace the range entries of the store, and entries of
    ranges that no longer exist are removed. Lines of the delivery that cannot be used are
    written to ``quarantine_path`` with their problem. Returns the new ranges."""
    delivery = read_table(spark, root, IP_RANGE_UPDATES)
    dims.line_problems(delivery).write.mode("overwrite").parquet(quarantine_path or fresh_dir(spark, "range-quarantine"))
    blocks = dims.coalesce_ranges(updated_ranges(spark, root).select("ip_start", "ip_end", "province")).select(
        F.col("block_start").alias("ip_start"), F.col("block_end").alias("ip_end"), "province").checkpoint()
    keep_only(store or table_store(spark, fresh_dir(spark, "kv-ranges")), ip_range_entries(blocks),
              ip_range_entries(ip_range_dim(spark, root)), F.col("key").startswith("city:"))
    return blocks


def province_dict_load_job(spark: SparkSession, root: str,
                           store_path: str | None = None) -> DataFrame:
    """Write the dictionary (one name per code) to the store as one hash."""
    store = table_store(spark, store_path or fresh_dir(spark, "kv-provinces"))
    store.upsert(province_entries(province_dim(spark, root)))
    return store.read(KV_SCHEMA)


PROVINCE_CTE = """
WITH pf AS (SELECT string_split(line, ' ') AS f FROM province_codes),
entries AS (SELECT f[1] AS province_code, f[2] AS province FROM pf WHERE len(f) >= 2 AND f[1] <> '')
"""

PROVINCE_DIM_SQL = PROVINCE_CTE + """
SELECT province_code, max(province) AS province FROM entries GROUP BY province_code
"""

PROVINCE_DIM_CONFLICTS_SQL = PROVINCE_CTE + """
SELECT province_code, list_sort(list(DISTINCT province)) AS names, max(province) AS kept
FROM entries GROUP BY province_code HAVING count(DISTINCT province) >= 2
"""

RANGES_CTE = """
WITH range_lines AS (SELECT DISTINCT line, string_split(line, '|') AS f FROM ip_ranges),
ranges AS (
  SELECT TRY_CAST(f[3] AS BIGINT) AS ip_start, TRY_CAST(f[4] AS BIGINT) AS ip_end, f[7] AS province
  FROM range_lines
  WHERE len(f) >= 7 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
)
"""

IP_RANGE_DIM_SQL = RANGES_CTE + "SELECT ip_start, ip_end, province FROM ranges"

IP_RANGE_LOAD_JOB_SQL = RANGES_CTE + """
SELECT 'city:' || CAST(ip_start AS VARCHAR) || ':' || CAST(ip_end AS VARCHAR) AS key,
       '' AS field, province AS value
FROM ranges
"""

PROVINCE_DICT_LOAD_JOB_SQL = PROVINCE_CTE + """
SELECT 'citydir' AS key, province_code AS field, max(province) AS value
FROM entries GROUP BY province_code
"""

IP_RANGE_COALESCE_SQL = RANGES_CTE + """
, ordered AS (
  SELECT *, lag(ip_end) OVER (ORDER BY ip_start) AS prev_end,
            lag(province) OVER (ORDER BY ip_start) AS prev_province
  FROM ranges
), flagged AS (
  SELECT *, sum(CASE WHEN prev_end IS NOT NULL AND ip_start = prev_end + 1
                      AND province = prev_province THEN 0 ELSE 1 END)
            OVER (ORDER BY ip_start ROWS UNBOUNDED PRECEDING) AS block
  FROM ordered
)
SELECT min(ip_start) AS block_start, max(ip_end) AS block_end, any_value(province) AS province,
       CAST(count(*) AS BIGINT) AS range_count
FROM flagged GROUP BY block
"""
