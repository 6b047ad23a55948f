"""Report-table jobs: merging fresh hourly figures into the report table,
replacing the top-ten table, and reading the hourly table back by day.

The report tables are kept as file tables in the work folder here; the same
semantics against a relational database are in :mod:`tidemark.sinks.jdbc`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.recharges import recharge_hourly_success, recharge_top10_by_success_rate
from tidemark.schemas import HOURLY_MONEY_REPORT
from tidemark.session import fresh_dir
from tidemark.sinks.tables import KeyedTable, VersionedTable
from tidemark.sources.tables import read_table


def stamped(fresh: DataFrame) -> DataFrame:
    """Fresh hourly figures with the time of the write as ``updated_at``."""
    return fresh.select("hour", "success_money", "success_count",
                        F.localtimestamp().alias("updated_at"))


def jdbc_upsert_sink(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge the hourly success figures of the recharge log into the hourly
    report table by hour: fresh hours take the fresh absolute values and a new
    ``updated_at``, other hours keep every column; merging again gives the
    same table. A new table starts as a copy of the existing report."""
    table = KeyedTable(spark, table_path or fresh_dir(spark, "hourly-report"), ["hour"])
    if not table.exists():
        table.upsert(read_table(spark, root, HOURLY_MONEY_REPORT))
    table.upsert(stamped(recharge_hourly_success(spark, root)))
    return table.read()


def jdbc_replace_sink(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Replace the top-ten table with the current success-rate ranking in one
    write; readers see the previous or the new ranking, never a mix."""
    table = VersionedTable(spark, table_path or fresh_dir(spark, "top10-report"))
    table.replace(recharge_top10_by_success_rate(spark, root))
    return table.read()


def jdbc_scan(spark: SparkSession, root: str, day: str = "20240601") -> DataFrame:
    """Hourly report rows of one day (``yyyyMMdd``), the prefix filter pushed
    into the scan."""
    return read_table(spark, root, HOURLY_MONEY_REPORT).where(F.col("hour").startswith(day))


JDBC_SCAN_SQL = """
SELECT hour, success_money, success_count, updated_at FROM hourly_money_report
WHERE starts_with(hour, '20240601')
"""
