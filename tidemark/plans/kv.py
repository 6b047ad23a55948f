"""Batch publication of metrics and dimensions as key-value entries.

The store receives ``(key, field, value)`` rows with absolute values, so
publishing the same data again leaves it unchanged. Values are text, as a
key-value store keeps them: whole numbers in plain decimal, means as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import recharges as recharge_ops
from tidemark.operators.enrich import locate_by_range, with_ip_num
from tidemark.operators.parse import valid
from tidemark.plans.dims import ip_range_dim, ip_range_entries, province_dim, province_entries
from tidemark.plans.orders import parsed_orders, ranges
from tidemark.plans.payments import parsed_payments
from tidemark.plans.recharges import parsed_recharges
from tidemark.session import fresh_dir, workspace
from tidemark.sinks.kv import entries, table_store
from tidemark.streaming import metrics

KV_TEXT = "key string, field string, value string"
KPI_FIELDS = [("orderSum", "order_count"), ("Vorder", "success_count"),
              ("Forder", "fail_count"), ("money", "success_money")]


def order_rollup(parsed: DataFrame, ranges: DataFrame, *by: str) -> DataFrame:
    """Orders and revenue per product and province, and per value of the columns ``by``."""
    orders = with_ip_num(valid(parsed, "ip", "money", "product", *by))
    return (locate_by_range(orders, ranges).groupBy("product", "province", *by)
            .agg(F.sum("money").alias("revenue"), F.count("*").alias("order_count")))


def payment_rollup(parsed: DataFrame, *by: str) -> DataFrame:
    """Payment totals per day, per phone and month, and per phone."""
    return metrics.payment_stats(valid(parsed, "timestamp", "paid_at", "phone", "money", *by), *by)


def recharge_rollup(parsed: DataFrame, *by: str) -> DataFrame:
    """Request counters per minute."""
    return recharge_ops.kpis(parsed, "minute", *by)


def total(column: str) -> Column:
    """The sum of a column, 0 when there are no rows."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def order_entries(rollup: DataFrame, value_type: str) -> DataFrame:
    """Revenue (``总额``), orders per product and revenue per province (``城市``)."""
    products = rollup.groupBy("product").agg(total("order_count"))
    provinces = rollup.groupBy("province").agg(total("revenue"))
    return (entries(rollup.agg(total("revenue")), F.lit("总额"), F.lit(""), F.col("revenue"), value_type)
            .unionByName(entries(products, F.col("product"), F.lit(""), F.col("order_count"), value_type))
            .unionByName(entries(provinces, F.lit("城市"), F.col("province"), F.col("revenue"), value_type)))


def recharge_entries(minutes: DataFrame, value_type: str) -> DataFrame:
    """All-time counters (``orderwithAll:<field>``) and per-minute hashes."""
    overall = minutes.agg(*[total(column) for _, column in KPI_FIELDS])
    out = None
    for name, column in KPI_FIELDS:
        part = (entries(overall, F.lit(f"orderwithAll:{name}"), F.lit(""), F.col(column), value_type)
                .unionByName(entries(minutes, F.concat(F.lit("orderwithMin:"), F.col("minute")),
                                     F.lit(name), F.col(column), value_type)))
        out = part if out is None else out.unionByName(part)
    return out


def metric_entries(orders: DataFrame, payments: DataFrame, recharges: DataFrame, ranges: DataFrame,
                   value_type: str = "double", without: str | None = None) -> DataFrame:
    """The store entries of all metrics over the given parsed records.

    Each log is read once, into a small rollup kept in the checkpoint folder
    from which all of its entries are made. If ``without`` names a true-or-false column of
    the records, the entries are given twice: over all records (``complete`` is true) and
    over those where that column is false."""
    workspace(orders.sparkSession)
    by = [without] if without else []
    rollups = [order_rollup(orders, ranges, *by).checkpoint(), payment_rollup(payments, *by).checkpoint(),
               recharge_rollup(recharges, *by).checkpoint()]

    def found(orders: DataFrame, payments: DataFrame, minutes: DataFrame) -> DataFrame:
        return (order_entries(orders, value_type).unionByName(metrics.payment_entries(payments, value_type))
                .unionByName(recharge_entries(minutes, value_type)))

    if without is None:
        return found(*rollups)
    minutes = rollups[2].groupBy("minute").agg(*[total(column) for _, column in KPI_FIELDS])
    complete = found(rollups[0], metrics.merged_payment_stats(rollups[1]), minutes)
    rest = found(*[rollup.where(~F.col(without)) for rollup in rollups])
    return complete.withColumn("complete", F.lit(True)).unionByName(rest.withColumn("complete", F.lit(False)))


def kv_counter_sink(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Publish the metrics of all three logs to one key-value store."""
    store = table_store(spark, store_path or fresh_dir(spark, "kv-metrics"))
    store.upsert(metric_entries(parsed_orders(spark, root), parsed_payments(spark, root), parsed_recharges(spark, root),
                                ranges(spark, root), "string"))
    return store.read(KV_TEXT)


def kv_dim_export(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Publish both dimensions to one key-value store; the range file is
    validated first, so an invalid file writes nothing."""
    store = table_store(spark, store_path or fresh_dir(spark, "kv-dims"))
    store.upsert(ip_range_entries(ip_range_dim(spark, root))
                 .unionByName(province_entries(province_dim(spark, root))))
    return store.read(KV_TEXT)
