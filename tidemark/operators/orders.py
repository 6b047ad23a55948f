"""Order metrics: revenue, counts per product and category, revenue by the
buyer's province, unmatched addresses and reconciliation.

Inputs are parsed order rows (see :func:`tidemark.operators.parse.parse_orders`);
every function de-duplicates records itself, carrying only the columns it
needs through that shuffle. Aggregates are hash aggregates with map-side
partial aggregation, so a hot product or a gateway address pre-aggregates
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.enrich import locate_by_range, with_ip_num
from tidemark.operators.parse import valid
from tidemark.schemas import UNKNOWN
from tidemark.sources.tables import distinct_records


def encoded_orders(parsed: DataFrame) -> DataFrame:
    """Valid orders with their numeric address (null when invalid)."""
    return with_ip_num(valid(parsed, "ip", "money"))


def located_orders(parsed: DataFrame, ranges: DataFrame, **join_options) -> DataFrame:
    """Valid orders with ``ip_num`` and the province holding it."""
    return locate_by_range(encoded_orders(parsed), ranges, **join_options)


def total_revenue(parsed: DataFrame) -> DataFrame:
    """One row: the money of all valid orders, 0 when there are none."""
    return valid(parsed, "money").agg(
        F.coalesce(F.sum("money"), F.lit(0)).cast("bigint").alias("revenue"))


def count_by(parsed: DataFrame, column: str) -> DataFrame:
    """Valid orders per exact text of ``column`` (product or category)."""
    return (valid(parsed, column).groupBy(column)
            .agg(F.count("*").alias("order_count")))


def revenue_by_province(located: DataFrame) -> DataFrame:
    """Revenue per province of located orders."""
    return located.groupBy("province").agg(F.sum("money").alias("revenue"))


def revenue_moves(parsed: DataFrame, stretches: DataFrame) -> DataFrame:
    """Order count and revenue per old and new province.

    ``stretches`` are disjoint address ranges with the province of both versions, so
    one join locates an order in both."""
    both = ("old_province", "province")
    located = locate_by_range(encoded_orders(parsed), stretches, columns=both)
    return (located.groupBy("old_province", F.col("province").alias("new_province"))
            .agg(F.count("*").alias("order_count"), F.sum("money").alias("revenue")))


def revenue_by_province_category(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Order count and revenue per province and category."""
    orders = locate_by_range(with_ip_num(valid(parsed, "ip", "money", "category")), ranges)
    return (orders.groupBy("province", "category")
            .agg(F.count("*").alias("order_count"), F.sum("money").alias("revenue")))


def order_day(text) -> F.Column:
    """The order date as ``yyyy-MM-dd``: an 8-digit ``yyyyMMdd`` label gets its
    dashes, any other text is kept as it is."""
    return F.when(text.rlike(r"^[0-9]{8}\z"),
                  F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2),
                              F.substring(text, 7, 2))).otherwise(text)


def daily_revenue_by_province(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Order count and revenue per order day and buyer province."""
    orders = with_ip_num(valid(parsed, "ip", "money", "order_date"))
    located = locate_by_range(orders, ranges).withColumn("order_day", order_day(F.col("order_date")))
    return (located.groupBy("order_day", "province")
            .agg(F.count("*").alias("order_count"), F.sum("money").alias("revenue")))


def batch_preview(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` valid orders with the smallest (partition, offset)."""
    return (valid(parsed, "ip", "money").orderBy("partition", "offset").limit(n)
            .select("partition", "offset", "ip", "money"))


def unmatched_report(located: DataFrame) -> DataFrame:
    """Orders that could not be located: ``invalid_ip`` when the address text
    is not IPv4, ``no_range`` when no range holds it (``province`` is null)."""
    unmatched = located.where(F.col("ip_num").isNull() | F.col("province").isNull())
    reason = F.when(F.col("ip_num").isNull(), F.lit("invalid_ip")).otherwise(F.lit("no_range"))
    return (unmatched.withColumn("reason", reason).groupBy("reason")
            .agg(F.count("*").alias("order_count"), F.sum("money").alias("revenue"),
                 F.count_distinct("ip").alias("distinct_ips")))


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side, via a union and
    one aggregate (no join)."""
    names = [c for f in frames for c in f.columns]
    aligned = [f.select(*[F.col(c) if c in f.columns
                          else F.lit(None).cast(_type_of(frames, c)).alias(c) for c in names])
               for f in frames]
    union = aligned[0]
    for f in aligned[1:]:
        union = union.unionByName(f)
    return union.agg(*[F.max(c).alias(c) for c in names])


def _type_of(frames, name):
    for f in frames:
        if name in f.columns:
            return f.schema[name].dataType
    raise KeyError(name)


def reconciliation(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row checking that valid plus rejected records equal all records and
    that the province breakdown adds up to total revenue.

    Records are de-duplicated once; the located valid orders come from the
    same de-duplicated rows, so the check compares like with like.
    """
    deduped = distinct_records(parsed, "ip", "money", "reject_reason")
    counts = deduped.agg(
        F.count("*").alias("records"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid_orders"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_orders"),
        F.coalesce(F.sum(F.when(F.col("reject_reason").isNull(), F.col("money"))),
                   F.lit(0)).cast("bigint").alias("revenue"))
    located = locate_by_range(with_ip_num(deduped), ranges)  # rejects carry no money
    by_province = revenue_by_province(located).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("province_revenue"),
        F.coalesce(F.sum(F.when(F.col("province") == UNKNOWN, F.col("revenue"))),
                   F.lit(0)).cast("bigint").alias("unknown_revenue"))
    both = merge_single_rows(counts, by_province)
    return both.withColumn("balanced", (F.col("valid_orders") + F.col("rejected_orders")
                                        == F.col("records"))
                           & (F.col("province_revenue") == F.col("revenue")))


def top_products(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most ordered products with their counts.

    Counting is exact: a hash aggregate whose memory is bounded per task (it
    spills), followed by a top-n that keeps ``n`` rows per partition. The
    estimate is therefore the exact count. Ties rank by product text.
    """
    return (count_by(parsed, "product").orderBy(F.desc("order_count"), "product").limit(n)
            .select("product", F.col("order_count").alias("est_count")))


def distinct_ips_by_province(parsed: DataFrame, ranges: DataFrame,
                             rsd: float = 0.01) -> DataFrame:
    """Approximate distinct address texts per province (HyperLogLog++).

    Distinct counts do not change under copies, so records are not
    de-duplicated here; the sketch is merged map-side per province. The record
    key rides along only to salt a shuffled range join, should the range table
    be too large to broadcast.
    """
    orders = parsed.where(F.col("reject_reason").isNull()).select(
        "topic", "partition", "offset", "ip")
    located = locate_by_range(with_ip_num(orders), ranges)
    return located.groupBy("province").agg(
        F.approx_count_distinct("ip", rsd).alias("approx_ips"))
