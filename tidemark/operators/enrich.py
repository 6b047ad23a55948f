"""Locate orders by address range and top-ups by province code.

Spark has no interval join, and a plain ``BETWEEN`` condition plans as a
nested-loop join costing orders x ranges. Each range is instead listed once
per /16 address bucket it touches, and an order joins on its own bucket with
``BETWEEN`` as a residual condition: a hash join. Ranges are disjoint and an
order has one bucket, so no order is repeated.

The bucket table has at most (ranges + 65,536) rows. It is broadcast when its
counted size is within ``broadcast_rows``; beyond that the join shuffles on the
bucket, with the order side salted so that a hot bucket (one gateway address
can carry a large share of all orders) is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ipv4_to_long
from tidemark.schemas import RECORD_KEY, UNKNOWN
from tidemark.sources.dims import BUCKET_BITS

BROADCAST_ROWS = 2_000_000
SALTS = 16


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows
    (counted, reading no more than ``max_rows + 1``); otherwise unchanged, so
    the join shuffles both sides."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_ip_num(orders: DataFrame, ip: str = "ip") -> DataFrame:
    """Add ``ip_num``, null unless ``ip`` is a valid dotted IPv4 address."""
    return orders.withColumn("ip_num", ipv4_to_long(ip))


def range_buckets(ranges: DataFrame, columns: tuple[str, ...] = ("province",)) -> DataFrame:
    """One row per (range, /16 bucket it touches), with the range's ``columns``."""
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_start", BUCKET_BITS),
                             F.shiftright("ip_end", BUCKET_BITS))).alias("_bucket"),
        F.col("ip_start").alias("_lo"), F.col("ip_end").alias("_hi"),
        *[F.col(c).alias(f"_{c}") for c in columns])


def bucket_row_count(ranges: DataFrame) -> int:
    """Exact size of :func:`range_buckets`, computed without exploding."""
    n = ranges.agg(F.sum(F.shiftright("ip_end", BUCKET_BITS)
                         - F.shiftright("ip_start", BUCKET_BITS) + 1)).first()[0]
    return int(n or 0)


def locate_by_range(orders: DataFrame, ranges: DataFrame, ip_num: str = "ip_num",
                    label: str = UNKNOWN, broadcast_rows: int = BROADCAST_ROWS,
                    salts: int = SALTS, bucket_rows: int | None = None,
                    columns: tuple[str, ...] = ("province",)) -> DataFrame:
    """Left range join adding ``province`` (or the given ``columns``) of the range holding
    ``ip_num`` (both bounds inclusive), else ``label``. Row count is kept."""
    buckets = range_buckets(ranges, columns)
    if bucket_rows is None:
        bucket_rows = bucket_row_count(ranges)
    keyed = orders.withColumn("_bucket", F.shiftright(F.col(ip_num), BUCKET_BITS))
    if bucket_rows <= broadcast_rows:
        cond = (keyed["_bucket"] == buckets["_bucket"]) & keyed[ip_num].between(
            buckets["_lo"], buckets["_hi"])
        joined = keyed.join(F.broadcast(buckets), cond, "left")
    else:
        salt_cols = [F.col(c) for c in RECORD_KEY if c in orders.columns] or [F.col(ip_num)]
        keyed = keyed.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
        salted = buckets.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        cond = ((keyed["_bucket"] == salted["_bucket"]) & (keyed["_salt"] == salted["_salt"])
                & keyed[ip_num].between(salted["_lo"], salted["_hi"]))
        joined = keyed.join(salted, cond, "left")
        buckets = salted
    return joined.select(
        *[keyed[c] for c in orders.columns],
        *[F.coalesce(buckets[f"_{c}"], F.lit(label)).alias(c) for c in columns])


def locate_by_code(records: DataFrame, provinces: DataFrame, label: str = UNKNOWN,
                   broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left equi-join adding ``province`` for ``province_code`` (exact text),
    ``label`` when the code is null or unknown. The dictionary is broadcast
    when its counted size allows; it has one row per code."""
    dim = provinces.select(F.col("province_code").alias("_code"),
                           F.col("province").alias("_province"))
    right = broadcast_if_small(dim, broadcast_rows)
    joined = records.join(right, records["province_code"] == right["_code"], "left")
    return joined.select(*[records[c] for c in records.columns],
                         F.coalesce(F.col("_province"), F.lit(label)).alias("province"))
