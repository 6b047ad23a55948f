"""Metric tables shared by the streaming jobs.

Each function maps a DataFrame of records to an aggregate and works the same
on a batch or a streaming DataFrame. Several metrics are served by one
aggregate: every record is exploded into one row per metric it feeds, keyed
by (metric, key...), so one shuffle and one state store cover them all.
Partial aggregation runs before the shuffle, so a key fed by every record
(the all-time total) is pre-aggregated per partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from tidemark.operators.payments import arrival, with_buckets as payment_buckets
from tidemark.operators.recharges import with_buckets as recharge_buckets
from tidemark.operators.recharges import with_flags
from tidemark.schemas import RECORD_KEY
from tidemark.sinks.kv import entries

# Offsets whose bits are kept together: 2**BLOCK_BITS.
BLOCK_BITS = 16


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The records of one block of offsets that have not been seen before.

    The state has one bit per offset, compressed, and is empty once the block is full."""
    size = 1 << BLOCK_BITS
    if state.exists and not state.get[0]:
        seen = np.ones(size, bool)
    elif state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)).astype(bool)
    else:
        seen = np.zeros(size, bool)
    for frame in frames:
        at = frame["offset"].to_numpy() & (size - 1)
        fresh = ~seen[at] & ~frame["offset"].duplicated().to_numpy()
        seen[at] = True
        if fresh.any():
            yield frame[fresh].drop(columns="_block")
    state.update((b"" if seen.all() else zlib.compress(np.packbits(seen).tobytes(), 1),))


def deduplicated(records: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset) of a stream; none is ever dropped as late.

    Offsets of a partition are dense, so the state keeps a bit for each in blocks of
    ``2**BLOCK_BITS``, and only a mark for a block that has been read in full."""
    # whole numbers travel as text, since pandas would turn a column with nulls into floats
    numbers = [f.name for f in records.schema if f.dataType == T.LongType() and f.name not in RECORD_KEY]
    rows = records.withColumns({c: F.col(c).cast("string") for c in numbers})
    fresh = (rows.withColumn("_block", F.shiftright("offset", BLOCK_BITS)).groupBy("topic", "partition", "_block")
             .applyInPandasWithState(_unseen, rows.schema, "seen binary", "append", "NoTimeout"))
    return fresh.withColumns({c: F.col(c).cast("bigint") for c in numbers})


def exploded(df: DataFrame, specs: list[tuple], names: list[str],
             carry: list[str]) -> DataFrame:
    """One row per (record, spec) plus the columns named in ``carry``.

    Each spec is ``(condition, *columns)``: the columns are named ``names``
    and the spec applies to the records where ``condition`` holds (all
    records when it is None).
    """
    structs = []
    for condition, *columns in specs:
        s = F.struct(*[c.alias(n) for c, n in zip(columns, names)])
        structs.append(s if condition is None else F.when(condition, s))
    return (df.select(F.explode(F.array_compact(F.array(*structs))).alias("_m"), *carry)
            .select(*[F.col(f"_m.{n}").alias(n) for n in names], *carry))


def order_entries(located: DataFrame, specs: list[tuple[Column, Column, Column]]) -> DataFrame:
    """Key-value totals of orders: each spec is (key, field, amount); the
    result sums amounts per (key, field)."""
    rows = exploded(located, [(None, k, f, a) for k, f, a in specs], ["key", "field", "amount"], [])
    return rows.groupBy("key", "field").agg(F.sum("amount").alias("value"))


def running_totals(orders: DataFrame) -> DataFrame:
    """(metric, item, amount): revenue, orders per product, orders per category."""
    specs = [(None, F.lit("revenue"), F.lit(""), F.col("money")),
             (None, F.lit("product"), F.col("product"), F.lit(1).cast("bigint")),
             (None, F.lit("category"), F.col("category"), F.lit(1).cast("bigint"))]
    rows = exploded(orders, specs, ["metric", "item", "amount"], [])
    return rows.groupBy("metric", "item").agg(F.sum("amount").alias("amount"))


def tumbling_totals(payments: DataFrame) -> DataFrame:
    """(grain, bucket, total_money, payment_count) for day and month buckets."""
    b = payment_buckets(payments)
    rows = exploded(b, [(None, F.lit("day"), F.col("day")), (None, F.lit("month"), F.col("month"))],
                    ["grain", "bucket"], ["money"])
    return rows.groupBy("grain", "bucket").agg(F.sum("money").alias("total_money"),
                                               F.count("*").alias("payment_count"))


def payment_stats(payments: DataFrame, *by: str) -> DataFrame:
    """Per (grain, k1, k2): total, count, latest arrival and the month of the
    latest arrival, for day buckets (grain ``day``, k1 = day), phone months
    (``phone_month``, k1 = phone, k2 = month) and phones (``phone``, k1 =
    phone), whose ``current_month`` is the month of its last-arrived payment
    over all history. Values of the columns ``by`` are kept apart."""
    b = payment_buckets(payments).withColumn("_arrival", arrival())
    rows = exploded(b, [(None, F.lit("day"), F.col("day"), F.lit("")),
                        (None, F.lit("phone_month"), F.col("phone"), F.col("month")),
                        (None, F.lit("phone"), F.col("phone"), F.lit(""))],
                    ["grain", "k1", "k2"], ["money", "month", "_arrival", *by])
    return rows.groupBy("grain", "k1", "k2", *by).agg(
        F.sum("money").alias("total_money"), F.count("*").alias("payment_count"),
        F.max("_arrival").alias("last_arrival"),
        F.max_by("month", "_arrival").alias("current_month"))


def merged_payment_stats(stats: DataFrame) -> DataFrame:
    """:func:`payment_stats` rows that were kept apart by further columns, put together again."""
    return stats.groupBy("grain", "k1", "k2").agg(
        F.sum("total_money").alias("total_money"), F.sum("payment_count").alias("payment_count"),
        F.max("last_arrival").alias("last_arrival"), F.max_by("current_month", "last_arrival").alias("current_month"))


def current_averages(stats: DataFrame) -> DataFrame:
    """From one batch of :func:`payment_stats` rows: (phone, month, avg_money,
    last_arrival) for phones whose current month's mean changed in the batch.

    A phone's row in the batch carries its current month over all history;
    the mean changes only if that month received payments, and then the
    month's totals are in the same batch, so no stored state is read."""
    phones = stats.where(F.col("grain") == "phone").select(
        F.col("k1").alias("phone"), F.col("current_month").alias("month"), "last_arrival")
    months = stats.where(F.col("grain") == "phone_month").select(
        F.col("k1").alias("phone"), F.col("k2").alias("month"),
        (F.col("total_money") / F.col("payment_count")).alias("avg_money"))
    return phones.join(months, ["phone", "month"]).select(
        "phone", "month", "avg_money", "last_arrival")


def payment_entries(stats: DataFrame, value_type: str) -> DataFrame:
    """Key-value entries of :func:`payment_stats` rows: takings per day
    (``test1<day>``), money and number per phone and month (hash
    ``<phone>:<month>``) and each phone's current average (hash ``avg``).
    Reads ``stats`` several times, so pass a stored or persisted frame."""
    day = stats.where(F.col("grain") == "day")
    months = stats.where(F.col("grain") == "phone_month")
    key = F.concat(F.col("k1"), F.lit(":"), F.col("k2"))
    return (entries(day, F.concat(F.lit("test1"), F.col("k1")), F.lit(""), F.col("total_money"), value_type)
            .unionByName(entries(months, key, F.lit("money"), F.col("total_money"), value_type))
            .unionByName(entries(months, key, F.lit("num"), F.col("payment_count"), value_type))
            .unionByName(entries(current_averages(stats), F.lit("avg"), F.col("phone"),
                                 F.col("avg_money"), value_type)))


def recharge_stats(located: DataFrame) -> DataFrame:
    """Counters per (grain, k1, k2) for the recharge job: all-time and
    per-minute request counters, hourly successes, province-day failures and
    province-day volume (every service)."""
    f = recharge_buckets(with_flags(located))
    req, ok, failed = F.col("is_request"), F.col("ok"), F.col("failed")
    specs = [(req, F.lit("all"), F.lit(""), F.lit("")),
             (req, F.lit("minute"), F.col("minute"), F.lit("")),
             (ok, F.lit("hour"), F.col("hour"), F.lit("")),
             (failed, F.lit("fail_pd"), F.col("province"), F.col("day")),
             (None, F.lit("vol_pd"), F.col("province"), F.col("day"))]
    f = f.withColumns({"_req": req.cast("bigint"), "_ok": ok.cast("bigint"),
                       "_failed": failed.cast("bigint"),
                       "_money": F.when(ok, F.col("fee")).otherwise(F.lit(0))})
    rows = exploded(f, specs, ["grain", "k1", "k2"], ["_req", "_ok", "_failed", "_money"])
    return rows.groupBy("grain", "k1", "k2").agg(
        F.sum("_req").alias("order_count"), F.sum("_ok").alias("success_count"),
        F.sum("_failed").alias("fail_count"), F.sum("_money").alias("success_money"),
        F.count("*").alias("record_count"))
