"""The metric store against the logs: audit, restore, re-sent records, and the ledger."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import ledger, metric_store, orders, payments, recharges
from tidemark.plans.kv import metric_entries
from tidemark.schemas import ENVELOPE
from tidemark.sinks.kv import table_store

from .conftest import data_dir, rows_of

LOGS = ["order_log", "payment_log", "recharge_log"]


def entries_over(spark, root, scratch, keep) -> dict:
    """The metric entries over a copy of the logs that holds only the rows that ``keep`` leaves."""
    for log in LOGS:
        keep(spark.read.schema(ENVELOPE).parquet(f"{root}/{log}.parquet")).write.parquet(f"{scratch}/{log}.parquet")
    found = metric_entries(orders.parsed_orders(spark, scratch), payments.parsed_payments(spark, scratch),
                           recharges.parsed_recharges(spark, scratch), orders.ranges(spark, root))
    return {(r[0], r[1]): r[2] for r in found.groupBy("key", "field").agg(F.sum("value")).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_lists_both_sides(spark, scratch, folder):
    root = data_dir(folder)
    saved = {(r["group_id"], r["topic"], r["partition"]): r["until_offset"]
             for r in spark.read.parquet(f"{root}/consumer_offsets.parquet").collect()}
    groups = {"shop-orders": "order-metrics", "pay-records": "payment-metrics", "topup-events": "topup-metrics"}
    positions = spark.createDataFrame([(t, p, o) for (g, t, p), o in saved.items() if groups.get(t) == g],
                                      "topic string, partition int, until long")
    expected = entries_over(spark, root, scratch, lambda log: log.join(positions, ["topic", "partition"]).where(
        "offset < until").select(log.columns))
    stored = {(r["key"], r["field"]): r["value"] for r in spark.read.parquet(f"{root}/metric_store.parquet").collect()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in metric_store.metric_store_audit_job(spark, root).collect()}
    assert got.keys() == expected.keys() | stored.keys()
    for key, (value, wanted, matches) in got.items():
        assert value == stored.get(key, 0) and wanted == pytest.approx(expected.get(key, 0), abs=1e-9)
        assert matches == (abs(value - wanted) <= 0.001)
    assert {True, False} == {r[2] for r in got.values()}


def test_restore_counts_what_arrived_before_each_position(spark, scratch):
    root, moment = data_dir("sf0.01"), dt.datetime(2024, 7, 1)
    store = table_store(spark, f"{scratch}/store")
    store.upsert(spark.createDataFrame([("old", "", 5.0)], "key string, field string, value double"))
    got = {(r[0], r[1]): r[2] for r in metric_store.metric_store_restore_job(spark, root, moment, store).collect()}
    positions = {}
    for log, group in zip(LOGS, ["order-metrics", "payment-metrics", "topup-metrics"]):
        places = {}
        for r in spark.read.parquet(f"{root}/{log}.parquet").collect():
            places.setdefault((r["topic"], r["partition"]), []).append((r["offset"], r["timestamp"]))
        for (topic, partition), found in places.items():
            positions[topic, partition, group] = min([o for o, t in found if t >= moment], default=max(found)[0] + 1)
    table = spark.createDataFrame([(t, p, o) for (t, p, _), o in positions.items()], "topic string, partition int, until long")
    expected = entries_over(spark, root, scratch, lambda log: log.join(table, ["topic", "partition"]).where(
        "offset < until").select(log.columns)) | {(g, f"{t}-{p}"): float(o) for (t, p, g), o in positions.items()}
    assert got == pytest.approx(expected)
    assert {(r[0], r[1]): r[2] for r in store.read().collect()} == got


def test_first_sends(spark):
    start = dt.datetime(2024, 6, 1, 0, 0, 5)
    rows = [("a", 0, 1, 0), ("a", 0, 2, 10), ("a", 1, 1, 20.000001), ("a", 0, 3, 29), ("b", 0, 4, 0), ("b", 1, 4, 0), ("b", 2, 1, 0),
            ("c", 0, 5, 3), ("c", 0, 6, 14), ("c", 0, 7, 24), ("a", 1, 9, 50)]
    log = spark.createDataFrame([(v, "t", p, o, start + dt.timedelta(seconds=s)) for v, p, o, s in rows * 2], ENVELOPE)
    resent = set()
    for v, p, o, s in rows:
        if any(w == v and (t, q, i) < (s, p, o) and round(1e6 * (s - t)) <= 10_000_000 for w, q, i, t in rows):
            resent.add((p, o))
    got = {(r["partition"], r["offset"]) for r in metric_store.first_sends(log).collect()}
    assert got == {(p, o) for _, p, o, _ in rows} - resent


def test_repeated_records_are_all_near_a_record_of_the_same_value(spark):
    start = dt.datetime(2024, 6, 1, 0, 1, 35)  # 5 seconds before the end of a span of 100 seconds
    rows = [("a", 0, 1, 0), ("a", 1, 2, 10), ("b", 0, 3, 4.9), ("b", 0, 4, 5), ("c", 0, 5, 0), ("c", 0, 6, 400), ("d", 0, 7, 1),
            (None, 0, 8, 0), (None, 0, 9, 3), ("e", None, 10, 0), ("f", 2, None, 50)]
    log = spark.createDataFrame([(v, "t", p, o, start + dt.timedelta(seconds=s)) for v, p, o, s in rows * 2], ENVELOPE)
    got = {(r["value"], r["partition"], r["offset"]) for r in metric_store.repeated_records(log).collect()}
    assert got == {(v, p, o) for v, p, o, _ in rows} - {("c", 0, 5), ("c", 0, 6), ("d", 0, 7)}
    assert metric_store.repeated_records(log.limit(0)).count() == 0


def test_resend_correction_parses_each_log_once(spark, monkeypatch):
    parsed = []
    for log, parse in list(metric_store.PARSERS.items()):
        monkeypatch.setitem(metric_store.PARSERS, log, lambda raw, log=log, parse=parse: parsed.append(log) or parse(raw))
    assert metric_store.metric_resend_correction_job(spark, data_dir("odd")).count() > 0
    assert sorted(parsed) == LOGS


def test_resend_correction(spark, scratch):
    root = data_dir("sf0.01")
    store = table_store(spark, f"{scratch}/store")
    got = metric_store.metric_resend_correction_job(spark, root, store, f"{scratch}/resends").collect()
    resends = spark.read.parquet(f"{scratch}/resends")
    assert resends.count() > 0
    corrected = entries_over(spark, root, f"{scratch}/logs", lambda log: log.join(
        resends.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti").select(log.columns))
    assert {(r[0], r[1]): r[3] for r in got} == pytest.approx(corrected)
    assert any(r[2] != r[3] for r in got)
    assert {(r[0], r[1]): r[2] for r in store.read().collect()} == {(r[0], r[1]): r[3] for r in got}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger(spark, scratch, folder):
    root, path = data_dir(folder), f"{scratch}/ledger"
    first = ledger.transaction_ledger_job(spark, root, path)
    rows = rows_of(first)
    assert rows_of(ledger.transaction_ledger_job(spark, root, path)) == rows
    sums = {r[0]: r[1] for r in first.groupBy("kind").agg(F.sum("amount")).collect()}
    assert sums == {"order": orders.order_total_revenue(spark, root).first()[0],
                    "payment": payments.payment_daily_total(spark, root).agg(F.sum("total_money")).first()[0],
                    "recharge": recharges.recharge_overall_kpis(spark, root).first()["success_money"]}
    days = {r["day"] for r in first.select("day").distinct().collect()}
    assert dt.date(2024, 6, 15) in days


def test_calendar_days(spark):
    texts = ["2024-02-29", "2023-02-29", "20240630", "2024-6-1", "2024-06-01 ", "٢٠٢٤-06-01", "", None, "20241301"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(ledger.calendar_day(F.col("t"), "yyyy-MM-dd", "yyyyMMdd"))
    assert [r[0] for r in rows.collect()] == [dt.date(2024, 2, 29), None, dt.date(2024, 6, 30)] + [None] * 6
