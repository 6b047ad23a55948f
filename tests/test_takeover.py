"""A store taken over from saved totals and positions, with a restart in between."""

from __future__ import annotations

import os
import shutil

import pytest

from tidemark.plans import orders, payments, recharges
from tidemark.plans.kv import metric_entries
from tidemark.streaming import jobs
from tidemark.streaming.takeover import metric_store_takeover_job

from .conftest import data_dir

GROUPS = {"order_log": "order-metrics", "payment_log": "payment-metrics", "recharge_log": "topup-metrics"}


def test_takeover_continues_saved_totals(spark, scratch):
    source, root, late = data_dir("sf0.01"), f"{scratch}/data", f"{scratch}/new"
    os.makedirs(root)
    for name in ("ip_ranges", "consumer_offsets", "metric_store", "province_codes"):
        shutil.copy(f"{source}/{name}.parquet", f"{root}/{name}.parquet")
    saved = spark.read.parquet(f"{source}/consumer_offsets.parquet")
    for turn in (0, 1):  # records read twice can come in different runs
        for log, group in GROUPS.items():
            rows = spark.read.parquet(f"{source}/{log}.parquet")
            rows.where(f"abs(hash(timestamp, offset, {turn})) % 3 > 0" if turn == 0 else "true").coalesce(1).write.mode(
                "append").parquet(f"{root}/{log}.parquet")
            if turn == 0:
                mine = saved.where(f"group_id = '{group}'").select("topic", "partition", "until_offset")
                (rows.join(mine, ["topic", "partition"], "left").where("until_offset is null or offset >= until_offset")
                 .select(rows.columns).write.parquet(f"{late}/{log}.parquet"))
        result = metric_store_takeover_job(spark, root, run_dir=f"{scratch}/run")
    got = {(r["key"], r["field"]): r["value"] for r in result.collect()}

    stored = {(r["key"], r["field"]): r["value"] for r in spark.read.parquet(f"{root}/metric_store.parquet").collect()}
    new = metric_entries(orders.parsed_orders(spark, late), payments.parsed_payments(spark, late),
                         recharges.parsed_recharges(spark, late), orders.ranges(spark, root)).collect()
    expected = dict(stored)
    for key, field, value in new:
        if key != "avg":
            expected[key, field] = expected.get((key, field), 0) + value
    for r in payments.payment_current_avg(spark, late).collect():
        month = f"{r['phone']}:{r['month']}"
        expected["avg", r["phone"]] = expected[month, "money"] / expected[month, "num"]
    assert got == pytest.approx(expected)


def test_a_long_log_is_taken_over_in_bounded_batches(spark, scratch, monkeypatch):
    def store(name):
        result = metric_store_takeover_job(spark, data_dir("sf0.01"), run_dir=f"{scratch}/{name}")
        return {(r["key"], r["field"]): r["value"] for r in result.collect()}

    def batches(name):
        return [f for f in os.listdir(f"{scratch}/{name}/checkpoints/metrics/commits") if f.isdigit()]

    at_once = store("at_once")
    monkeypatch.setattr(jobs, "BYTES_PER_TRIGGER", 1)
    assert store("in_parts") == pytest.approx(at_once)
    assert len(batches("at_once")) < len(batches("in_parts"))
