"""Streaming jobs end equal to the batch results, across several
micro-batches, late records, records read twice and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans import orders, payments, recharges
from tidemark.streaming import jobs, metrics

from .conftest import data_dir, rows_of

LOGS = ["order_log", "payment_log", "recharge_log"]
DIMS = ["ip_ranges", "province_codes", "consumer_offsets"]
CHUNKS = 4


class SplitLogs:
    """A data folder whose logs are folders of files added chunk by chunk;
    rows go to chunks at random, so copies of a record can arrive in
    different micro-batches."""

    def __init__(self, spark, source: str, by_arrival: bool = False):
        self.spark, self.source, self.by_arrival = spark, source, by_arrival
        self.root = tempfile.mkdtemp(prefix="tidemark-split-")
        for d in DIMS:
            shutil.copy(os.path.join(source, f"{d}.parquet"), os.path.join(self.root, f"{d}.parquet"))

    def add(self, chunks) -> None:
        for log in LOGS:
            df = self.spark.read.parquet(os.path.join(self.source, f"{log}.parquet"))
            if self.by_arrival:
                secs = F.unix_timestamp(F.col("timestamp").cast("timestamp"))
                lo, hi = df.agg(F.min(secs), F.max(secs)).first()
                df = df.withColumn("_c", F.floor((secs - lo) * CHUNKS / (hi - lo + 1)))
            else:
                df = df.withColumn("_c", F.floor(F.rand(seed=11) * CHUNKS))
            for c in chunks:
                (df.where(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append")
                 .parquet(os.path.join(self.root, f"{log}.parquet")))


@pytest.fixture(scope="module")
def full(spark):
    logs = SplitLogs(spark, data_dir("sf0.01"))
    logs.add(range(CHUNKS))
    return logs.root


def restarted(spark, job, **options):
    """Run ``job`` over half of the chunks, then over the rest with the same
    run folder, and return the final result and the data folder."""
    logs = SplitLogs(spark, data_dir("sf0.01"))
    run_dir = tempfile.mkdtemp(prefix="tidemark-run-")
    logs.add([0, 1])
    options.setdefault("max_files_per_trigger", 1)
    job(spark, logs.root, run_dir=run_dir, **options)
    logs.add([2, 3])
    return job(spark, logs.root, run_dir=run_dir, **options), logs.root


def kv(rows):
    return {(r[0], r[1]): r[2] for r in rows}


def test_order_metrics_job_restarted(spark):
    result, root = restarted(spark, jobs.order_metrics_stream_job)
    expected = {("总额", ""): orders.order_total_revenue(spark, root).first()[0]}
    expected.update({(p, ""): n for p, n in orders.order_count_by_product(spark, root).collect()})
    expected.update({("城市", p): v for p, v in
                     orders.order_revenue_by_province(spark, root).collect()})
    assert kv(result.collect()) == expected


def test_order_exam_job(spark, full):
    run_dir = tempfile.mkdtemp(prefix="tidemark-run-")
    result = jobs.order_exam_stream_job(spark, full, run_dir=run_dir, max_files_per_trigger=1)
    preview = spark.read.parquet(os.path.join(run_dir, "tables", "preview")).collect()
    per_batch = {}
    for r in preview:
        per_batch.setdefault(r.batch_id, []).append(r)
    assert per_batch and all(len(rows) == 10 for rows in per_batch.values())
    valid = {(r.partition, r.offset): (r.ip, r.money) for r in
             orders.order_log_parse(spark, full).where("reject_reason is null").collect()}
    assert all(valid[(r.partition, r.offset)] == (r.ip, r.money) for r in preview)
    expected = {("Exam1", ""): orders.order_total_revenue(spark, full).first()[0]}
    expected.update({("Exam2", c): n for c, n in orders.order_count_by_category(spark, full).collect()})
    expected.update({("Exam3", p): v for p, v in
                     orders.order_revenue_by_province(spark, full).collect()})
    assert kv(result.collect()) == expected


def test_payment_metrics_job_restarted(spark):
    result, root = restarted(spark, jobs.payment_metrics_stream_job)
    expected = {(f"test1{d}", ""): float(v) for d, v in
                payments.payment_daily_total(spark, root).collect()}
    for phone, month, total, n in payments.payment_phone_month_totals(spark, root).collect():
        expected[(f"{phone}:{month}", "money")] = float(total)
        expected[(f"{phone}:{month}", "num")] = float(n)
    for phone, _month, avg in payments.payment_current_avg(spark, root).collect():
        expected[("avg", phone)] = avg
    got = kv(result.collect())
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_recharge_metrics_job_restarted(spark):
    result, root = restarted(spark, jobs.recharge_metrics_stream_job)
    names = ["orderSum", "Vorder", "Forder", "money"]
    overall = recharges.recharge_overall_kpis(spark, root).first()
    expected = {(f"orderwithAll:{n}", ""): v for n, v in zip(names, overall)}
    for row in recharges.recharge_minute_kpis(spark, root).collect():
        expected.update({(f"orderwithMin:{row[0]}", n): v for n, v in zip(names, row[1:])})
    assert kv(result.collect()) == expected


def test_running_totals(spark, full):
    totals = jobs.stream_running_totals(spark, full, max_files_per_trigger=1)
    got = {(m, i): a for m, i, a in totals.collect()}
    expected = {("revenue", ""): orders.order_total_revenue(spark, full).first()[0]}
    expected.update({("product", p): n for p, n in orders.order_count_by_product(spark, full).collect()})
    expected.update({("category", c): n for c, n in
                     orders.order_count_by_category(spark, full).collect()})
    assert got == expected


def test_tumbling_totals(spark, full):
    got = rows_of(jobs.stream_tumbling_totals(spark, full, max_files_per_trigger=1))
    days = payments.payment_daily_total(spark, full).collect()
    months = payments.payment_phone_month_totals(spark, full).groupBy("month").agg(
        F.sum("total_money"), F.sum("payment_count")).collect()
    day_counts = {r.day: r["count"] for r in payments.payment_time_buckets(spark, full)
                  .groupBy("day").count().collect()}
    expected = [("day", d, v, day_counts[d]) for d, v in days] + [
        ("month", m, v, n) for m, v, n in months]
    assert got == sorted(expected, key=repr)


def test_enriched_revenue_and_leaderboard(spark, full):
    assert rows_of(jobs.stream_enriched_revenue(spark, full, max_files_per_trigger=1)) == rows_of(
        orders.order_revenue_by_province(spark, full))
    board = [tuple(r) for r in
             jobs.stream_leaderboard(spark, full, max_files_per_trigger=1).collect()]
    expected = [tuple(r) for r in recharges.recharge_top10_by_success_rate(spark, full).collect()]
    assert sorted(board) == sorted(expected)


def test_current_avg_restarted(spark):
    result, root = restarted(spark, jobs.stream_current_avg)
    assert rows_of(result) == rows_of(payments.payment_current_avg(spark, root))


def test_offset_ledger_and_topic_source(spark, full):
    ledger = rows_of(jobs.stream_offset_ledger(spark, full, max_files_per_trigger=1))
    groups = {"shop-orders": "order-metrics", "pay-records": "payment-metrics",
              "topup-events": "topup-metrics"}
    expected = []
    for log in LOGS:
        df = spark.read.parquet(os.path.join(full, f"{log}.parquet"))
        for r in df.groupBy("topic", "partition").agg(F.max("offset")).collect():
            expected.append((groups[r[0]], r[0], r[1], r[2] + 1))
    assert ledger == sorted(expected, key=repr)
    landed = jobs.topic_source(spark, full, max_files_per_trigger=1)
    total = sum(spark.read.parquet(os.path.join(full, f"{log}.parquet"))
                .dropDuplicates(["topic", "partition", "offset"]).count() for log in LOGS)
    assert landed.count() == total
    assert landed.dropDuplicates(["topic", "partition", "offset"]).count() == total


def test_resume_counts_only_new_records(spark, full):
    got = rows_of(jobs.stream_resume(spark, full, max_files_per_trigger=1))
    saved = {r.partition: r.until_offset for r in
             spark.read.parquet(os.path.join(full, "consumer_offsets.parquet"))
             .where("group_id = 'order-metrics' and topic = 'shop-orders'").collect()}
    located = orders.order_ip_range_join(spark, full).collect()
    totals = {}
    for r in located:
        if r.partition not in saved or r.offset >= saved[r.partition]:
            totals[r.province] = totals.get(r.province, 0) + r.money
    assert got == sorted(totals.items(), key=repr)


def test_watermarked_minutes_are_a_subset(spark, full):
    minutes = jobs.recharge_minute_kpis_watermarked(spark, full, max_files_per_trigger=1)
    closed = {r[0]: tuple(r[1:]) for r in minutes.collect()}
    exact = {r[0]: tuple(r[1:]) for r in recharges.recharge_minute_kpis(spark, full).collect()}
    assert closed and set(closed) <= set(exact)
    assert sum(v[0] for v in closed.values()) <= sum(v[0] for v in exact.values())


def test_recharge_job_report_tables(spark, full):
    from tidemark.sinks.tables import KeyedTable, VersionedTable

    run_dir = tempfile.mkdtemp(prefix="tidemark-run-")
    jobs.recharge_metrics_stream_job(spark, full, run_dir=run_dir, max_files_per_trigger=1)
    tables = os.path.join(run_dir, "tables")
    top = VersionedTable(spark, os.path.join(tables, "top10_by_success_rate")).read()
    assert [tuple(r) for r in top.collect()] == [
        tuple(r) for r in recharges.recharge_top10_by_success_rate(spark, full).collect()]
    hourly = KeyedTable(spark, os.path.join(tables, "hourly_success"), ["hour"]).read()
    assert rows_of(hourly.drop("updated_at")) == rows_of(recharges.recharge_hourly_success(spark, full))
    failures = KeyedTable(spark, os.path.join(tables, "province_daily_failures"),
                          ["province", "day"]).read()
    assert rows_of(failures) == rows_of(recharges.recharge_province_daily_failures(spark, full))
    volume = KeyedTable(spark, os.path.join(tables, "province_daily_volume"),
                        ["province", "day"]).read()
    assert rows_of(volume) == rows_of(recharges.recharge_province_daily_volume(spark, full))
    rejected = jobs.read_quarantine(spark, run_dir)
    parsed = recharges.recharge_log_parse(spark, full)
    assert rejected.count() == parsed.where("reject_reason is not null").count()


def _forget_last_commit(run_dir: str, query: str) -> int:
    """Remove the newest commit marker of a query's checkpoint, as a crash
    after the sinks were written but before the commit was recorded leaves
    it; the restarted query then runs that batch again."""
    commits = os.path.join(run_dir, "checkpoints", query, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return last


@pytest.mark.parametrize("job", [jobs.order_metrics_stream_job, jobs.payment_metrics_stream_job,
                                 jobs.recharge_metrics_stream_job])
def test_replayed_batch_changes_nothing(spark, job):
    logs = SplitLogs(spark, data_dir("sf0.01"))
    run_dir = tempfile.mkdtemp(prefix="tidemark-run-")
    logs.add(range(CHUNKS))
    first = rows_of(job(spark, logs.root, run_dir=run_dir, max_files_per_trigger=1))
    last = _forget_last_commit(run_dir, "metrics")
    again = rows_of(job(spark, logs.root, run_dir=run_dir, max_files_per_trigger=1))
    assert os.path.exists(os.path.join(run_dir, "checkpoints", "metrics", "commits", str(last)))
    assert again == first


def test_reject_counts_stream_equals_batch_summary(spark, full):
    from tidemark.plans import audit

    got = rows_of(jobs.stream_reject_counts(spark, full, max_files_per_trigger=1))
    expected = rows_of(audit.log_reject_summary(spark, full).select(
        "topic", "reject_reason", "rejected"))
    assert got == expected


def test_topic_batches_are_capped_in_records(spark, monkeypatch):
    queries = {}
    begin = jobs.start

    def noted(df, run, name, *args, **options):
        queries[name] = begin(df, run, name, *args, **options)
        return queries[name]

    monkeypatch.setattr(jobs, "start", noted)
    root = data_dir("sf0.01")
    got = jobs.topic_source(spark, root, max_files_per_trigger=4, max_records_per_trigger=8000)
    keys = ["topic", "partition", "offset"]
    expected = sum(spark.read.parquet(os.path.join(root, f"{log}.parquet")).dropDuplicates(keys).count()
                   for log in LOGS)
    assert got.count() == got.select(keys).distinct().count() == expected
    sizes = [p["numInputRows"] for p in queries["records"].recentProgress]
    assert len(sizes) > 1 and max(sizes) <= 8000


def test_ledger_can_be_read_while_the_job_waits(spark, full):
    import threading
    import time

    expected = rows_of(jobs.stream_offset_ledger(spark, full))
    run_dir = tempfile.mkdtemp(prefix="tidemark-run-")
    assert rows_of(jobs.read_ledger(spark, run_dir)) == []
    job = threading.Thread(target=jobs.stream_offset_ledger, args=(spark, full), daemon=True,
                           kwargs={"run_dir": run_dir, "trigger": {"processingTime": "1 second"}})
    job.start()
    shown, until = [], time.monotonic() + 60
    try:
        while shown != expected and time.monotonic() < until:
            time.sleep(0.5)
            shown = rows_of(jobs.read_ledger(spark, run_dir))
        assert shown == expected and job.is_alive()
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join(30)


def test_state_of_read_blocks_is_a_mark(spark):
    import pandas as pd

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, size = State(), 1 << metrics.BLOCK_BITS

    def fresh(offsets):
        frame = pd.DataFrame({"offset": offsets, "_block": 3})
        return [o for part in metrics._unseen(("t", 0, 3), iter([frame]), state) for o in part["offset"]]

    first = 3 * size
    assert fresh([first, first + 5, first]) == [first, first + 5]
    assert fresh(range(first, first + size // 2)) == [o for o in range(first, first + size // 2) if o not in (first, first + 5)]
    assert len(state.get[0]) < 200
    assert len(fresh(range(first, first + size))) == size // 2
    assert state.get == (b"",) and fresh([first + 9]) == []


class FolderClient:
    """Stands in for a store's client: each pipeline appends its commands to a file."""

    def __init__(self, folder):
        self.folder, self.commands = folder, []

    def pipeline(self):
        return self

    def set(self, key, value):
        self.commands.append((key, "", value))

    def hset(self, key, field, value):
        self.commands.append((key, field, value))

    def execute(self):
        import json
        import time
        import uuid

        with open(os.path.join(self.folder, f"{time.time_ns():020d}-{uuid.uuid4().hex}"), "w") as f:
            json.dump(self.commands, f)
        self.commands = []


def test_order_job_with_given_stream_and_store(spark, tmp_path):
    import json

    from tidemark.sinks.kv import ClientStore, redis_partition_writer
    from tidemark.sources.topics import file_topic_stream

    root, topic, sent = data_dir("sf0.01"), str(tmp_path / "topic"), str(tmp_path / "sent")
    os.makedirs(sent)
    (spark.read.parquet(os.path.join(root, "order_log.parquet"))
     .dropDuplicates(["topic", "partition", "offset"]).repartition(3).write.parquet(topic))
    store = ClientStore(spark, redis_partition_writer(lambda: FolderClient(sent)))
    run_dir = str(tmp_path / "run")
    jobs.order_metrics_stream_job(spark, root, run_dir=run_dir, source=file_topic_stream(spark, topic),
                                  store=store)
    final = {}
    for name in sorted(os.listdir(sent)):
        with open(os.path.join(sent, name)) as f:
            final.update({(k, field): v for k, field, v in json.load(f)})
    assert final[("总额", "")] == orders.order_total_revenue(spark, root).first()[0]
    for province, revenue in orders.order_revenue_by_province(spark, root).collect():
        assert final[("城市", province)] == revenue
    assert not os.path.exists(os.path.join(run_dir, "checkpoints", "records", "state"))
