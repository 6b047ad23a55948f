"""Write semantics: upserts and replacements are safe to repeat, landing
reruns add nothing, published offsets have no gaps."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.plans import audit, dims, recharges, reports
from tidemark.sinks.jdbc import merge_statement
from tidemark.sinks.tables import KeyedTable, VersionedTable
from tidemark.sources.topics import publish

from .conftest import data_dir, rows_of


def test_keyed_table_upsert_is_absolute_and_repeatable(spark, scratch):
    schema = "key string, field string, value long"
    t = KeyedTable(spark, os.path.join(scratch, "t"), ["key", "field"])
    assert t.read(schema).count() == 0
    t.upsert(spark.createDataFrame([("a", "", 1), ("b", "x", 2)], schema))
    batch = spark.createDataFrame([("b", "x", 5), ("c", "", 7)], schema)
    t.upsert(batch)
    t.upsert(batch)
    assert rows_of(t.read()) == [("a", "", 1), ("b", "x", 5), ("c", "", 7)]
    # A replayed micro-batch writes its own version again.
    t.upsert(spark.createDataFrame([("a", "", 9)], schema), version=7)
    t.upsert(spark.createDataFrame([("a", "", 9)], schema), version=7)
    t.upsert(spark.createDataFrame([], schema))
    assert rows_of(t.read()) == [("a", "", 9), ("b", "x", 5), ("c", "", 7)]


def test_versioned_table_replaces_whole_contents(spark, scratch):
    t = VersionedTable(spark, os.path.join(scratch, "v"))
    t.replace(spark.createDataFrame([(1,), (2,)], "n int"))
    t.replace(spark.createDataFrame([(3,)], "n int"))
    assert rows_of(t.read()) == [(3,)]
    t.replace(spark.createDataFrame([], "n int"))
    assert t.read().count() == 0


def test_report_upsert_twice_gives_same_table(spark, scratch):
    root = data_dir("sf0.01")
    path = os.path.join(scratch, "hourly")
    first = rows_of(reports.jdbc_upsert_sink(spark, root, path).drop("updated_at"))
    second = rows_of(reports.jdbc_upsert_sink(spark, root, path).drop("updated_at"))
    assert first == second
    fresh = {r.hour: (r.success_money, r.success_count)
             for r in recharges.recharge_hourly_success(spark, root).collect()}
    old = {r.hour: (r.success_money, r.success_count)
           for r in spark.read.parquet(os.path.join(root, "hourly_money_report.parquet")).collect()}
    expected = {**old, **fresh}
    assert {h: (m, c) for h, m, c in second} == expected


def test_replace_sink_holds_only_current_ranking(spark, scratch):
    root = data_dir("sf0.01")
    path = os.path.join(scratch, "top")
    reports.jdbc_replace_sink(spark, root, path)
    got = reports.jdbc_replace_sink(spark, root, path)
    assert [tuple(r) for r in got.collect()] == [
        tuple(r) for r in recharges.recharge_top10_by_success_rate(spark, root).collect()]


def test_landing_rerun_adds_nothing(spark, scratch):
    root = data_dir("odd")
    path = os.path.join(scratch, "landing")
    once = audit.raw_log_landing(spark, root, path).count()
    twice = audit.raw_log_landing(spark, root, path)
    assert twice.count() == once
    assert twice.dropDuplicates(["topic", "partition", "offset"]).count() == once


def test_load_jobs_rerun_gives_same_entries(spark, scratch):
    root = data_dir("odd")
    path = os.path.join(scratch, "kv")
    first = rows_of(dims.ip_range_load_job(spark, root, path))
    assert rows_of(dims.ip_range_load_job(spark, root, path)) == first
    assert all(k.startswith("city:") and f == "" for k, f, _ in first)


def test_publish_offsets_follow_file_order_without_gaps(spark):
    root = data_dir("odd")
    out = audit.publish_lines(spark, root, "replay", 3)
    lines = (spark.read.parquet(os.path.join(root, "recharge_log.parquet"))
             .dropDuplicates(["topic", "partition", "offset"]))
    assert out.count() == lines.count()
    per = out.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("lo"),
                                       F.max("offset").alias("hi"),
                                       F.count_distinct("offset").alias("d")).collect()
    for r in per:
        assert 0 <= r.partition < 3 and r.lo == 0 and r.hi == r.n - 1 and r.d == r.n
    assert rows_of(out.select("value")) == rows_of(lines.select("value"))


def test_publish_keeps_file_order_in_each_partition(spark):
    import datetime as dt
    start = dt.datetime(2024, 6, 1)
    # Made-up lines; equal timestamps are ordered by partition then offset.
    rows = [(f"line-{i:04d}", start + dt.timedelta(seconds=i // 3), i % 2, 500 - i)
            for i in range(300)]
    lines = spark.createDataFrame(rows, "value string, timestamp timestamp_ntz, partition int, offset long")
    out = publish(lines, "t", partitions=4, chunks=5).collect()
    rank = {v: k for k, v in enumerate(r[0] for r in sorted(rows, key=lambda r: (r[1], r[2], r[3])))}
    for part in range(4):
        mine = sorted((r.offset, rank[r.value]) for r in out if r.partition == part)
        assert [o for o, _ in mine] == list(range(len(mine)))
        assert [k for _, k in mine] == sorted(k for _, k in mine)


def test_merge_statement_names_only_columns():
    sql = merge_statement("report", "report_staging", ["hour"], ["hour", "money"])
    assert sql.startswith("MERGE INTO report t USING report_staging s ON t.hour = s.hour")
    mysql = merge_statement("report", "report_staging", ["hour"], ["hour", "money"], "mysql")
    assert "ON DUPLICATE KEY UPDATE money = VALUES(money)" in mysql


def test_kv_publication_matches_the_metrics(spark, scratch):
    from tidemark.plans import kv, orders, payments

    root = data_dir("odd")
    store = {(k, f): v for k, f, v in kv.kv_counter_sink(spark, root, os.path.join(scratch, "m"))
             .collect()}
    assert store[("总额", "")] == str(orders.order_total_revenue(spark, root).first()[0])
    overall = recharges.recharge_overall_kpis(spark, root).first()
    assert store[("orderwithAll:orderSum", "")] == str(overall.order_count)
    for phone, _month, avg in payments.payment_current_avg(spark, root).collect():
        assert float(store[("avg", phone)]) == avg
    dims_store = rows_of(kv.kv_dim_export(spark, root, os.path.join(scratch, "d")))
    expected = rows_of(dims.ip_range_load_job(spark, root).unionByName(
        dims.province_dict_load_job(spark, root)))
    assert dims_store == expected


def test_rate_limit_and_starting_offsets(spark):
    import json

    from tidemark.sources.topics import max_offsets_per_trigger, starting_offsets

    assert max_offsets_per_trigger(100, 3, 3) == 900
    saved = spark.createDataFrame([("t", 0, 10), ("t", 2, 7), ("other", 0, 1)],
                                  "topic string, partition int, until_offset long")
    assert json.loads(starting_offsets(saved, "t")) == {"t": {"0": 10, "2": 7}}
