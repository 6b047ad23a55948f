"""Record-level promises: strict JSON, gap-free offsets, overlaps, restarts, zero totals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from tidemark.operators.orders import unmatched_report
from tidemark.operators.enrich import locate_by_range, with_ip_num
from tidemark.operators.parse import parse_payments
from tidemark.plans import audit
from tidemark.schemas import ENVELOPE
from tidemark.sources.dims import ip_range_problems
from tidemark.streaming import jobs

NOW = dt.datetime(2024, 6, 1)


def log(spark, values, topic="pay-records", first=0):
    return spark.createDataFrame([(v, topic, 0, first + i, NOW) for i, v in enumerate(values)], ENVELOPE)


GOOD = '{"date": "2024-06-01 10:00:00", "phoneNum": "13800000000", "money": 5}'


@pytest.mark.parametrize("text", [GOOD + " trailing", GOOD + GOOD, GOOD + "}", GOOD.replace('"', "'"),
                                  "[1]", "5", "", "null", GOOD[:-1], GOOD + ',"b":2', GOOD + ',"object":' + GOOD,
                                  GOOD + "," + GOOD, GOOD.replace("5", "05"), GOOD.replace("5", "1.2.3"), GOOD.replace("5", "-")])
def test_only_one_whole_json_object_is_valid(spark, text):
    assert parse_payments(log(spark, [text])).first()["reject_reason"] == "bad_json"


@pytest.mark.parametrize("literal", ["1.50", "1E3", "13800000000"])
def test_unquoted_numbers_keep_their_spelling(spark, literal):
    row = parse_payments(log(spark, [GOOD.replace('"13800000000"', literal)])).first()
    assert (row["reject_reason"], row["phone"]) == (None, literal)


def test_only_top_level_fields_count(spark):
    text = r'{"x": {"phoneNum": 9.5, "money": 1}, "note": "a \" 2.50, \\", "phoneNum": 1.50, "money": "7", "date": "2024-06-01 10:00:00"}'
    row = parse_payments(log(spark, [text])).first()
    assert (row["reject_reason"], row["phone"], row["money"]) == (None, "1.50", 7)


def test_long_notes_are_parsed(spark):
    note = r"\u00e9 \" 1.5 - " * 50_000
    row = parse_payments(log(spark, [GOOD.replace("{", '{"note": "' + note + '", "n": -0.0, ')])).first()
    assert (row["reject_reason"], row["money"]) == (None, 5)


def test_written_offsets_have_no_gap_or_repeat(spark, scratch):
    audit.publish_lines(spark, data_dir("sf0.01")).write.parquet(scratch + "/topic")
    found = spark.read.parquet(scratch + "/topic").groupBy("topic", "partition").agg(
        F.count("*").alias("n"), F.count_distinct("offset").alias("d"), F.min("offset").alias("a"),
        F.max("offset").alias("b")).collect()
    assert found and all(r["n"] == r["d"] == r["b"] + 1 and r["a"] == 0 for r in found)


def test_a_range_beyond_the_last_address_still_overlaps(spark):
    lines = [f"a|b|{a}|{b}|x|y|p|c" for a, b in ((10, 5_000_000_000), (20, 30), (9, 1), (5_000_000_000, 6_000_000_000))]
    problems = ip_range_problems(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert {r[0] for r in rows_of(problems.where("problem = 'overlap'"))} == set(lines[:2])


def test_a_range_named_unknown_is_a_match(spark):
    orders = with_ip_num(spark.createDataFrame([("0.0.0.5", 3), ("9.9.9.9", 4)], "ip string, money long"))
    ranges = spark.createDataFrame([(1, 9, "UNKNOWN")], "ip_start long, ip_end long, province string")
    assert rows_of(unmatched_report(locate_by_range(orders, ranges, label=None))) == [("no_range", 1, 4, 1)]


def test_restart_uses_the_first_start_positions(spark, scratch):
    line = "2024-06-01 0.0.0.5 c p 1"

    def save(position):
        spark.createDataFrame([("order-metrics", "shop-orders", 0, position, NOW)],
                              "group_id string, topic string, partition int, until_offset long, saved_at timestamp_ntz"
                              ).write.mode("overwrite").parquet(scratch + "/consumer_offsets.parquet")

    spark.createDataFrame([("a|b|1|9|x|y|p|c",)], "line string").write.parquet(scratch + "/ip_ranges.parquet")
    log(spark, [line] * 10, "shop-orders").write.mode("append").parquet(scratch + "/order_log.parquet")
    save(5)
    first = jobs.stream_resume(spark, scratch, run_dir=scratch + "/run")
    assert rows_of(first) == [("p", 5)]
    log(spark, [line] * 10, "shop-orders", 10).write.mode("append").parquet(scratch + "/order_log.parquet")
    save(15)
    assert rows_of(jobs.stream_resume(spark, scratch, run_dir=scratch + "/run")) == [("p", 15)]


def test_totals_are_zero_without_valid_orders(spark, scratch):
    spark.createDataFrame([("a|b|1|9|x|y|p|c",)], "line string").write.parquet(scratch + "/ip_ranges.parquet")
    log(spark, ["bad"], "shop-orders").write.parquet(scratch + "/order_log.parquet")
    assert rows_of(jobs.order_metrics_stream_job(spark, scratch)) == [("总额", "", 0)]
    assert rows_of(jobs.stream_running_totals(spark, scratch)) == [("revenue", "", 0)]
