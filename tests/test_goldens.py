"""Hand-built rows with known results, including dirty rows, exact copies
and a line re-sent at another offset. All rows here are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidemark.plans import dims, orders, payments, recharges
from tidemark.schemas import ENVELOPE

from .conftest import rows_of

RANGES = [
    "10.0.0.0|10.0.0.255|167772160|167772415|x|x|北京",
    "10.0.1.0|10.0.1.255|167772416|167772671|x|x|上海",
    "10.0.255.0|10.1.0.255|167837440|167837951|x|x|广东",
    "",
    "# start|end|start_num|end_num|...",
    "1.0.0.0|1.0.0.255|16777216",
]

ORDER_LINES = [
    "2019-08-31 10.0.0.5 book novel 100",
    "2019-08-31 10.0.1.0 book atlas 200",
    "2019-08-31 10.0.1.255 food tea 30",
    "2019-08-31 10.1.0.7 food tea 40",
    "2019-08-31 10.0.2.1 book novel 5",
    "2019-08-31 10.0.0.300 food rice 7",
    "2019-08-31 10.0.0.5 book novel 12.5",
    "2019-08-31 10.0.0.5 book",
]

PAYMENT_LINES = [
    '{"date":"2019-08-01 10:00:00","money":"30","phoneNum":"13800000001"}',
    '{"date":"2019-09-02 10:00:00","money":"100","phoneNum":"13800000001"}',
    '{"date":"2019-08-01 11:00:00","money":50,"phoneNum":"13800000002"}',
    '{"date":"2019-08-15 09:00:00","money":"45","phoneNum":"13800000001"}',
    '{"date":"2019-08-15 09:00:00","phoneNum":"13800000002"}',
]

RECHARGE_LINES = [
    '{"logOutTime":"20190828100501","serviceName":"sendRechargeReq","bussinessRst":"0000","provinceCode":"100","chargefee":"1000"}',
    '{"logOutTime":"20190828100530","serviceName":"sendRechargeReq","bussinessRst":"9999","provinceCode":"100","chargefee":"500"}',
    '{"logOutTime":"20190828110000","serviceName":"sendRechargeReq","bussinessRst":"0000","provinceCode":"100","chargefee":"2000"}',
    '{"logOutTime":"20190828110100","serviceName":"otherReq","bussinessRst":"0000","provinceCode":"100","chargefee":"700"}',
    '{"logOutTime":"20190828110200","serviceName":"sendRechargeReq","bussinessRst":"0000","provinceCode":"200","chargefee":"300"}',
    '{"logOutTime":"20190829090000","serviceName":"sendRechargeReq","bussinessRst":"9999","provinceCode":"100","chargefee":"100"}',
    '{"logOutTime":"20190829090100","serviceName":"sendRechargeReq","bussinessRst":"9999","provinceCode":"999","chargefee":"50"}',
]

PROVINCES = ["100 北京", "200 广东"]


def envelope_rows(topic: str, lines: list[str], copies: tuple[int, ...] = ()) -> list[tuple]:
    start = dt.datetime(2019, 9, 1)
    rows = [(v, topic, 0, 1000 + i, start + dt.timedelta(seconds=i)) for i, v in enumerate(lines)]
    return rows + [rows[i] for i in copies]


@pytest.fixture(scope="module")
def golden_root(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("golden"))
    tables = {
        # Exact copies of records 0 and 3 (read twice) must count once.
        "order_log": envelope_rows("shop-orders", ORDER_LINES, copies=(0, 3)),
        "payment_log": envelope_rows("pay-records", PAYMENT_LINES, copies=(1,)),
        "recharge_log": envelope_rows("topup-events", RECHARGE_LINES, copies=(2,)),
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, ENVELOPE).write.parquet(os.path.join(root, f"{name}.parquet"))
    spark.createDataFrame([(l,) for l in RANGES], "line string").write.parquet(
        os.path.join(root, "ip_ranges.parquet"))
    spark.createDataFrame([(l,) for l in PROVINCES], "line string").write.parquet(
        os.path.join(root, "province_codes.parquet"))
    return root


def test_order_goldens(spark, golden_root):
    r = golden_root
    assert rows_of(orders.order_total_revenue(spark, r)) == [(382,)]
    assert rows_of(orders.order_count_by_product(spark, r)) == sorted(
        [("atlas", 1), ("novel", 2), ("rice", 1), ("tea", 2)], key=repr)
    assert rows_of(orders.order_count_by_category(spark, r)) == sorted(
        [("book", 3), ("food", 3)], key=repr)
    assert rows_of(orders.order_revenue_by_province(spark, r)) == sorted(
        [("北京", 100), ("上海", 230), ("广东", 40), ("UNKNOWN", 12)], key=repr)
    unmatched = {row[0]: row[1:] for row in rows_of(orders.order_unmatched_ip_report(spark, r))}
    assert unmatched == {"invalid_ip": (1, 7, 1), "no_range": (1, 5, 1)}
    recon = orders.order_revenue_reconciliation(spark, r).first()
    assert (recon.records, recon.valid_orders, recon.rejected_orders) == (8, 6, 2)
    assert recon.balanced and recon.unknown_revenue == 12


def test_order_parse_reasons(spark, golden_root):
    parsed = {row.offset: row for row in orders.order_log_parse(spark, golden_root).collect()}
    assert len(parsed) == 8
    assert parsed[1006].reject_reason == "bad_amount"
    assert parsed[1007].reject_reason == "short_line"
    assert parsed[1006].money is None and parsed[1006].ip is None
    assert parsed[1000].reject_reason is None and parsed[1000].money == 100


def test_payment_goldens(spark, golden_root):
    r = golden_root
    assert rows_of(payments.payment_daily_total(spark, r)) == sorted(
        [("2019-08-01", 80), ("2019-08-15", 45), ("2019-09-02", 100)], key=repr)
    assert rows_of(payments.payment_phone_month_totals(spark, r)) == sorted(
        [("13800000001", "2019-08", 75, 2), ("13800000001", "2019-09", 100, 1),
         ("13800000002", "2019-08", 50, 1)], key=repr)
    assert rows_of(payments.payment_phone_month_avg(spark, r)) == sorted(
        [("13800000001", "2019-08", 37.5), ("13800000001", "2019-09", 100.0),
         ("13800000002", "2019-08", 50.0)], key=repr)
    # The late August payment arrives last, so August is the current month.
    assert rows_of(payments.payment_current_avg(spark, r)) == sorted(
        [("13800000001", "2019-08", 37.5), ("13800000002", "2019-08", 50.0)], key=repr)
    rejects = [row for row in payments.payment_log_parse(spark, r).collect() if row.reject_reason]
    assert [x.reject_reason for x in rejects] == ["missing_field"]


def test_recharge_goldens(spark, golden_root):
    r = golden_root
    assert rows_of(recharges.recharge_overall_kpis(spark, r)) == [(6, 3, 3, 3300)]
    assert rows_of(recharges.recharge_daily_kpis(spark, r)) == sorted(
        [("20190828", 4, 3, 1, 3300), ("20190829", 2, 0, 2, 0)], key=repr)
    assert rows_of(recharges.recharge_minute_kpis(spark, r)) == sorted(
        [("201908281005", 2, 1, 1, 1000), ("201908281100", 1, 1, 0, 2000),
         ("201908281102", 1, 1, 0, 300), ("201908290900", 1, 0, 1, 0),
         ("201908290901", 1, 0, 1, 0)], key=repr)
    assert rows_of(recharges.recharge_hourly_success(spark, r)) == sorted(
        [("2019082810", 1000, 1), ("2019082811", 2300, 2)], key=repr)
    assert rows_of(recharges.recharge_province_daily_failures(spark, r)) == sorted(
        [("北京", "20190828", 1), ("北京", "20190829", 1), ("UNKNOWN", "20190829", 1)], key=repr)
    assert rows_of(recharges.recharge_province_hourly_failures(spark, r)) == sorted(
        [("北京", "2019082810", 1), ("北京", "2019082909", 1), ("UNKNOWN", "2019082909", 1)],
        key=repr)
    assert rows_of(recharges.recharge_province_daily_volume(spark, r)) == sorted(
        [("北京", "20190828", 4, 2), ("广东", "20190828", 1, 1), ("北京", "20190829", 1, 0),
         ("UNKNOWN", "20190829", 1, 0)], key=repr)
    top_rate = [tuple(x) for x in recharges.recharge_top10_by_success_rate(spark, r).collect()]
    assert top_rate == [("广东", "20190828", 1.0), ("北京", "20190828", 0.5),
                        ("UNKNOWN", "20190829", 0.0), ("北京", "20190829", 0.0)]
    top_volume = [tuple(x) for x in recharges.recharge_top10_by_volume(spark, r).collect()]
    assert top_volume == [("北京", 4, 50.0), ("UNKNOWN", 1, 0.0), ("广东", 1, 100.0)]


def test_range_dimension_goldens(spark, golden_root):
    assert rows_of(dims.ip_range_dim(spark, golden_root)) == sorted(
        [(167772160, 167772415, "北京"), (167772416, 167772671, "上海"),
         (167837440, 167837951, "广东")], key=repr)
    problems = rows_of(dims.ip_range_validation(spark, golden_root))
    assert problems == sorted([("", "blank"), ("# start|end|start_num|end_num|...", "malformed"),
                               ("1.0.0.0|1.0.0.255|16777216", "malformed")], key=repr)
    blocks = rows_of(dims.ip_range_coalesce(spark, golden_root))
    assert blocks == sorted([(167772160, 167772415, "北京", 1), (167772416, 167772671, "上海", 1),
                             (167837440, 167837951, "广东", 1)], key=repr)
