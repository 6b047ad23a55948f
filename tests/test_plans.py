"""Physical plan checks: the range join is a hash join, no transform runs
Python per row, and filters and column pruning reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidemark.plans import audit, kv, orders, payments, recharges, reports

from .conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [orders.order_revenue_by_province, orders.order_ip_range_join,
                                 orders.order_revenue_by_province_category])
def test_range_join_is_a_hash_join(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.01")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [orders.order_log_parse, payments.payment_current_avg,
                                 recharges.recharge_top10_by_volume,
                                 orders.order_revenue_reconciliation])
def test_no_python_in_transforms(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(recharges.recharge_hourly_success(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint>" in plan


def test_day_filter_is_pushed_into_the_scan(spark):
    plan = plan_text(reports.jdbc_scan(spark, data_dir("sf0.01"), "20240601"))
    assert "PushedFilters: [IsNotNull(hour), StringStartsWith(hour,20240601)]" in plan


@pytest.mark.parametrize("job, logs", [(audit.duplicate_payload_report, 3), (recharges.recharge_kpi_reconciliation, 1),
                                       (lambda spark, root: kv.payment_rollup(payments.parsed_payments(spark, root)), 1),
                                       (lambda spark, root: kv.recharge_rollup(recharges.parsed_recharges(spark, root)), 1)])
def test_each_log_is_scanned_once(spark, job, logs):
    plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == logs


def test_neighbouring_records_are_merged_before_rejects_are_counted(spark):
    assert "partial_bit_or" in plan_text(audit.log_reject_summary(spark, data_dir("sf0.01")))
