"""Each job against its DuckDB statement, on the regular data and on the odd
copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tidemark.plans import audit, dims, orders, payments, recharges, reports

from .conftest import assert_same, data_dir, duck

CASES = [
    (orders.order_log_parse, orders.ORDER_LOG_PARSE_SQL),
    (orders.order_ip_encode, orders.ORDER_IP_ENCODE_SQL),
    (orders.order_ip_range_join, orders.ORDER_IP_RANGE_JOIN_SQL),
    (orders.order_total_revenue, orders.ORDER_TOTAL_REVENUE_SQL),
    (orders.order_count_by_product, orders.ORDER_COUNT_BY_PRODUCT_SQL),
    (orders.order_count_by_category, orders.ORDER_COUNT_BY_CATEGORY_SQL),
    (orders.order_revenue_by_province, orders.ORDER_REVENUE_BY_PROVINCE_SQL),
    (orders.order_batch_preview, orders.ORDER_BATCH_PREVIEW_SQL),
    (orders.order_unmatched_ip_report, orders.ORDER_UNMATCHED_IP_REPORT_SQL),
    (orders.order_revenue_by_province_category, orders.ORDER_REVENUE_BY_PROVINCE_CATEGORY_SQL),
    (orders.order_revenue_reconciliation, orders.ORDER_REVENUE_RECONCILIATION_SQL),
    (dims.ip_range_dim, dims.IP_RANGE_DIM_SQL),
    (dims.ip_range_coalesce, dims.IP_RANGE_COALESCE_SQL),
    (dims.ip_range_load_job, dims.IP_RANGE_LOAD_JOB_SQL),
    (dims.province_dim, dims.PROVINCE_DIM_SQL),
    (dims.province_dim_conflicts, dims.PROVINCE_DIM_CONFLICTS_SQL),
    (dims.province_dict_load_job, dims.PROVINCE_DICT_LOAD_JOB_SQL),
    (payments.payment_log_parse, payments.PAYMENT_LOG_PARSE_SQL),
    (payments.payment_time_buckets, payments.PAYMENT_TIME_BUCKETS_SQL),
    (payments.payment_daily_total, payments.PAYMENT_DAILY_TOTAL_SQL),
    (payments.payment_phone_month_totals, payments.PAYMENT_PHONE_MONTH_TOTALS_SQL),
    (payments.payment_phone_month_avg, payments.PAYMENT_PHONE_MONTH_AVG_SQL),
    (payments.payment_current_avg, payments.PAYMENT_CURRENT_AVG_SQL),
    (payments.payment_late_arrivals, payments.PAYMENT_LATE_ARRIVALS_SQL),
    (recharges.recharge_log_parse, recharges.RECHARGE_LOG_PARSE_SQL),
    (recharges.recharge_time_buckets, recharges.RECHARGE_TIME_BUCKETS_SQL),
    (recharges.recharge_request_filter, recharges.RECHARGE_REQUEST_FILTER_SQL),
    (recharges.recharge_outcome_flags, recharges.RECHARGE_OUTCOME_FLAGS_SQL),
    (recharges.recharge_province_join, recharges.RECHARGE_PROVINCE_JOIN_SQL),
    (recharges.recharge_overall_kpis, recharges.RECHARGE_OVERALL_KPIS_SQL),
    (recharges.recharge_daily_kpis, recharges.RECHARGE_DAILY_KPIS_SQL),
    (recharges.recharge_minute_kpis, recharges.RECHARGE_MINUTE_KPIS_SQL),
    (recharges.recharge_hourly_success, recharges.RECHARGE_HOURLY_SUCCESS_SQL),
    (recharges.recharge_province_daily_failures, recharges.RECHARGE_PROVINCE_DAILY_FAILURES_SQL),
    (recharges.recharge_province_hourly_failures, recharges.RECHARGE_PROVINCE_HOURLY_FAILURES_SQL),
    (recharges.recharge_province_daily_volume, recharges.RECHARGE_PROVINCE_DAILY_VOLUME_SQL),
    (recharges.recharge_top10_by_success_rate, recharges.RECHARGE_TOP10_BY_SUCCESS_RATE_SQL),
    (recharges.recharge_top10_by_volume, recharges.RECHARGE_TOP10_BY_VOLUME_SQL),
    (recharges.recharge_kpi_reconciliation, recharges.RECHARGE_KPI_RECONCILIATION_SQL),
    (reports.jdbc_scan, reports.JDBC_SCAN_SQL),
    (audit.duplicate_payload_report, audit.DUPLICATE_PAYLOAD_REPORT_SQL),
    (audit.consumer_lag_report, audit.CONSUMER_LAG_REPORT_SQL),
    (audit.topic_arrival_rate_by_minute, audit.TOPIC_ARRIVAL_RATE_BY_MINUTE_SQL),
    (audit.raw_log_landing, audit.RAW_LOG_LANDING_SQL),
    (recharges.recharge_province_minute_kpis, recharges.RECHARGE_PROVINCE_MINUTE_KPIS_SQL),
    (payments.payment_takings_as_of, payments.PAYMENT_TAKINGS_AS_OF_SQL),
    (payments.payment_channel_daily_totals, payments.PAYMENT_CHANNEL_DAILY_TOTALS_SQL),
    (orders.order_daily_revenue_by_province, orders.ORDER_DAILY_REVENUE_BY_PROVINCE_SQL),
    (payments.payment_phone_segments, payments.PAYMENT_PHONE_SEGMENTS_SQL),
    (recharges.recharge_outage_report, recharges.RECHARGE_OUTAGE_REPORT_SQL),
]

_connections: dict[str, object] = {}


def _con(root: str):
    if root not in _connections:
        _connections[root] = duck(root)
    return _connections[root]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), _con(root), sql)
