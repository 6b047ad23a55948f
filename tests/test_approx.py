"""Approximate and open-ended jobs against exact answers within their
stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans import orders, payments, recharges

from .conftest import data_dir


def test_top_products_within_error(spark):
    root = data_dir("sf0.01")
    exact = {p: n for p, n in orders.order_count_by_product(spark, root).collect()}
    n_all = sum(exact.values())
    got = orders.order_top_products_approx(spark, root).collect()
    assert len(got) == min(10, len(exact)) and len({r.product for r in got}) == len(got)
    for r in got:
        assert abs(r.est_count - exact[r.product]) <= 0.001 * n_all
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    must = {p for p, c in exact.items() if c > tenth + 0.002 * n_all}
    assert must <= {r.product for r in got}


def test_distinct_ips_within_five_percent(spark):
    root = data_dir("sf0.01")
    located = orders.order_ip_range_join(spark, root)
    ips = orders.order_ip_encode(spark, root).select("offset", "partition", "ip")
    exact = {r.province: r.n for r in located.join(ips, ["partition", "offset"])
             .groupBy("province").agg(F.count_distinct("ip").alias("n")).collect()}
    got = {r.province: r.approx_ips for r in
           orders.order_distinct_ips_by_province_approx(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_distinct_phones_within_two_percent(spark):
    root = data_dir("sf0.01")
    exact = {r.month: r.n for r in payments.payment_phone_month_totals(spark, root)
             .groupBy("month").agg(F.count("*").alias("n")).collect()}
    got = {r.month: r.approx_phones for r in
           payments.payment_distinct_phones_by_month_approx(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.02 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    pays = payments.payment_time_buckets(spark, root).join(
        payments.payment_log_parse(spark, root).select("partition", "offset", "money"),
        ["partition", "offset"])
    amounts = {}
    for r in pays.select("month", "money").collect():
        amounts.setdefault(r.month, []).append(r.money)
    for r in payments.payment_amount_quantiles_approx(spark, root).collect():
        values = sorted(amounts[r.month])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any((q - 0.01) * n <= pos <= (q + 0.01) * n + 1 for pos in positions)


def test_forecast_covers_the_horizon(spark):
    root = data_dir("sf0.01")
    f = payments.payment_takings_forecast(spark, root, horizon=7).orderBy("day").collect()
    last = payments.payment_daily_total(spark, root).where(
        F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")).agg(F.max("day")).first()[0]
    assert len(f) == 7 and f[0].day > last
    assert all(r.forecast_money >= 0 for r in f)


def test_anomaly_flags_are_consistent(spark):
    root = data_dir("sf0.01")
    rows = recharges.recharge_failure_anomaly_model(spark, root).collect()
    hourly = {(r.province, r.hour): r.fail_count for r in
              recharges.recharge_province_hourly_failures(spark, root).collect()}
    assert rows
    for r in rows:
        assert r.failures == hourly.get((r.province, r.hour), 0)
        assert r.is_anomaly == (r.requests >= 5 and r.z_score > 3.0)


def test_forecast_equals_brute_force(spark):
    import datetime as dt
    import math

    root = data_dir("sf0.01")
    daily = {}
    for r in payments.payment_daily_total(spark, root).collect():
        try:
            day = dt.date.fromisoformat(r.day) if len(r.day) == 10 else None
        except ValueError:
            day = None
        if day is not None:
            daily[day] = r.total_money
    last = max(daily)
    history = [last - dt.timedelta(days=k) for k in range((last - min(daily)).days + 1)]
    weights = [0.5 ** ((last - d).days / 28) for d in history]
    level = sum(w * daily.get(d, 0) for w, d in zip(weights, history)) / sum(weights)
    mean = sum(daily.values()) / len(history)
    expected = {}
    for offset in range(1, 8):
        day = last + dt.timedelta(days=offset)
        same = [daily.get(d, 0) for d in history if d.weekday() == day.weekday()]
        expected[day.isoformat()] = level * sum(same) / len(same) / mean
    got = {r.day: r.forecast_money for r in payments.payment_takings_forecast(spark, root).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[d], expected[d], rel_tol=1e-9) for d in got)


def test_anomaly_baseline_is_the_province_failure_rate(spark):
    import math

    root = data_dir("sf0.01")
    rows = recharges.recharge_failure_anomaly_model(spark, root).collect()
    totals = {}
    for r in rows:
        n, f = totals.get(r.province, (0, 0))
        totals[r.province] = (n + r.requests, f + r.failures)
    for r in rows:
        n, f = totals[r.province]
        p = f / n
        assert math.isclose(r.baseline_rate, p, rel_tol=1e-12)
        sd = math.sqrt(r.requests * p * (1 - p))
        z = (r.failures - r.requests * p) / sd if sd > 0 else 0.0
        assert math.isclose(r.z_score, z, rel_tol=1e-9, abs_tol=1e-12)
