"""Ingest audits against brute force over the parsed records."""

from __future__ import annotations

from tidemark.plans import audit, orders, payments, recharges

from .conftest import data_dir, rows_of


def test_reject_summary_matches_parsed_records(spark):
    root = data_dir("odd")
    expected = {}
    for parse in (orders.order_log_parse, payments.payment_log_parse, recharges.recharge_log_parse):
        recs = parse(spark, root).select("topic", "partition", "offset", "value",
                                         "reject_reason").collect()
        total = len(recs)
        by_reason = {}
        for r in recs:
            if r.reject_reason:
                by_reason.setdefault((r.topic, r.reject_reason), []).append(r)
        for key, rs in by_reason.items():
            first = min(rs, key=lambda r: (r.partition, r.offset))
            expected[key] = (len(rs), total, first.value)
    got = {(r.topic, r.reject_reason): (r.rejected, r.records, r.example_value)
           for r in audit.log_reject_summary(spark, root).collect()}
    assert got == expected


def test_validation_lists_dirty_range_lines(spark):
    root = data_dir("odd")
    from tidemark.plans import dims

    problems = rows_of(dims.ip_range_validation(spark, root))
    kinds = {p for _, p in problems}
    assert kinds <= {"blank", "malformed", "inverted", "out_of_range", "overlap"}
    assert ("", "blank") in problems
    assert any(line.startswith("#") and p == "malformed" for line, p in problems)
