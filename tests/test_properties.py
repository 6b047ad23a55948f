"""Column parsers against plain-Python brute force on generated text (all of
it made up by the generator)."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.functions.columns import ipv4_to_long, whole_number
from tidemark.operators.parse import parse_orders
from tidemark.schemas import ENVELOPE

import datetime as dt

DIGITS = "0123456789"
octet_text = st.one_of(st.integers(0, 300).map(str), st.text("0123456789-+ １", max_size=4))
ip_text = st.one_of(
    st.lists(octet_text, min_size=1, max_size=6).map(".".join),
    st.text(".0123456789 x", max_size=16))
amount_text = st.one_of(st.integers(-10**20, 10**20).map(str),
                        st.text("0123456789-+. １", max_size=22))


def expected_ip(text: str):
    parts = text.split(".")
    if len(parts) != 4 or not all(re.fullmatch(r"[0-9]{1,3}", p) for p in parts):
        return None
    values = [int(p) for p in parts]
    if any(v > 255 for v in values):
        return None
    a, b, c, d = values
    return a * 16777216 + b * 65536 + c * 256 + d


def expected_amount(text: str):
    if not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -2**63 <= value < 2**63 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(ip_text, amount_text), min_size=1, max_size=40))
def test_ip_and_amount_parsing(spark, cases):
    df = spark.createDataFrame(cases, "ip string, amount string")
    got = df.select(ipv4_to_long("ip").alias("n"), whole_number("amount").alias("m")).collect()
    assert [(r.n, r.m) for r in got] == [(expected_ip(i), expected_amount(a)) for i, a in cases]


field = st.text(" abc1-.", max_size=6)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=7).map(" ".join), min_size=1, max_size=30))
def test_order_line_parsing(spark, lines):
    start = dt.datetime(2024, 6, 1)
    rows = [(v, "t", 0, i, start) for i, v in enumerate(lines)]
    got = {r.offset: r for r in parse_orders(spark.createDataFrame(rows, ENVELOPE)).collect()}
    for i, line in enumerate(lines):
        fields = line.split(" ")
        money = expected_amount(fields[4]) if len(fields) >= 5 else None
        reason = "short_line" if len(fields) < 5 else (None if money is not None else "bad_amount")
        row = got[i]
        assert row.reject_reason == reason
        if reason is None:
            assert (row.order_date, row.ip, row.category, row.product, row.money) == (
                fields[0], fields[1], fields[2], fields[3], money)
        else:
            assert row.money is None and row.ip is None
