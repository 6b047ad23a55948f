"""Address ranges, IP encoding and the province dictionary, against brute
force on rows built here (all made up for the tests)."""

from __future__ import annotations

import random

import pytest

from tidemark.functions.columns import ipv4_to_long, whole_number
from tidemark.operators.enrich import locate_by_range
from tidemark.sources import dims

from .conftest import rows_of


def lines_df(spark, lines):
    return spark.createDataFrame([(l,) for l in lines], "line string")


def range_line(start, end, province):
    return f"a|b|{start}|{end}|x|y|{province}|city|isp"


@pytest.mark.parametrize("lines,problem", [
    ([range_line(10, 20, "A"), range_line(20, 30, "B")], "overlap"),
    ([range_line(10, 20, "A"), range_line(5, 100, "B")], "overlap"),
    ([range_line(30, 20, "A")], "inverted"),
    ([range_line(10, 4294967296, "A")], "out_of_range"),
    ([range_line(10, 99999999999999999999999999999999999999999, "A")], "out_of_range"),
])
def test_invalid_range_files_fail(spark, lines, problem):
    df = lines_df(spark, lines)
    found = {r.problem for r in dims.ip_range_problems(df).collect()}
    assert problem in found
    with pytest.raises(dims.InvalidRangesError):
        dims.validated_ip_ranges(df)


def test_overlap_lists_both_lines(spark):
    a, b, c = range_line(0, 70000, "A"), range_line(65000, 65001, "B"), range_line(70001, 80000, "C")
    found = rows_of(dims.ip_range_problems(lines_df(spark, [a, b, c, b])))
    assert found == sorted([(a, "overlap"), (b, "overlap")], key=repr)


def test_identical_lines_give_one_range(spark):
    line = range_line(1, 2, "A")
    assert dims.validated_ip_ranges(lines_df(spark, [line, line])).count() == 1


def random_ranges(rng, n):
    """Disjoint ranges with gaps, single addresses and spans over many /16
    buckets, in shuffled order."""
    out, pos = [], rng.randrange(0, 1 << 20)
    for i in range(n):
        width = rng.choice([0, 0, 5, 300, 70000, 300000])
        out.append((pos, pos + width, rng.choice(["A", "B", "北京"])))
        pos += width + 1 + rng.choice([0, 0, 0, 1, 50000])
    rng.shuffle(out)
    return out


def test_bucket_join_equals_between_join(spark):
    rng = random.Random(7)
    ranges = random_ranges(rng, 300)
    top = max(e for _, e, _ in ranges)
    bounds = [s for s, _, _ in ranges] + [e for _, e, _ in ranges]
    ips = [rng.randrange(0, top + 100) for _ in range(3000)] + bounds + [None, top + 5]
    orders = spark.createDataFrame([(i, ip, 1) for i, ip in enumerate(ips)],
                                   "offset long, ip_num long, money long")
    rdf = spark.createDataFrame(ranges, "ip_start long, ip_end long, province string")
    expected = {}
    for i, ip in enumerate(ips):
        hit = [p for s, e, p in ranges if ip is not None and s <= ip <= e]
        expected[i] = hit[0] if hit else "UNKNOWN"
    for broadcast_rows in (10_000_000, 0):
        got = {r.offset: r.province for r in
               locate_by_range(orders, rdf, broadcast_rows=broadcast_rows, salts=4).collect()}
        assert got == expected


def test_coalesce_equals_brute_force(spark):
    rng = random.Random(3)
    ranges = sorted(random_ranges(rng, 400))
    blocks = []
    for s, e, p in ranges:
        if blocks and blocks[-1][1] + 1 == s and blocks[-1][2] == p:
            blocks[-1] = (blocks[-1][0], e, p, blocks[-1][3] + 1)
        else:
            blocks.append((s, e, p, 1))
    rdf = spark.createDataFrame(ranges, "ip_start long, ip_end long, province string")
    assert rows_of(dims.coalesce_ranges(rdf, group_bits=12)) == sorted(blocks, key=repr)


def test_ipv4_encoding(spark):
    # Made-up addresses, valid and invalid.
    cases = {"1.2.3.4": 16909060, "0.0.0.0": 0, "255.255.255.255": 4294967295,
             "10.0.0.300": None, "1.2.3": None, "1.2.3.4.5": None, "unknown": None,
             "１.2.3.4": None, "1.2.3.-4": None, " 1.2.3.4": None, "1..3.4": None,
             "001.2.3.4": 16909060, "1.2.3.4\n": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r.ip: r.n for r in df.select("ip", ipv4_to_long("ip").alias("n")).collect()}
    assert got == cases


def test_whole_numbers(spark):
    cases = {"12": 12, "-7": -7, "007": 7, "12.5": None, " 12": None, "12 ": None, "+3": None,
             "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
             "-": None, "": None, "１２": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.n for r in df.select("t", whole_number("t").alias("n")).collect()}
    assert got == cases


def test_province_dictionary(spark):
    lines = ["100 东岚", "107 白沙", "107 白沙（试点）", "112 望海 备用 名称", "105 青麓  ", "118",
             "", " 120 x", "103 北湾旧", "103 北湾"]
    df = lines_df(spark, lines)
    assert rows_of(dims.province_dim(df)) == sorted(
        [("100", "东岚"), ("107", "白沙（试点）"), ("112", "望海"), ("105", "青麓"),
         ("103", "北湾旧")], key=repr)
    conflicts = rows_of(dims.province_conflicts(df))
    assert conflicts == sorted([("103", ("北湾", "北湾旧"), "北湾旧"),
                                ("107", ("白沙", "白沙（试点）"), "白沙（试点）")], key=repr)


def test_load_job_writes_nothing_for_an_invalid_file(spark, tmp_path):
    import os

    from tidemark.plans import dims as dim_jobs

    root = str(tmp_path / "data")
    lines = [range_line(10, 20, "A"), range_line(15, 30, "B")]
    lines_df(spark, lines).write.parquet(os.path.join(root, "ip_ranges.parquet"))
    store = str(tmp_path / "store")
    with pytest.raises(dims.InvalidRangesError):
        dim_jobs.ip_range_load_job(spark, root, store)
    assert not os.path.exists(store)
