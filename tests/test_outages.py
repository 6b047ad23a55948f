"""Outages: runs of failed recharge requests over made-up requests."""

from __future__ import annotations

import datetime as dt
import json
import random

from tidemark.operators import recharges as ops
from tidemark.operators.parse import parse_recharges
from tidemark.schemas import ENVELOPE, RECHARGE_REQUEST

START = dt.datetime(2024, 6, 1)


def parsed_log(spark, requests: list[tuple]):
    """Made-up log records, each delivered twice, from (province code, log time, whether it succeeded)."""
    rows = [(json.dumps({"logOutTime": at, "serviceName": RECHARGE_REQUEST, "bussinessRst": "0000" if ok else "1",
                         "provinceCode": code, "chargefee": str(i)}), "topups", i % 3, i, START + dt.timedelta(seconds=i % 5))
            for i, (code, at, ok) in enumerate(requests)]
    return parse_recharges(spark.createDataFrame(rows * 2, ENVELOPE))


def expected(requests: list[tuple], names: dict, least: int) -> list[tuple]:
    order = sorted((names.get(code, "UNKNOWN"), at, i % 5, i % 3, i, ok) for i, (code, at, ok) in enumerate(requests))
    found = []
    for province in sorted({r[0] for r in order}):
        run, number = [], 0
        for r in [*(r for r in order if r[0] == province), None]:
            if r and not r[5]:
                run.append(r)
                continue
            if len(run) >= least:
                number += 1
                found.append((province, number, run[0][1], run[-1][1], len(run), sum(f[4] for f in run), r and r[1]))
            run = []
    return found


def test_outages_over_days_and_shared_provinces(spark):
    rng = random.Random(3)
    names = {"1": "north", "2": "north", "3": "south"}
    provinces = spark.createDataFrame(list(names.items()), "province_code string, province string")
    for share in (0.2, 0.6, 0.9, 1.0):  # of failed requests; some days have no success, others no failure
        requests = [(rng.choice(["1", "1", "1", "2", "3", "9", None]), f"202406{rng.randint(1, 9):02}{rng.randint(0, 23):02}00",
                     rng.random() >= share) for _ in range(400)]
        got = ops.outages(parsed_log(spark, requests), provinces, 3).collect()
        assert sorted(tuple(r) for r in got) == expected(requests, names, 3)
    assert ops.outages(parsed_log(spark, requests).limit(0), provinces).count() == 0


def test_successes_in_a_row_are_left_out_early(spark):
    requests = [("1", f"2024060{1 + i // 8}{i:04}", ok) for i, ok in enumerate([True] * 5 + [False] * 2 + [True] * 5)]
    provinces = spark.createDataFrame([("1", "north")], "province_code string, province string")
    reqs = ops.located(parsed_log(spark, requests), provinces, "timestamp", "fee", where=ops.is_request())
    assert sorted((r["fee"], r["ok"]) for r in ops.turns(reqs).collect()) == [(0, True), (5, False), (6, False), (7, True), (8, True)]
