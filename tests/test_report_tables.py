"""The recharge report tables: contents, repeated runs, and a database client."""

from __future__ import annotations

import json
import os
import uuid

from tidemark.plans import recharges
from tidemark.sinks.database import ClientDatabase
from tidemark.streaming.reports import recharge_report_tables_job

from .conftest import data_dir


def test_report_tables(spark, scratch):
    root = data_dir("sf0.01")
    first = {tuple(r) for r in recharge_report_tables_job(spark, root, run_dir=f"{scratch}/run").collect()}
    hours = {r["hour"]: (r["success_money"], r["success_count"]) for r in spark.read.parquet(f"{root}/hourly_money_report.parquet").collect()}
    hours |= {r[0]: (r[1], r[2]) for r in recharges.recharge_hourly_success(spark, root).collect()}
    expected = {("moneycount", "", h, money, n, None, None) for h, (money, n) in hours.items()}
    expected |= {("cityfail", r[0], r[1], None, r[2], None, None) for r in recharges.recharge_province_daily_failures(spark, root).collect()}
    expected |= {("cityandnum", r[0], r[1], None, r[2], r[3], None) for r in recharges.recharge_province_daily_volume(spark, root).collect()}
    expected |= {("citytop", r[0], r[1], None, None, None, r[2]) for r in recharges.recharge_top10_by_success_rate(spark, root).collect()}
    assert first == expected
    assert {tuple(r) for r in recharge_report_tables_job(spark, root, run_dir=f"{scratch}/run").collect()} == expected


def test_database_client_gets_values_as_parameters(spark, scratch):
    class Connection:
        """Writes down what a transaction consists of."""

        def __init__(self):
            self.done = []

        def cursor(self):
            return self

        def execute(self, statement):
            self.done.append([statement, None])

        def executemany(self, statement, rows):
            self.done.append([statement, rows])

        def commit(self):
            with open(os.path.join(scratch, uuid.uuid4().hex), "w") as f:
                json.dump(self.done, f)

        def close(self):
            pass

    database = ClientDatabase(spark, Connection)
    odd = "x'; DROP TABLE t; --"
    rows = spark.createDataFrame([(odd, "d", 3)], "province string, period string, num long").coalesce(1)
    database.upsert("cityfail", ["province", "period"], rows)
    database.replace("citytop", rows)
    done = sorted((json.load(open(os.path.join(scratch, name))) for name in os.listdir(scratch)), key=len)
    assert done[0] == [["INSERT INTO cityfail (province, period, num) VALUES (?, ?, ?) "
                        "ON CONFLICT (province, period) DO UPDATE SET num = excluded.num", [[odd, "d", 3]]]]
    assert done[1] == [["DELETE FROM citytop", None],
                       ["INSERT INTO citytop (province, period, num) VALUES (?, ?, ?)", [[odd, "d", 3]]]]
