"""Range corrections against a calculation per address, and revenue that moves with them."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.plans import dims, orders
from tidemark.plans.dims import ip_range_entries
from tidemark.sinks.kv import ClientStore, redis_partition_remover, table_store

from .conftest import data_dir, rows_of


def line(start, end, province):
    return f"a|b|{start}|{end}|x|y|{province}|city"


def write(spark, root, ranges, updates):
    for name, lines in (("ip_ranges", ranges), ("ip_range_updates", updates)):
        spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("seed", [1, 2])
def test_every_address_takes_the_narrowest_update(spark, scratch, seed):
    rng = random.Random(seed)
    top = (1 << 20) + 150  # across the border of an address group
    base, at, current = (1 << 20) - 150, 0, []
    while base + at < top:
        size = rng.randint(1, 12)
        if rng.random() < 0.8:
            current.append((base + at, base + at + size - 1, rng.choice("AB")))
        at += size
    updates = []
    for _ in range(25):
        start = rng.randint(base, top)
        updates.append((start, start + rng.choice([0, 3, 3, 10, 60]), rng.choice("ABCD")))
    updates += updates[:3] + [(updates[0][0], updates[0][1], "Z")]
    unusable = ["", "# note", "a|b|1", line(9, 3, "Q"), line(5, 4294967296, "Q"), line("1 2", 14, "Q")]
    write(spark, scratch, [line(*r) for r in current], [line(*r) for r in updates] + unusable)
    store = table_store(spark, f"{scratch}/store")
    dims.ip_range_load_job(spark, scratch, f"{scratch}/store")
    got = dims.ip_range_update_job(spark, scratch, store, f"{scratch}/problems").collect()

    province = {a: p for start, end, p in current for a in range(start, end + 1)}
    holding = {}
    for start, end, p in updates:
        for a in range(start, end + 1):
            holding.setdefault(a, []).append((start - end, start, p))
    province |= {a: max(found)[2] for a, found in holding.items()}
    blocks = []
    for a in sorted(province):
        if blocks and blocks[-1][1] == a - 1 and blocks[-1][2] == province[a]:
            blocks[-1][1] = a
        else:
            blocks.append([a, a, province[a]])
    assert sorted(map(list, got)) == blocks
    assert {r["key"]: r["value"] for r in store.read().collect()} == {f"city:{a}:{b}": p for a, b, p in blocks}
    problems = {(r["line"], r["problem"]) for r in spark.read.parquet(f"{scratch}/problems").collect()}
    assert problems == set(zip(unusable, ["blank", "malformed", "malformed", "inverted", "out_of_range", "malformed"]))


def test_without_usable_updates_the_blocks_stay(spark, scratch):
    write(spark, scratch, [line(1, 5, "A"), line(6, 9, "A"), line(3_000_000_000, 4294967295, "B")], ["", "x"])
    assert rows_of(dims.ip_range_update_job(spark, scratch)) == [(1, 9, "A"), (3_000_000_000, 4294967295, "B")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_revenue_adds_up(spark, scratch, folder):
    root = data_dir(folder)
    store = table_store(spark, f"{scratch}/store")
    store.upsert(spark.createDataFrame([("城市", "gone", 5), ("总额", "", 7)], "key string, field string, value long"))
    moves = orders.order_revenue_restatement_job(spark, root, store)
    assert rows_of(moves.groupBy("old_province").agg(F.sum("revenue"))) == rows_of(orders.order_revenue_by_province(spark, root))
    assert moves.agg(F.sum("revenue")).first()[0] == orders.order_total_revenue(spark, root).first()[0]
    assert moves.where("old_province != new_province").count() > 0
    blocks = dims.ip_range_update_job(spark, root).collect()
    located = {}
    for r in orders.order_ip_range_join(spark, root).collect():
        new = next((b["province"] for b in blocks if r["ip_num"] is not None and b["ip_start"] <= r["ip_num"] <= b["ip_end"]), "UNKNOWN")
        count, money = located.get((r["province"], new), (0, 0))
        located[r["province"], new] = count + 1, money + r["money"]
    assert {(r[0], r[1]): (r[2], r[3]) for r in moves.collect()} == located
    restated = {f: v for k, f, v in store.read().collect() if k == "城市"}
    assert restated == {r[0]: r[1] for r in moves.groupBy("new_province").agg(F.sum("revenue")).collect()}


def test_entries_are_taken_out_of_a_running_store(spark, scratch):
    class Client:
        def pipeline(self):
            return self

        def delete(self, key):
            open(os.path.join(scratch, key.replace(":", "_")), "w").close()

        def hdel(self, key, field):
            open(os.path.join(scratch, f"{key}-{field}"), "w").close()

        def execute(self):
            pass

    store = ClientStore(spark, lambda rows: None, redis_partition_remover(Client))
    ranges = spark.createDataFrame([(1, 2, "A")], "ip_start long, ip_end long, province string")
    store.delete(ip_range_entries(ranges).unionAll(spark.createDataFrame([("h", "f", "v")], "key string, field string, value string")))
    assert sorted(os.listdir(scratch)) == ["city_1_2", "h-f"]
    with pytest.raises(ValueError):
        ClientStore(spark, lambda rows: None).delete(ip_range_entries(ranges))
