"""A hot SKU and a hot store carrying a third of all lines give exactly the brute-force results."""

from __future__ import annotations

import collections
import random

from restock.operators import analytics as an
from restock.operators import demand as dm


def _orders(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = f"2026-03-0{1 + i % 3}"
        store = "0" if i % 3 == 0 else str(rng.randint(1, 40))   # the online store: a third of orders
        items = []
        for _ in range(rng.randint(0, 5)):
            sku = "SKU-HOT" if rng.random() < 0.34 else f"SKU-{rng.randint(1, 300):04d}"
            qty = rng.choice([None, 0, -2, 1, 5, 12, 240])
            items.append((sku if rng.random() > 0.02 else None, qty, 1.0))
        rows.append((f"pos_{store}_{day}.json", f"o{i}", f"POS-{store}", f"{day}T10:00:00", items))
    rows.append(("pos_9_2026-02-30.json", "bad", "POS-9", None, [("SKU-HOT", 5, 1.0)]))   # impossible date
    schema = ("source_file string, order_id string, pos_id string, timestamp string, "
              "items array<struct<sku:string,quantity:bigint,price:double>>")
    return spark.createDataFrame(rows, schema).repartition(6), rows


def test_hot_keys_demand_and_store_counts(spark):
    df, rows = _orders(spark)
    want_demand = collections.Counter()
    want_stores = collections.defaultdict(set)
    for source, _, pos, _, items in rows:
        day = source.split("_")[-1][:-5]
        if day == "2026-02-30":
            continue
        for sku, qty, _ in items:
            if sku is None:
                continue
            want_demand[(day, sku)] += qty or 0
            want_stores[(day, sku)].add(pos)
    got = {(str(r["business_date"]), r["sku"]): r["total_demand"] for r in dm.demand_by_sku(df).collect()}
    assert got == dict(want_demand)
    top = an.top_skus_by_demand(df).collect()
    for r in top:
        key = (str(r["business_date"]), r["sku"])
        assert r["total_quantity"] == want_demand[key] and r["store_count"] == len(want_stores[key])
    assert {r["sku"] for r in top if r["rank"] == 1} == {"SKU-HOT"}


def _joins(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line.strip(" :+-") for line in plan.splitlines() if line.strip(" :+-").startswith("Join")]


def test_stores_are_told_apart_only_for_ranked_skus(spark):
    joins = _joins(an.top_skus_by_demand(_orders(spark, 30)[0]))
    assert len(joins) == 1 and "broadcast" in joins[0]
