"""Nearest catalogue SKUs of unknown ones, against comparing every pair."""

from __future__ import annotations

import random

import pytest

from restock.operators.matching import unknown_sku_matches

ORDERS = "source_file string, items array<struct<sku:string,quantity:bigint,price:double>>"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def plain(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text.strip(" "))


def run(spark, seen, catalogue, **options):
    orders = spark.createDataFrame([("f", [(sku, 2, 1.0)]) for sku in seen] + [("f", None), ("f", [(None, 5, 1.0)])], ORDERS)
    stock = spark.createDataFrame([(seen[0],), (None,)] if seen else [], "sku string")
    products = spark.createDataFrame([(p,) for p in catalogue], "product_id string")
    return [tuple(r) for r in unknown_sku_matches(orders, stock, products, **options).collect()]


@pytest.mark.parametrize("greatest_distance", [0, 1, 2, 3])
def test_matches_equal_those_of_all_pairs(spark, greatest_distance):
    chance = random.Random(greatest_distance)
    texts = ["".join(chance.choices("abA é", k=chance.randint(0, 7))) for _ in range(160)]
    catalogue, seen = texts[:40] + texts[:3], texts[30:] + texts[90:100]
    expected = set()
    for sku in set(seen) - set(catalogue):
        distances = {p: edits(plain(sku), plain(p)) for p in catalogue}
        nearest = min(distances.values())
        counts = (seen.count(sku), 2 * seen.count(sku), int(sku == seen[0]))
        found = [(p, d) for p, d in distances.items() if d == nearest] if nearest <= greatest_distance else [(None, None)]
        expected |= {(sku, *match, *counts) for match in found}
    got = run(spark, seen, catalogue, greatest_distance=greatest_distance)
    assert len(got) == len(set(got)) and set(got) == expected


def test_very_long_skus_and_an_empty_catalogue(spark):
    long = "9" * 200_000
    assert run(spark, [long], ["SKU-1"]) == [(long, None, None, 1, 2, 1)]
    assert run(spark, ["SKU-1"], []) == [("SKU-1", None, None, 1, 2, 1)]
    assert run(spark, [], ["SKU-1"]) == []
