"""Compaction of the lake: readers see the same lines before, half-way and after."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from restock.sinks import compaction as co
from restock.streaming import deliveries as intake
from tests.test_deliveries import DELIVERIES, SCHEMA


def lines(spark, lake):
    return {name: Counter(tuple(r) for r in intake.current_rows(spark, lake, name).collect()) for name in intake.ROWS}


def data_files(lake):
    return {os.path.join(top, f) for top, _, names in os.walk(lake) for f in names if f.endswith(".parquet")}


@pytest.fixture
def lake(spark, tmp_path):
    """Three batches, one of them with every version of its files."""
    for number, part in enumerate([DELIVERIES[:4], DELIVERIES[4:8], DELIVERIES[8:]]):
        intake.take_in_batch(spark.createDataFrame(part, SCHEMA), number, str(tmp_path), every_version=number == 0)
    return str(tmp_path)


def test_readers_see_the_same_lines_throughout(spark, lake, monkeypatch):
    before = lines(spark, lake)
    started = {name: intake.current_rows(spark, lake, name) for name in intake.ROWS}
    real = co.write_merged

    def stopped(*args):
        real(*args)
        raise RuntimeError("stopped before the switch")

    monkeypatch.setattr(co, "write_merged", stopped)
    with pytest.raises(RuntimeError):
        co.compact(spark, lake, "orders")
    assert lines(spark, lake) == before
    monkeypatch.undo()
    replaced = [co.compact(spark, lake, name).count() for name in intake.ROWS]
    assert replaced[0] > 0 and lines(spark, lake) == before
    assert {name: Counter(tuple(r) for r in rows.collect()) for name, rows in started.items()} == before

    files = data_files(lake)
    assert [co.compact(spark, lake, name).count() for name in intake.ROWS] == [0, 0]
    assert data_files(lake) == files


def test_small_folders_are_merged_and_large_ones_left_alone(spark, tmp_path):
    path = "/lake/raw/stock/wh_{}_2026-03-02.csv"
    content = "warehouse_id,date,sku,quantity_on_hand\n" + "".join(f"W,2026-03-02,S{i},{i}\n" for i in range(50))
    for number in range(3):
        intake.take_in_batch(spark.createDataFrame([(number, path.format(number), content, DELIVERIES[0][3])], SCHEMA), number, str(tmp_path))
    before = lines(spark, str(tmp_path))
    assert co.compact(spark, str(tmp_path), "stock", target_bytes=10).count() == 0
    assert co.compact(spark, str(tmp_path), "stock").count() == 3
    assert lines(spark, str(tmp_path)) == before and sum(before["stock"].values()) == 150
    in_use = intake.in_use(intake.read_rows(spark, str(tmp_path), "stock").select("business_date", "batch", F.col("_metadata.file_path").alias("file")),
                           intake.read_compactions(spark, str(tmp_path), "stock"))
    assert in_use.select("file").distinct().count() == 1


def test_later_deliveries_after_a_compaction(spark, lake):
    co.compact(spark, lake, "orders")
    late = (99, DELIVERIES[0][1], "[]", DELIVERIES[-1][3].replace(day=9))
    intake.take_in_batch(spark.createDataFrame([late], SCHEMA), 3, lake)
    expected = lines(spark, lake)
    assert not any(row[0] == late[1] for row in expected["orders"])
    assert co.compact(spark, lake, "orders").count() > 0
    assert lines(spark, lake) == expected


def test_empty_lake(spark, tmp_path):
    assert co.compact(spark, str(tmp_path), "orders").count() == 0
    assert co.land_and_compact(spark.createDataFrame([], SCHEMA)).count() == 0
