"""Reading feed files from folders, saved results, master data, and SQL registration."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from restock.plans import catalog
from restock.sinks.writers import write_dates
from restock.sources import files
from restock.sources.tables import read_table


def _write_feed(spark, base, table) -> str:
    """Write a feed table's file texts out as files, as they would land on disk."""
    root = tempfile.mkdtemp(prefix="restock-test-feed-")
    for r in read_table(spark, base, table).collect():
        with open(os.path.join(root, os.path.basename(r["path"])), "w", encoding="utf-8") as fh:
            fh.write(r["content"])
    return root


def test_order_and_stock_files_read_like_the_feed_tables(spark, small_dir):
    orders_root = _write_feed(spark, small_dir, "pos_feed_files")
    stock_root = _write_feed(spark, small_dir, "stock_feed_files")
    day = dt.date(2026, 4, 6)
    from_files = files.read_orders(spark, orders_root, [day]).drop("path")
    from_table = catalog.order_feed_landing(spark, small_dir).where(F.col("business_date") == day).drop("path")
    assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0
    stock_files = files.read_stock(spark, stock_root, [day]).drop("path")
    stock_table = catalog.stock_feed_landing(spark, small_dir).drop("path")
    assert stock_files.exceptAll(stock_table).count() == 0 and stock_table.exceptAll(stock_files).count() == 0


def test_missing_date_is_an_error(spark, small_dir):
    root = _write_feed(spark, small_dir, "pos_feed_files")
    with pytest.raises(files.NoInputFiles):
        files.read_orders(spark, root, [dt.date(2020, 1, 1)]).count()


def test_replenishment_round_trips_through_csv(spark, small_dir):
    out = tempfile.mkdtemp(prefix="restock-test-repl-")
    repl = catalog.replenishment(spark, small_dir)
    days = sorted({r[0] for r in repl.select("business_date").distinct().collect()})[:3]
    write_dates(repl, out, days, fmt="csv", options={"header": "true", "escape": '"'})
    back = files.read_replenishment(spark, out, days, fmt="csv")
    want = repl.where(F.col("business_date").isin(days))
    assert back.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(back.select(*want.columns)).count() == 0


def test_register_tables_lets_sql_join_feeds_and_master(spark, small_dir):
    names = files.register_tables(spark, small_dir)
    assert {"pos_orders", "products", "daily_demand", "daily_net_demand"} <= set(names)
    n = spark.sql("""SELECT count(*) FROM daily_net_demand d JOIN products p ON p.product_id = d.sku""").first()[0]
    assert n == catalog.daily_net_demand(spark, small_dir).where(F.col("product_name").isNotNull()).count()
    master = files.read_master(spark, base=small_dir)
    assert set(master) == {"products", "suppliers", "replenishment_rules"}


def test_zero_byte_files_are_read_as_empty(spark):
    root = tempfile.mkdtemp(prefix="restock-test-empty-")
    open(os.path.join(root, "pos_1_2026-01-01.json"), "w").close()
    with open(os.path.join(root, "pos_2_2026-01-01.json"), "w") as fh:
        fh.write("[]")
    got = {os.path.basename(r["path"]): r["content"]
           for r in files.read_texts(spark, [os.path.join(root, "pos_*.json")]).collect()}
    assert got == {"pos_1_2026-01-01.json": "", "pos_2_2026-01-01.json": "[]"}
    _, quarantine = catalog.fd.land_orders(files.read_texts(spark, [os.path.join(root, "pos_*.json")]))
    assert [r["reason"] for r in quarantine.collect()] == ["EMPTY_FILE"]
