"""Files as delivered: intake as a stream, rebuilt dates, restated orders and findings by run date."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from restock.operators import demand as dm
from restock.plans import catalog, jobs
from restock.sources.tables import read_table
from restock.streaming import deliveries as intake

SCHEMA = "delivery_id bigint, path string, content string, delivered_at timestamp"
STOCK = "warehouse_id,date,sku,quantity_on_hand\n"


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


def order(sku: str, units: int) -> str:
    """One order in the layout of the feed, made up for the tests."""
    return json.dumps([{"order_id": "o", "pos_id": "P", "timestamp": "t", "items": [{"sku": sku, "quantity": units, "price": 1}]}])


ORDERS, WAREHOUSE = "/lake/raw/orders/pos_1_2026-03-0{}.json", "/lake/raw/stock/wh_1_2026-03-0{}.csv"
# Deliveries made up for the tests: corrected, broken, repaired, late and unchanged ones.
DELIVERIES = [
    (1, ORDERS.format(2), order("A", 10), at(2, 21)),
    (2, ORDERS.format(2), order("A", 30), at(3, 9)),                    # corrected the next morning
    (3, ORDERS.format(3), order("A", 5), at(3, 22)),                    # in time to the second
    (4, ORDERS.format(3), order("A", 5), at(4, 8)),                     # unchanged
    (5, ORDERS.format(4), order("B", 8), at(4, 20)),
    (6, ORDERS.format(4), order("B", 8) + "]", at(4, 23)),              # broken after a good one
    (7, ORDERS.format(5), "", at(5, 20)),
    (8, ORDERS.format(5), order("A", 7), at(5, 20)),                    # same time: the larger id counts
    (9, WAREHOUSE.format(2), STOCK + "W,2026-03-02,A,4\n", at(2, 22, 1)),  # a minute late
    (10, WAREHOUSE.format(3), STOCK.replace("sku", "item"), at(3, 20)),
    (11, "/lake/raw/orders/pos_1_2026-02-30.json", order("A", 1), at(2, 20)),
    (12, "/lake/other/pos_1_2026-03-02.json", order("A", 1), at(2, 20)),
]
OUTCOMES = {
    (ORDERS.format(2), 2, "LANDED", None, 1), (ORDERS.format(3), 2, "LANDED", None, 1), (ORDERS.format(4), 2, "QUARANTINED", "INVALID_JSON", 0),
    (ORDERS.format(5), 2, "LANDED", None, 1), (WAREHOUSE.format(2), 1, "LANDED", None, 1), (WAREHOUSE.format(3), 1, "QUARANTINED", "MISSING_COLUMNS", 0),
    ("/lake/raw/orders/pos_1_2026-02-30.json", 1, "QUARANTINED", "WRONG_NAME", 0),
}


def outcomes(spark, lake):
    return {(r["path"], r["deliveries"], r["status"], r["reason"], r["lines"]) for r in intake.taken_in(spark, lake).collect()}


@pytest.mark.parametrize("batches", [[range(12)], [range(11, 5, -1), range(5, -1, -1)], [range(1, 12, 2), range(0, 12, 2)]])
def test_outcome_depends_on_neither_order_nor_batches(spark, tmp_path, batches):
    lake = str(tmp_path)
    for number, places in enumerate(batches):
        batch = spark.createDataFrame([DELIVERIES[i] for i in places], SCHEMA)
        intake.take_in_batch(batch, number, lake)
        intake.take_in_batch(batch, number, lake)         # as after a stop between the two writes
    assert outcomes(spark, lake) == OUTCOMES
    rows = {(str(r["business_date"]), r["sku"], r["quantity"]) for r in intake.current_rows(spark, lake, "orders").collect()}
    assert rows == {("2026-03-02", "A", 30), ("2026-03-03", "A", 5), ("2026-03-05", "A", 7)}


def test_stream_takes_each_delivery_in_once(spark, tmp_path):
    source, lake = str(tmp_path / "deliveries"), str(tmp_path / "lake")
    for part in (DELIVERIES[6:], DELIVERIES[:6], []):
        if part:
            spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        files = {f for top, _, names in os.walk(lake) for f in names if "ledger" in top}
        intake.start_intake(spark, source, lake).awaitTermination()
        changed = {f for top, _, names in os.walk(lake) for f in names if "ledger" in top} != files
        assert changed == bool(part)
    assert outcomes(spark, lake) == OUTCOMES


def master(spark):
    return (spark.createDataFrame([("A", "a", "c", 1), ("B", "b", "c", 1)], "product_id string, product_name string, category string, case_size int"),
            spark.createDataFrame([(1, "A", "S", 1, 0)], "rule_id long, product_id string, supplier_id string, moq int, safety_stock_level int"),
            spark.createDataFrame([("S", "s", 2)], "supplier_id string, supplier_name string, lead_time_days int"))


# Orders of one supplier, and planning.

def test_supplier_orders_together_are_all_lines(spark, small_dir, tmp_path):
    lines = catalog.po_lines(spark, small_dir).checkpoint()
    names = [r[0] for r in read_table(spark, small_dir, "suppliers").select("supplier_name").distinct().collect()]
    repl = catalog.replenishment(spark, small_dir).checkpoint()
    largest = max(names, key=lambda n: repl.where(F.col("supplier_name") == n).count())
    ids = read_table(spark, small_dir, "suppliers").where(F.col("supplier_name") == largest).select("supplier_id")
    one = catalog.single_supplier_order(spark, small_dir, largest)
    want = lines.join(ids, "supplier_id", "left_semi").select(*lines.columns)
    assert not want.isEmpty() and one.drop("supplier_name").exceptAll(want).isEmpty() and want.exceptAll(one.select(*lines.columns)).isEmpty()
    assert catalog.single_supplier_order(spark, small_dir, "").isEmpty() and catalog.single_supplier_order(spark, small_dir, largest.lower() + " ").isEmpty()

    day, out = dt.date(2026, 4, 5), str(tmp_path)
    jobs.write_day_outputs(spark, repl.where(F.col("business_date") == F.lit(str(day)).cast("date")), [day], out)
    folder = f"{out}/purchase_orders/business_date={day}"
    before = {d: set(os.listdir(f"{folder}/{d}")) for d in os.listdir(folder) if d.startswith("supplier=")}
    jobs.reorder_from_supplier(spark, repl, largest, [day], out)
    own = {f"supplier={r[0]}" for r in ids.collect()}
    for name, files in before.items():
        assert (set(os.listdir(f"{folder}/{name}")) == files) == (name not in own)
