"""Boundary cases of the replenishment, exception and purchase order rules on small built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from restock.operators import demand as dm
from restock.operators import exceptions as ex
from restock.operators import purchasing as pu

D = dt.date(2026, 3, 2)
LINE = ("business_date date, sku string, total_demand bigint, available_stock bigint")


def _master(spark, rows):
    return spark.createDataFrame(rows, "sku string, rule_id bigint, product_name string, category string, "
                                       "case_size int, minimum_order_qty int, safety_stock_level int, "
                                       "supplier_id string, supplier_name string, lead_time_days int")


def _repl(spark, lines, master):
    demand = spark.createDataFrame([(D, s, d) for s, d, _ in lines],
                                   "business_date date, sku string, total_demand bigint")
    stock = spark.createDataFrame([(D, s, st) for s, _, st in lines if st is not None],
                                  "business_date date, sku string, available_stock bigint")
    return dm.replenishment_from(demand, stock, master)


def test_case_rounding_and_moq(spark):
    master = _master(spark, [
        ("A", 1, "a", "c", 24, 50, 0, "S1", "One", 2),     # net 10 -> 1 case, raised to 50
        ("B", 2, "b", "c", 24, 1, 0, "S1", "One", 2),      # net 48 -> 2 cases
        ("C", 3, "c", "c", 24, 1, 0, "S1", "One", 2),      # net 49 -> 3 cases
        ("D", None, "d", "c", 6, None, None, None, None, None),   # no rule: kept, no MOQ, no safety stock
        ("E", 5, "e", "c", 0, 1, 0, "S1", "One", 2),       # case size 0: excluded
        ("F", 6, "f", "c", 10, 1, 5, "S1", "One", 2),      # net 0: dropped
        ("G", 7, "g", "c", 10, 1, 0, "S1", "One", 2),      # two rules: two full rows
        ("G", 8, "g", "c", 10, 1, 0, "S2", "Two", 2),
    ])
    lines = [("A", 10, None), ("B", 48, 0), ("C", 59, 10), ("D", 7, None), ("E", 5, None), ("F", 5, 10),
             ("G", 11, 0), ("Z", 100, None)]
    rows = {(r["sku"], r["rule_id"]): r for r in _repl(spark, lines, master).collect()}
    assert set(rows) == {("A", 1), ("B", 2), ("C", 3), ("D", None), ("G", 7), ("G", 8)}
    assert (rows[("A", 1)]["cases_needed"], rows[("A", 1)]["order_quantity"]) == (1, 50)
    assert (rows[("B", 2)]["cases_needed"], rows[("B", 2)]["order_quantity"]) == (2, 48)
    assert (rows[("C", 3)]["cases_needed"], rows[("C", 3)]["order_quantity"]) == (3, 72)
    assert rows[("A", 1)]["available_stock"] == 0
    assert rows[("D", None)]["minimum_order_qty"] is None and rows[("D", None)]["order_quantity"] == 12
    assert rows[("G", 7)]["order_quantity"] == rows[("G", 8)]["order_quantity"] == 20
    for r in rows.values():
        assert r["order_quantity"] >= r["net_demand"]
        assert r["order_quantity"] >= (r["minimum_order_qty"] or 0)


def test_moq_multiple_law(spark):
    master = _master(spark, [("A", 1, "a", "c", 12, 50, 0, "S1", "One", 2),
                             ("B", 2, "b", "c", 12, 1, 0, "S1", "One", 2)])
    demand = spark.createDataFrame([(D, "A", 10), (D, "B", 30)], "business_date date, sku string, total_demand bigint")
    stock = spark.createDataFrame([], "business_date date, sku string, available_stock bigint")
    lines = dm.net_demand_lines(demand, stock, master)
    plain = {r["sku"]: r["order_quantity"] for r in dm.apply_moq(dm.round_to_cases(lines)).collect()}
    multiple = {r["sku"]: r for r in dm.moq_multiple(lines).collect()}
    assert multiple["A"]["order_quantity"] == 60 and multiple["A"]["cases_needed"] == 5
    assert multiple["B"]["order_quantity"] == plain["B"] == 36


def _alert_lines(spark, rows):
    """rows: (sku, total_demand, available_stock, net_demand, order_quantity, supplier_name)"""
    return spark.createDataFrame(
        [(D, s, i, "SUP-1", "p", "c", d, st, n, 1, q, name, 1, 1, 0) for i, (s, d, st, n, q, name) in enumerate(rows)],
        "business_date date, sku string, rule_id bigint, supplier_id string, product_name string, category string, "
        "total_demand bigint, available_stock bigint, net_demand bigint, cases_needed bigint, order_quantity bigint, "
        "supplier_name string, case_size int, minimum_order_qty int, safety_stock_level int")


def _alerts(df, rule_type):
    return {r["sku"]: r for r in ex.alerts_for(df, rule_type).collect()}


def test_high_demand_bands(spark):
    df = _alert_lines(spark, [("a", 2000, 0, 1, 1, "x"), ("b", 2001, 0, 1, 1, "x"), ("c", 3000, 0, 1, 1, "x"),
                              ("d", 3001, 0, 1, 1, "x")])
    got = {k: v["severity"] for k, v in _alerts(df, "HIGH_DEMAND").items()}
    assert got == {"b": "HIGH", "c": "HIGH", "d": "CRITICAL"}


def test_low_stock_bands(spark):
    df = _alert_lines(spark, [("s30", 100, 30, 1, 1, "x"), ("s29", 100, 29, 1, 1, "x"), ("s10", 100, 10, 1, 1, "x"),
                              ("s9", 100, 9, 1, 1, "x"), ("s0", 100, 0, 1, 1, "x"), ("neg", 100, -5, 1, 1, "x"),
                              ("nodemand", 0, 0, 1, 1, "x")])
    got = {k: (v["severity"], v["threshold"]) for k, v in _alerts(df, "LOW_STOCK").items()}
    assert got == {"s29": ("HIGH", 0.3), "s10": ("HIGH", 0.3), "s9": ("CRITICAL", 0.1), "s0": ("CRITICAL", 0.1),
                   "neg": ("CRITICAL", 0.1)}


def test_missing_supplier_volume_and_gap(spark):
    df = _alert_lines(spark, [("null", 1, 0, 1, 5000, None), ("empty", 1, 0, 1, 5001, ""), ("blank", 1, 0, 1, 1, " "),
                              ("g300", 1, 100, 300, 1, "x"), ("g301", 1, 100, 301, 1, "x"), ("g0", 1, 0, 999, 1, "x")])
    assert set(_alerts(df, "MISSING_SUPPLIER")) == {"null", "empty"}
    assert set(_alerts(df, "HIGH_VALUE_ORDER")) == {"empty"}
    assert set(_alerts(df, "DEMAND_STOCK_GAP")) == {"g301"}
    # Lines without a supplier are exactly those not exported.
    exported = {r["sku"] for r in pu.po_lines(df).collect()}
    assert exported.isdisjoint({"null", "empty"}) and "blank" in exported


def test_exception_list_order_and_summary_agree(spark):
    df = _alert_lines(spark, [("a", 3500, 100, 3400, 6000, None), ("b", 2500, 900, 1600, 1600, "x"),
                              ("c", 100, 5, 95, 96, "x")])
    listed = ex.exception_list(df).orderBy("position").collect()
    assert [r["position"] for r in listed] == list(range(1, len(listed) + 1))
    assert [(r["severity"], r["type"], r["sku"]) for r in listed] == [
        ("CRITICAL", "HIGH_DEMAND", "a"), ("CRITICAL", "LOW_STOCK", "a"), ("CRITICAL", "LOW_STOCK", "c"),
        ("HIGH", "HIGH_DEMAND", "b"), ("HIGH", "MISSING_SUPPLIER", "a"), ("MEDIUM", "HIGH_VALUE_ORDER", "a"),
        ("MEDIUM", "DEMAND_STOCK_GAP", "a"), ("MEDIUM", "DEMAND_STOCK_GAP", "c")]
    s = ex.exception_summary(df).collect()[0]
    assert s["total_exceptions"] == len(listed) and s["critical_count"] == 3 and s["needs_review"]
    assert s["unique_suppliers"] == 1


@pytest.mark.parametrize("units,priority", [(2000, "NORMAL"), (2001, "MEDIUM"), (5000, "MEDIUM"), (5001, "HIGH")])
def test_po_priority_bands(spark, units, priority):
    df = _alert_lines(spark, [("a", 1, 0, 1, units, "x")])
    h = pu.po_headers(df).collect()[0]
    assert h["priority"] == priority
    assert h["order_id"] == "ORD-20260302-P-1-001"  # the last three characters of SUP-1
    assert h["requested_delivery_date"] == dt.date(2026, 3, 4)


def test_po_documents_totals_match_items(spark, small_dir):
    from restock.plans import catalog
    docs = catalog.po_documents(spark, small_dir, "2026-04-06 22:00:00")
    bad = docs.where(
        (F.size("items") != F.col("summary.total_line_items"))
        | (F.aggregate("items", F.lit(0).cast("bigint"), lambda a, x: a + x["quantity_ordered"])
           != F.col("summary.total_units"))
        | (F.aggregate("items", F.lit(0).cast("bigint"), lambda a, x: a + x["cases"]) != F.col("summary.total_cases"))
        | (F.col("items")[0]["line_number"] != 1))
    assert bad.count() == 0
    assert docs.select("metadata.generated_at").distinct().collect()[0][0] == dt.datetime(2026, 4, 6, 22, 0)


def test_exported_plus_at_risk_units_equal_ordered(spark, small_dir):
    from restock.plans import catalog
    repl = catalog.replenishment(spark, small_dir)
    total = repl.agg(F.sum("order_quantity")).collect()[0][0]
    exported = pu.po_headers(repl).agg(F.sum("total_units")).collect()[0][0]
    at_risk = ex.alerts_for(repl, "MISSING_SUPPLIER").agg(F.sum("order_quantity_at_risk")).collect()[0][0] or 0
    assert exported + at_risk == total


def test_exception_report_holds_the_ordered_list(spark):
    df = _alert_lines(spark, [("a", 3500, 100, 3400, 6000, None), ("b", 2500, 900, 1600, 1600, "x")])
    listed = ex.exception_list(df)
    report = ex.exception_report(ex.exception_summary(df), listed, F.lit("2026-03-03 06:00:00")).collect()[0]
    assert report["report_date"] == D and report["pipeline_version"] == "1.0"
    assert [e["position"] for e in report["exceptions"]] == list(range(1, listed.count() + 1))
    assert report["summary"]["total_exceptions"] == len(report["exceptions"])


def test_exception_report_pages_are_bounded_and_whole(spark):
    df = _alert_lines(spark, [(f"p{i}", 3500, 100, 3400, 6000, None) for i in range(5)])
    listed = ex.exception_list(df)
    summary = ex.exception_summary(df)
    quiet = summary.withColumn("business_date", F.date_add("business_date", 1))
    report = ex.exception_report(summary.union(quiet), listed, page_size=4).orderBy("report_date", "page").collect()
    total = listed.count()
    pages = [r for r in report if r["report_date"] == D]
    assert [r["page"] for r in pages] == list(range(1, -(-total // 4) + 1)) and len(pages) > 1
    assert all(len(r["exceptions"]) <= 4 and r["summary"]["total_exceptions"] == total for r in pages)
    assert [e["position"] for r in pages for e in r["exceptions"]] == list(range(1, total + 1))
    assert [(r["page"], r["exceptions"]) for r in report if r["report_date"] != D] == [(1, [])]


def test_document_name(spark):
    row = spark.range(1).select(pu.document_name(F.lit("Vale & Sons/North"), F.lit(D)).alias("n")).first()
    assert row["n"] == "Vale_&_Sons-North_2026-03-02.json"
