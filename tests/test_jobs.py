"""The daily run, the backfill and the incremental intake, with their written outputs."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from restock.operators import purchasing as pu
from restock.plans import catalog, jobs
from restock.sinks import lake as lk
from restock.sinks.writers import write_dates
from restock.sources.tables import Tables, read_table
from restock.streaming.intake import landing_step, read_ledger, start_intake

DAY = dt.date(2026, 4, 5)


def _out():
    return tempfile.mkdtemp(prefix="restock-test-out-")


def test_gate_stops_before_outputs_then_warn_carries_on(spark, small_dir):
    out = _out()
    t = Tables(spark, small_dir)
    with pytest.raises(jobs.QualityGateError):
        jobs.run_day(spark, t, dt.date(2026, 4, 6), out)
    assert sorted(os.listdir(out)) == ["quality_findings", "quality_summary"]
    result = jobs.run_day(spark, t, dt.date(2026, 4, 6), out, on_error="warn")
    assert result.quality_passed is False and result.replenishment.count() == 0   # nothing to order succeeds


def test_daily_run_outputs_are_replaced_on_rerun_and_resume(spark, small_dir):
    out = _out()
    t = Tables(spark, small_dir)
    first = jobs.run_day(spark, t, DAY, out, skip_validation=True)
    expected = catalog.daily_replenishment_run(spark, small_dir, str(DAY))
    assert first.replenishment.exceptAll(expected).count() == 0 and expected.exceptAll(first.replenishment).count() == 0
    counts = {name: spark.read.format("json" if name in ("purchase_orders", "exception_report") else "parquet")
              .load(path).count() for name, path in first.outputs.items() if name != "exception_digest"}
    again = jobs.run_day(spark, t, DAY, out, skip_validation=True, resume=True)
    assert again.resumed
    recount = {name: spark.read.format("json" if name in ("purchase_orders", "exception_report") else "parquet")
               .load(path).count() for name, path in again.outputs.items() if name != "exception_digest"}
    assert recount == counts
    docs = spark.read.json(first.outputs["purchase_orders"])
    assert docs.count() == pu.po_headers(expected).count()
    # One supplier's document alone holds every field, whatever its folder is called.
    folder = os.path.join(first.outputs["purchase_orders"], f"business_date={DAY}")
    one = next(os.path.join(folder, d) for d in sorted(os.listdir(folder)) if d.startswith("supplier="))
    assert set(pu.po_documents(expected).columns) <= set(spark.read.json([os.path.join(one, f) for f in os.listdir(one) if f.endswith(".json")]).columns)


def test_rewriting_a_date_drops_suppliers_that_left(spark):
    out = _out()
    rows = [(DAY, "SUP-1", 1), (DAY, "SUP-2", 2), (DAY + dt.timedelta(days=1), "SUP-1", 3)]
    df = spark.createDataFrame(rows, "business_date date, supplier_id string, v int")
    write_dates(df, out, [DAY, DAY + dt.timedelta(days=1)], fmt="json", sub_partition="supplier_id")
    write_dates(df.where("supplier_id = 'SUP-1'"), out, [DAY], fmt="json", sub_partition="supplier_id")
    assert sorted(d for d in os.listdir(os.path.join(out, f"business_date={DAY}")) if d.startswith("supplier")) \
        == ["supplier_id=SUP-1"]
    assert spark.read.json(out).count() == 2


def test_backfill_equals_single_day_runs(spark, small_dir):
    out = _out()
    t = Tables(spark, small_dir)
    report = jobs.backfill(spark, t, dt.date(2026, 4, 4), 3, out).orderBy("business_date").collect()
    assert [r["business_date"] for r in report] == [dt.date(2026, 4, 1), dt.date(2026, 4, 2), dt.date(2026, 4, 3)]
    for r in report:
        single = catalog.daily_replenishment_run(spark, small_dir, str(r["business_date"]))
        assert r["status"] == "ok"
        assert r["replenishment_rows"] == single.count()
        assert r["units_to_order"] == (single.agg(F.sum("order_quantity")).collect()[0][0] or 0)
        assert r["purchase_orders"] == pu.po_headers(single).count()
    written = spark.read.parquet(os.path.join(out, "exceptions"))
    assert written.select("business_date").distinct().count() == 3
    far = jobs.backfill(spark, t, dt.date(2027, 1, 2), 1, _out()).collect()[0]
    assert far["status"] == "no_input" and far["replenishment_rows"] == 0


def test_intake_processes_each_file_once_across_restarts(spark, small_dir):
    lake = read_table(spark, small_dir, "lake_files").where(F.col("path").startswith("/lake/raw/"))
    listing, ledger, ckpt = _out(), os.path.join(_out(), "ledger"), os.path.join(_out(), "ckpt")
    paths = sorted(r["path"] for r in lake.collect())
    half = paths[: len(paths) // 2]
    lake.where(F.col("path").isin(half)).write.mode("append").parquet(listing)

    def note(pending):
        return pending.select("path", F.lit("OK").alias("status"), F.lit(None).cast("bigint").alias("rows_read"))

    start_intake(spark, listing, ledger, ckpt, note).awaitTermination()
    first = {r["path"] for r in read_ledger(spark, ledger).collect()}
    start_intake(spark, listing, ledger, ckpt, note).awaitTermination()   # no new listing files: nothing processed
    assert read_ledger(spark, ledger).count() == len(first)
    lake.where(~F.col("path").isin(half)).write.mode("append").parquet(listing)
    start_intake(spark, listing, ledger, ckpt, note).awaitTermination()
    entries = read_ledger(spark, ledger)
    assert entries.count() == entries.select("path").distinct().count()
    want = {r["path"] for r in catalog.lc.raw_files(lake).collect()}
    assert {r["path"] for r in entries.collect()} == want


def _state(spark, lake, dataset="orders"):
    rows = {tuple(r) for r in lk.landed_rows(spark, lake, dataset).groupBy("path").count().collect()}
    return rows, {tuple(r) for r in lk.quarantined_files(spark, lake, dataset).collect()}


def test_landing_again_leaves_the_latest_state_of_each_file(spark, small_dir):
    lake = _out()
    files = read_table(spark, small_dir, "pos_feed_files")
    lk.land_order_feeds(files, lake)
    first = _state(spark, lake)
    assert sum(n for _, n in first[0]) == catalog.order_feed_landing(spark, small_dir).count()
    lk.land_order_feeds(files, lake)
    assert _state(spark, lake) == first

    # Made-up versions of one file: two lines, none, cut off, repaired; and a file with a wrong ending.
    lake, name = _out(), "/lake/raw/orders/pos_1_2026-04-06.json"
    order = '{"order_id": "a", "items": [{"sku": "x", "quantity": 1}, {"sku": "y", "quantity": 2}]}'
    for content, want in ((f"[{order}]", ({(name, 2)}, set())), ("[]", (set(), set())),
                          (f"[{order}", (set(), {(name, "INVALID_JSON")})), (f"[{order}, {order}]", ({(name, 4)}, set()))):
        lk.land_order_feeds(spark.createDataFrame([(name, content)], "path string, content string"), lake)
        assert _state(spark, lake) == want
    lk.land_order_feeds(spark.createDataFrame([("/lake/raw/orders/pos_1.txt", "[]")], "path string, content string"), lake)
    assert _state(spark, lake) == ({(name, 4)}, {("/lake/raw/orders/pos_1.txt", "BAD_NAME")})


def test_intake_lands_files_once_and_retries_without_new_listings(spark):
    store, lake, listing = _out(), _out(), _out()
    ledger, ckpt = os.path.join(_out(), "ledger"), os.path.join(_out(), "ckpt")
    os.makedirs(f"{store}/lake/raw/orders")
    good, bad = "/lake/raw/orders/pos_1_2026-04-06.json", "/lake/raw/orders/pos_2_2026-04-06.json"
    # Made-up orders; the second file is cut off at first.
    text = '[{"order_id": "a", "items": [{"sku": "x", "quantity": 1}]}]'
    for name, content in ((good, text), (bad, text[:-1])):
        with open(store + name, "w") as f:
            f.write(content)
    when = dt.datetime(2026, 4, 6, 22, 0)
    spark.createDataFrame([(good, 1, when), (good, 1, when), (bad, 1, when)], "path string, length bigint, modification_time timestamp") \
        .write.mode("append").parquet(listing)
    start_intake(spark, listing, ledger, ckpt, landing_step(lake, store)).awaitTermination()
    assert sorted((r["path"], r["status"]) for r in read_ledger(spark, ledger).collect()) == [(good, "OK"), (bad, "FAILED")]
    assert _state(spark, lake) == ({(good, 1)}, {(bad, "INVALID_JSON")})
    with open(store + bad, "w") as f:
        f.write(text)
    start_intake(spark, listing, ledger, ckpt, landing_step(lake, store)).awaitTermination()
    assert read_ledger(spark, ledger).where("status = 'OK'").count() == 2
    assert _state(spark, lake) == ({(good, 1), (bad, 1)}, set())


def test_one_failing_date_does_not_stop_the_others():
    def write(days):
        if DAY in days:
            raise ValueError("unreadable")

    assert jobs._write_all(write, [DAY, DAY + dt.timedelta(days=1)]) == {str(DAY): "ValueError: unreadable"}


def test_daily_run_from_the_landed_lake_prunes_to_its_day(spark, small_dir):
    lake, out = _out(), _out()
    t = Tables(spark, small_dir)
    files = read_table(spark, small_dir, "pos_feed_files")
    lk.land_order_feeds(files, lake)
    lk.land_stock_feeds(read_table(spark, small_dir, "stock_feed_files"), lake)
    day = dt.date(2026, 4, 6)
    repl = jobs.landed_replenishment(spark, t, lake, [day])
    plan = repl._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*business_date#\d+ = 2026-04-06", plan)
    lines, _ = catalog.fd.land_orders(files)
    stock, _ = catalog.fd.land_stock(read_table(spark, small_dir, "stock_feed_files"))
    want = catalog.dm.replenishment_from(
        catalog.dm.demand_from_lines(lines.where(F.col("business_date") == day)),
        catalog.dm.stock_from_rows(stock.where(F.col("business_date") == day)),
        catalog.dm.sku_master(t.products, t.replenishment_rules, t.suppliers))
    assert repl.exceptAll(want).count() == 0 and want.exceptAll(repl).count() == 0 and repl.count() > 0
    result = jobs.run_day(spark, t, day, out, on_error="warn", lake_dir=lake)
    assert result.replenishment.count() == repl.count()


def test_intake_retries_failed_files_and_skips_done_ones(spark):
    listing, ledger, ckpt = _out(), os.path.join(_out(), "ledger"), os.path.join(_out(), "ckpt")
    when = dt.datetime(2026, 4, 6, 22, 0)
    files = [("/lake/raw/orders/pos_1_2026-04-06.json", 10, when), ("/lake/raw/orders/pos_2_2026-04-06.json", 12, when),
             ("/lake/raw/stock/wh_1_2026-04-06.csv", 5, when), ("/lake/raw/orders/notes.txt", 3, when)]
    spark.createDataFrame(files, "path string, length bigint, modification_time timestamp") \
        .write.mode("append").parquet(listing)
    earlier = [("/lake/raw/orders/pos_1_2026-04-06.json", when, "FAILED", None),
               ("/lake/raw/orders/pos_2_2026-04-06.json", when, "OK", 12)]
    spark.createDataFrame(earlier, "path string, processed_at timestamp, status string, rows_read bigint") \
        .write.mode("append").parquet(ledger)
    seen = []

    def process(pending):
        seen.extend(r["path"] for r in pending.collect())
        return pending.select("path", F.lit("OK").alias("status"), F.lit(1).cast("bigint").alias("rows_read"))

    start_intake(spark, listing, ledger, ckpt, process=process).awaitTermination()
    assert sorted(seen) == ["/lake/raw/orders/pos_1_2026-04-06.json", "/lake/raw/stock/wh_1_2026-04-06.csv"]
    ok = read_ledger(spark, ledger).where("status = 'OK'").select("path").distinct().count()
    assert ok == 3


def test_restate_recomputes_exactly_the_stale_dates(spark, small_dir):
    out = _out()
    t = Tables(spark, small_dir)
    when = dt.datetime(2026, 4, 6, 22, 0)
    # A made-up listing and ledger: one file changed after processing, one never processed, one up to date.
    t._cache["lake_files"] = spark.createDataFrame([
        ("/lake/raw/orders/pos_1_2026-04-04.json", 10, when),
        ("/lake/raw/stock/wh_1_2026-04-05.csv", 10, when),
        ("/lake/processed/orders/2026-04-03/pos_1_2026-04-03.json", 10, when),
    ], "path string, length bigint, modification_time timestamp")
    t._cache["ingest_ledger"] = spark.createDataFrame([
        ("/lake/raw/orders/pos_1_2026-04-04.json", when - dt.timedelta(hours=1), "OK", 5),
        ("/lake/processed/orders/2026-04-03/pos_1_2026-04-03.json", when + dt.timedelta(hours=1), "OK", 5),
    ], "path string, processed_at timestamp, status string, rows_read bigint")
    report = {r["business_date"]: r for r in jobs.restate(spark, t, out).collect()}
    assert set(report) == {dt.date(2026, 4, 4), dt.date(2026, 4, 5)}
    for d, r in report.items():
        single = catalog.daily_replenishment_run(spark, small_dir, str(d))
        assert r["status"] == "ok" and r["replenishment_rows"] == single.count()
    written = {r[0] for r in spark.read.parquet(os.path.join(out, "run_summary")).select("business_date")
               .distinct().collect()}
    assert written == set(report)
