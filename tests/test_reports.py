"""Queries without a SQL statement, checked against exact counts or a pandas brute force."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from restock.operators import monitoring as mo
from restock.plans import catalog


def test_approximate_profile_within_five_percent(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        approx = {r["business_date"]: r for r in catalog.input_profile_approximate(spark, base).collect()}
        lines = catalog.order_lines(spark, base)
        orders = spark.read.parquet(f"{base}/pos_orders.parquet").select(
            catalog.order_file_date(F.col("source_file")).alias("business_date"), "pos_id", "order_id", "items") \
            .where("business_date is not null")
        exact_rows = orders.groupBy("business_date").agg(F.countDistinct("pos_id").alias("stores"),
                                                          F.countDistinct("order_id").alias("orders"))
        exact_lines = lines.groupBy("business_date").agg(F.countDistinct("sku").alias("skus"),
                                                         F.count(F.lit(1)).alias("n"))
        for r in exact_rows.join(exact_lines, "business_date", "left").collect():
            a = approx[r["business_date"]]
            for est, true in ((a["stores"], r["stores"]), (a["orders"], r["orders"]),
                              (a["distinct_skus"], r["skus"] or 0)):
                assert abs(est - true) <= 0.05 * true
            assert a["order_lines"] == (r["n"] or 0)


def test_exception_context_against_pandas(spark, small_dir):
    ctx = catalog.exception_context(spark, small_dir).toPandas()
    exc = catalog.exception_list(spark, small_dir).toPandas()
    daily = catalog.demand_by_sku(spark, small_dir).toPandas()
    first = daily["business_date"].min()
    demand = {(r.business_date, r.sku): r.total_demand for r in daily.itertuples()}
    assert len(ctx) == len(exc)
    merged = exc.merge(ctx, on=["business_date", "position"])
    for r in merged.itertuples():
        d = r.business_date

        def week(end):
            return sum(demand.get((end - dt.timedelta(days=i), r.sku), 0) for i in range(7))

        assert r.exception_id == f"EXC-{d:%Y%m%d}-{r.position:03d}"
        assert r.current_weekly_demand == week(d)
        weeks = [week(d - dt.timedelta(days=7 * k)) for k in range(1, 5)
                 if d - dt.timedelta(days=7 * k + 6) >= first]
        normal = sum(weeks) / len(weeks) if weeks else None
        if normal is None:
            assert pd.isna(r.normal_weekly_demand)
        else:
            assert abs(r.normal_weekly_demand - normal) < 1e-9
            if normal != 0:
                assert abs(r.variance_pct - (r.current_weekly_demand - normal) / normal * 100) < 1e-6
        if pd.notna(r.metric_value) and pd.notna(r.threshold):
            assert abs(r.percentage_over - (r.metric_value - r.threshold) / r.threshold * 100) < 1e-6
        else:
            assert pd.isna(r.percentage_over)


def test_run_health_against_pandas(spark, small_dir):
    got = {r["run_date"]: r for r in catalog.run_health(spark, small_dir).collect()}
    log = spark.read.parquet(f"{small_dir}/run_log.parquet").toPandas()
    latest = log.sort_values("attempt").groupby("run_date").tail(1)
    assert len(got) == len(latest)
    for r in latest.itertuples():
        g = got[dt.date.fromisoformat(r.run_date)]
        assert g["attempt"] == r.attempt
        if pd.isna(r.finished_at):
            assert g["duration_s"] is None
        else:
            assert abs(g["duration_s"] - (r.finished_at - r.started_at).total_seconds()) < 1e-6
        levels = []
        if g["duration_s"] is not None:
            levels.append(2 if g["duration_s"] > 120 else 1 if g["duration_s"] >= 60 else 0)
        pct = 100 * r.tasks_succeeded / r.tasks_total
        levels.append(2 if pct < 95 else 1 if pct < 100 else 0)
        levels.append(2 if g["files"] < 130 else 1 if g["files"] < 140 else 0)
        levels.append(2 if g["exceptions"] > 30 else 1 if g["exceptions"] >= 10 else 0)
        levels.append(2 if g["critical"] > 2 else 1 if g["critical"] >= 1 else 0)
        assert g["grade"] == ["healthy", "warning", "critical"][max(levels)]


def test_health_counts_the_files_of_a_week(spark):
    day = dt.datetime(2026, 3, 8)
    log = [("a", "2026-03-08", 1, day, day + dt.timedelta(seconds=30), "success", 9, 9),
           ("b", "2026-03-09", 1, day, day + dt.timedelta(seconds=30), "success", 9, 9)]
    log = spark.createDataFrame(log, "run_id string, run_date string, attempt int, started_at timestamp, finished_at timestamp, "
                                     "status string, tasks_total int, tasks_succeeded int")
    names = [f"/lake/raw/orders/pos_{s}_2026-03-0{d}.json" for d in range(2, 9) for s in range(20)]
    files = spark.createDataFrame([(n, 1, day) for n in names], "path string, length long, modification_time timestamp")
    none = spark.createDataFrame([], "business_date date, exceptions_total long, exceptions_critical long")
    got = {str(r["run_date"]): (r["files"], r["grade"]) for r in mo.run_health(log, files, none).collect()}
    assert got == {"2026-03-08": (140, "healthy"), "2026-03-09": (120, "critical")}


def test_digest_lists_summary_then_critical_and_high(spark, small_dir):
    digest = catalog.exception_digest(spark, small_dir)
    exc = catalog.exception_list(spark, small_dir)
    per_date = digest.groupBy("business_date").agg(F.count(F.lit(1)).alias("n"),
                                                   F.max("line_number").alias("last"))
    urgent = exc.where(F.col("severity").isin("CRITICAL", "HIGH")).groupBy("business_date").count()
    for r in per_date.join(urgent, "business_date", "left").collect():
        assert r["n"] == r["last"]                          # lines are numbered 1..n without gaps
        assert r["n"] - (r["count"] or 0) >= 4              # the summary lines come first


def test_exception_report_matches_list_and_summary(spark, small_dir):
    reports = catalog.exception_report(spark, small_dir, "2026-04-06 06:00:00").collect()
    listed = catalog.exception_list(spark, small_dir).groupBy("business_date").count().collect()
    counts = {r["business_date"]: r["count"] for r in listed}
    for r in reports:
        assert len(r["exceptions"]) == counts.get(r["report_date"], 0) == r["summary"]["total_exceptions"]
        assert [e["position"] for e in r["exceptions"]] == list(range(1, len(r["exceptions"]) + 1))
        assert r["generated_at"] == dt.datetime(2026, 4, 6, 6, 0)
