"""The daily replenishment run and the backfill, with their outputs.

The daily run gates on the quality of the date's raw feed files, computes the
date's reorder lines, writes them, and then derives purchase orders, exceptions
and the run summary from the written table rather than from the whole lineage,
so a lost executor only repeats the step it was in. Every output of a date is
replaced as a whole, which makes reruns idempotent.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.dates import order_file_date, stock_file_date, suffix_date
from restock.operators import demand as dm
from restock.operators import exceptions as ex
from restock.operators import monitoring as mo
from restock.operators import purchasing as pu
from restock.operators import quality as qa
from restock.operators.deliveries import latest_deliveries
from restock.sinks.lake import land_order_feeds, land_stock_feeds, landed_rows
from restock.sinks.writers import date_folder, exists, write_dates
from restock.sources.tables import Tables

DATE_KEY = "business_date"


class QualityGateError(RuntimeError):
    pass


@dataclass
class DayResult:
    business_date: dt.date
    replenishment: DataFrame
    quality_passed: bool | None = None
    resumed: bool = False
    outputs: dict = field(default_factory=dict)


def _on_day(df: DataFrame, date_col: Column, days: list[dt.date]) -> DataFrame:
    return df.where(date_col.isin([F.lit(str(d)).cast("date") for d in days]))


def day_inputs(t: Tables, days: list[dt.date]):
    """Order and stock rows whose file names carry one of the days; master data whole."""
    orders = _on_day(t.pos_orders, order_file_date(F.col("source_file")), days)
    stock = _on_day(t.stock, stock_file_date(F.col("source_file")), days)
    return orders, stock, t.products, t.replenishment_rules, t.suppliers


def quality_gate(spark: SparkSession, t: Tables, day: dt.date, out_dir: str) -> bool:
    """Check the day's raw feed files and file the findings and the summary under the day."""
    order_files = _on_day(t.pos_feed_files, suffix_date(F.col("path")), [day])
    stock_files = _on_day(t.stock_feed_files, suffix_date(F.col("path")), [day])
    order_findings = qa.order_feed_findings(order_files)
    stock_findings = qa.stock_feed_findings(stock_files)
    findings = (order_findings.select("path", "record_index", "item_index", F.lit(None).cast("int").alias("line_number"),
                                      "level", "code", "field", "message")
                .unionByName(stock_findings.select("path", F.lit(None).cast("int").alias("record_index"),
                                                   F.lit(None).cast("int").alias("item_index"), "line_number",
                                                   "level", "code", "field", "message"))
                .unionByName(qa.absent_feeds(order_files, stock_files), allowMissingColumns=True)
                .withColumn(DATE_KEY, F.lit(str(day)).cast("date")))
    findings_root = os.path.join(out_dir, "quality_findings")
    write_dates(findings, findings_root, [day])
    written = spark.read.parquet(date_folder(findings_root, day))
    summary = qa.quality_summary(spark, order_files, stock_files,
                                 written.where(F.col("path").endswith(".json")),
                                 written.where(F.col("path").endswith(".csv"))) \
        .withColumn(DATE_KEY, F.lit(str(day)).cast("date"))
    write_dates(summary, os.path.join(out_dir, "quality_summary"), [day], fmt="json")
    row = spark.read.json(date_folder(os.path.join(out_dir, "quality_summary"), day)).select("passed").first()
    return bool(row["passed"]) if row is not None else True


def write_day_outputs(spark: SparkSession, repl: DataFrame, days: list[dt.date], out_dir: str,
                      generated_at: Column | None = None) -> dict:
    """Purchase orders, exceptions, the exception report and the run summary of the given days."""
    docs = pu.po_documents(repl, generated_at).withColumn("document_name", pu.document_name(
        F.col("supplier_name"), F.col(DATE_KEY))).withColumn("supplier", F.col("supplier_id"))
    # The folders are named after copies, so every document keeps its own supplier and date.
    write_dates(docs, os.path.join(out_dir, "purchase_orders"), days, fmt="json", sub_partition="supplier", keep_date=True,
                options={"encoding": "UTF-8", "ignoreNullFields": "false"})
    exceptions = ex.exception_list(repl)
    write_dates(exceptions, os.path.join(out_dir, "exceptions"), days)
    summary = ex.exception_summary(repl)
    written_exceptions = spark.read.parquet(os.path.join(out_dir, "exceptions"))
    report = ex.exception_report(summary, _on_day(written_exceptions, F.col(DATE_KEY), days), generated_at)
    write_dates(report.withColumn(DATE_KEY, F.col("report_date")), os.path.join(out_dir, "exception_report"), days,
                fmt="json", options={"ignoreNullFields": "false"})
    digest = ex.exception_digest(summary, _on_day(written_exceptions, F.col(DATE_KEY), days))
    write_dates(digest.orderBy(DATE_KEY, "line_number").select(DATE_KEY, "line"), os.path.join(out_dir, "exception_digest"),
                days, fmt="text")
    requested = spark.createDataFrame([(d,) for d in days], f"{DATE_KEY} date")
    run = mo.run_summary_for(repl, requested)
    write_dates(run, os.path.join(out_dir, "run_summary"), days)
    return {name: os.path.join(out_dir, name) for name in
            ("purchase_orders", "exceptions", "exception_report", "exception_digest", "run_summary")}


def landed_replenishment(spark: SparkSession, t: Tables, lake_dir: str, days: list[dt.date]) -> DataFrame:
    """Reorder lines of the given days from the landed lake.

    The landed order lines and stock rows are partitioned by business date,
    so the scan reads only the folders of the requested days.
    """
    lines, rows = [landed_rows(spark, lake_dir, dataset, days) for dataset in ("orders", "stock")]
    return dm.replenishment_from(dm.demand_from_lines(lines), dm.stock_from_rows(rows),
                                 dm.sku_master(t.products, t.replenishment_rules, t.suppliers))


def run_day(spark: SparkSession, t: Tables, day: dt.date, out_dir: str, on_error: str = "fail",
            skip_validation: bool = False, resume: bool = False, generated_at: Column | None = None,
            lake_dir: str | None = None) -> DayResult:
    """The daily job for one business date.

    With ``on_error="fail"`` a failed quality gate stops the run before any
    output but the findings; ``"warn"`` carries on. With ``resume`` a saved
    replenishment of the day is reused instead of being recomputed. With
    ``lake_dir`` the day's input is read from the landed, date-partitioned
    lake instead of the order and stock tables.
    """
    passed = None
    if not skip_validation:
        passed = quality_gate(spark, t, day, out_dir)
        if not passed and on_error == "fail":
            raise QualityGateError(f"input quality checks failed for {day}")
    repl_root = os.path.join(out_dir, "replenishment")
    resumed = resume and exists(spark, os.path.join(date_folder(repl_root, day), "_SUCCESS"))
    if not resumed:
        fresh = (landed_replenishment(spark, t, lake_dir, [day]) if lake_dir
                 else dm.replenishment(*day_inputs(t, [day])))
        write_dates(fresh, repl_root, [day])
    repl = (spark.read.parquet(date_folder(repl_root, day))
            .select(F.lit(str(day)).cast("date").alias(DATE_KEY), "*")
            .select(*dm.REPLENISHMENT_COLUMNS))
    outputs = write_day_outputs(spark, repl, [day], out_dir, generated_at)
    outputs["replenishment"] = repl_root
    return DayResult(day, repl, passed, resumed, outputs)


def backfill_days(as_of: dt.date, days: int) -> list[dt.date]:
    return [as_of - dt.timedelta(days=n) for n in range(days, 0, -1)]


def backfill_report(repl: DataFrame, pos_orders: DataFrame, spark: SparkSession, first: Column, last: Column) -> DataFrame:
    """Per date of the range: status, reorder lines, units, purchase orders and exceptions."""
    spine = spark.range(1).select(F.explode(F.sequence(first, last)).alias(DATE_KEY))
    with_input = (pos_orders.select(order_file_date(F.col("source_file")).alias(DATE_KEY))
                  .where(F.col(DATE_KEY).between(first, last)).distinct().withColumn("_input", F.lit(True)))
    ok = pu.has_supplier(F.col("supplier_name"))
    alerts = None
    for rule in ex.RULES:
        c = F.count_if(rule.condition(ex.DEFAULT))
        alerts = c if alerts is None else alerts + c
    per_day = repl.groupBy(DATE_KEY).agg(
        F.count(F.lit(1)).alias("replenishment_rows"),
        F.sum("order_quantity").cast("bigint").alias("units_to_order"),
        F.countDistinct(F.when(ok, F.col("supplier_id"))).alias("purchase_orders"),
        alerts.alias("exceptions"))
    counts = ["replenishment_rows", "units_to_order", "purchase_orders", "exceptions"]
    return (spine.join(with_input, DATE_KEY, "left").join(per_day, DATE_KEY, "left")
            .select(DATE_KEY, F.when(F.col("_input"), "ok").otherwise("no_input").alias("status"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def _write_all(write: Callable[[list[dt.date]], None], dates: list[dt.date]) -> dict[str, str]:
    """Write all dates at once or, if that fails, each on its own; returns why the failed ones failed."""
    try:
        write(dates)
        return {}
    except Exception as error:
        if len(dates) == 1:
            return {str(dates[0]): f"{type(error).__name__}: {error}".splitlines()[0]}
    return {day: reason for d in dates for day, reason in _write_all(write, [d]).items()}


def recompute(spark: SparkSession, t: Tables, dates: list[dt.date], out_dir: str,
              generated_at: Column | None = None, lake_dir: str | None = None) -> DataFrame:
    """Recompute and replace the outputs of the given dates from their whole input; report per date.

    All dates are computed and written together. If that fails, each is tried on its own, so a bad date
    is reported as failed with its reason and the others are done. With ``lake_dir`` the input is read
    from the landed lake. No input validation is done.
    """
    dates = sorted(dates)
    repl_root = os.path.join(out_dir, "replenishment")

    def written(days: list[dt.date]) -> DataFrame:
        return _on_day(spark.read.parquet(repl_root), F.col(DATE_KEY), days).select(*dm.REPLENISHMENT_COLUMNS)

    def write(days: list[dt.date]) -> None:
        fresh = landed_replenishment(spark, t, lake_dir, days) if lake_dir else dm.replenishment(*day_inputs(t, days))
        write_dates(fresh, repl_root, days)
        write_day_outputs(spark, written(days), days, out_dir, generated_at)

    failed = _write_all(write, dates)
    orders = (landed_rows(spark, lake_dir, "orders", dates).select(F.col("path").alias("source_file")) if lake_dir
              else t.pos_orders)
    done = [d for d in dates if str(d) not in failed]
    repl = written(done) if done else spark.createDataFrame([], dm.replenishment(*day_inputs(t, dates)).schema)
    report = backfill_report(repl, orders, spark, F.lit(str(dates[0])).cast("date"), F.lit(str(dates[-1])).cast("date"))
    report = _on_day(report, F.col(DATE_KEY), dates)
    if failed:
        reasons = F.create_map(*[F.lit(x) for pair in failed.items() for x in pair])
        report = (report.withColumn("error", F.try_element_at(reasons, F.col(DATE_KEY).cast("string")))
                  .withColumn("status", F.when(F.col("error").isNotNull(), "failed").otherwise(F.col("status"))))
    return report


def backfill(spark: SparkSession, t: Tables, as_of: dt.date, days: int, out_dir: str,
             generated_at: Column | None = None, lake_dir: str | None = None) -> DataFrame:
    """Recompute and replace the outputs of each of the ``days`` dates before ``as_of``; report per date."""
    return recompute(spark, t, backfill_days(as_of, days), out_dir, generated_at, lake_dir)


def reprocess(spark: SparkSession, t: Tables, deliveries: DataFrame, out_dir: str, lake_dir: str,
              generated_at: Column | None = None) -> DataFrame | None:
    """Rebuild the outputs of all dates from their raw files; report per date. Returns None when there is no date.

    The latest delivery of every path is landed in ``lake_dir``, and every date is recomputed from there. Dates
    with outputs of an earlier run that order nothing any more are emptied. No input validation is done.
    """
    files = latest_deliveries(deliveries)
    land_order_feeds(files.where(F.col("path").startswith("/lake/raw/orders/")), lake_dir)
    land_stock_feeds(files.where(F.col("path").startswith("/lake/raw/stock/")), lake_dir)
    dates = {r[0] for r in deliveries.select(order_file_date(F.col("path"))).where(order_file_date(F.col("path")).isNotNull()).distinct().collect()}
    written = os.path.join(out_dir, "replenishment")
    if exists(spark, written):
        dates |= {r[0] for r in spark.read.parquet(written).select(DATE_KEY).distinct().collect()}
    return recompute(spark, t, sorted(dates), out_dir, generated_at, lake_dir) if dates else None


def reorder_from_supplier(spark: SparkSession, repl: DataFrame, supplier_name: str, days: list[dt.date], out_dir: str,
                          generated_at: Column | None = None) -> None:
    """Write one supplier's purchase order documents of the given days again, next to those of all others."""
    docs = pu.po_documents(pu.from_supplier(repl, supplier_name), generated_at)
    docs = docs.withColumn("document_name", pu.document_name(F.col("supplier_name"), F.col(DATE_KEY))).withColumn("supplier", F.col("supplier_id"))
    for day in days:
        # Dynamic mode: only the folders of suppliers in the new documents are replaced.
        (docs.where(F.col(DATE_KEY) == F.lit(str(day)).cast("date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(encoding="UTF-8", ignoreNullFields="false").partitionBy("supplier").json(date_folder(os.path.join(out_dir, "purchase_orders"), day)))


def restate(spark: SparkSession, t: Tables, out_dir: str, generated_at: Column | None = None,
            lake_dir: str | None = None) -> DataFrame | None:
    """Recompute every business date whose input files changed after they were last processed.

    Each listed date is recomputed from all of its input, not from the changed
    files alone. The list of dates is small (one row per date) and is read on
    the driver to plan the writes. Returns None when nothing is stale.
    """
    from restock.operators.lifecycle import restatement_dates
    stale = [r[DATE_KEY] for r in restatement_dates(t.lake_files, t.ingest_ledger).select(DATE_KEY).collect()]
    return recompute(spark, t, stale, out_dir, generated_at, lake_dir) if stale else None


# Reference SQL (DuckDB) for the rows the daily run and the backfill return.
def _job_sql():
    from restock.operators.demand import REPLENISHMENT_SQL
    from restock.operators.exceptions import _ALERTS_SQL
    last = ("(SELECT max(try_cast(regexp_extract(source_file, '^pos_[^_/]+_(\\d{4}-\\d{2}-\\d{2})\\.json$', 1)"
            " AS DATE)) FROM pos_orders)")
    daily = f"SELECT * FROM ({REPLENISHMENT_SQL}) WHERE business_date = {last}"
    backfill = f"""
  WITH replenishment AS ({REPLENISHMENT_SQL}),
  e AS ({_ALERTS_SQL}),
  spine AS (SELECT unnest(generate_series({last} - 6, {last}, INTERVAL 1 DAY))::DATE AS business_date),
  inp AS (SELECT DISTINCT try_cast(regexp_extract(source_file, '^pos_[^_/]+_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.json$', 1)
            AS DATE) AS business_date FROM pos_orders)
  SELECT s.business_date, CASE WHEN i.business_date IS NULL THEN 'no_input' ELSE 'ok' END AS status,
         coalesce(r.n, 0)::BIGINT AS replenishment_rows, coalesce(r.units, 0)::BIGINT AS units_to_order,
         coalesce(r.pos, 0)::BIGINT AS purchase_orders, coalesce(x.n, 0)::BIGINT AS exceptions
  FROM spine s LEFT JOIN inp i USING (business_date)
  LEFT JOIN (SELECT business_date, count(*) AS n, sum(order_quantity) AS units,
                    count(DISTINCT supplier_id) FILTER (WHERE supplier_name <> '') AS pos
             FROM replenishment GROUP BY 1) r USING (business_date)
  LEFT JOIN (SELECT business_date, count(*) AS n FROM e GROUP BY 1) x USING (business_date)
"""
    return daily, backfill


DAILY_REPLENISHMENT_RUN_SQL, REPLENISHMENT_BACKFILL_SQL = _job_sql()
