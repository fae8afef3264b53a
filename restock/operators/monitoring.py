"""Per-date run summaries and run health grades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.config import DEFAULT, Thresholds
from restock.functions.dates import iso_date, order_file_date
from restock.operators.exceptions import RULES
from restock.operators.lifecycle import feed_files
from restock.operators.purchasing import has_supplier

DATE_KEY = "business_date"


def order_dates(pos_orders: DataFrame) -> DataFrame:
    """The distinct business dates carried by order file names."""
    return (pos_orders.select(order_file_date(F.col("source_file")).alias(DATE_KEY))
            .where(F.col(DATE_KEY).isNotNull()).distinct())


def run_summary(repl: DataFrame, pos_orders: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    return run_summary_for(repl, order_dates(pos_orders), limits)


def run_summary_for(repl: DataFrame, dates: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    """One row per given business date: what the daily job would order and alert; zeros when nothing.

    Purchase orders and alert counts are read off the reorder lines in the same
    aggregate, so the alerts are never materialised.
    """
    ok = has_supplier(F.col("supplier_name"))

    def alerts(severity: str | None = None) -> Column:
        total = None
        for rule in RULES:
            cond = rule.condition(limits)
            if severity is not None:
                cond = cond & (rule.severity(limits) == severity)
            c = F.count_if(cond)
            total = c if total is None else total + c
        return total

    per_date = repl.groupBy(DATE_KEY).agg(
        F.count(F.lit(1)).alias("skus_to_order"),
        F.sum("order_quantity").cast("bigint").alias("units_to_order"),
        F.countDistinct(F.when(ok, F.col("supplier_id"))).alias("purchase_orders"),
        F.count_if(~ok).alias("unassigned_lines"),
        alerts().alias("exceptions_total"),
        alerts("CRITICAL").alias("exceptions_critical"),
        alerts("HIGH").alias("exceptions_high"))
    counts = ["skus_to_order", "units_to_order", "purchase_orders", "unassigned_lines", "exceptions_total",
              "exceptions_critical", "exceptions_high"]
    return dates.join(per_date, DATE_KEY, "left").select(
        DATE_KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


# Health bands per metric: (warning when, critical when); healthy otherwise. Null metrics are skipped.
def _bands(duration: Column, success: Column, files: Column, exceptions: Column, critical: Column):
    return [
        (duration >= 60, duration > 120),
        (success < 100, success < 95),
        (files < 140, files < 130),
        (exceptions >= 10, exceptions > 30),
        (critical >= 1, critical > 2),
    ]


def run_health(run_log: DataFrame, lake_files: DataFrame, summary: DataFrame) -> DataFrame:
    """Grade each run date healthy, warning or critical from its latest attempt, files received and alerts.

    The limits for files are those of a week, so the files of the run date and the six days before it count.
    """
    latest = run_log.groupBy("run_date").agg(F.max_by(F.struct("attempt", "started_at", "finished_at",
                                                                "tasks_total", "tasks_succeeded"),
                                                       F.col("attempt")).alias("r"))
    runs = latest.select(iso_date(F.col("run_date")).alias("run_date"), F.col("r.attempt").alias("attempt"),
                         (F.unix_micros(F.col("r.finished_at")) - F.unix_micros(F.col("r.started_at")))
                         .cast("double").alias("_us"),
                         F.try_divide(F.col("r.tasks_succeeded") * 100.0, F.col("r.tasks_total")).alias("success_pct"))
    per_day = feed_files(lake_files).groupBy("file_date").agg(F.count(F.lit(1)).alias("_n"))
    files = (per_day.select(F.explode(F.sequence("file_date", F.date_add("file_date", 6))).alias("run_date"), "_n")
             .groupBy("run_date").agg(F.sum("_n").alias("_files")))
    alerts = summary.select(F.col(DATE_KEY).alias("run_date"), "exceptions_total", "exceptions_critical")
    joined = runs.join(files, "run_date", "left").join(alerts, "run_date", "left").select(
        "run_date", "attempt", (F.col("_us") / 1e6).alias("duration_s"), "success_pct",
        F.coalesce("_files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("exceptions_total", F.lit(0)).cast("bigint").alias("exceptions"),
        F.coalesce("exceptions_critical", F.lit(0)).cast("bigint").alias("critical"))
    bands = _bands(F.col("duration_s"), F.col("success_pct"), F.col("files"), F.col("exceptions"), F.col("critical"))
    level = F.greatest(*[F.when(crit, 2).when(warn, 1).otherwise(0) for warn, crit in bands])
    grade = F.when(level == 2, "critical").when(level == 1, "warning").otherwise("healthy")
    return joined.withColumn("grade", grade)


# Reference SQL (DuckDB) for the run summary.
def _run_summary_sql() -> str:
    from restock.operators.exceptions import _ALERTS_SQL
    from restock.operators.demand import REPLENISHMENT_SQL
    return f"""
  WITH replenishment AS ({REPLENISHMENT_SQL}),
  e AS ({_ALERTS_SQL}),
  d AS (SELECT DISTINCT try_cast(regexp_extract(source_file, '^pos_[^_/]+_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.json$', 1) AS DATE)
          AS business_date FROM pos_orders)
  SELECT d.business_date, coalesce(r.n, 0)::BIGINT AS skus_to_order, coalesce(r.units, 0)::BIGINT AS units_to_order,
         coalesce(r.pos, 0)::BIGINT AS purchase_orders, coalesce(r.unassigned, 0)::BIGINT AS unassigned_lines,
         coalesce(x.total, 0)::BIGINT AS exceptions_total, coalesce(x.critical, 0)::BIGINT AS exceptions_critical,
         coalesce(x.high, 0)::BIGINT AS exceptions_high
  FROM d
  LEFT JOIN (SELECT business_date, count(*) AS n, sum(order_quantity) AS units,
                    count(DISTINCT supplier_id) FILTER (WHERE supplier_name <> '') AS pos,
                    count(*) FILTER (WHERE supplier_name IS NULL OR supplier_name = '') AS unassigned
             FROM replenishment GROUP BY 1) r USING (business_date)
  LEFT JOIN (SELECT business_date, count(*) AS total, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
                    count(*) FILTER (WHERE severity = 'HIGH') AS high FROM e GROUP BY 1) x USING (business_date)
  WHERE d.business_date IS NOT NULL
"""


RUN_SUMMARY_SQL = _run_summary_sql()
