"""Every restock query as a function of (spark, base folder of the input tables).

Each function opens the tables it needs and returns one lazy DataFrame; nothing
is computed until the caller acts on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import analytics as an
from restock.operators import deliveries as de
from restock.operators import demand as dm
from restock.operators import exceptions as ex
from restock.operators import lifecycle as lc
from restock.operators import matching as ma
from restock.operators import monitoring as mo
from restock.operators import planning as pl
from restock.operators import profile as pr
from restock.operators import purchasing as pu
from restock.operators import quality as qa
from restock.operators import tracing as tr
from restock.functions.dates import order_file_date, stock_file_date
from restock.plans import jobs as jb
from restock.session import checkpoint_dir
from restock.sinks import compaction as co
from restock.sources import feeds as fd
from restock.sources.tables import Tables, table_path
from restock.streaming import deliveries as intake


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _repl_inputs(t: Tables):
    return t.pos_orders, t.stock, t.products, t.replenishment_rules, t.suppliers


# Demand and replenishment.

def order_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per order item, dated by the business date in its order file's name."""
    return dm.order_lines(_t(spark, base).pos_orders)


def demand_by_sku(spark: SparkSession, base: str) -> DataFrame:
    """Units demanded per business date and exact SKU string."""
    return dm.demand_by_sku(_t(spark, base).pos_orders)


def stock_by_sku(spark: SparkSession, base: str) -> DataFrame:
    """Units on hand per business date and SKU, summed over warehouses."""
    return dm.stock_by_sku(_t(spark, base).stock)


def sku_master(spark: SparkSession, base: str) -> DataFrame:
    """Products with their ordering rules and suppliers: the master data replenishment uses."""
    t = _t(spark, base)
    return dm.sku_master(t.products, t.replenishment_rules, t.suppliers)


def net_demand(spark: SparkSession, base: str) -> DataFrame:
    """Demand minus stock plus safety stock per date, SKU and rule; positive values only."""
    return dm.net_demand(*_repl_inputs(_t(spark, base)))


def replenishment(spark: SparkSession, base: str) -> DataFrame:
    """What to reorder per business date, SKU and supplier rule, in whole cases and at least the minimum order."""
    return dm.replenishment(*_repl_inputs(_t(spark, base)))


def replenishment_moq_multiple(spark: SparkSession, base: str) -> DataFrame:
    """Replenishment rounded to a multiple of the minimum order quantity, then to whole cases."""
    return dm.replenishment_moq_multiple(*_repl_inputs(_t(spark, base)))


def daily_demand(spark: SparkSession, base: str) -> DataFrame:
    """Units per SKU and event date, each line dated by its own timestamp."""
    return dm.daily_demand(_t(spark, base).pos_orders)


def daily_net_demand(spark: SparkSession, base: str) -> DataFrame:
    """Event-dated demand against the same day's stock, without safety stock."""
    t = _t(spark, base)
    return dm.daily_net_demand(t.pos_orders, t.stock, t.products)


def trailing_demand(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day trailing demand per SKU and business date."""
    return dm.trailing_demand(_t(spark, base).pos_orders)


def trailing_replenishment(spark: SparkSession, base: str) -> DataFrame:
    """Replenishment with a week's demand set against the current day's stock."""
    return dm.trailing_replenishment(*_repl_inputs(_t(spark, base)))


def _repl(t: Tables) -> DataFrame:
    return dm.replenishment(*_repl_inputs(t))


# Reorder lines, purchase orders.

def supplier_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Reorder lines and units per business date and supplier name."""
    return pu.supplier_rollup(_repl(_t(spark, base)))


def top_reorders(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest reorder lines of each business date."""
    return pu.top_reorders(_repl(_t(spark, base)))


def line_priority(spark: SparkSession, base: str) -> DataFrame:
    """Urgency of each reorder line from stock cover and size."""
    return pu.line_priority(_repl(_t(spark, base)))


def orderable_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per date, reorder lines and units that can be sent to a supplier and those held back."""
    return pu.orderable_lines(_repl(_t(spark, base)))


def po_lines(spark: SparkSession, base: str) -> DataFrame:
    """Purchase order lines numbered per business date and supplier."""
    return pu.po_lines(_repl(_t(spark, base)))


def po_headers(spark: SparkSession, base: str) -> DataFrame:
    """One purchase order header per business date and supplier, with totals, delivery date and priority."""
    return pu.po_headers(_repl(_t(spark, base)))


def po_documents(spark: SparkSession, base: str, generated_at: str | None = None) -> DataFrame:
    """Nested purchase order documents per business date and supplier, ready to send."""
    stamp = F.lit(generated_at).cast("timestamp") if generated_at else None
    return pu.po_documents(_repl(_t(spark, base)), stamp)


def export_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per date, one line per exported purchase order plus a grand total."""
    return pu.export_summary(pu.po_headers(_repl(_t(spark, base))))


def po_lead_time_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Delivery date of each purchase order from the supplier's lead time."""
    t = _t(spark, base)
    return pu.po_lead_time_delivery(pu.po_headers(_repl(t)), t.suppliers)


def order_value(spark: SparkSession, base: str) -> DataFrame:
    """Money value of each purchase order at catalogue prices."""
    t = _t(spark, base)
    return pu.order_value(pu.po_lines(_repl(t)), t.products)


# Exceptions.

def high_demand_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on reorder lines whose one-day demand is above 2000 units."""
    return ex.alerts_for(_repl(_t(spark, base)), "HIGH_DEMAND").select(
        "business_date", "sku", "rule_id", "severity", "product_name", "category", "supplier", "metric_value",
        "threshold", "description")


def low_stock_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on reorder lines whose stock covers under 30% of the day's demand."""
    return ex.alerts_for(_repl(_t(spark, base)), "LOW_STOCK").select(
        "business_date", "sku", "rule_id", "severity", "product_name", "category", "supplier", "metric_value",
        "threshold", "available_stock", "total_demand", "description")


def missing_supplier_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on reorder lines without a supplier to order from."""
    return ex.alerts_for(_repl(_t(spark, base)), "MISSING_SUPPLIER").select(
        "business_date", "sku", "rule_id", "severity", "product_name", "category", "order_quantity_at_risk")


def high_volume_order_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on reorder lines above 5000 units."""
    return ex.alerts_for(_repl(_t(spark, base)), "HIGH_VALUE_ORDER").select(
        "business_date", "sku", "rule_id", "type", "severity", "supplier", "metric_value", "threshold",
        "cases_needed")


def demand_stock_gap_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on reorder lines whose net demand is over three times the stock."""
    return ex.alerts_for(_repl(_t(spark, base)), "DEMAND_STOCK_GAP").select(
        "business_date", "sku", "rule_id", "severity", "supplier", "metric_value", "threshold", "net_demand",
        "available_stock")


def exception_list(spark: SparkSession, base: str) -> DataFrame:
    """All alerts of a date in one numbered list: severity, rule order, demand, key."""
    return ex.exception_list(_repl(_t(spark, base)))


def exception_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per date, alert counts by severity and type with demand and order totals."""
    return ex.exception_summary(_repl(_t(spark, base)))


def _materialised(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, for plans that read it several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def exception_digest(spark: SparkSession, base: str) -> DataFrame:
    """Plain-text digest of each date's alerts."""
    repl = _materialised(_repl(_t(spark, base)))
    return ex.exception_digest(ex.exception_summary(repl), ex.exception_list(repl))


def documented_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """The documented alert rules: fixed severities, critical stock, money value, demand gap."""
    t = _t(spark, base)
    return ex.documented_exceptions(_repl(t), t.products)


def exception_context(spark: SparkSession, base: str) -> DataFrame:
    """Each alert with a report id, percentage over threshold and weekly demand against normal."""
    t = _t(spark, base)
    demand = _materialised(dm.demand_by_sku(t.pos_orders))
    repl = dm.replenishment_from(demand, dm.stock_by_sku(t.stock),
                                 dm.sku_master(t.products, t.replenishment_rules, t.suppliers))
    return ex.exception_context(ex.exception_list(repl), demand, dm.first_business_date(t.pos_orders))


# Analytical queries.

def top_skus_by_demand(spark: SparkSession, base: str) -> DataFrame:
    """Per date, the ten SKUs with most units sold and the number of stores selling them."""
    return an.top_skus_by_demand(_t(spark, base).pos_orders)


def stock_levels(spark: SparkSession, base: str, date: str | None = None) -> DataFrame:
    """Stock rows of one business date (by default the latest)."""
    return an.stock_levels(_t(spark, base).stock, date)


def demand_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Per date, units sold per catalogue product with its name and category."""
    t = _t(spark, base)
    return an.demand_by_product(t.pos_orders, t.products)


def master_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the master tables and the number of categories."""
    t = _t(spark, base)
    return an.master_counts(t.products, t.suppliers, t.replenishment_rules)


def products_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Products per category with a grand total."""
    return an.products_per_category(_t(spark, base).products)


def category_rule_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per category, products with rules and their mean safety stock and minimum order."""
    t = _t(spark, base)
    return an.category_rule_profile(t.products, t.replenishment_rules)


def category_supplier_profile(spark: SparkSession, base: str) -> DataFrame:
    """The five categories with most product-rule rows, mean case size and suppliers."""
    t = _t(spark, base)
    return an.category_supplier_profile(t.products, t.replenishment_rules, t.suppliers)


def product_sourcing(spark: SparkSession, base: str, category: str | None = None) -> DataFrame:
    """Each product with the safety stock and supplier of each rule, optionally for one category."""
    t = _t(spark, base)
    return an.product_sourcing(t.products, t.replenishment_rules, t.suppliers, category)


def product_supplier_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The first five product and supplier combinations with lead time."""
    t = _t(spark, base)
    return an.product_supplier_pairs(t.products, t.suppliers)


def products_per_supplier(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue products each supplier is the rule supplier for."""
    t = _t(spark, base)
    return an.products_per_supplier(t.products, t.replenishment_rules, t.suppliers)


def category_terms(spark: SparkSession, base: str, category: str | None = None) -> DataFrame:
    """Minimum order, case size and lead time for the products of one category (by default the largest)."""
    t = _t(spark, base)
    return an.category_terms(t.products, t.replenishment_rules, t.suppliers, category)


def dimension_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first products of the product master."""
    return an.dimension_preview(_t(spark, base).products)


# Input profiles.

def input_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per date, the size of the order and stock input."""
    t = _t(spark, base)
    return pr.input_profile(t.pos_orders, t.stock)


def input_profile_approximate(spark: SparkSession, base: str) -> DataFrame:
    """Per date, sketch estimates of distinct SKUs, stores and orders."""
    return pr.input_profile_approximate(_t(spark, base).pos_orders)


# The lake.

def file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Dated files of the lake by zone and dataset."""
    return lc.file_inventory(_t(spark, base).lake_files)


def feed_completeness(spark: SparkSession, base: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Files received against files expected per dataset and day, including days with none."""
    return lc.feed_completeness(spark, _t(spark, base).lake_files, first, last)


def retention_candidates(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Lake files past their zone's retention limit, listed and never deleted."""
    return lc.retention_candidates(_t(spark, base).lake_files, as_of)


def pending_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw lake files not yet processed successfully, with failed attempts."""
    t = _t(spark, base)
    return lc.pending_files(t.lake_files, t.ingest_ledger)


def restatement_dates(spark: SparkSession, base: str) -> DataFrame:
    """Business dates whose input files changed after they were processed."""
    t = _t(spark, base)
    return lc.restatement_dates(t.lake_files, t.ingest_ledger)


# Run monitoring.

def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per date, what the daily job would order and alert."""
    t = _t(spark, base)
    return mo.run_summary(_repl(t), t.pos_orders)


def run_health(spark: SparkSession, base: str) -> DataFrame:
    """Health grade of each day's run from duration, task success, files and alerts."""
    t = _t(spark, base)
    return mo.run_health(t.run_log, t.lake_files, mo.run_summary(_repl(t), t.pos_orders))


# Data quality.

def order_feed_findings(spark: SparkSession, base: str) -> DataFrame:
    """Validation findings for raw order files."""
    return qa.order_feed_findings(_t(spark, base).pos_feed_files)


def stock_feed_findings(spark: SparkSession, base: str) -> DataFrame:
    """Validation findings for raw stock files."""
    return qa.stock_feed_findings(_t(spark, base).stock_feed_files)


def quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """The quality gate over the raw feed files: counts, first findings, pass or fail."""
    t = _t(spark, base)
    return qa.quality_summary(spark, t.pos_feed_files, t.stock_feed_files, qa.order_feed_findings(t.pos_feed_files),
                              qa.stock_feed_findings(t.stock_feed_files))


def master_data_checks(spark: SparkSession, base: str) -> DataFrame:
    """Key, required-field, reference and business checks of the master data."""
    t = _t(spark, base)
    return qa.master_data_checks(t.products, t.suppliers, t.replenishment_rules)


def reference_checks(spark: SparkSession, base: str) -> DataFrame:
    """Unknown SKUs, bad dates and non-positive prices in orders and stock, per date."""
    t = _t(spark, base)
    return qa.reference_checks(t.pos_orders, t.stock, t.products)


# Raw feed landing and alternative layouts.

def order_feed_landing(spark: SparkSession, base: str) -> DataFrame:
    """Typed, dated order lines parsed from raw order files."""
    return fd.land_orders(_t(spark, base).pos_feed_files)[0]


def stock_feed_landing(spark: SparkSession, base: str) -> DataFrame:
    """Typed, dated stock rows parsed from raw stock files, bound by header name."""
    return fd.land_stock(_t(spark, base).stock_feed_files)[0]


def order_layout_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Order files of the store-day layout as canonical order lines."""
    return fd.normalize_order_layout(_t(spark, base).pos_feed_files)


def stock_layout_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Stock files of the alternative layouts as canonical stock rows."""
    return fd.normalize_stock_layout(_t(spark, base).stock_feed_files)


# Whole jobs, as the rows they return; the writing jobs are in restock.plans.jobs.

def daily_replenishment_run(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """The reorder lines of one business date (by default the latest one in the order files)."""
    t = _t(spark, base)
    chosen = F.lit(day).cast("date") if day else dm.last_business_date(t.pos_orders)
    orders = t.pos_orders.where(order_file_date(F.col("source_file")) == chosen)
    stock = t.stock.where(stock_file_date(F.col("source_file")) == chosen)
    return dm.replenishment(orders, stock, t.products, t.replenishment_rules, t.suppliers)


def replenishment_backfill(spark: SparkSession, base: str, as_of: str | None = None, days: int = 7) -> DataFrame:
    """Per date of the ``days`` dates before ``as_of`` (by default the day after the latest order file date)."""
    t = _t(spark, base)
    end = F.date_sub(F.lit(as_of).cast("date"), 1) if as_of else dm.last_business_date(t.pos_orders)
    start = F.date_sub(end, days - 1)
    orders = t.pos_orders.where(order_file_date(F.col("source_file")).between(start, end))
    stock = t.stock.where(stock_file_date(F.col("source_file")).between(start, end))
    repl = dm.replenishment(orders, stock, t.products, t.replenishment_rules, t.suppliers)
    return jb.backfill_report(repl, t.pos_orders, spark, start, end)


# Further demand monitoring.

def late_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per date, order lines whose event date is earlier than their file's date."""
    return dm.late_order_lines(_t(spark, base).pos_orders)


def stock_cover(spark: SparkSession, base: str) -> DataFrame:
    """Days of stock cover from trailing demand against the supplier's lead time."""
    return dm.stock_cover(*_repl_inputs(_t(spark, base)))


def exception_report(spark: SparkSession, base: str, generated_at: str | None = None) -> DataFrame:
    """The nested exception report of each business date in pages: summary and the ordered alerts."""
    repl = _materialised(_repl(_t(spark, base)))
    stamp = F.lit(generated_at).cast("timestamp") if generated_at else None
    return ex.exception_report(ex.exception_summary(repl), ex.exception_list(repl), stamp)


# Raw files as they were delivered.

def feed_intake(spark: SparkSession, base: str) -> DataFrame:
    """The outcome of every delivered path, after all deliveries were taken in as a stream.

    The lake of landed lines is a new folder below the session's checkpoint folder.
    """
    lake_dir = f"{checkpoint_dir(spark)}/intake-{uuid.uuid4()}"
    # As a pattern, the table may be one file or a folder of files.
    intake.start_intake(spark, table_path(base, "feed_deliveries") + "*", lake_dir).awaitTermination()
    return intake.taken_in(spark, lake_dir)


def lake_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Lines of a lake of all deliveries per dataset and date, before and after its compaction."""
    return co.land_and_compact(_t(spark, base).feed_deliveries)


def lake_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Reorder lines of every delivered date, recomputed from the raw files in their latest version."""
    t = _t(spark, base)
    return de.delivered_replenishment(t.feed_deliveries, t.products, t.replenishment_rules, t.suppliers)


def restated_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order quantities that files delivered after the regular run changed."""
    t = _t(spark, base)
    return de.restated_orders(t.feed_deliveries, t.products, t.replenishment_rules, t.suppliers)


def quality_findings_by_run(spark: SparkSession, base: str) -> DataFrame:
    """All findings of the delivered files in their latest version, with each run date's verdict."""
    return qa.findings_by_run(de.latest_deliveries(_t(spark, base).feed_deliveries))


# Tracing figures back, and orders for one supplier.

def order_audit_trail(spark: SparkSession, base: str) -> DataFrame:
    """The files that the demand and the stock of every reordered SKU come from."""
    t = _t(spark, base)
    return tr.order_audit_trail(t.pos_orders, t.stock, _repl(t))


def repeated_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders that were delivered more than once, and the units by which they inflate demand."""
    return tr.repeated_orders(_t(spark, base).pos_orders)


def single_supplier_order(spark: SparkSession, base: str, supplier_name: str | None = None) -> DataFrame:
    """Purchase order lines of one supplier name (by default the one with most products to order)."""
    repl = _repl(_t(spark, base))
    if supplier_name is None:
        largest = pu.orderable(repl).groupBy("supplier_name").count().orderBy(F.desc("count"), "supplier_name").first()
        supplier_name = largest["supplier_name"] if largest else ""
    return pu.numbered_lines(pu.from_supplier(repl, supplier_name)).select(
        "business_date", "supplier_id", "supplier_name", *[c for c in pu.PO_LINE_COLUMNS if c not in ("business_date", "supplier_id")])


# Planning ahead.

def demand_forecast(spark: SparkSession, base: str, cutoff: str | None = None) -> DataFrame:
    """Daily demand of each SKU for the week after a date (by default a week before the last business date)."""
    return pl.demand_forecast(_t(spark, base).pos_orders, F.lit(cutoff).cast("date") if cutoff else None)


def abc_classes(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue classed by money sold."""
    t = _t(spark, base)
    return pl.abc_classes(t.pos_orders, t.products)


def stock_allocation(spark: SparkSession, base: str) -> DataFrame:
    """Which order lines each day's stock fills, first come first served."""
    t = _t(spark, base)
    return pl.stock_allocation(t.pos_orders, t.stock)


def safety_stock_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What every ordering rule would have lost, ordered and left lying with none, all or double its safety stock."""
    return pl.safety_stock_backtest(*_repl_inputs(_t(spark, base)))


# Demand lost to mistyped SKUs.

def unknown_sku_matches(spark: SparkSession, base: str) -> DataFrame:
    """Each SKU that the catalogue lacks, with the catalogue SKUs nearest to it."""
    t = _t(spark, base)
    return ma.unknown_sku_matches(t.pos_orders, t.stock, t.products)
