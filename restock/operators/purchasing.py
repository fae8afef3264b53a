"""Purchase orders built from reorder lines.

A reorder line can be sent when its supplier name is neither null nor empty.
Orders are keyed by (business_date, supplier_id): two suppliers may share a
name, or the last three characters of their ids, and still get separate orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.config import DEFAULT, GENERATED_BY, PIPELINE_VERSION, Thresholds
from restock.functions.dates import compact_date
from restock.operators.demand import REPLENISHMENT_SQL
from restock.operators.ordering import number_within, top_within

DATE_KEY = "business_date"


def has_supplier(name: Column) -> Column:
    """True when a supplier name is present: not null and not the empty string."""
    return name.isNotNull() & (name != F.lit(""))


def orderable(repl: DataFrame) -> DataFrame:
    return repl.where(has_supplier(F.col("supplier_name")))


def from_supplier(repl: DataFrame, supplier_name: str) -> DataFrame:
    """Reorder lines of the suppliers with exactly this name, which must not be empty.

    Line numbers are given within a supplier's order, so they are the same as among all suppliers.
    """
    return orderable(repl).where(F.col("supplier_name") == F.lit(supplier_name))


def orderable_lines(repl: DataFrame) -> DataFrame:
    """Per business date, lines and units that can be ordered and those held back."""
    ok = has_supplier(F.col("supplier_name"))
    return repl.groupBy(DATE_KEY).agg(
        F.count_if(ok).alias("orderable_lines"),
        F.coalesce(F.sum(F.when(ok, F.col("order_quantity"))), F.lit(0)).cast("bigint").alias("orderable_units"),
        F.count_if(~ok).alias("unassigned_lines"),
        F.coalesce(F.sum(F.when(~ok, F.col("order_quantity"))), F.lit(0)).cast("bigint").alias("unassigned_units"),
    )


def supplier_rollup(repl: DataFrame) -> DataFrame:
    """SKU lines and units per business date and exact supplier name."""
    return (orderable(repl).groupBy(DATE_KEY, "supplier_name")
            .agg(F.count(F.lit(1)).alias("sku_count"),
                 F.sum("order_quantity").cast("bigint").alias("total_units")))


def reorder_order() -> list[Column]:
    """Largest orders first, ending on the unique (sku, supplier, rule) key."""
    return [F.col("order_quantity").desc(), F.col("total_demand").desc(), F.col("sku").asc(),
            F.col("supplier_id").asc_nulls_last(), F.col("rule_id").asc_nulls_last()]


def top_reorders(repl: DataFrame, k: int = 10) -> DataFrame:
    """The k largest reorder lines of each business date."""
    return (top_within(repl, [DATE_KEY], reorder_order(), k)
            .select(DATE_KEY, F.col("rank").cast("int").alias("rank"), "sku", "product_name", "category",
                    "net_demand", "order_quantity", "supplier_name"))


def line_priority(repl: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    """Documented per-line urgency from stock cover and size; the first matching rule wins."""
    stock, demand = F.col("available_stock"), F.col("total_demand")
    priority = (F.when(stock * 10 < demand, "CRITICAL")
                .when(stock * 10 < demand * 3, "HIGH")
                .when(F.col("order_quantity") > limits.high_volume_units, "HIGH")
                .otherwise("MEDIUM"))
    return repl.select(DATE_KEY, "sku", "rule_id", "available_stock", "total_demand", "order_quantity",
                       priority.alias("priority"))


def numbered_lines(repl: DataFrame) -> DataFrame:
    """Purchase order lines numbered from 1 per business date and supplier in SKU order."""
    numbered = number_within(orderable(repl), [DATE_KEY, "supplier_id"],
                             [F.col("sku").asc(), F.col("rule_id").asc_nulls_last()], "line_number")
    return numbered.select(
        DATE_KEY, "supplier_id", F.col("line_number").cast("int"), "sku", "product_name", "category",
        F.col("order_quantity").alias("quantity_ordered"), F.col("cases_needed").alias("cases"), "case_size",
        F.col("net_demand").cast("double").alias("net_demand"),
        F.col("available_stock").cast("double").alias("available_stock"),
        F.col("total_demand").cast("double").alias("total_demand"),
        "supplier_name",
    )


PO_LINE_COLUMNS = [DATE_KEY, "supplier_id", "line_number", "sku", "product_name", "category", "quantity_ordered",
                   "cases", "case_size", "net_demand", "available_stock", "total_demand"]


def po_lines(repl: DataFrame) -> DataFrame:
    return numbered_lines(repl).select(*PO_LINE_COLUMNS)


def volume_priority(units: Column, limits: Thresholds = DEFAULT) -> Column:
    return (F.when(units > limits.po_high_units, "HIGH")
            .when(units > limits.po_medium_units, "MEDIUM")
            .otherwise("NORMAL"))


def order_id(date: Column, supplier_id: Column) -> Column:
    """ORD-<yyyyMMdd>-<last 3 characters of the supplier id>-001."""
    return F.concat(F.lit("ORD-"), compact_date(date), F.lit("-"), F.right(supplier_id, F.lit(3)), F.lit("-001"))


def _header_totals() -> list[Column]:
    return [F.max("supplier_name").alias("supplier_name"),
            F.count(F.lit(1)).alias("total_line_items"),
            F.sum("quantity_ordered").cast("bigint").alias("total_units"),
            F.sum("cases").cast("bigint").alias("total_cases")]


def _header_fields(limits: Thresholds) -> list[Column]:
    return [F.col(DATE_KEY), F.col("supplier_id"),
            order_id(F.col(DATE_KEY), F.col("supplier_id")).alias("order_id"),
            F.col("supplier_name"), F.col(DATE_KEY).alias("order_date"),
            F.date_add(F.col(DATE_KEY), limits.default_lead_days).alias("requested_delivery_date"),
            F.lit("PENDING").alias("status"), F.col("total_line_items"), F.col("total_units"),
            F.col("total_cases"), volume_priority(F.col("total_units"), limits).alias("priority")]


def po_headers_from_lines(lines: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    return lines.groupBy(DATE_KEY, "supplier_id").agg(*_header_totals()).select(*_header_fields(limits))


def po_headers(repl: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    """One purchase order header per business date and supplier."""
    lines = orderable(repl).select(DATE_KEY, "supplier_id", "supplier_name",
                                   F.col("order_quantity").alias("quantity_ordered"),
                                   F.col("cases_needed").alias("cases"))
    return po_headers_from_lines(lines, limits)


ITEM_FIELDS = ["line_number", "sku", "product_name", "category", "quantity_ordered", "cases", "case_size",
               "net_demand", "available_stock", "total_demand"]


def po_documents(repl: DataFrame, generated_at: Column | None = None,
                 limits: Thresholds = DEFAULT) -> DataFrame:
    """One nested purchase order per business date and supplier, ready to send.

    The items of an order are the supplier's lines for that day, so a document
    grows with the supplier's catalogue, not with the order volume.
    """
    stamp = generated_at if generated_at is not None else F.current_timestamp()
    grouped = numbered_lines(repl).groupBy(DATE_KEY, "supplier_id").agg(
        *_header_totals(), F.array_sort(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items"))
    return grouped.select(
        *_header_fields(limits),
        "items",
        F.struct("total_line_items", "total_units", "total_cases").alias("summary"),
        F.struct(F.lit(GENERATED_BY).alias("generated_by"), stamp.cast("timestamp").alias("generated_at"),
                 F.lit(PIPELINE_VERSION).alias("pipeline_version"),
                 F.concat(F.lit("replenishment_"), F.date_format(F.col(DATE_KEY), "yyyy-MM-dd"),
                          F.lit(".csv")).alias("source_file")).alias("metadata"),
    ).select(DATE_KEY, "supplier_id", "order_id", "supplier_name", "order_date", "requested_delivery_date",
             "status", "priority", "items", "summary", "metadata")


def document_name(supplier_name: Column, date: Column) -> Column:
    """File name of a purchase order: the supplier name with spaces as '_' and '/' as '-', then the date.

    Names can repeat across suppliers, so documents are filed by supplier id
    and this name travels inside the document.
    """
    return F.concat(F.translate(supplier_name, " /", "_-"), F.lit("_"), F.date_format(date, "yyyy-MM-dd"),
                    F.lit(".json"))


def export_summary(headers: DataFrame) -> DataFrame:
    """Per business date one line per exported order plus a grand total line."""
    per_supplier = headers.select(
        DATE_KEY, F.lit(False).alias("is_total"), "supplier_id", "supplier_name",
        F.lit(1).cast("bigint").alias("supplier_count"), "total_line_items", "total_units", "total_cases",
        "priority")
    totals = headers.groupBy(DATE_KEY).agg(
        F.count(F.lit(1)).alias("supplier_count"),
        F.sum("total_line_items").cast("bigint").alias("total_line_items"),
        F.sum("total_units").cast("bigint").alias("total_units"),
        F.sum("total_cases").cast("bigint").alias("total_cases"),
    ).select(DATE_KEY, F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("supplier_id"),
             F.lit(None).cast("string").alias("supplier_name"), "supplier_count", "total_line_items",
             "total_units", "total_cases", F.lit(None).cast("string").alias("priority"))
    return per_supplier.unionByName(totals)


def po_lead_time_delivery(headers: DataFrame, suppliers: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    """Documented delivery date from each supplier's lead time; 2 days when it is unknown."""
    lead = suppliers.select(F.col("supplier_id").alias("_sid"), F.col("lead_time_days").alias("_lead"))
    joined = headers.join(lead, headers["supplier_id"] == lead["_sid"], "left")
    days = F.coalesce(F.col("_lead"), F.lit(limits.default_lead_days)).cast("int")
    return joined.select(
        DATE_KEY, "supplier_id", "order_id", days.alias("lead_time_days"),
        F.col("_lead").isNull().alias("lead_time_defaulted"),
        F.date_add(F.col("order_date"), days).alias("requested_delivery_date"))


def order_value(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Documented money value of each purchase order at catalogue prices, exact in decimals."""
    prices = products.select(F.col("product_id").alias("_pid"), F.col("price").alias("_price"))
    valued = lines.join(prices, lines["sku"] == prices["_pid"], "left").withColumn(
        "_value", (F.col("quantity_ordered").cast("decimal(20,0)") * F.col("_price")))
    return valued.groupBy(DATE_KEY, "supplier_id").agg(
        F.count(F.col("_value")).alias("priced_lines"),
        F.count_if(F.col("_value").isNull()).alias("unpriced_lines"),
        F.sum("_value").cast("decimal(38,2)").alias("order_value"),
    )


# Reference SQL (DuckDB) stating what the purchasing queries return.
_WITH_REPL = f"WITH replenishment AS ({REPLENISHMENT_SQL})"

ORDERABLE_LINES_SQL = _WITH_REPL + """
  SELECT business_date,
         count(*) FILTER (WHERE supplier_name IS NOT NULL AND supplier_name <> '') AS orderable_lines,
         coalesce(sum(order_quantity) FILTER (WHERE supplier_name IS NOT NULL AND supplier_name <> ''), 0)::BIGINT
           AS orderable_units,
         count(*) FILTER (WHERE supplier_name IS NULL OR supplier_name = '') AS unassigned_lines,
         coalesce(sum(order_quantity) FILTER (WHERE supplier_name IS NULL OR supplier_name = ''), 0)::BIGINT
           AS unassigned_units
  FROM replenishment GROUP BY business_date
"""

SUPPLIER_ROLLUP_SQL = _WITH_REPL + """
  SELECT business_date, supplier_name, count(*) AS sku_count, sum(order_quantity)::BIGINT AS total_units
  FROM replenishment WHERE supplier_name IS NOT NULL AND supplier_name <> '' GROUP BY ALL
"""

TOP_REORDERS_SQL = _WITH_REPL + """
  SELECT business_date, rank, sku, product_name, category, net_demand, order_quantity, supplier_name FROM (
    SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY order_quantity DESC, total_demand DESC,
                                 sku, supplier_id NULLS LAST, rule_id NULLS LAST)::INTEGER AS rank
    FROM replenishment) WHERE rank <= 10
"""

LINE_PRIORITY_SQL = _WITH_REPL + """
  SELECT business_date, sku, rule_id, available_stock, total_demand, order_quantity,
         CASE WHEN available_stock * 10 < total_demand THEN 'CRITICAL'
              WHEN available_stock * 10 < total_demand * 3 THEN 'HIGH'
              WHEN order_quantity > 5000 THEN 'HIGH' ELSE 'MEDIUM' END AS priority
  FROM replenishment
"""

PO_LINES_SQL = _WITH_REPL + """
  SELECT business_date, supplier_id,
         row_number() OVER (PARTITION BY business_date, supplier_id ORDER BY sku, rule_id NULLS LAST)::INTEGER
           AS line_number,
         sku, product_name, category, order_quantity AS quantity_ordered, cases_needed AS cases, case_size,
         net_demand::DOUBLE AS net_demand, available_stock::DOUBLE AS available_stock,
         total_demand::DOUBLE AS total_demand
  FROM replenishment WHERE supplier_name IS NOT NULL AND supplier_name <> ''
"""

PO_HEADERS_SQL = _WITH_REPL + """
  SELECT business_date, supplier_id,
         'ORD-' || strftime(business_date, '%Y%m%d') || '-' || right(supplier_id, 3) || '-001' AS order_id,
         max(supplier_name) AS supplier_name, business_date AS order_date,
         (business_date + 2)::DATE AS requested_delivery_date, 'PENDING' AS status,
         count(*) AS total_line_items, sum(order_quantity)::BIGINT AS total_units,
         sum(cases_needed)::BIGINT AS total_cases,
         CASE WHEN sum(order_quantity) > 5000 THEN 'HIGH' WHEN sum(order_quantity) > 2000 THEN 'MEDIUM'
              ELSE 'NORMAL' END AS priority
  FROM replenishment WHERE supplier_name IS NOT NULL AND supplier_name <> '' GROUP BY business_date, supplier_id
"""

EXPORT_SUMMARY_SQL = f"""
  SELECT business_date, false AS is_total, supplier_id, supplier_name, 1::BIGINT AS supplier_count,
         total_line_items, total_units, total_cases, priority FROM ({PO_HEADERS_SQL})
  UNION ALL
  SELECT business_date, true, NULL, NULL, count(*), sum(total_line_items)::BIGINT, sum(total_units)::BIGINT,
         sum(total_cases)::BIGINT, NULL FROM ({PO_HEADERS_SQL}) GROUP BY business_date
"""

PO_LEAD_TIME_DELIVERY_SQL = f"""
  SELECT h.business_date, h.supplier_id, h.order_id, coalesce(s.lead_time_days, 2)::INTEGER AS lead_time_days,
         s.lead_time_days IS NULL AS lead_time_defaulted,
         (h.order_date + coalesce(s.lead_time_days, 2))::DATE AS requested_delivery_date
  FROM ({PO_HEADERS_SQL}) h LEFT JOIN suppliers s ON s.supplier_id = h.supplier_id
"""

ORDER_VALUE_SQL = f"""
  SELECT l.business_date, l.supplier_id, count(l.quantity_ordered * p.price) AS priced_lines,
         count(*) FILTER (WHERE p.price IS NULL) AS unpriced_lines,
         sum(l.quantity_ordered::DECIMAL(20,0) * p.price)::DECIMAL(38,2) AS order_value
  FROM ({PO_LINES_SQL}) l LEFT JOIN products p ON p.product_id = l.sku GROUP BY ALL
"""
