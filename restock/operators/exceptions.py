"""Exception alerts on reorder lines.

Each rule is a condition on a reorder line plus the alert it emits. The full
list is built in one pass: every line is turned into the array of alerts it
trips and the array is flattened, so the reorder lines are read once however
many rules there are. The per-date summary is a single aggregate of the same
conditions and never materialises the alerts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.config import DEFAULT, EXCEPTION_TYPES, SEVERITIES, Thresholds
from restock.functions.dates import compact_date
from restock.functions.quantities import exact_ratio
from restock.operators.demand import REPLENISHMENT_SQL
from restock.operators.ordering import number_within
from restock.operators.purchasing import has_supplier

DATE_KEY = "business_date"
#: Alerts on one page of the exception report.
REPORT_PAGE = 1000

ALERT_FIELDS = ["type", "severity", "supplier", "metric_value", "threshold", "available_stock", "total_demand",
                "net_demand", "cases_needed", "order_quantity_at_risk", "description", "recommendation"]

_FIELD_TYPES = {"type": "string", "severity": "string", "supplier": "string", "metric_value": "double",
                "threshold": "double", "available_stock": "bigint", "total_demand": "bigint",
                "net_demand": "bigint", "cases_needed": "bigint", "order_quantity_at_risk": "bigint",
                "description": "string", "recommendation": "string"}


def _units(c: Column) -> Column:
    return F.format_number(c.cast("double"), 0)


@dataclass(frozen=True)
class Rule:
    type: str
    condition: Callable[[Thresholds], Column]
    values: Callable[[Thresholds], dict]
    recommendation: str

    def alert(self, limits: Thresholds) -> Column:
        values = {"type": F.lit(self.type), "recommendation": F.lit(self.recommendation)}
        values.update(self.values(limits))
        return F.struct(*[values.get(f, F.lit(None)).cast(_FIELD_TYPES[f]).alias(f) for f in ALERT_FIELDS])

    def severity(self, limits: Thresholds) -> Column:
        return self.values(limits)["severity"]


def _col(name: str) -> Column:
    return F.col(name)


def _high_demand_values(t: Thresholds) -> dict:
    demand = _col("total_demand")
    return {
        "severity": F.when(demand > t.high_demand_units * t.critical_demand_factor, "CRITICAL").otherwise("HIGH"),
        "supplier": _col("supplier_name"),
        "metric_value": demand.cast("double"),
        "threshold": F.lit(float(t.high_demand_units)),
        "description": F.concat(F.lit("Demand of "), _units(demand), F.lit(" units is above the "),
                                _units(F.lit(t.high_demand_units)), F.lit(" unit threshold")),
    }


def _covers_less(stock: Column, demand: Column, share: float) -> Column:
    """Whether the stock is under this share of the demand, compared in decimals so that the limit itself is exact."""
    return stock.cast("decimal(20,0)") < demand.cast("decimal(20,0)") * F.lit(str(share)).cast("decimal(12,6)")


def _low_stock_values(t: Thresholds) -> dict:
    stock, demand = _col("available_stock"), _col("total_demand")
    critical = _covers_less(stock, demand, t.critical_cover)
    ratio = exact_ratio(stock, demand)
    return {
        "severity": F.when(critical, "CRITICAL").otherwise("HIGH"),
        "supplier": _col("supplier_name"),
        "metric_value": ratio,
        "threshold": F.when(critical, F.lit(t.critical_cover)).otherwise(F.lit(t.low_cover)),
        "available_stock": stock,
        "total_demand": demand,
        "description": F.concat(F.lit("Stock of "), _units(stock), F.lit(" units against a day's demand of "),
                                _units(demand), F.lit(" units")),
    }


def _missing_supplier_values(t: Thresholds) -> dict:
    return {
        "severity": F.lit("HIGH"),
        "order_quantity_at_risk": _col("order_quantity"),
        "description": F.concat(F.lit("No supplier to order "), _units(_col("order_quantity")),
                                F.lit(" units from")),
    }


def _high_volume_values(t: Thresholds) -> dict:
    qty = _col("order_quantity")
    return {
        "severity": F.lit("MEDIUM"),
        "supplier": _col("supplier_name"),
        "metric_value": qty.cast("double"),
        "threshold": F.lit(float(t.high_volume_units)),
        "cases_needed": _col("cases_needed"),
        "description": F.concat(F.lit("Order of "), _units(qty), F.lit(" units is above the "),
                                _units(F.lit(t.high_volume_units)), F.lit(" unit review limit")),
    }


def _gap_values(t: Thresholds) -> dict:
    net, stock = _col("net_demand"), _col("available_stock")
    ratio = exact_ratio(net, stock)
    return {
        "severity": F.lit("MEDIUM"),
        "supplier": _col("supplier_name"),
        "metric_value": ratio,
        "threshold": F.lit(float(t.gap_ratio)),
        "net_demand": net,
        "available_stock": stock,
        "description": F.concat(F.lit("Net demand of "), _units(net), F.lit(" units against stock of "),
                                _units(stock), F.lit(" units")),
    }


RULES = (
    Rule("HIGH_DEMAND", lambda t: _col("total_demand") > t.high_demand_units, _high_demand_values,
         "Confirm the demand spike with the stores and check supplier capacity"),
    Rule("LOW_STOCK",
         lambda t: (_col("total_demand") > 0)
         & _covers_less(_col("available_stock"), _col("total_demand"), t.low_cover),
         _low_stock_values, "Expedite this order or move stock between warehouses"),
    Rule("MISSING_SUPPLIER", lambda t: ~has_supplier(_col("supplier_name")), _missing_supplier_values,
         "Assign a supplier rule to this product before the next run"),
    Rule("HIGH_VALUE_ORDER", lambda t: _col("order_quantity") > t.high_volume_units, _high_volume_values,
         "Review the order quantity with purchasing before it is sent"),
    Rule("DEMAND_STOCK_GAP",
         lambda t: (_col("available_stock") > 0) & (_col("net_demand") > _col("available_stock") * t.gap_ratio),
         _gap_values, "Review the safety stock and the demand forecast for this product"),
)

RULE_BY_TYPE = {r.type: r for r in RULES}
LINE_KEYS = [DATE_KEY, "sku", "rule_id", "supplier_id", "product_name", "category"]


def alerts_for(repl: DataFrame, rule_type: str, limits: Thresholds = DEFAULT) -> DataFrame:
    """The alerts of one rule: one row per reorder line that trips it."""
    rule = RULE_BY_TYPE[rule_type]
    return repl.where(rule.condition(limits)).select(*LINE_KEYS, rule.alert(limits).alias("a")).select(
        *LINE_KEYS, "a.*")


def exception_candidates(repl: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    """All alerts of all rules, unordered, in one pass over the reorder lines."""
    tripped = F.filter(F.array(*[F.when(r.condition(limits), r.alert(limits)) for r in RULES]),
                       lambda a: a.isNotNull())
    return repl.select(*LINE_KEYS, F.col("total_demand").alias("_line_demand"), F.inline(tripped))


def _severity_rank(c: Column) -> Column:
    rank = F.lit(len(SEVERITIES))
    for i, s in reversed(list(enumerate(SEVERITIES))):
        rank = F.when(c == s, i).otherwise(rank)
    return rank


def _type_rank(c: Column) -> Column:
    rank = F.lit(len(EXCEPTION_TYPES))
    for i, s in reversed(list(enumerate(EXCEPTION_TYPES))):
        rank = F.when(c == s, i).otherwise(rank)
    return rank


EXCEPTION_LIST_COLUMNS = [DATE_KEY, "position", "type", "severity", "sku", "rule_id", "supplier_id",
                          "product_name", "category", "supplier", "metric_value", "threshold", "available_stock",
                          "total_demand", "net_demand", "cases_needed", "order_quantity_at_risk", "description",
                          "recommendation"]


def exception_list(repl: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    """Every alert, numbered per business date by severity, rule order, demand and key."""
    order = [_severity_rank(F.col("severity")).asc(), _type_rank(F.col("type")).asc(),
             F.col("_line_demand").desc(), F.col("sku").asc(), F.col("supplier_id").asc_nulls_last(),
             F.col("rule_id").asc_nulls_last()]
    numbered = number_within(exception_candidates(repl, limits), [DATE_KEY], order, "position")
    return numbered.withColumn("position", F.col("position").cast("int")).select(*EXCEPTION_LIST_COLUMNS)


def exception_summary(repl: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    """Per business date, alert counts by severity and type with demand and order totals."""
    by_type = {r.type: F.count_if(r.condition(limits)) for r in RULES}
    by_severity = {}
    for s in SEVERITIES:
        parts = [F.count_if(r.condition(limits) & (r.severity(limits) == s)) for r in RULES]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        by_severity[s] = total
    total_exceptions = None
    for c in by_type.values():
        total_exceptions = c if total_exceptions is None else total_exceptions + c
    name = F.col("supplier_name")
    summary = repl.groupBy(DATE_KEY).agg(
        F.count(F.lit(1)).alias("rows_analysed"),
        total_exceptions.cast("bigint").alias("total_exceptions"),
        *[by_severity[s].cast("bigint").alias(f"{s.lower()}_count") for s in SEVERITIES],
        *[by_type[t].cast("bigint").alias(f"{t.lower()}_count") for t in EXCEPTION_TYPES],
        F.sum("total_demand").cast("bigint").alias("total_demand"),
        F.sum("order_quantity").cast("bigint").alias("total_order_quantity"),
        F.countDistinct(F.when(has_supplier(name), name)).alias("unique_suppliers"),
    )
    return summary.withColumn("needs_review", F.col("critical_count") > 0)


def exception_digest(summary: DataFrame, exceptions: DataFrame) -> DataFrame:
    """A plain-text digest per business date: totals, non-zero counts, then critical and high alerts.

    Critical and high alerts come first in the numbered list, so their detail
    lines follow the summary lines in position order.
    """
    head = [
        F.concat(F.lit("Exception report for "), F.date_format(F.col(DATE_KEY), "yyyy-MM-dd")),
        F.concat(F.lit("Reorder lines analysed: "), _units(F.col("rows_analysed"))),
        F.concat(F.lit("Exceptions: "), _units(F.col("total_exceptions"))),
        F.concat(F.lit("Units demanded: "), _units(F.col("total_demand")),
                 F.lit("; units to order: "), _units(F.col("total_order_quantity"))),
    ]
    counts = [F.when(F.col(f"{k.lower()}_count") > 0,
                     F.concat(F.lit(f"{k}: "), _units(F.col(f"{k.lower()}_count"))))
              for k in (*SEVERITIES, *EXCEPTION_TYPES)]
    lines = F.filter(F.array(*head, *counts), lambda x: x.isNotNull())
    heads = summary.select(DATE_KEY, lines.alias("_lines"))
    head_rows = heads.select(DATE_KEY, F.posexplode("_lines").alias("_i", "line")).select(
        DATE_KEY, (F.col("_i") + 1).cast("int").alias("line_number"), "line")
    detail = (
        exceptions.where(F.col("severity").isin("CRITICAL", "HIGH"))
        .join(heads.select(DATE_KEY, F.size("_lines").alias("_n")), DATE_KEY)
        .select(DATE_KEY, (F.col("_n") + F.col("position")).cast("int").alias("line_number"),
                F.concat_ws(" ", F.concat(F.lit("["), F.col("severity"), F.lit("]")), F.col("type"), F.col("sku"),
                            F.coalesce(F.col("product_name"), F.lit("")), F.lit("-"),
                            F.col("description")).alias("line"))
    )
    return head_rows.unionByName(detail)


def documented_exceptions(repl: DataFrame, products: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    """The documented rule set: fixed severities, a separate critical-stock type, a money value limit
    at catalogue prices and a gap on total demand against stock."""
    prices = products.select(F.col("product_id").alias("_pid"), F.col("price").alias("_price"))
    lines = repl.join(prices, repl["sku"] == prices["_pid"], "left")
    demand, stock = F.col("total_demand"), F.col("available_stock")
    value = F.col("order_quantity").cast("decimal(20,0)") * F.col("_price")
    ratio = exact_ratio(stock, demand)

    def alert(cond, type_, severity, metric):
        return F.when(cond, F.struct(F.lit(type_).alias("type"), F.lit(severity).alias("severity"),
                                     metric.cast("double").alias("metric_value")))

    tripped = F.array(
        alert(demand > limits.high_demand_units, "HIGH_DEMAND", "HIGH", demand),
        alert((demand > 0) & (stock * 10 < demand), "CRITICAL_STOCK", "CRITICAL", ratio),
        alert((demand > 0) & (demand <= stock * 10) & (stock * 10 < demand * 3), "LOW_STOCK", "HIGH", ratio),
        alert(~has_supplier(F.col("supplier_name")), "MISSING_SUPPLIER", "HIGH", F.lit(None)),
        alert(value > F.lit(limits.documented_order_value).cast("decimal(10,2)"), "HIGH_VALUE_ORDER", "MEDIUM",
              value),
        alert(demand > stock * limits.documented_gap_factor, "DEMAND_STOCK_GAP", "MEDIUM", demand),
    )
    return lines.select(DATE_KEY, "sku", "rule_id", F.inline(F.filter(tripped, lambda a: a.isNotNull())))


def exception_context(exceptions: DataFrame, daily: DataFrame, first_date: Column) -> DataFrame:
    """Documented enrichment: a report id, the percentage over threshold, and the current week's demand
    against the mean of up to four earlier weeks.

    ``daily`` holds (business_date, sku, total_demand). The weekly sums are
    gathered by an equi-join on (sku, date) from the 35 days before each
    alerted (sku, date) pair, so no window spans a whole SKU history.
    """
    keys = exceptions.select(F.col(DATE_KEY).alias("_anchor"), "sku").distinct()
    days_back = keys.select("_anchor", "sku", F.explode(F.sequence(F.lit(0), F.lit(34))).alias("_back"))
    days_back = days_back.withColumn("_day", F.date_sub(F.col("_anchor"), F.col("_back")))
    joined = days_back.join(daily.select(F.col(DATE_KEY).alias("_day"), "sku", "total_demand"),
                            ["_day", "sku"], "inner")
    week = F.floor(F.col("_back") / 7).cast("int")
    counted = F.least(F.lit(4), F.greatest(F.lit(0), F.floor((F.datediff(F.col("_anchor"), first_date) - 6) / 7)))
    weekly = joined.groupBy("_anchor", "sku").agg(
        F.coalesce(F.sum(F.when(week == 0, F.col("total_demand"))), F.lit(0)).cast("bigint").alias("_current"),
        F.sum(F.when((week >= 1) & (week <= counted), F.col("total_demand"))).alias("_earlier"),
    )
    n_weeks = F.least(F.lit(4), F.greatest(F.lit(0), F.floor((F.datediff(F.col(DATE_KEY), first_date) - 6) / 7)))
    base = exceptions.join(weekly, (exceptions[DATE_KEY] == weekly["_anchor"]) & (exceptions["sku"] == weekly["sku"]),
                           "left").drop(weekly["sku"])
    normal = F.when(n_weeks > 0, F.coalesce(F.col("_earlier"), F.lit(0)).cast("double") / n_weeks)
    current = F.coalesce(F.col("_current"), F.lit(0)).cast("bigint")
    return base.select(
        DATE_KEY, "position",
        F.concat(F.lit("EXC-"), compact_date(F.col(DATE_KEY)), F.lit("-"),
                 F.format_string("%03d", F.col("position"))).alias("exception_id"),
        ((F.col("metric_value") - F.col("threshold")) / F.col("threshold") * 100).alias("percentage_over"),
        current.alias("current_weekly_demand"),
        normal.alias("normal_weekly_demand"),
        F.when(normal != 0, (current - normal) / normal * 100).alias("variance_pct"),
    )


# Reference SQL (DuckDB) stating what the exception queries return.
_WITH_REPL = f"WITH replenishment AS ({REPLENISHMENT_SQL})"

_ALERTS_SQL = """
  SELECT business_date, sku, rule_id, supplier_id, product_name, category, total_demand AS _line_demand,
         'HIGH_DEMAND' AS type, CASE WHEN total_demand > 3000 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
         supplier_name AS supplier, total_demand::DOUBLE AS metric_value, 2000.0::DOUBLE AS threshold,
         NULL::BIGINT AS available_stock, NULL::BIGINT AS total_demand, NULL::BIGINT AS net_demand,
         NULL::BIGINT AS cases_needed, NULL::BIGINT AS order_quantity_at_risk,
         'Demand of ' || format('{:,}', total_demand) || ' units is above the 2,000 unit threshold' AS description,
         'Confirm the demand spike with the stores and check supplier capacity' AS recommendation
  FROM replenishment WHERE total_demand > 2000
  UNION ALL
  SELECT business_date, sku, rule_id, supplier_id, product_name, category, total_demand,
         'LOW_STOCK', CASE WHEN available_stock * 10 < total_demand THEN 'CRITICAL' ELSE 'HIGH' END,
         supplier_name, available_stock::DOUBLE / total_demand::DOUBLE,
         CASE WHEN available_stock * 10 < total_demand THEN 0.1 ELSE 0.3 END::DOUBLE,
         available_stock, total_demand, NULL, NULL, NULL,
         'Stock of ' || format('{:,}', available_stock) || ' units against a day''s demand of '
           || format('{:,}', total_demand) || ' units',
         'Expedite this order or move stock between warehouses'
  FROM replenishment WHERE total_demand > 0 AND available_stock * 10 < total_demand * 3
  UNION ALL
  SELECT business_date, sku, rule_id, supplier_id, product_name, category, total_demand,
         'MISSING_SUPPLIER', 'HIGH', NULL, NULL, NULL, NULL, NULL, NULL, NULL, order_quantity,
         'No supplier to order ' || format('{:,}', order_quantity) || ' units from',
         'Assign a supplier rule to this product before the next run'
  FROM replenishment WHERE supplier_name IS NULL OR supplier_name = ''
  UNION ALL
  SELECT business_date, sku, rule_id, supplier_id, product_name, category, total_demand,
         'HIGH_VALUE_ORDER', 'MEDIUM', supplier_name, order_quantity::DOUBLE, 5000.0, NULL, NULL, NULL,
         cases_needed, NULL,
         'Order of ' || format('{:,}', order_quantity) || ' units is above the 5,000 unit review limit',
         'Review the order quantity with purchasing before it is sent'
  FROM replenishment WHERE order_quantity > 5000
  UNION ALL
  SELECT business_date, sku, rule_id, supplier_id, product_name, category, total_demand,
         'DEMAND_STOCK_GAP', 'MEDIUM', supplier_name, net_demand::DOUBLE / available_stock::DOUBLE, 3.0,
         available_stock, NULL, net_demand, NULL, NULL,
         'Net demand of ' || format('{:,}', net_demand) || ' units against stock of '
           || format('{:,}', available_stock) || ' units',
         'Review the safety stock and the demand forecast for this product'
  FROM replenishment WHERE available_stock > 0 AND net_demand > available_stock * 3
"""

HIGH_DEMAND_ALERTS_SQL = _WITH_REPL + f"""
  SELECT business_date, sku, rule_id, severity, product_name, category, supplier, metric_value, threshold,
         description FROM ({_ALERTS_SQL}) WHERE type = 'HIGH_DEMAND'
"""

LOW_STOCK_ALERTS_SQL = _WITH_REPL + f"""
  SELECT business_date, sku, rule_id, severity, product_name, category, supplier, metric_value, threshold,
         available_stock, total_demand, description FROM ({_ALERTS_SQL}) WHERE type = 'LOW_STOCK'
"""

MISSING_SUPPLIER_ALERTS_SQL = _WITH_REPL + f"""
  SELECT business_date, sku, rule_id, severity, product_name, category, order_quantity_at_risk
  FROM ({_ALERTS_SQL}) WHERE type = 'MISSING_SUPPLIER'
"""

HIGH_VOLUME_ORDER_ALERTS_SQL = _WITH_REPL + f"""
  SELECT business_date, sku, rule_id, type, severity, supplier, metric_value, threshold, cases_needed
  FROM ({_ALERTS_SQL}) WHERE type = 'HIGH_VALUE_ORDER'
"""

DEMAND_STOCK_GAP_ALERTS_SQL = _WITH_REPL + f"""
  SELECT business_date, sku, rule_id, severity, supplier, metric_value, threshold, net_demand, available_stock
  FROM ({_ALERTS_SQL}) WHERE type = 'DEMAND_STOCK_GAP'
"""

_NUMBERED_SQL = f"""
  SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY
           CASE severity WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END,
           CASE type WHEN 'HIGH_DEMAND' THEN 0 WHEN 'LOW_STOCK' THEN 1 WHEN 'MISSING_SUPPLIER' THEN 2
                     WHEN 'HIGH_VALUE_ORDER' THEN 3 ELSE 4 END,
           _line_demand DESC, sku, supplier_id NULLS LAST, rule_id NULLS LAST)::INTEGER AS position
  FROM ({_ALERTS_SQL})
"""

EXCEPTION_LIST_SQL = _WITH_REPL + f"""
  SELECT business_date, position, type, severity, sku, rule_id, supplier_id, product_name, category, supplier,
         metric_value, threshold, available_stock, total_demand, net_demand, cases_needed, order_quantity_at_risk,
         description, recommendation FROM ({_NUMBERED_SQL})
"""

EXCEPTION_SUMMARY_SQL = _WITH_REPL + f"""
  SELECT r.business_date, r.rows_analysed, coalesce(e.total, 0)::BIGINT AS total_exceptions,
         coalesce(e.critical, 0)::BIGINT AS critical_count, coalesce(e.high, 0)::BIGINT AS high_count,
         coalesce(e.medium, 0)::BIGINT AS medium_count, coalesce(e.low, 0)::BIGINT AS low_count,
         coalesce(e.hd, 0)::BIGINT AS high_demand_count, coalesce(e.ls, 0)::BIGINT AS low_stock_count,
         coalesce(e.ms, 0)::BIGINT AS missing_supplier_count, coalesce(e.hv, 0)::BIGINT AS high_value_order_count,
         coalesce(e.gap, 0)::BIGINT AS demand_stock_gap_count, r.total_demand, r.total_order_quantity,
         r.unique_suppliers, coalesce(e.critical, 0) > 0 AS needs_review
  FROM (SELECT business_date, count(*) AS rows_analysed, sum(total_demand)::BIGINT AS total_demand,
               sum(order_quantity)::BIGINT AS total_order_quantity,
               count(DISTINCT supplier_name) FILTER (WHERE supplier_name <> '') AS unique_suppliers
        FROM replenishment GROUP BY business_date) r
  LEFT JOIN (SELECT business_date, count(*) AS total,
               count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
               count(*) FILTER (WHERE severity = 'HIGH') AS high,
               count(*) FILTER (WHERE severity = 'MEDIUM') AS medium,
               count(*) FILTER (WHERE severity = 'LOW') AS low,
               count(*) FILTER (WHERE type = 'HIGH_DEMAND') AS hd, count(*) FILTER (WHERE type = 'LOW_STOCK') AS ls,
               count(*) FILTER (WHERE type = 'MISSING_SUPPLIER') AS ms,
               count(*) FILTER (WHERE type = 'HIGH_VALUE_ORDER') AS hv,
               count(*) FILTER (WHERE type = 'DEMAND_STOCK_GAP') AS gap
             FROM ({_ALERTS_SQL}) GROUP BY business_date) e USING (business_date)
"""

DOCUMENTED_EXCEPTIONS_SQL = _WITH_REPL + """
  , lines AS (SELECT r.*, p.price FROM replenishment r LEFT JOIN products p ON p.product_id = r.sku)
  SELECT business_date, sku, rule_id, 'HIGH_DEMAND' AS type, 'HIGH' AS severity, total_demand::DOUBLE AS metric_value
  FROM lines WHERE total_demand > 2000
  UNION ALL SELECT business_date, sku, rule_id, 'CRITICAL_STOCK', 'CRITICAL', available_stock::DOUBLE / total_demand
  FROM lines WHERE total_demand > 0 AND available_stock * 10 < total_demand
  UNION ALL SELECT business_date, sku, rule_id, 'LOW_STOCK', 'HIGH', available_stock::DOUBLE / total_demand
  FROM lines WHERE total_demand > 0 AND total_demand <= available_stock * 10 AND available_stock * 10 < total_demand * 3
  UNION ALL SELECT business_date, sku, rule_id, 'MISSING_SUPPLIER', 'HIGH', NULL
  FROM lines WHERE supplier_name IS NULL OR supplier_name = ''
  UNION ALL SELECT business_date, sku, rule_id, 'HIGH_VALUE_ORDER', 'MEDIUM', (order_quantity * price)::DOUBLE
  FROM lines WHERE order_quantity * price > 10000.00
  UNION ALL SELECT business_date, sku, rule_id, 'DEMAND_STOCK_GAP', 'MEDIUM', total_demand::DOUBLE
  FROM lines WHERE total_demand > 5 * available_stock
"""


def exception_report(summary: DataFrame, exceptions: DataFrame, generated_at: Column | None = None,
                     page_size: int = REPORT_PAGE) -> DataFrame:
    """The nested exception report of each business date in pages: date, page, run time, version, summary and ordered alerts.

    A page holds up to ``page_size`` alerts, so no row grows with the catalogue. All pages of a date together
    hold its whole list, in order of ``page`` and position; a date without alerts has one empty page.
    """
    from restock.config import PIPELINE_VERSION
    stamp = generated_at if generated_at is not None else F.current_timestamp()
    fields = [c for c in EXCEPTION_LIST_COLUMNS if c != DATE_KEY]
    page = (F.floor((F.col("position") - 1) / page_size) + 1).cast("int")
    alerts = exceptions.select(DATE_KEY, page.alias("page"), F.struct(*fields).alias("alert"))
    # Every date has a first page; the null is not collected.
    first = summary.select(DATE_KEY, F.lit(1).alias("page"), F.lit(None).cast(alerts.schema["alert"].dataType).alias("alert"))
    pages = alerts.unionByName(first).groupBy(DATE_KEY, "page").agg(F.array_sort(F.collect_list("alert")).alias("exceptions"))
    counts = [c for c in summary.columns if c != DATE_KEY]
    # The summary has one row per date, and broadcasting it keeps the pages of a date in different tasks.
    return (pages.join(F.broadcast(summary), DATE_KEY)
            .select(F.col(DATE_KEY).alias("report_date"), "page", stamp.cast("timestamp").alias("generated_at"),
                    F.lit(PIPELINE_VERSION).alias("pipeline_version"),
                    F.struct(*counts).alias("summary"), "exceptions"))
