"""Demand, stock and replenishment.

The replenishment rule: net demand is one day's demand minus that day's stock
plus the safety stock; positive values are rounded up to whole cases and then
raised to the minimum order quantity.

Plans aggregate before they join. Demand and stock are both summed by
(business_date, sku), so their join reuses that partitioning, and the master
data join is left to adaptive execution, which broadcasts it only when its
measured size is small. Hot SKUs are absorbed by map-side partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.dates import iso_date, order_file_date, stock_file_date
from restock.functions.quantities import ceil_div

DATE_KEY = "business_date"

REPLENISHMENT_COLUMNS = [
    "business_date", "sku", "rule_id", "total_demand", "available_stock", "product_name",
    "category", "case_size", "minimum_order_qty", "safety_stock_level", "supplier_id",
    "supplier_name", "net_demand", "cases_needed", "order_quantity",
]


def order_lines(pos_orders: DataFrame) -> DataFrame:
    """One row per order item, dated by the business date in the order file's name.

    Repeated order rows give repeated lines; null or empty item lists give none;
    rows whose file name carries no valid date are dropped. Values are kept as
    given, without trimming or case changes.
    """
    return (
        pos_orders
        .select(order_file_date(F.col("source_file")).alias(DATE_KEY), "source_file", "order_id",
                "pos_id", F.posexplode("items").alias("item_index", "item"))
        .where(F.col(DATE_KEY).isNotNull())
        .select(DATE_KEY, "source_file", "order_id", "pos_id", "item_index",
                F.col("item.sku").alias("sku"), F.col("item.quantity").alias("quantity"),
                F.col("item.price").alias("price"))
    )


def item_fields(*names: str) -> Column:
    """The named fields of every order item, as an array of structs.

    Extracting ``items.<field>`` arrays lets the Parquet scan read only those
    nested fields instead of whole items.
    """
    return F.arrays_zip(*[F.col(f"items.{n}").alias(n) for n in names])


def _item_quantities(pos_orders: DataFrame) -> DataFrame:
    """(business_date, sku, quantity) for every item line; the narrowest demand input."""
    return (
        pos_orders
        .select(order_file_date(F.col("source_file")).alias(DATE_KEY), "items")
        .where(F.col(DATE_KEY).isNotNull())
        .select(DATE_KEY, F.inline(item_fields("sku", "quantity")))
    )


def demand_by_sku(pos_orders: DataFrame) -> DataFrame:
    """Units demanded per business date and exact SKU string; null SKUs drop out."""
    return (
        _item_quantities(pos_orders)
        .where(F.col("sku").isNotNull())
        .groupBy(DATE_KEY, "sku")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_demand"))
    )


def stock_by_sku(stock: DataFrame) -> DataFrame:
    """Units on hand per business date and SKU, summed over warehouses.

    The date is the one in the stock file's name; levels are never summed
    across dates. Negative levels count as given.
    """
    return (
        stock
        .select(stock_file_date(F.col("source_file")).alias(DATE_KEY), "sku", "quantity_on_hand")
        .where(F.col(DATE_KEY).isNotNull() & F.col("sku").isNotNull())
        .groupBy(DATE_KEY, "sku")
        .agg(F.coalesce(F.sum("quantity_on_hand"), F.lit(0)).cast("bigint").alias("available_stock"))
    )


def sku_master(products: DataFrame, rules: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products left-joined to their rules, then to suppliers: one row per product and rule.

    A product without a rule keeps one row with null rule columns; a rule naming
    an unknown supplier keeps its supplier_id with null supplier columns.
    """
    r = rules.select("rule_id", F.col("product_id").alias("_rule_product"), "supplier_id",
                     F.col("moq").alias("minimum_order_qty"), "safety_stock_level")
    s = suppliers.select(F.col("supplier_id").alias("_supplier_key"), "supplier_name", "lead_time_days")
    return (
        products
        .join(r, products["product_id"] == r["_rule_product"], "left")
        .join(s, F.col("supplier_id") == s["_supplier_key"], "left")
        .select(F.col("product_id").alias("sku"), "rule_id", "product_name", "category", "case_size",
                "minimum_order_qty", "safety_stock_level", "supplier_id", "supplier_name",
                "lead_time_days")
    )


def orderable_master(master: DataFrame) -> DataFrame:
    """Master rows that can be rounded to cases: a case size above 0."""
    return master.where(F.col("case_size") > 0)


def net_demand_lines(demand: DataFrame, stock: DataFrame, master: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Demand set against stock and safety stock, one row per rule, positive net only.

    ``demand`` has (business_date, sku, total_demand); ``stock`` has
    (business_date, sku, available_stock). SKUs without demand never appear;
    SKUs unknown to the catalogue, or with no positive case size, drop out. Both may hold
    several runs of a date side by side, told apart by the columns in ``run``.
    """
    joined = (
        demand.join(stock, [*run, DATE_KEY, "sku"], "left")
        .withColumn("available_stock", F.coalesce("available_stock", F.lit(0)).cast("bigint"))
        .join(orderable_master(master), "sku", "inner")
    )
    net = (F.col("total_demand") - F.col("available_stock")
           + F.coalesce(F.col("safety_stock_level"), F.lit(0))).cast("bigint")
    return joined.withColumn("net_demand", net).where(F.col("net_demand") > 0)


def round_to_cases(lines: DataFrame) -> DataFrame:
    """cases_needed = ceil(net_demand / case_size)."""
    return lines.withColumn("cases_needed", ceil_div(F.col("net_demand"), F.col("case_size")))


def apply_moq(lines: DataFrame) -> DataFrame:
    """order_quantity = whole cases, raised to the minimum order quantity.

    cases_needed is deliberately not recomputed after the raise: net 10 with
    case 24 and minimum 50 gives 1 case and 50 units.
    """
    cased = F.col("cases_needed") * F.col("case_size").cast("bigint")
    return lines.withColumn(
        "order_quantity",
        F.greatest(cased, F.coalesce(F.col("minimum_order_qty"), F.lit(0)).cast("bigint")))


def replenishment_from(demand: DataFrame, stock: DataFrame, master: DataFrame) -> DataFrame:
    return apply_moq(round_to_cases(net_demand_lines(demand, stock, master))).select(*REPLENISHMENT_COLUMNS)


def replenishment(pos_orders: DataFrame, stock: DataFrame, products: DataFrame, rules: DataFrame,
                  suppliers: DataFrame) -> DataFrame:
    """What to reorder per business date, SKU and supplier rule."""
    return replenishment_from(demand_by_sku(pos_orders), stock_by_sku(stock),
                              sku_master(products, rules, suppliers))


def net_demand(pos_orders: DataFrame, stock: DataFrame, products: DataFrame, rules: DataFrame,
               suppliers: DataFrame) -> DataFrame:
    lines = net_demand_lines(demand_by_sku(pos_orders), stock_by_sku(stock),
                             sku_master(products, rules, suppliers))
    return lines.select(DATE_KEY, "sku", "rule_id", "total_demand", "available_stock",
                        "safety_stock_level", "case_size", "net_demand")


def moq_multiple(lines: DataFrame) -> DataFrame:
    """The documented rounding: up to a multiple of the minimum order, then to whole cases.

    A missing minimum, or one below 1, counts as 1, which gives the same
    quantity as plain case rounding.
    """
    m = F.when(F.col("minimum_order_qty") >= 1, F.col("minimum_order_qty")).otherwise(F.lit(1)).cast("bigint")
    moq_units = ceil_div(F.col("net_demand"), m) * m
    return (
        lines.withColumn("_moq_units", moq_units)
        .withColumn("cases_needed", ceil_div(F.col("_moq_units"), F.col("case_size")))
        .withColumn("order_quantity", F.col("cases_needed") * F.col("case_size").cast("bigint"))
        .drop("_moq_units")
    )


def replenishment_moq_multiple(pos_orders: DataFrame, stock: DataFrame, products: DataFrame,
                               rules: DataFrame, suppliers: DataFrame) -> DataFrame:
    lines = net_demand_lines(demand_by_sku(pos_orders), stock_by_sku(stock),
                             sku_master(products, rules, suppliers))
    return moq_multiple(lines).select(DATE_KEY, "sku", "rule_id", "supplier_id", "net_demand",
                                      "minimum_order_qty", "case_size", "cases_needed", "order_quantity")


def event_date(timestamp: Column) -> Column:
    """The date in the first 10 characters of an event timestamp."""
    return iso_date(F.substring(timestamp, 1, 10))


def daily_demand(pos_orders: DataFrame) -> DataFrame:
    """Units per SKU and event date: each line is dated by its own timestamp, not its file."""
    return (
        pos_orders
        .select(event_date(F.col("timestamp")).alias("event_date"),
                F.inline(item_fields("sku", "quantity")))
        .where(F.col("event_date").isNotNull() & F.col("sku").isNotNull())
        .groupBy("event_date", "sku")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_demand"))
    )


def daily_net_demand(pos_orders: DataFrame, stock: DataFrame, products: DataFrame) -> DataFrame:
    """Event-dated demand against the same day's stock (by the stock row's own date), no safety stock."""
    demand = daily_demand(pos_orders).withColumnRenamed("event_date", "date")
    stock_by_day = (
        stock.select(iso_date(F.col("date")).alias("date"), "sku", "quantity_on_hand")
        .where(F.col("date").isNotNull() & F.col("sku").isNotNull())
        .groupBy("date", "sku")
        .agg(F.coalesce(F.sum("quantity_on_hand"), F.lit(0)).cast("bigint").alias("total_stock"))
    )
    catalogue = products.select(F.col("product_id").alias("sku"), "product_name", "case_size")
    return (
        demand.join(stock_by_day, ["date", "sku"], "left")
        .join(catalogue, "sku", "left")
        .select("date", "sku", "product_name", "case_size", "total_demand",
                F.coalesce("total_stock", F.lit(0)).cast("bigint").alias("total_stock"))
        .withColumn("net_demand", F.greatest(F.col("total_demand") - F.col("total_stock"), F.lit(0)).cast("bigint"))
    )


def last_business_date(pos_orders: DataFrame) -> Column:
    """Scalar subquery: the latest business date carried by an order file name."""
    return pos_orders.select(F.max(order_file_date(F.col("source_file")))).scalar()


def first_business_date(pos_orders: DataFrame) -> Column:
    """Scalar subquery: the earliest business date carried by an order file name."""
    return pos_orders.select(F.min(order_file_date(F.col("source_file")))).scalar()


def trailing_window(daily: DataFrame, value: str, days: int, last_date: Column,
                    key: str = "sku") -> DataFrame:
    """Trailing sums over ``days`` days ending on each date, up to ``last_date``.

    Each daily row is sent to the ``days`` window-end dates it belongs to and
    summed there, so there is no date spine, no window over a whole SKU and no
    cross join; every SKU gets a row for each date from its first demand on
    where its trailing window holds demand rows. days_with_demand counts the
    daily rows in the window.
    """
    offsets = F.sequence(F.lit(0), F.lit(days - 1))
    return (
        daily.select(key, value, F.explode(F.transform(offsets, lambda k: F.date_add(F.col(DATE_KEY), k)))
                     .alias("_end"))
        .where(F.col("_end") <= last_date)
        .groupBy(F.col("_end").alias(DATE_KEY), key)
        .agg(F.sum(value).cast("bigint").alias("window_total"),
             F.count(F.lit(1)).cast("int").alias("days_with_demand"))
    )


def trailing_demand(pos_orders: DataFrame, days: int = 7) -> DataFrame:
    """Seven-day trailing demand per SKU and business date; all-zero windows are omitted."""
    return (
        trailing_window(demand_by_sku(pos_orders), "total_demand", days, last_business_date(pos_orders))
        .where(F.col("window_total") != 0)
        .select(DATE_KEY, "sku", F.col("window_total").alias("demand_7d"), "days_with_demand")
    )


def trailing_replenishment(pos_orders: DataFrame, stock: DataFrame, products: DataFrame,
                           rules: DataFrame, suppliers: DataFrame, days: int = 7) -> DataFrame:
    """Replenishment with a week's demand set against the current day's stock."""
    demand = (
        trailing_demand(pos_orders, days)
        .where(F.col("demand_7d") > 0)
        .select(DATE_KEY, "sku", F.col("demand_7d").alias("total_demand"))
    )
    lines = replenishment_from(demand, stock_by_sku(stock), sku_master(products, rules, suppliers))
    return lines.select(DATE_KEY, "sku", "rule_id", "total_demand", "available_stock", "supplier_id",
                        "net_demand", "cases_needed", "order_quantity")


# Reference SQL (DuckDB) stating what the demand queries return, used by the tests.
_ORDER_ITEMS_SQL = r"""
  SELECT try_cast(regexp_extract(source_file, '^pos_[^_/]+_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE) AS business_date,
         source_file, order_id, pos_id, timestamp, u.it.sku AS sku, u.it.quantity AS quantity, u.it.price AS price
  FROM pos_orders, unnest(items) AS u(it)
"""

_DEMAND_SQL = f"""
  SELECT business_date, sku, coalesce(sum(quantity), 0)::BIGINT AS total_demand
  FROM ({_ORDER_ITEMS_SQL}) WHERE business_date IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
"""

_STOCK_SQL = r"""
  SELECT business_date, sku, coalesce(sum(quantity_on_hand), 0)::BIGINT AS available_stock
  FROM (SELECT try_cast(regexp_extract(source_file, '^wh_[^_/]+_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS business_date,
               sku, quantity_on_hand FROM stock)
  WHERE business_date IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
"""

_MASTER_SQL = """
  SELECT p.product_id AS sku, r.rule_id, p.product_name, p.category, p.case_size,
         r.moq AS minimum_order_qty, r.safety_stock_level, r.supplier_id, s.supplier_name, s.lead_time_days
  FROM products p LEFT JOIN replenishment_rules r ON p.product_id = r.product_id
  LEFT JOIN suppliers s ON r.supplier_id = s.supplier_id
"""

_NET_SQL = f"""
  SELECT d.business_date, d.sku, m.rule_id, d.total_demand, coalesce(s.available_stock, 0)::BIGINT AS available_stock,
         m.product_name, m.category, m.case_size, m.minimum_order_qty, m.safety_stock_level, m.supplier_id,
         m.supplier_name,
         (d.total_demand - coalesce(s.available_stock, 0) + coalesce(m.safety_stock_level, 0))::BIGINT AS net_demand
  FROM ({_DEMAND_SQL}) d LEFT JOIN ({_STOCK_SQL}) s USING (business_date, sku)
  JOIN ({_MASTER_SQL}) m ON m.sku = d.sku AND m.case_size > 0
  WHERE d.total_demand - coalesce(s.available_stock, 0) + coalesce(m.safety_stock_level, 0) > 0
"""

REPLENISHMENT_SQL = f"""
  SELECT business_date, sku, rule_id, total_demand, available_stock, product_name, category, case_size,
         minimum_order_qty, safety_stock_level, supplier_id, supplier_name, net_demand,
         ((net_demand + case_size - 1) // case_size)::BIGINT AS cases_needed,
         greatest(((net_demand + case_size - 1) // case_size) * case_size, coalesce(minimum_order_qty, 0))::BIGINT
           AS order_quantity
  FROM ({_NET_SQL})
"""

ORDER_LINES_SQL = f"""
  SELECT business_date, source_file, order_id, pos_id, (u.i - 1)::INTEGER AS item_index,
         items[u.i].sku AS sku, items[u.i].quantity AS quantity, items[u.i].price AS price
  FROM (SELECT *, try_cast(regexp_extract(source_file, '^pos_[^_/]+_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.json$', 1) AS DATE)
          AS business_date FROM pos_orders) o,
       unnest(range(1, len(o.items) + 1)) AS u(i)
  WHERE business_date IS NOT NULL
"""

DEMAND_BY_SKU_SQL = _DEMAND_SQL
STOCK_BY_SKU_SQL = _STOCK_SQL
SKU_MASTER_SQL = _MASTER_SQL

NET_DEMAND_SQL = f"""
  SELECT business_date, sku, rule_id, total_demand, available_stock, safety_stock_level, case_size, net_demand
  FROM ({_NET_SQL})
"""

REPLENISHMENT_MOQ_MULTIPLE_SQL = f"""
  SELECT business_date, sku, rule_id, supplier_id, net_demand, minimum_order_qty, case_size,
         ((mu + case_size - 1) // case_size)::BIGINT AS cases_needed,
         (((mu + case_size - 1) // case_size) * case_size)::BIGINT AS order_quantity
  FROM (SELECT *, ((net_demand + m - 1) // m) * m AS mu
        FROM (SELECT *, CASE WHEN minimum_order_qty >= 1 THEN minimum_order_qty ELSE 1 END AS m FROM ({_NET_SQL})))
"""

DAILY_DEMAND_SQL = f"""
  SELECT event_date, sku, coalesce(sum(quantity), 0)::BIGINT AS total_demand
  FROM (SELECT CASE WHEN regexp_matches(substr(timestamp, 1, 10), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                    THEN try_cast(substr(timestamp, 1, 10) AS DATE) END AS event_date, sku, quantity
        FROM ({_ORDER_ITEMS_SQL}))
  WHERE event_date IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
"""

DAILY_NET_DEMAND_SQL = f"""
  SELECT d.event_date AS date, d.sku, p.product_name, p.case_size, d.total_demand,
         coalesce(s.total_stock, 0)::BIGINT AS total_stock,
         greatest(d.total_demand - coalesce(s.total_stock, 0), 0)::BIGINT AS net_demand
  FROM ({DAILY_DEMAND_SQL}) d
  LEFT JOIN (SELECT date, sku, coalesce(sum(quantity_on_hand), 0) AS total_stock
             FROM (SELECT CASE WHEN regexp_matches(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast(date AS DATE) END
                          AS date, sku, quantity_on_hand FROM stock)
             WHERE date IS NOT NULL AND sku IS NOT NULL GROUP BY ALL) s
    ON s.date = d.event_date AND s.sku = d.sku
  LEFT JOIN products p ON p.product_id = d.sku
"""

_TRAILING_SQL = f"""
  SELECT (d.business_date + t.k::INTEGER)::DATE AS business_date, d.sku, sum(d.total_demand)::BIGINT AS demand_7d,
         count(*)::INTEGER AS days_with_demand
  FROM ({_DEMAND_SQL}) d, range(0, 7) AS t(k)
  WHERE d.business_date + t.k::INTEGER <= (SELECT max(try_cast(regexp_extract(source_file,
                                   '^pos_[^_/]+_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.json$', 1) AS DATE)) FROM pos_orders)
  GROUP BY ALL
"""

TRAILING_DEMAND_SQL = f"SELECT * FROM ({_TRAILING_SQL}) WHERE demand_7d <> 0"

TRAILING_REPLENISHMENT_SQL = REPLENISHMENT_SQL.replace(
    "SELECT business_date, sku, rule_id, total_demand, available_stock, product_name, category, case_size,\n"
    "         minimum_order_qty, safety_stock_level, supplier_id, supplier_name, net_demand,",
    "SELECT business_date, sku, rule_id, total_demand, available_stock, supplier_id, net_demand,",
).replace(f"({_DEMAND_SQL}) d LEFT JOIN",
          f"(SELECT business_date, sku, demand_7d AS total_demand FROM ({_TRAILING_SQL}) WHERE demand_7d > 0) d LEFT JOIN")


def demand_from_lines(lines: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Demand per business date and SKU from landed order lines (one row per item)."""
    return (lines.where(F.col(DATE_KEY).isNotNull() & F.col("sku").isNotNull())
            .groupBy(*run, DATE_KEY, "sku")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_demand")))


def stock_from_rows(rows: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Stock per business date and SKU from landed stock rows."""
    return (rows.where(F.col(DATE_KEY).isNotNull() & F.col("sku").isNotNull())
            .groupBy(*run, DATE_KEY, "sku")
            .agg(F.coalesce(F.sum("quantity_on_hand"), F.lit(0)).cast("bigint").alias("available_stock")))


def late_order_lines(pos_orders: DataFrame) -> DataFrame:
    """Per business date, item lines whose own event date is earlier than their file's date.

    Late lines make the demand of an earlier event date change after that date
    was processed; the count and units per day of lateness show how much.
    """
    lines = (pos_orders
             .select(order_file_date(F.col("source_file")).alias(DATE_KEY), event_date(F.col("timestamp")).alias("_event"),
                     "items")
             .where(F.col(DATE_KEY).isNotNull() & F.col("_event").isNotNull() & (F.col("_event") < F.col(DATE_KEY)))
             .select(DATE_KEY, F.datediff(F.col(DATE_KEY), F.col("_event")).alias("days_late"),
                     F.inline(item_fields("quantity"))))
    return lines.groupBy(DATE_KEY, "days_late").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("late_units"))


def stock_cover(pos_orders: DataFrame, stock: DataFrame, products: DataFrame, rules: DataFrame,
                suppliers: DataFrame, days: int = 7) -> DataFrame:
    """Days of stock cover per business date, SKU and rule, against the supplier's lead time.

    Cover is the day's stock over the mean daily demand of the trailing
    ``days`` days (days without demand count 0), or of the days since the first
    business date where there are fewer. A line is at risk when its
    cover is shorter than the lead time, so stock runs out before an order
    placed today arrives. SKUs with no trailing demand have no cover figure.
    """
    trailing = trailing_demand(pos_orders, days).where(F.col("demand_7d") > 0)
    master = sku_master(products, rules, suppliers).select("sku", "rule_id", "supplier_id", "lead_time_days")
    first = pos_orders.agg(F.min(order_file_date(F.col("source_file")))).scalar()
    known_days = F.least(F.lit(days), F.datediff(F.col(DATE_KEY), first) + 1)
    avg_daily = F.col("demand_7d").cast("double") / known_days
    return (trailing.join(stock_by_sku(stock), [DATE_KEY, "sku"], "left")
            .join(master, "sku", "inner")
            .select(DATE_KEY, "sku", "rule_id", "supplier_id",
                    F.coalesce("available_stock", F.lit(0)).cast("bigint").alias("available_stock"),
                    avg_daily.alias("avg_daily_demand"),
                    (F.coalesce("available_stock", F.lit(0)).cast("double") / avg_daily).alias("days_of_cover"),
                    "lead_time_days")
            .withColumn("at_risk", F.col("days_of_cover") < F.col("lead_time_days")))


LATE_ORDER_LINES_SQL = f"""
  SELECT business_date, datediff('day', event_date, business_date)::INTEGER AS days_late, count(*) AS late_lines,
         coalesce(sum(quantity), 0)::BIGINT AS late_units
  FROM (SELECT business_date, quantity,
               CASE WHEN regexp_matches(substr(timestamp, 1, 10), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                    THEN try_cast(substr(timestamp, 1, 10) AS DATE) END AS event_date
        FROM ({_ORDER_ITEMS_SQL}))
  WHERE business_date IS NOT NULL AND event_date IS NOT NULL AND event_date < business_date GROUP BY ALL
"""

STOCK_COVER_SQL = f"""
  SELECT t.business_date, t.sku, m.rule_id, m.supplier_id, coalesce(s.available_stock, 0)::BIGINT AS available_stock,
         t.daily AS avg_daily_demand, coalesce(s.available_stock, 0) / t.daily AS days_of_cover,
         m.lead_time_days, coalesce(s.available_stock, 0) / t.daily < m.lead_time_days AS at_risk
  FROM (SELECT *, demand_7d::DOUBLE / least(7, datediff('day', (SELECT min(business_date) FROM ({_DEMAND_SQL})), business_date) + 1) AS daily
        FROM ({_TRAILING_SQL})) t LEFT JOIN ({_STOCK_SQL}) s USING (business_date, sku)
  JOIN ({_MASTER_SQL}) m ON m.sku = t.sku
  WHERE t.demand_7d > 0
"""
