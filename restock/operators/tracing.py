"""Where figures come from: the files behind each reordered SKU, and orders that were delivered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.dates import order_file_date, stock_file_date
from restock.operators.demand import DATE_KEY, REPLENISHMENT_SQL, item_fields


def order_audit_trail(pos_orders: DataFrame, stock: DataFrame, repl: DataFrame) -> DataFrame:
    """The store and warehouse files of each reordered SKU and date, with their lines and units.

    Per date and SKU, the units of the order files add up to the demand and those of the stock files to the stock.
    Lines are summed by file before they meet the reorder lines, so best sellers and SKUs with several rules
    multiply nothing.
    """
    def by_file(rows: DataFrame, dataset: str, units: str) -> DataFrame:
        return (rows.where(F.col(DATE_KEY).isNotNull() & F.col("sku").isNotNull()).groupBy(DATE_KEY, "sku", "source_file")
                .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(units), F.lit(0)).cast("bigint").alias("units"))
                .select(DATE_KEY, "sku", "source_file", F.lit(dataset).alias("dataset"), "lines", "units"))

    sold = pos_orders.select(order_file_date(F.col("source_file")).alias(DATE_KEY), "source_file", F.inline(item_fields("sku", "quantity")))
    held = stock.select(stock_file_date(F.col("source_file")).alias(DATE_KEY), "source_file", "sku", "quantity_on_hand")
    reordered = repl.select(DATE_KEY, "sku").distinct()
    return by_file(sold, "orders", "quantity").union(by_file(held, "stock", "quantity_on_hand")).join(reordered, [DATE_KEY, "sku"], "left_semi")


def _units(items: Column) -> Column:
    """Units of an order's items with a SKU."""
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda total, i: total + F.when(i["sku"].isNotNull(), F.coalesce(i["quantity"], F.lit(0))).otherwise(0))


def repeated_orders(pos_orders: DataFrame) -> DataFrame:
    """Order ids under which the same items were delivered more than once, with the copies and units too many.

    Two deliveries are the same order when their items hold the same SKUs and quantities equally often, in any order.
    A fingerprint of the sorted items is grouped on instead of the items, so long orders cost no more than short ones.
    """
    items = F.array_sort(F.transform("items", lambda i: F.struct(i["sku"].alias("sku"), i["quantity"].alias("quantity"))))
    orders = (pos_orders.where(order_file_date(F.col("source_file")).isNotNull() & F.col("order_id").isNotNull() & (F.size("items") > 0))
              .select("order_id", "source_file", F.sha2(F.to_json(items, {"ignoreNullFields": "false"}), 256).alias("content"), _units(F.col("items")).alias("units")))
    same = (orders.groupBy("order_id", "content", "source_file").agg(F.count(F.lit(1)).alias("n"), F.first("units").alias("units"))
            .groupBy("order_id", "content").agg(F.sum("n").alias("n"), F.first("units").alias("units"), F.collect_set("source_file").alias("files"))
            .where("n > 1"))
    return same.groupBy("order_id").agg(
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_copies"), F.sum((F.col("n") - 1) * F.col("units")).cast("bigint").alias("extra_units"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("files")))).alias("source_files"))


# Reference SQL (DuckDB) stating what the queries return.
_DATED = r"try_cast(regexp_extract(source_file, '^{}_[^_/]+_(\d{{4}}-\d{{2}}-\d{{2}})\.{}$', 1) AS DATE)"

ORDER_AUDIT_TRAIL_SQL = f"""
  WITH f AS (
    SELECT {_DATED.format("pos", "json")} AS business_date, u.it.sku AS sku, source_file, 'orders' AS dataset, u.it.quantity AS units
    FROM pos_orders, unnest(items) AS u(it)
    UNION ALL SELECT {_DATED.format("wh", "csv")}, sku, source_file, 'stock', quantity_on_hand FROM stock)
  SELECT business_date, sku, source_file, dataset, count(*) AS lines, coalesce(sum(units), 0)::BIGINT AS units
  FROM f WHERE (business_date, sku) IN (SELECT (business_date, sku) FROM ({REPLENISHMENT_SQL})) GROUP BY ALL
"""

REPEATED_ORDERS_SQL = f"""
  WITH o AS (
    SELECT order_id, source_file, list_sort([{{'sku': i.sku, 'quantity': i.quantity}} for i in items]) AS content,
           coalesce(list_sum([CASE WHEN i.sku IS NOT NULL THEN i.quantity END for i in items]), 0) AS units
    FROM pos_orders WHERE {_DATED.format("pos", "json")} IS NOT NULL AND order_id IS NOT NULL AND len(items) > 0),
  s AS (SELECT order_id, content, count(*) AS n, any_value(units) AS units, list(DISTINCT source_file) AS files FROM o GROUP BY ALL HAVING count(*) > 1)
  SELECT order_id, sum(n - 1)::BIGINT AS extra_copies, sum((n - 1) * units)::BIGINT AS extra_units,
         list_sort(list_distinct(flatten(list(files)))) AS source_files
  FROM s GROUP BY order_id
"""
