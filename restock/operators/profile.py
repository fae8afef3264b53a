"""Size profiles of the order and stock input, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.dates import order_file_date, stock_file_date
from restock.operators.demand import item_fields

DATE_KEY = "business_date"


def _lines_outer(pos_orders: DataFrame) -> DataFrame:
    """Every item line, plus one line-less row for orders without items, so order-level counts survive."""
    return (pos_orders
            .select(order_file_date(F.col("source_file")).alias(DATE_KEY), "order_id", "pos_id",
                    F.posexplode_outer(item_fields("sku", "quantity")).alias("_pos", "_item"))
            .where(F.col(DATE_KEY).isNotNull())
            .select(DATE_KEY, "order_id", "pos_id", "_pos", F.col("_item.sku").alias("sku"),
                    F.col("_item.quantity").alias("quantity")))


def input_profile(pos_orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Per business date, the order and stock input the replenishment job sees; 0 for a missing side."""
    orders = _lines_outer(pos_orders).groupBy(DATE_KEY).agg(
        F.count("_pos").alias("order_lines"),
        F.countDistinct("sku").alias("distinct_skus"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_demanded"),
        F.countDistinct("pos_id").alias("stores"))
    stocks = (stock.select(stock_file_date(F.col("source_file")).alias(DATE_KEY), "warehouse_id", "sku",
                           "quantity_on_hand")
              .where(F.col(DATE_KEY).isNotNull())
              .groupBy(DATE_KEY).agg(
                  F.count(F.lit(1)).alias("stock_records"),
                  F.countDistinct("sku").alias("stock_skus"),
                  F.coalesce(F.sum("quantity_on_hand"), F.lit(0)).cast("bigint").alias("units_in_stock"),
                  F.countDistinct("warehouse_id").alias("warehouses")))
    joined = orders.join(stocks, DATE_KEY, "full_outer")
    counts = ["order_lines", "distinct_skus", "units_demanded", "stores", "stock_records", "stock_skus",
              "units_in_stock", "warehouses"]
    return joined.select(DATE_KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def input_profile_approximate(pos_orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per business date, distinct SKUs, stores and orders estimated with HyperLogLog++ sketches.

    The sketches merge map-side, so no distinct values are shuffled; with the
    default 1% relative standard deviation the estimates stay well inside 5%.
    The item line count is exact.
    """
    return _lines_outer(pos_orders).groupBy(DATE_KEY).agg(
        F.approx_count_distinct("sku", relative_error).cast("double").alias("distinct_skus"),
        F.approx_count_distinct("pos_id", relative_error).cast("double").alias("stores"),
        F.approx_count_distinct("order_id", relative_error).cast("double").alias("orders"),
        F.count("_pos").alias("order_lines"))


# Reference SQL (DuckDB) stating what the profile queries return.
INPUT_PROFILE_SQL = r"""
  WITH o AS (SELECT try_cast(regexp_extract(source_file, '^pos_[^_/]+_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE)
                      AS business_date, * FROM pos_orders),
  lines AS (SELECT business_date, u.it.sku AS sku, u.it.quantity AS quantity FROM o, unnest(items) AS u(it)),
  od AS (SELECT business_date, count(DISTINCT pos_id) AS stores FROM o WHERE business_date IS NOT NULL GROUP BY 1),
  ld AS (SELECT business_date, count(*) AS order_lines, count(DISTINCT sku) AS distinct_skus,
                coalesce(sum(quantity), 0) AS units_demanded FROM lines WHERE business_date IS NOT NULL GROUP BY 1),
  s AS (SELECT try_cast(regexp_extract(source_file, '^wh_[^_/]+_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE)
                 AS business_date, * FROM stock),
  sd AS (SELECT business_date, count(*) AS stock_records, count(DISTINCT sku) AS stock_skus,
                coalesce(sum(quantity_on_hand), 0) AS units_in_stock, count(DISTINCT warehouse_id) AS warehouses
         FROM s WHERE business_date IS NOT NULL GROUP BY 1),
  d AS (SELECT business_date FROM od UNION SELECT business_date FROM sd)
  SELECT d.business_date, coalesce(order_lines, 0)::BIGINT AS order_lines,
         coalesce(distinct_skus, 0)::BIGINT AS distinct_skus, coalesce(units_demanded, 0)::BIGINT AS units_demanded,
         coalesce(stores, 0)::BIGINT AS stores, coalesce(stock_records, 0)::BIGINT AS stock_records,
         coalesce(stock_skus, 0)::BIGINT AS stock_skus, coalesce(units_in_stock, 0)::BIGINT AS units_in_stock,
         coalesce(warehouses, 0)::BIGINT AS warehouses
  FROM d LEFT JOIN od USING (business_date) LEFT JOIN ld USING (business_date) LEFT JOIN sd USING (business_date)
"""
