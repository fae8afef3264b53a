"""SKUs that the catalogue lacks, and the catalogue SKUs they were probably meant to be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def comparable(sku: Column) -> Column:
    """A SKU without outer spaces and with A-Z as a-z, for comparison only."""
    return F.translate(F.trim(sku), UPPER, LOWER)


def shortened(text: Column, most: int) -> Column:
    """Hashes of a text and of all that deleting up to ``most`` of its characters leaves.

    Two texts within ``most`` edits of each other share one of these at least.
    """
    def without_one(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(t)),
                           lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    level = every = F.array(text)
    for _ in range(most):
        level = F.array_distinct(F.flatten(F.transform(F.filter(level, lambda t: F.length(t) > 0), without_one)))
        every = F.concat(every, level)
    return F.array_distinct(F.transform(every, lambda t: F.xxhash64(t)))


def unknown_skus(pos_orders: DataFrame, stock: DataFrame, products: DataFrame) -> DataFrame:
    """Each SKU of orders or stock that is no product_id, with its order lines, units and stock rows."""
    none = F.lit(0).cast("bigint")
    sold = (pos_orders.select(F.inline(F.arrays_zip(F.col("items.sku").alias("sku"), F.col("items.quantity").alias("quantity"))))
            .groupBy("sku").agg(F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").alias("order_units"), none.alias("stock_rows")))
    held = stock.groupBy("sku").agg(none.alias("order_lines"), none.alias("order_units"), F.count(F.lit(1)).alias("stock_rows"))
    return (sold.union(held).where("sku IS NOT NULL").join(products.select(F.col("product_id").alias("sku")), "sku", "left_anti")
            .groupBy("sku").agg(*[F.coalesce(F.sum(c), none).alias(c) for c in ("order_lines", "order_units", "stock_rows")]))


def unknown_sku_matches(pos_orders: DataFrame, stock: DataFrame, products: DataFrame, greatest_distance: int = 2) -> DataFrame:
    """The catalogue SKUs nearest to each unknown one, all ties included, up to ``greatest_distance`` edits away.

    Case and outer spaces do not count as edits. An unknown SKU without such a product has one row with nulls.
    Distances are tried from 0 up, each only for SKUs without a match so far. Texts meet by what is left of them
    after deletions, so no SKU is compared with the whole catalogue. Those longer than any product_id and
    ``greatest_distance`` more cannot match and are not taken apart.
    """
    checkpoint_dir(pos_orders.sparkSession)
    unknown = unknown_skus(pos_orders, stock, products).checkpoint()
    known = products.where("product_id IS NOT NULL").select("product_id", comparable(F.col("product_id")).alias("known")).distinct()
    longest = known.select(F.max(F.length("known"))).scalar()
    open_skus = unknown.select("sku", comparable(F.col("sku")).alias("text")).where(F.length("text") <= longest + greatest_distance)
    matches = None
    for distance in range(greatest_distance + 1):
        if distance == 0:
            found = open_skus.join(known, F.col("text") == F.col("known"))
        else:
            found = (open_skus.withColumn("part", F.explode(shortened(F.col("text"), distance)))
                     .join(known.withColumn("part", F.explode(shortened(F.col("known"), distance))), "part")
                     .where(F.levenshtein("text", "known") == distance))
        found = found.select("sku", "product_id", F.lit(distance).alias("distance")).distinct().checkpoint()
        matches = found if matches is None else matches.union(found)
        open_skus = open_skus.join(found, "sku", "left_anti")
    return unknown.join(matches, "sku", "left").select("sku", "product_id", "distance", "order_lines", "order_units", "stock_rows")


# Reference SQL (DuckDB): every unknown SKU is held against every product.
UNKNOWN_SKU_MATCHES_SQL = f"""
  WITH seen AS (
    SELECT i.sku, 1 AS l, coalesce(i.quantity, 0) AS u, 0 AS s FROM (SELECT unnest(items) AS i FROM pos_orders)
    UNION ALL SELECT sku, 0, 0, 1 FROM stock),
  unknown AS (
    SELECT sku, sum(l)::BIGINT AS order_lines, sum(u)::BIGINT AS order_units, sum(s)::BIGINT AS stock_rows
    FROM seen WHERE sku IS NOT NULL AND sku NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 1),
  pairs AS (
    SELECT DISTINCT sku, product_id, levenshtein(translate(trim(sku, ' '), '{UPPER}', '{LOWER}'),
                                                 translate(trim(product_id, ' '), '{UPPER}', '{LOWER}'))::INTEGER AS distance
    FROM unknown, products WHERE product_id IS NOT NULL),
  nearest AS (SELECT * FROM pairs WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY sku))
  SELECT sku, product_id, distance, order_lines, order_units, stock_rows FROM unknown LEFT JOIN nearest USING (sku)
"""
