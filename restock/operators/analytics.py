"""Analytical queries over the order, stock and master data.

Parameters such as a business date or a category default to values derived
from the data through scalar subqueries, so each query stays a single plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.dates import order_file_date, stock_file_date
from restock.operators.demand import item_fields
from restock.operators.ordering import top_within

DATE_KEY = "business_date"


def top_skus_by_demand(pos_orders: DataFrame, k: int = 10) -> DataFrame:
    """Per business date, the k SKUs with most units sold and how many stores sold them.

    Stores are told apart only for the SKUs that rank, so no task keeps every SKU's stores in memory.
    """
    lines = pos_orders.select(order_file_date(F.col("source_file")).alias(DATE_KEY), "pos_id",
                              F.inline(item_fields("sku", "quantity")))
    lines = lines.where(F.col(DATE_KEY).isNotNull() & F.col("sku").isNotNull())
    per_sku = lines.groupBy(DATE_KEY, "sku").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"))
    top = top_within(per_sku, [DATE_KEY], [F.col("total_quantity").desc(), F.col("sku").asc()], k)
    # There are k ranked SKUs a date at most.
    return (lines.select(DATE_KEY, "sku", "pos_id").join(F.broadcast(top), [DATE_KEY, "sku"])
            .groupBy(DATE_KEY, F.col("rank").cast("int").alias("rank"), "sku", "total_quantity").agg(F.countDistinct("pos_id").alias("store_count")))


def latest_stock_date(stock: DataFrame) -> Column:
    return stock.select(F.max(stock_file_date(F.col("source_file")))).scalar()


def stock_levels(stock: DataFrame, date: Column | str | None = None) -> DataFrame:
    """Stock snapshot rows of one business date (the date in the stock file's name).

    Without a date, the latest one in the stock files is used.
    """
    day = latest_stock_date(stock) if date is None else (F.lit(date).cast("date") if isinstance(date, str) else date)
    return (stock.select(stock_file_date(F.col("source_file")).alias(DATE_KEY), "warehouse_id", "sku",
                         "quantity_on_hand")
            .where(F.col(DATE_KEY) == day))


def demand_by_product(pos_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per business date, units sold per catalogue product; SKUs outside the catalogue drop out."""
    from restock.operators.demand import demand_by_sku
    catalogue = products.select(F.col("product_id").alias("sku"), "product_name", "category")
    return (demand_by_sku(pos_orders).join(catalogue, "sku", "inner")
            .select(DATE_KEY, "sku", "product_name", "category", F.col("total_demand").alias("demand")))


def master_counts(products: DataFrame, suppliers: DataFrame, rules: DataFrame) -> DataFrame:
    """One row with the size of each master table and the number of distinct categories."""
    product_stats = products.agg(F.count(F.lit(1)).alias("products"),
                                 F.countDistinct("category").alias("categories"))
    return product_stats.select(
        "products",
        suppliers.select(F.count(F.lit(1))).scalar().alias("suppliers"),
        rules.select(F.count(F.lit(1))).scalar().alias("rules"),
        "categories",
    )


def products_per_category(products: DataFrame) -> DataFrame:
    """Products per exact category value, null being its own group, plus a grand total row."""
    return (products.rollup("category")
            .agg(F.count(F.lit(1)).alias("product_count"), F.grouping("category").alias("_g"))
            .select((F.col("_g") == 1).alias("is_total"), "category", "product_count"))


def category_rule_profile(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Per category, products with rules and the mean safety stock and minimum order over rule rows."""
    r = rules.select(F.col("product_id").alias("_pid"), "moq", "safety_stock_level")
    return (products.join(r, products["product_id"] == r["_pid"], "inner")
            .groupBy("category")
            .agg(F.countDistinct("product_id").alias("product_count"),
                 F.avg("safety_stock_level").alias("avg_safety_stock"),
                 F.avg("moq").alias("avg_moq")))


def _product_rule_supplier(products: DataFrame, rules: DataFrame, suppliers: DataFrame, how: str) -> DataFrame:
    r = rules.select("rule_id", F.col("product_id").alias("_pid"), F.col("supplier_id").alias("_rule_supplier"),
                     "moq", "safety_stock_level")
    s = suppliers.select("supplier_id", "supplier_name", "contact_email", "lead_time_days")
    return (products.join(r, products["product_id"] == r["_pid"], how)
            .join(s, F.col("_rule_supplier") == s["supplier_id"], how))


def category_supplier_profile(products: DataFrame, rules: DataFrame, suppliers: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with most product-rule rows, their mean case size and distinct matched suppliers."""
    joined = _product_rule_supplier(products, rules, suppliers, "left")
    per_category = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("case_size").alias("avg_case_size"),
        F.countDistinct("supplier_id").alias("suppliers"))
    order = [F.col("row_count").desc(), F.col("category").asc_nulls_last()]
    # The ranking window runs over the k rows kept by the limit, never over the whole input.
    first = per_category.orderBy(*order).limit(k)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category",
                        "row_count", "avg_case_size", "suppliers")


def product_sourcing(products: DataFrame, rules: DataFrame, suppliers: DataFrame,
                     category: str | None = None) -> DataFrame:
    """Each product with the safety stock and supplier of each rule, optionally for one category."""
    p = products if category is None else products.where(F.col("category") == F.lit(category))
    return _product_rule_supplier(p, rules, suppliers, "inner").select(
        "product_id", "rule_id", "product_name", "category", "safety_stock_level", "supplier_id", "supplier_name")


def product_supplier_pairs(products: DataFrame, suppliers: DataFrame, k: int = 5) -> DataFrame:
    """The first k product and supplier combinations in (product_id, supplier_id) order.

    The first k pairs can only involve the k smallest products and the k
    smallest suppliers, so the k smallest suppliers are gathered into one
    bounded array (a scalar subquery) and paired with the k smallest products;
    the full product-by-supplier grid is never built.
    """
    first_suppliers = (suppliers.orderBy("supplier_id").limit(k)
                       .agg(F.collect_list(F.struct("supplier_id", "supplier_name", "lead_time_days"))
                            .alias("s")).select(F.array_sort("s")).scalar())
    pairs = (products.orderBy("product_id").limit(k)
             .select("product_id", "product_name", "category", F.explode(first_suppliers).alias("s")))
    return (pairs.select("product_id", F.col("s.supplier_id").alias("supplier_id"), "product_name", "category",
                         F.col("s.supplier_name").alias("supplier_name"),
                         F.col("s.lead_time_days").alias("lead_time_days"))
            .orderBy("product_id", "supplier_id").limit(k))


def products_per_supplier(products: DataFrame, rules: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Catalogue products each supplier is the rule supplier for; 0 when none."""
    known = rules.join(products.select(F.col("product_id").alias("_pid")),
                       rules["product_id"] == F.col("_pid"), "left_semi")
    counts = known.groupBy(F.col("supplier_id").alias("_sid")).agg(
        F.countDistinct("product_id").alias("_n"))
    return (suppliers.join(counts, suppliers["supplier_id"] == counts["_sid"], "left")
            .select("supplier_id", "supplier_name", "contact_email",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("product_count")))


def largest_category(products: DataFrame) -> Column:
    """Scalar subquery: the non-null category with most products, ties broken by name."""
    return (products.where(F.col("category").isNotNull()).groupBy("category").count()
            .orderBy(F.col("count").desc(), F.col("category").asc()).limit(1).select("category").scalar())


def category_terms(products: DataFrame, rules: DataFrame, suppliers: DataFrame,
                   category: Column | str | None = None) -> DataFrame:
    """Ordering terms of every product of one category and each of its rules.

    Without a category, the one with most products is used.
    """
    chosen = largest_category(products) if category is None else (
        F.lit(category) if isinstance(category, str) else category)
    p = products.where(F.col("category") == chosen)
    return _product_rule_supplier(p, rules, suppliers, "left").select(
        "product_id", "rule_id", "product_name", "moq", "case_size",
        F.col("_rule_supplier").alias("supplier_id"), "lead_time_days")


def dimension_preview(products: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the smallest product_id."""
    return products.orderBy("product_id").limit(k).select("product_id", "product_name", "category")


# Reference SQL (DuckDB) stating what the analytical queries return.
TOP_SKUS_BY_DEMAND_SQL = r"""
  SELECT business_date, rank, sku, total_quantity, store_count FROM (
    SELECT business_date, sku, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           count(DISTINCT pos_id) AS store_count,
           row_number() OVER (PARTITION BY business_date ORDER BY coalesce(sum(quantity), 0) DESC, sku)::INTEGER AS rank
    FROM (SELECT try_cast(regexp_extract(source_file, '^pos_[^_/]+_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE)
                   AS business_date, pos_id, u.it.sku AS sku, u.it.quantity AS quantity
          FROM pos_orders, unnest(items) AS u(it))
    WHERE business_date IS NOT NULL AND sku IS NOT NULL GROUP BY business_date, sku)
  WHERE rank <= 10
"""

STOCK_LEVELS_SQL = r"""
  WITH s AS (SELECT try_cast(regexp_extract(source_file, '^wh_[^_/]+_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE)
                      AS business_date, warehouse_id, sku, quantity_on_hand FROM stock)
  SELECT * FROM s WHERE business_date = (SELECT max(business_date) FROM s)
"""

DEMAND_BY_PRODUCT_SQL = r"""
  SELECT business_date, l.sku, p.product_name, p.category, coalesce(sum(quantity), 0)::BIGINT AS demand
  FROM (SELECT try_cast(regexp_extract(source_file, '^pos_[^_/]+_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE)
               AS business_date, u.it.sku AS sku, u.it.quantity AS quantity
        FROM pos_orders, unnest(items) AS u(it)) l
  JOIN products p ON p.product_id = l.sku
  WHERE business_date IS NOT NULL GROUP BY ALL
"""

MASTER_COUNTS_SQL = """
  SELECT (SELECT count(*) FROM products) AS products, (SELECT count(*) FROM suppliers) AS suppliers,
         (SELECT count(*) FROM replenishment_rules) AS rules,
         (SELECT count(DISTINCT category) FROM products) AS categories
"""

PRODUCTS_PER_CATEGORY_SQL = """
  SELECT false AS is_total, category, count(*) AS product_count FROM products GROUP BY category
  UNION ALL SELECT true, NULL, count(*) FROM products
"""

CATEGORY_RULE_PROFILE_SQL = """
  SELECT p.category, count(DISTINCT p.product_id) AS product_count, avg(r.safety_stock_level) AS avg_safety_stock,
         avg(r.moq) AS avg_moq
  FROM products p JOIN replenishment_rules r ON r.product_id = p.product_id GROUP BY p.category
"""

CATEGORY_SUPPLIER_PROFILE_SQL = """
  SELECT rank, category, row_count, avg_case_size, suppliers FROM (
    SELECT p.category, count(*) AS row_count, avg(p.case_size) AS avg_case_size,
           count(DISTINCT s.supplier_id) AS suppliers,
           row_number() OVER (ORDER BY count(*) DESC, p.category ASC NULLS LAST)::INTEGER AS rank
    FROM products p LEFT JOIN replenishment_rules r ON r.product_id = p.product_id
    LEFT JOIN suppliers s ON s.supplier_id = r.supplier_id GROUP BY p.category)
  WHERE rank <= 5
"""

PRODUCT_SOURCING_SQL = """
  SELECT p.product_id, r.rule_id, p.product_name, p.category, r.safety_stock_level, s.supplier_id, s.supplier_name
  FROM products p JOIN replenishment_rules r ON r.product_id = p.product_id
  JOIN suppliers s ON s.supplier_id = r.supplier_id
"""

PRODUCT_SUPPLIER_PAIRS_SQL = """
  SELECT p.product_id, s.supplier_id, p.product_name, p.category, s.supplier_name, s.lead_time_days
  FROM products p CROSS JOIN suppliers s ORDER BY p.product_id, s.supplier_id LIMIT 5
"""

PRODUCTS_PER_SUPPLIER_SQL = """
  SELECT s.supplier_id, s.supplier_name, s.contact_email,
         (SELECT count(DISTINCT r.product_id) FROM replenishment_rules r JOIN products p ON p.product_id = r.product_id
          WHERE r.supplier_id = s.supplier_id) AS product_count
  FROM suppliers s
"""

CATEGORY_TERMS_SQL = """
  WITH chosen AS (SELECT category FROM products WHERE category IS NOT NULL GROUP BY category
                  ORDER BY count(*) DESC, category LIMIT 1)
  SELECT p.product_id, r.rule_id, p.product_name, r.moq, p.case_size, r.supplier_id, s.lead_time_days
  FROM products p LEFT JOIN replenishment_rules r ON r.product_id = p.product_id
  LEFT JOIN suppliers s ON s.supplier_id = r.supplier_id
  WHERE p.category = (SELECT category FROM chosen)
"""

DIMENSION_PREVIEW_SQL = """
  SELECT product_id, product_name, category FROM products ORDER BY product_id LIMIT 5
"""
