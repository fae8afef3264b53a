"""restock: retail replenishment on Spark.

Turns point-of-sale orders and warehouse stock snapshots, together with product,
supplier and ordering-rule master data, into supplier purchase orders, exception
alerts and run summaries. Every operator is a function from DataFrames to a
DataFrame built from native Spark expressions, so one plan serves one business
date or a whole backfill, on a laptop or a cluster.
"""

__version__ = "0.1.0"
