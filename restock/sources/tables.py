"""Typed access to the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Input tables and the columns each query may rely on.
TABLE_COLUMNS = {
    "pos_orders": ["source_file", "order_id", "pos_id", "timestamp", "items"],
    "stock": ["source_file", "warehouse_id", "date", "sku", "quantity_on_hand"],
    "products": ["product_id", "product_name", "category", "case_size", "price"],
    "suppliers": ["supplier_id", "supplier_name", "contact_email", "lead_time_days"],
    "replenishment_rules": ["rule_id", "product_id", "supplier_id", "moq", "safety_stock_level"],
    "pos_feed_files": ["path", "content", "modification_time"],
    "stock_feed_files": ["path", "content", "modification_time"],
    "feed_deliveries": ["delivery_id", "path", "content", "delivered_at"],
    "lake_files": ["path", "length", "modification_time"],
    "ingest_ledger": ["path", "processed_at", "status", "rows_read"],
    "run_log": ["run_id", "run_date", "attempt", "started_at", "finished_at", "status",
                "tasks_total", "tasks_succeeded"],
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table, with its documented columns in a fixed order."""
    df = spark.read.parquet(table_path(base, name))
    columns = TABLE_COLUMNS.get(name)
    return df.select(*columns) if columns else df


class Tables:
    """Lazily opened input tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
