"""Silver-layer queries that build and upsert into the unified sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans import corrections, silver
from retailflow.plans.sandbox import Sandbox
from retailflow.plans.warehouse import Warehouse
from retailflow.schemas import SALE
from retailflow.settings import UNDATED_SALE_KEY, MergePolicy


def silver_unified_sales(spark: SparkSession, export_folder: str) -> DataFrame:
    """Run the initial load: cast, translate and deduplicate the three feeds into one table."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(sandbox.put_catalogue)
    silver.merge_feeds(warehouse, sandbox.export.feeds())
    return _read_unified_table(warehouse)


def silver_merge_sales(spark: SparkSession, export_folder: str) -> DataFrame:
    """Upsert the feeds into the existing sales and return the unified table."""
    return _read_unified_table(
        _build_merged_warehouse(spark, export_folder, MergePolicy())
    )


def silver_merge_null_safe(spark: SparkSession, export_folder: str) -> DataFrame:
    """Merge the same feeds twice without duplicating sales that have a null ID or date."""
    policy = MergePolicy(skip_known_keyless=True)
    return _read_unified_table(
        _build_merged_warehouse(spark, export_folder, policy, times=2)
    )


def silver_merge_redated(spark: SparkSession, export_folder: str) -> DataFrame:
    """Upsert on store and sale ID only, so a date correction updates the existing sale."""
    return _read_unified_table(
        _build_merged_warehouse(
            spark, export_folder, MergePolicy(keys=UNDATED_SALE_KEY)
        )
    )


def silver_change_feed(spark: SparkSession, export_folder: str) -> DataFrame:
    """Merge, then publish and return the change feed of inserts and update pre/post-images."""
    warehouse = _build_merged_warehouse(spark, export_folder, MergePolicy())
    silver.publish_changes(warehouse, start_after=warehouse.sales.last_merge() - 1)
    return warehouse.change_feed.read().drop("merge_id")


def quarantine_repair(spark: SparkSession, export_folder: str) -> DataFrame:
    """Recover quarantined rows that parse in their store's locale and return the unified table."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(sandbox.put_raw_tables, sandbox.put_catalogue)
    sandbox.prepare(
        lambda: silver.run(warehouse), lambda: silver.screen_feeds(warehouse)
    )
    corrections.repair_quarantined(warehouse)
    return _read_unified_table(warehouse)


def _build_merged_warehouse(
    spark: SparkSession, export_folder: str, policy: MergePolicy, times: int = 1
) -> Warehouse:
    sandbox = Sandbox(spark, export_folder, merge=policy)
    warehouse = sandbox.prepare(sandbox.put_unified_table, sandbox.put_catalogue)
    feeds = sandbox.export.feeds()
    for _ in range(times):
        silver.merge_feeds(warehouse, feeds)
    return warehouse


def _read_unified_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.sales.rows.read().select(*SALE.names)
