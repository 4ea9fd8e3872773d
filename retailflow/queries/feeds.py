"""Queries that harmonise and audit the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import feed_audit, history
from retailflow.operators.harmonise import split_valid_invalid
from retailflow.plans import silver
from retailflow.plans.sandbox import Sandbox
from retailflow.queries import inputs
from retailflow.schemas import SALE


def feed_harmonise(spark: SparkSession, export_folder: str) -> DataFrame:
    """Conform English and French feeds to one typed schema with amount, currency and geography."""
    return inputs.typed_lines(spark, export_folder).select(*SALE.names)


def feed_quarantine(spark: SparkSession, export_folder: str) -> DataFrame:
    """Write valid and invalid feed rows separately; return the quarantined rows with reasons."""
    sandbox = Sandbox(spark, export_folder)
    silver.screen_feeds(sandbox.warehouse, sandbox.export.feeds())
    return sandbox.warehouse.quarantined_rows.read()


def feed_fault_counts(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count missing or unparseable values per store and column to show which export to fix."""
    _, invalid_rows = split_valid_invalid(inputs.raw_rows(spark, export_folder))
    return feed_audit.count_validation_errors(invalid_rows)


def feed_profile(spark: SparkSession, export_folder: str) -> DataFrame:
    """Profile each feed column: null count, distinct count, max length and most frequent value."""
    return feed_audit.profile_columns(inputs.raw_rows(spark, export_folder))


def bronze_load_log(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count inserted rows and reloaded files for each load into a raw table."""
    return feed_audit.build_load_log(inputs.raw_rows(spark, export_folder))


def merge_key_conflicts(spark: SparkSession, export_folder: str) -> DataFrame:
    """Find sale keys that occur more than once, as exact duplicates or conflicting versions."""
    return feed_audit.find_key_conflicts(inputs.typed_lines(spark, export_folder))


def redated_sales(spark: SparkSession, export_folder: str) -> DataFrame:
    """Find sale ids reported under multiple dates, with the double-counted euro amount."""
    return feed_audit.find_redated_sale_ids(inputs.priced_lines(spark, export_folder))


def late_arrivals(spark: SparkSession, export_folder: str) -> DataFrame:
    """Compute each store's sale arrival lag in months to show when a month can be closed."""
    return feed_audit.compute_arrival_lags(inputs.typed_lines(spark, export_folder))


def layer_reconciliation(spark: SparkSession, export_folder: str) -> DataFrame:
    """Reconcile raw counts and euro totals with unified and superseded rows per store and month."""
    return feed_audit.reconcile_layers(inputs.priced_lines(spark, export_folder))


def sale_version_history(spark: SparkSession, export_folder: str) -> DataFrame:
    """Build each sale's version history with validity intervals (SCD Type 2)."""
    return history.build_sale_history(inputs.translated_lines(spark, export_folder))


def revenue_as_of(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return monthly revenue as of each past month end, showing restatements from late arrivals."""
    return history.revenue_at_month_ends(inputs.priced_lines(spark, export_folder))
