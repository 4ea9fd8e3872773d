"""Sketches, samples and models on booked sales. They guarantee bounds rather than exact results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retailflow.functions.dates import year_month
from retailflow.operators import anomalies, forecast, sales_audit, seasons, sketches
from retailflow.queries.inputs import booked_fact
from retailflow.sources.export import ExportReader

AUDITED_COLUMNS = (
    "sale_id",
    "sale_date",
    "product_name",
    "unit_price",
    "quantity",
    "source_file",
)
HOLDOUT_START_MONTH = date(2023, 10, 1)


def approx_distinct_counts(spark: SparkSession, export_folder: str) -> DataFrame:
    """Estimate distinct sale and product counts per store by month, by year and overall."""
    return sketches.distinct_counts(ExportReader(spark, export_folder).sales())


def approx_amount_quantiles(spark: SparkSession, export_folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of euro sale amounts per store and month."""
    return sketches.amount_quantiles(booked_fact(spark, export_folder))


def approx_frequent_products(spark: SparkSession, export_folder: str) -> DataFrame:
    """Find products that make up at least 1% of a store's lines, with estimated counts."""
    return sketches.frequent_products(ExportReader(spark, export_folder).sales())


def audit_sample(
    spark: SparkSession, export_folder: str, size: int = 25, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample, stratified by store and month, to audit against source files."""
    sales = (
        ExportReader(spark, export_folder)
        .sales()
        .select("store_name", year_month(), *AUDITED_COLUMNS)
    )
    return sales_audit.stratified_sample(
        sales, ["store_name", "year_month"], size, seed
    )


def demand_forecast(
    spark: SparkSession, export_folder: str, first_month: date = HOLDOUT_START_MONTH
) -> DataFrame:
    """Return forecast and actual monthly units per store and category for one quarter."""
    return forecast.forecast_demand(
        ExportReader(spark, export_folder).sales(), first_month
    )


def product_season_clusters(spark: SparkSession, export_folder: str) -> DataFrame:
    """Group products into four clusters by sales seasonality."""
    return seasons.cluster_by_seasonality(ExportReader(spark, export_folder).sales())


def revenue_anomaly_days(spark: SparkSession, export_folder: str) -> DataFrame:
    """Detect days with anomalous revenue or traffic per store and classify the likely cause."""
    return anomalies.detect_anomalous_days(ExportReader(spark, export_folder).sales())
