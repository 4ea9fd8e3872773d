"""Exact reports on booked sales: audits, rankings, trends and pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import kpis, pricing, sales_audit, trends
from retailflow.queries.inputs import booked_fact, typed_lines
from retailflow.settings import DEFAULT_STORES
from retailflow.sources.export import ExportReader


def missing_sale_days(spark: SparkSession, export_folder: str) -> DataFrame:
    """Find date ranges with no sales per store, which indicate closures or missing files."""
    booked_dates_df = (
        ExportReader(spark, export_folder).sales().select("store_id", "sale_date")
    )
    feed_dates_df = typed_lines(spark, export_folder).select("store_id", "sale_date")
    return sales_audit.find_inactive_periods(booked_dates_df.unionByName(feed_dates_df))


def sale_id_gaps(spark: SparkSession, export_folder: str) -> DataFrame:
    """Find gaps in each store's sale ID sequence, which suggest voided or lost records."""
    return sales_audit.find_sale_id_gaps(ExportReader(spark, export_folder).sales())


def price_outliers(spark: SparkSession, export_folder: str) -> DataFrame:
    """Find sales priced at least 10x above or below the median, e.g. from a misplaced decimal."""
    return sales_audit.find_price_outliers(ExportReader(spark, export_folder).sales())


def top_products(spark: SparkSession, export_folder: str, size: int = 10) -> DataFrame:
    """Return the all-time top products by revenue and by quantity, without a full ranking."""
    totals_df = kpis.totals_by(booked_fact(spark, export_folder), "product_name")
    return kpis.get_top_products(totals_df, size)


def top_products_store_month(
    spark: SparkSession, export_folder: str, size: int = 10
) -> DataFrame:
    """Return the top products per store and month, by revenue and by quantity."""
    group_cols = ("store_name", "year_month")
    dated_sales_df = booked_fact(spark, export_folder).where("sale_date IS NOT NULL")
    return kpis.get_top_products(
        kpis.totals_by(dated_sales_df, *group_cols, "product_name"), size, group_cols
    )


def revenue_cube(spark: SparkSession, export_folder: str) -> DataFrame:
    """Build a cube of revenue, quantity and distinct products by country, category and month."""
    return trends.revenue_cube(booked_fact(spark, export_folder))


def revenue_growth(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return monthly store revenue with MoM growth, YoY growth and the year-to-date total."""
    return trends.monthly_growth(booked_fact(spark, export_folder))


def daily_revenue_trend(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return gap-filled daily revenue per store with rolling 7-day and 28-day totals."""
    return trends.daily_trend(booked_fact(spark, export_folder))


def price_volume_bridge(spark: SparkSession, export_folder: str) -> DataFrame:
    """Break down each store's yearly revenue change by volume, price, and new and lost products."""
    return trends.price_volume_bridge(booked_fact(spark, export_folder))


def product_abc_classes(spark: SparkSession, export_folder: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return pricing.assign_abc_classes(booked_fact(spark, export_folder))


def product_price_by_store(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the average EUR selling price per product and year, pivoted by store."""
    store_ids = [store.store_id for store in DEFAULT_STORES]
    return pricing.pivot_prices_by_store(booked_fact(spark, export_folder), store_ids)


def price_elasticity(spark: SparkSession, export_folder: str) -> DataFrame:
    """Estimate the price elasticity of monthly product demand for each category."""
    return pricing.estimate_price_elasticity(ExportReader(spark, export_folder).sales())
