"""Gold layer queries: full and incremental builds of the EUR fact table and the KPI tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import kpis
from retailflow.operators.joins import null_safe_equal
from retailflow.operators.merge import change_feed, plan_merge
from retailflow.plans import gold, kpi_tables, silver
from retailflow.plans.kpi_tables import STORE_MONTH
from retailflow.plans.sandbox import Sandbox
from retailflow.queries import inputs
from retailflow.runtime import run_concurrently, durable
from retailflow.schemas import FACT, SALE
from retailflow.settings import DEFAULT_RATES, MergePolicy, Rates
from retailflow.sources.cells import Months
from retailflow.sources.export import ExportReader
from retailflow.sources.tables import isin_null_safe

# Revised treasury exchange rates, in EUR per unit of each currency.
REVISED_RATES: Rates = {
    "EUR": Decimal("1"),
    "USD": Decimal("0.91"),
    "JPY": Decimal("0.0062"),
    "CHF": Decimal("1.04"),
}


def gold_sales_fact(spark: SparkSession, export_folder: str) -> DataFrame:
    """Build the fact table, adding the exchange rate, EUR amount and month to each sale."""
    sandbox = Sandbox(spark, export_folder)
    sandbox.put_fact_table()
    return sandbox.warehouse.fact.read().select(*FACT.names)


def gold_build_tables(spark: SparkSession, export_folder: str) -> DataFrame:
    """Build the fact table and the four KPI tables, and return the union of the KPI tables."""
    sandbox = Sandbox(spark, export_folder)
    gold.build(sandbox.warehouse, sandbox.booked_by_month())
    return kpi_tables.union_kpi_tables(sandbox.warehouse)


def gold_fact_merge(spark: SparkSession, export_folder: str) -> DataFrame:
    """Upsert new and corrected sales, converted to EUR, and return the updated fact table."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(
        sandbox.put_unified_and_fact_tables, sandbox.put_catalogue
    )
    _merge_feeds_into_fact(sandbox)
    return warehouse.fact.read().select(*FACT.names)


def kpi_revenue_monthly(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return monthly EUR revenue across all stores."""
    warehouse = Sandbox(spark, export_folder).warehouse
    kpi_tables.write_monthly_revenue(
        warehouse, inputs.booked_fact(spark, export_folder)
    )
    return warehouse.revenue_monthly.read().orderBy("year_month")


def kpi_revenue_store_monthly(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return EUR revenue by month and store."""
    warehouse = Sandbox(spark, export_folder).warehouse
    kpi_tables.write_store_revenue(warehouse, inputs.booked_fact(spark, export_folder))
    revenue_df = warehouse.revenue_store_monthly.read()
    return revenue_df.select(*STORE_MONTH, "revenue_eur").orderBy(*STORE_MONTH)


def kpi_products_by_quantity(spark: SparkSession, export_folder: str) -> DataFrame:
    """Rank all products by units sold."""
    table = Sandbox(spark, export_folder).warehouse.products_by_quantity
    totals_df = kpis.totals_by(inputs.booked_fact(spark, export_folder), "product_name")
    kpi_tables.write_ranking(table, totals_df, "total_quantity")
    return table.read().orderBy("rank_no")


def kpi_products_by_revenue(spark: SparkSession, export_folder: str) -> DataFrame:
    """Rank all products by EUR revenue."""
    table = Sandbox(spark, export_folder).warehouse.products_by_revenue
    totals_df = kpis.totals_by(inputs.booked_fact(spark, export_folder), "product_name")
    kpi_tables.write_ranking(table, totals_df, "revenue_eur")
    return table.read().orderBy("rank_no")


def kpi_refresh_touched_months(spark: SparkSession, export_folder: str) -> DataFrame:
    """Merge into the fact table and refresh store revenue for the affected months only."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.warehouse
    table = sandbox.warehouse.revenue_store_monthly

    def build_baseline_revenue() -> DataFrame:
        kpi_tables.write_store_revenue(
            warehouse, inputs.booked_fact(spark, export_folder)
        )
        return durable(table.read())

    before_df, *_ = run_concurrently(
        spark,
        build_baseline_revenue,
        sandbox.put_unified_and_fact_tables,
        sandbox.put_catalogue,
    )
    affected_months = _merge_feeds_into_fact(sandbox)
    kpi_tables.refresh_store_revenue(warehouse, affected_months)
    return (
        table.read()
        .withColumn("refreshed", isin_null_safe("year_month", affected_months))
        .alias("now")
        .join(
            before_df.alias("before"),
            null_safe_equal("now", "before", STORE_MONTH),
            "left",
        )
        .select(
            "now.year_month",
            "now.store_name",
            "now.revenue_eur",
            F.col("before.revenue_eur").alias("previous_eur"),
            "refreshed",
        )
    )


def kpi_products_from_changes(spark: SparkSession, export_folder: str) -> DataFrame:
    """Write product totals, then update them incrementally from a merge's change feed."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.warehouse
    fact_df = inputs.booked_fact(spark, export_folder)
    _, updates_df = run_concurrently(
        spark,
        lambda: kpi_tables.write_product_tallies(warehouse, fact_df),
        lambda: _new_lines(spark, export_folder),
    )
    changes = plan_merge(sandbox.export.sales(), updates_df, warehouse.settings.merge)
    kpi_tables.update_product_tallies(warehouse, change_feed(changes))
    return kpis.finalise_aggregates(warehouse.product_tallies.read())


def merge_preview(spark: SparkSession, export_folder: str) -> DataFrame:
    """Preview how merging the feeds would affect monthly store revenue, without writing tables."""
    sales_df = ExportReader(spark, export_folder).sales()
    updates_df = _new_lines(spark, export_folder)
    changes_df = change_feed(plan_merge(sales_df, updates_df, MergePolicy()))
    return kpis.summarise_change_feed(
        kpis.to_fact(changes_df, DEFAULT_RATES), *STORE_MONTH
    )


def fx_restatement(
    spark: SparkSession, export_folder: str, new_rates: Rates = REVISED_RATES
) -> DataFrame:
    """Restate the fact table at new exchange rates and return the impact by month and currency."""
    sandbox = Sandbox(spark, export_folder)
    sandbox.put_fact_table()
    fact_table = sandbox.warehouse.fact
    group_cols = ("year_month", "currency")
    before_df = durable(kpis.revenue_by(fact_table.read(), *group_cols))
    gold.restate(sandbox.reconfigured(rates=new_rates))
    return kpis.compare_totals(
        before_df, kpis.totals_by(fact_table.read(), *group_cols), group_cols
    )


def unmatched_rates(spark: SparkSession, export_folder: str) -> DataFrame:
    """Summarise sales excluded from EUR revenue because their currency has no exchange rate."""
    return kpis.summarise_unconverted_sales(
        inputs.booked_fact(spark, export_folder), DEFAULT_RATES
    )


def _merge_feeds_into_fact(sandbox: Sandbox) -> Months:
    """Merge the feeds into the silver and gold layers and return the affected months."""
    merge_id = silver.merge_feeds(sandbox.warehouse, sandbox.export.feeds())
    gold.run(sandbox.warehouse, with_kpis=False)
    return sandbox.warehouse.sales.months_since(merge_id - 1)


def _new_lines(spark: SparkSession, export_folder: str) -> DataFrame:
    return durable(inputs.translated_lines(spark, export_folder).select(*SALE.names))
