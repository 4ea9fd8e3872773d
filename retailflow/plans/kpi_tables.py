"""Full rebuild and incremental refresh of the four KPI tables derived from the fact table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators import kpis
from retailflow.plans.warehouse import Warehouse
from retailflow.runtime import run_concurrently, durable
from retailflow.sources.cells import Months
from retailflow.sources.tables import Table

STORE_MONTH = ("year_month", "store_name")
STACKED_COLUMNS = ("kpi", *STORE_MONTH, "product_name", "revenue_eur", "total_quantity")
MONTH_WRITERS = 8


def rebuild(warehouse: Warehouse) -> None:
    """Rebuild all four KPI tables using two column-pruned scans of the fact table."""
    fact = warehouse.fact.read()
    _compute_kpis(
        warehouse,
        partial(write_store_revenue, warehouse, fact),
        partial(write_product_tallies, warehouse, fact),
    )


def refresh(warehouse: Warehouse, months: Months, feed: DataFrame) -> None:
    """Refresh the KPIs from the affected months and a change feed. The result matches `rebuild`."""
    _compute_kpis(
        warehouse,
        partial(refresh_store_revenue, warehouse, months),
        partial(update_product_tallies, warehouse, feed),
    )


def union_kpi_tables(warehouse: Warehouse) -> DataFrame:
    """Union the four tables with a `kpi` discriminator column. Missing columns are null."""
    tables = {
        "revenue_monthly": warehouse.revenue_monthly,
        "revenue_store_monthly": warehouse.revenue_store_monthly,
        "products_by_revenue": warehouse.products_by_revenue,
        "products_by_quantity": warehouse.products_by_quantity,
    }
    kpi_dfs = [
        table.read().withColumn("kpi", F.lit(name)) for name, table in tables.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), kpi_dfs
    )
    return combined_df.select(*STACKED_COLUMNS)


def write_monthly_revenue(warehouse: Warehouse, fact: DataFrame) -> None:
    """Overwrite the monthly revenue table."""
    warehouse.revenue_monthly.replace(kpis.revenue_by(fact, "year_month"))


def write_store_revenue(warehouse: Warehouse, fact: DataFrame) -> None:
    """Overwrite the monthly store revenue table."""
    table = warehouse.revenue_store_monthly
    replace_months(table, kpis.revenue_by(fact, *STORE_MONTH), table.partitions())


def refresh_store_revenue(warehouse: Warehouse, months: Months) -> None:
    """Recompute store revenue for `months`, leaving other partitions untouched."""
    revenue_df = kpis.revenue_by(warehouse.fact.read_partitions(months), *STORE_MONTH)
    replace_months(warehouse.revenue_store_monthly, revenue_df, months)


def replace_months(table: Table, totals: DataFrame, months: Months) -> None:
    """Overwrite the `months` partitions with `totals`, writing the many small files in parallel."""
    stale_partitions = {(month,) for month in months & table.partitions()}
    totals = durable(totals) if stale_partitions else totals
    table.replace_partitions(
        totals.repartition(MONTH_WRITERS, "year_month"), stale_partitions
    )


def write_product_tallies(warehouse: Warehouse, fact: DataFrame) -> None:
    """Overwrite the per-product partial aggregates used by both rankings."""
    warehouse.product_tallies.replace(
        kpis.compute_partial_aggregates(fact, "product_name")
    )


def update_product_tallies(warehouse: Warehouse, feed: DataFrame) -> None:
    """Apply a change feed to the product aggregates, adding new values and subtracting old ones."""
    delta_df = kpis.compute_partial_aggregates(
        kpis.to_fact(feed, warehouse.settings.rates), "product_name"
    )
    aggregates_df = warehouse.product_tallies.read().unionByName(delta_df)
    warehouse.product_tallies.replace(
        durable(kpis.merge_partial_aggregates(aggregates_df, "product_name"))
    )


def write_ranking(table: Table, totals: DataFrame, measure: str) -> None:
    """Overwrite `table` with all products ranked by `measure`."""
    table.replace(kpis.rank_products(totals, measure))


def _compute_kpis(
    warehouse: Warehouse,
    aggregate_stores: Callable[[], None],
    aggregate_products: Callable[[], None],
) -> None:
    """Run the store and product aggregations concurrently, each followed by its downstream KPIs."""

    def write_revenue_kpis() -> None:
        aggregate_stores()
        store_revenue_df = warehouse.revenue_store_monthly.read()
        write_monthly_revenue(
            warehouse, store_revenue_df.withColumnRenamed("revenue_eur", "amount_eur")
        )

    def write_product_rankings() -> None:
        aggregate_products()
        totals = kpis.finalise_aggregates(warehouse.product_tallies.read())
        run_concurrently(
            warehouse.spark,
            partial(
                write_ranking, warehouse.products_by_quantity, totals, "total_quantity"
            ),
            partial(
                write_ranking, warehouse.products_by_revenue, totals, "revenue_eur"
            ),
        )

    run_concurrently(warehouse.spark, write_revenue_kpis, write_product_rankings)
