"""End-to-end pipeline tests across multiple deliveries. All sales data is synthetic."""

from contextlib import suppress
from decimal import Decimal

import pytest

from retailflow import Warehouse
from retailflow.operators.feed_audit import check_columns
from retailflow.plans import bronze, gold, kpi_tables, medallion, silver
from retailflow.plans.french_views import create_views
from retailflow.schemas import BUSINESS, SALE
from retailflow.sources.cells import CellTable
from retailflow.sources.files import FileSystemClient
from retailflow.sources.tables import StagedOverwrite, Table
from tests.support import bag, format_rows

REVENUE_AFTER_FIRST_DELIVERY = ["2024-01 29.30", "2024-02 5.00", "None 1.00"]
REVENUE_AFTER_SECOND_DELIVERY = [
    "2024-01 47.90",
    "2024-02 5.00",
    "2024-03 6.00",
    "None 2.00",
]


def land_first_delivery(deployment):
    deployment.land("new_york", "jan.csv", "1,2024-01-05,Lamp,Home,10,1")
    sales = (
        "1,2024-01-05,Sac,Sacs,20,1",
        "2,2024-02-01,Sac,Sacs,5,1",
        "3,,Sac,Sacs,1,1",
    )
    deployment.land("paris", "jan.csv", *sales)


def land_second_delivery(deployment):
    """Land a correction that replaces a product, a new month, and a resent row with a null key."""
    deployment.land("new_york", "fix.csv", "1,2024-01-05,Bag,Bags,10,3")
    deployment.land("paris", "mar.csv", "3,,Sac,Sacs,1,1", "too,short")
    deployment.land("tokyo", "mar.csv", "1,2024-03-01,Fan,Home,1000,1")


def assert_holds_both_deliveries(warehouse):
    assert (
        format_rows(warehouse.revenue_monthly.read()) == REVENUE_AFTER_SECOND_DELIVERY
    )
    assert format_rows(warehouse.products_by_revenue.read()) == [
        "Fan 6.00 2",
        "Sac 54.90 1",
    ]
    assert format_rows(warehouse.products_by_quantity.read()) == ["Fan 1 2", "Sac 7 1"]
    assert bag(warehouse.fact.read(), *SALE.names) == bag(
        warehouse.sales.rows.read(), *SALE.names
    )
    assert warehouse.rejected_lines.read().count() == 1
    assert format_rows(medallion.status(warehouse)) == [
        "new_york 2 1 1 27.90 0",
        "paris 4 4 4 27.00 0",
        "tokyo 1 1 1 6.00 0",
    ]


@pytest.fixture
def running(deployment):
    """Return a deployment that has completed its first run."""
    land_first_delivery(deployment)
    medallion.run(deployment.start())
    return deployment


def test_rerun_is_incremental_and_is_a_noop_without_new_data(running):
    files_before = running.files("warehouse", "*.parquet")
    land_second_delivery(running)
    medallion.run(running.start())
    assert_holds_both_deliveries(running.start())
    files_after = running.files("warehouse")
    assert {
        path for path in files_before if "year_month=2024-02" in path
    } <= files_after

    medallion.run(running.start())
    assert running.files("warehouse") == files_after


class SimulatedCrash(Exception):
    pass


def test_crash_after_each_write_causes_no_data_loss_or_duplicates(running, monkeypatch):
    crash_points = set()

    def crash_once_after(cls, method_name, get_target):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            result = original(self, *args, **kwargs)
            crash_point = (method_name, get_target(self, *args))
            if crash_point[1] and crash_point not in crash_points:
                crash_points.add(crash_point)
                raise SimulatedCrash
            return result

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("add_partition", "append", "replace", "replace_partitions"):
        crash_once_after(Table, method_name, lambda table, *_: table.name)
    crash_once_after(CellTable, "replace_months", lambda table, *_: table.name)
    crash_once_after(StagedOverwrite, "of", lambda *_: "draft")
    crash_once_after(
        FileSystemClient, "_rename", lambda _, source, target: source.endswith(".csv")
    )

    land_second_delivery(running)
    for _ in range(30):
        with suppress(SimulatedCrash):
            medallion.run(running.start())
    assert len(crash_points) >= 17
    assert_holds_both_deliveries(running.start())


def test_overwrite_recovers_from_crash_between_delete_and_rename(running, monkeypatch):
    def remove_partition_and_crash(table, *_):
        partition_dir = (
            running.folder / "warehouse/silver/unified_sales/year_month=2024-01"
        )
        partition_dir.rename(running.folder / "lost")
        raise SimulatedCrash

    land_second_delivery(running)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "replace_partitions", remove_partition_and_crash)
        medallion.run(running.start())

    medallion.run(running.start())
    assert_holds_both_deliveries(running.start())


def test_only_merged_fact_rows_get_a_new_build_time(running):
    ((first_built_at,),) = (
        running.start().fact.read().select("built_at").distinct().collect()
    )
    land_second_delivery(running)
    medallion.run(running.start())

    fact_df = running.start().fact.read()
    assert fact_df.where(fact_df.built_at == first_built_at).count() == 3
    rebuilt_rows = format_rows(
        fact_df.where(fact_df.built_at > first_built_at), "source_file"
    )
    assert rebuilt_rows == ["fix.csv", "mar.csv", "mar.csv"]


def test_tables_dropped_from_catalog_are_reregistered_from_files(spark, running):
    settings = running.settings
    for namespace in (
        settings.bronze_namespace,
        settings.silver_namespace,
        settings.gold_namespace,
    ):
        for table in spark.catalog.listTables(namespace):
            spark.sql(f"DROP TABLE {namespace}.{table.name}")

    medallion.run(running.start())
    assert (
        format_rows(spark.table(f"{settings.gold_namespace}.kpi_revenue_monthly"))
        == REVENUE_AFTER_FIRST_DELIVERY
    )
    land_second_delivery(running)
    medallion.run(running.start())
    assert_holds_both_deliveries(running.start())


def test_exchange_rate_change_restates_history(running):
    running.change(rates={"EUR": Decimal(1), "USD": Decimal("0.5")})
    gold.run(running.start())
    assert format_rows(running.start().revenue_monthly.read()) == [
        "2024-01 25.00",
        *REVENUE_AFTER_FIRST_DELIVERY[1:],
    ]


def test_catalogue_update_propagates_to_null_key_sales_and_rankings(deployment):
    sales = (
        "1,2024-01-05,Bag,Bags,10,1",
        "2,2024-01-05,Lamp,Home,10,2",
        ",,Lamp,Home,10,4",
    )
    deployment.land("tokyo", "a.csv", *sales)
    medallion.run(deployment.start())
    deployment.write_catalogue("Lamp,Home,Lampe,Maison")
    warehouse = deployment.start()
    silver.relabel(warehouse)
    gold.run(warehouse)

    assert format_rows(warehouse.products_by_quantity.read()) == [
        "Bag 1 2",
        "Lampe 6 1",
    ]


def test_replay_reloads_all_data_and_preserves_existing_tables(spark, running):
    with pytest.raises(ValueError, match="empty warehouse"):
        medallion.replay(running.start())
    new_warehouse = Warehouse(spark, running.settings.generation("v2"))
    medallion.replay(new_warehouse)

    assert (
        format_rows(new_warehouse.revenue_monthly.read())
        == REVENUE_AFTER_FIRST_DELIVERY
    )
    assert bag(kpi_tables.union_kpi_tables(new_warehouse)) == bag(
        kpi_tables.union_kpi_tables(running.start())
    )
    assert running.files("archive") == {"new_york/jan.csv", "paris/jan.csv"}


def test_compaction_leaves_one_file_per_month_and_allows_later_upserts(running):
    land_second_delivery(running)
    medallion.run(running.start())
    medallion.compact(running.start())

    for table in ("silver/unified_sales", "gold/sales_fact"):
        assert len(running.files(f"warehouse/{table}", "*.parquet")) == len(
            REVENUE_AFTER_SECOND_DELIVERY
        )
    assert_holds_both_deliveries(running.start())
    running.land("paris", "late.csv", "2,2024-02-01,Sac,Sacs,7,1")
    medallion.run(running.start())
    assert "2024-02 7.00" in format_rows(running.start().revenue_monthly.read())


def test_french_reports_run_on_the_views(spark, running):
    assert len(create_views(running.start())) == 9
    namespace = running.settings.gold_namespace
    monthly_df = spark.sql(
        f"SELECT Annee_Mois, CA_EUR FROM {namespace}.kpi_ca_global_mensuel"
    )
    assert format_rows(monthly_df) == REVENUE_AFTER_FIRST_DELIVERY
    fact_view = f"{namespace}.ventes_gold_fact"
    category_sql = f"SELECT `Catégorie`, sum(`Quantité`), sum(Montant_EUR) FROM {fact_view} GROUP BY 1"
    assert format_rows(spark.sql(category_sql)) == ["Home 1 9.30", "Sacs 3 26.00"]


def test_refuses_to_write_to_table_not_owned_by_warehouse(spark, deployment):
    namespace = deployment.settings.bronze_namespace
    spark.sql(f"CREATE NAMESPACE {namespace}")
    spark.sql(f"CREATE TABLE {namespace}.feed_new_york (x int) USING parquet")
    with pytest.raises(ValueError, match="belongs to something else"):
        bronze.run(deployment.start())


def test_schema_errors_list_missing_columns(deployment):
    incomplete_df = deployment.start().sales.rows.read().drop("city", "currency")
    with pytest.raises(ValueError, match="missing: currency, city"):
        check_columns(incomplete_df, BUSINESS)

    deployment.write(
        "catalogue.csv", "Nom_Produit_Anglais,Nom_Produit_Francais\nBag,Sac\n"
    )
    with pytest.raises(ValueError, match="Catégorie_Anglais, Catégorie_Francais"):
        silver.load_lookup(deployment.start())
