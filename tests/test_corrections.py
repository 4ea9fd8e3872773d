"""Tests for file recovery, withdrawals, repairs and rebuilds. All sales data is synthetic."""

import pytest
from pyspark.sql import functions as F

from retailflow import Warehouse
from retailflow.plans import bronze, corrections, medallion, silver
from retailflow.sources.export import ExportReader
from retailflow.sources.tables import Table
from tests import exports
from tests.support import format_rows


def revenue(deployment):
    """Return monthly revenue, read through the table name that consumers query."""
    namespace = deployment.settings.gold_namespace
    return format_rows(deployment.spark.table(f"{namespace}.kpi_revenue_monthly"))


def test_recovered_file_with_extra_column_is_counted_once_before_and_after_rebuild(
    deployment,
):
    header = ",".join(deployment.settings.store("paris").dialect.header)
    deployment.write(
        "landing/paris/a.csv", f"Carte,{header}\nvisa,,2024-01-05,Sac,Sacs,10,1\n"
    )
    deployment.write("landing/paris/b.csv", "x;y\n1;2\n")
    bronze.run(deployment.start())
    for _ in range(2):
        bronze.admit_recovered(deployment.start())
        medallion.run(deployment.start())
    assert revenue(deployment) == ["2024-01 10.00"]
    assert deployment.files("landing") == {"paris/b.csv"}

    medallion.rebuild(deployment.start())
    assert revenue(deployment) == ["2024-01 10.00"]


def test_rebuild_keeps_superseded_files_and_replay_reports_them(spark, deployment):
    deployment.land(
        "tokyo", "a.csv", "1,2024-01-05,Bag,Bags,1000,1", "2,2024-01-05,Bag,Bags,1,1"
    )
    deployment.land("tokyo", "z.csv", "2,2024-01-05,Bag,Bags,9000,1")
    bronze.run(deployment.start())
    deployment.land("tokyo", "a.csv", "2,2024-01-05,Bag,Bags,500,1")
    medallion.run(deployment.start())
    assert revenue(deployment) == ["2024-01 9.00"]

    deployment.write_catalogue("Bag,Bags,Cabas,Sacs")
    (superseded,) = medallion.rebuild(deployment.start())
    assert superseded.file.name == "a.csv" and revenue(deployment) == ["2024-01 9.00"]
    deployment.land("tokyo", "b.csv", "3,2024-02-05,Bag,Bags,1000,1")
    medallion.run(deployment.start())
    ranking_df = spark.table(
        f"{deployment.settings.gold_namespace}.kpi_products_by_revenue"
    )
    assert format_rows(ranking_df) == ["Cabas 15.00 1"]

    with pytest.raises(ValueError, match="has not been built"):
        medallion.serve(deployment.start(), "v2")
    (skipped,) = medallion.replay(
        Warehouse(spark, deployment.settings.generation("v2"))
    )
    assert skipped.file_name.startswith("superseded/")
    medallion.serve(deployment.start(), "v2")
    assert revenue(deployment) == ["2024-01 54.00", "2024-02 6.00"]


def test_withdrawal_survives_crash_and_rebuild(deployment, monkeypatch):
    deployment.change(publish_changes=True)
    null_key_line = ",2024-01-05,Sac,Sacs,1,1"
    unique_line = "2,2024-02-01,Vase,,5,1"
    deployment.land("paris", "a.csv", "1,2024-01-05,Sac,Sacs,10,1", null_key_line)
    deployment.land(
        "paris", "b.csv", "1,2024-01-05,Sac,Sacs,99,1", null_key_line, unique_line
    )
    medallion.run(deployment.start())

    def drop_partition_and_fail(table, df, vacated):
        partition_dir = deployment.folder / "warehouse/bronze/feed_paris/load_id=1"
        partition_dir.rename(deployment.folder / "lost")
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Table, "replace_partitions", drop_partition_and_fail)
        corrections.withdraw_files(deployment.start(), F.col("source_file") == "b.csv")
    warehouse = deployment.start()
    medallion.run(warehouse)

    assert revenue(deployment) == ["2024-01 11.00"]
    assert format_rows(warehouse.products_by_revenue.read()) == ["Sac 11.00 1"]
    assert format_rows(warehouse.withdrawn_rows.read(), "source_file") == ["b.csv"] * 3
    assert warehouse.change_feed.read().where("change_type = 'delete'").count() == 2
    files_before = deployment.files("warehouse")
    corrections.withdraw_files(warehouse, F.col("source_file") == "b.csv")
    assert deployment.files("warehouse") == files_before
    medallion.rebuild(warehouse)
    assert revenue(deployment) == ["2024-01 11.00"]
    assert (
        format_rows(deployment.start().withdrawn_rows.read(), "source_file")
        == ["b.csv"] * 3
    )


def test_withdrawal_restores_imported_sale(spark, deployment):
    export_dir = exports.write_export(
        deployment.folder, booked_sales=[exports.make_booked_sale()]
    )
    warehouse = deployment.start()
    silver.import_history(warehouse, ExportReader(spark, export_dir).sales())
    deployment.land("paris", "fix.csv", "1,2023-01-01,Sac,Sacs,99,1")
    bronze.run(warehouse)
    silver.run(warehouse)
    corrections.withdraw_files(warehouse, F.col("source_file") == "fix.csv")

    assert revenue(deployment) == ["2023-01 10.00"]
    with pytest.raises(ValueError, match="imported rows"):
        medallion.rebuild(warehouse)


def test_repair_releases_quarantined_rows_once_and_preserves_raw_rows(deployment):
    same_key_lines = ["1,03/15/2024,Bag,Bags,$12.50,2", "1,2024-03-15,Bag,Bags,1,1"]
    deployment.land(
        "new_york", "a.csv", *same_key_lines, *["2,15/03/2024,Bag,,$3,1"] * 2
    )
    warehouse = deployment.start()
    bronze.run(warehouse)
    for _ in range(2):
        corrections.repair_quarantined(warehouse)
        sales = format_rows(
            warehouse.sales.rows.read(), "sale_id", "sale_date", "unit_price"
        )
        assert sales == ["1 2024-03-15 12.50", "2 None 3.00", "2 None 3.00"]

    assert not warehouse.sales.months_since(warehouse.sales.last_merge() - 1)
    assert (
        format_rows(warehouse.quarantined_rows.read(), "reasons")
        == ["sale_date:unreadable"] * 2
    )
    accepted = format_rows(warehouse.accepted_rows.read(), "sale_date", "line_amount")
    assert accepted == ["2024-03-15 1.00", "2024-03-15 25.00"]
    raw_df = warehouse.raw[deployment.settings.store("new_york")].read()
    assert format_rows(raw_df, "unit_price") == ["$12.50", "$3", "$3", "1"]
