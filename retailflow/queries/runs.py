"""End-to-end pipeline scenarios, from landing files to KPI tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.feed_audit import check_columns
from retailflow.operators.landing import inspect_lines
from retailflow.plans import bronze, corrections, kpi_tables, medallion, silver
from retailflow.plans.file_log import classify_landed_files
from retailflow.plans.sandbox import Sandbox
from retailflow.runtime import run_concurrently, durable
from retailflow.schemas import BUSINESS, FACT
from retailflow.sources.catalogue import write_catalogue


def medallion_first_run(spark: SparkSession, export_folder: str) -> DataFrame:
    """The first run, on an empty warehouse; returns the KPI tables stacked."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(sandbox.put_files, sandbox.put_catalogue)
    medallion.run(warehouse)
    return kpi_tables.union_kpi_tables(warehouse)


def medallion_scheduled_run(spark: SparkSession, export_folder: str) -> DataFrame:
    """Run on a populated warehouse, rerun with no new data, and return the KPI tables."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(
        sandbox.put_unified_and_fact_tables,
        sandbox.put_raw_tables,
        sandbox.put_files,
        sandbox.put_catalogue,
    )
    medallion.run(warehouse)
    medallion.run(warehouse)
    return kpi_tables.union_kpi_tables(warehouse)


def medallion_restart(spark: SparkSession, export_folder: str) -> DataFrame:
    """Simulate restarts before archiving and before gold, and return final row counts per store.

    Each attempt uses a new Warehouse instance, so it only sees state persisted in files and tables.
    """
    sandbox = Sandbox(spark, export_folder)
    first_warehouse = sandbox.prepare(sandbox.put_files, sandbox.put_catalogue)
    bronze.ingest_files(
        first_warehouse, classify_landed_files(first_warehouse).unread()
    )

    second_warehouse = sandbox.reconfigured()
    bronze.run(second_warehouse)
    silver.run(second_warehouse)

    third_warehouse = sandbox.reconfigured()
    medallion.run(third_warehouse)
    return medallion.status(third_warehouse)


def medallion_backlog(spark: SparkSession, export_folder: str) -> DataFrame:
    """Process the landing backlog in several loads across a restart and return the KPI tables.

    The file limit is just low enough that the store with the most valid files needs a second load.
    """
    sandbox = Sandbox(spark, export_folder)
    inspected = inspect_lines(sandbox.export.landed_lines(), sandbox.export.stores)
    valid_file_counts_df = (
        inspected.files.where("header_ok").groupBy("store_id").count()
    )
    file_counts, *_ = run_concurrently(
        spark, valid_file_counts_df.collect, sandbox.put_files, sandbox.put_catalogue
    )
    file_limit = max([1, *(count - 1 for _, count in file_counts)])
    bronze.run(sandbox.reconfigured(max_load_files=file_limit), max_loads=1)

    restarted_warehouse = sandbox.reconfigured(max_load_files=file_limit)
    medallion.run(restarted_warehouse)
    return kpi_tables.union_kpi_tables(restarted_warehouse)


def medallion_admit_recovered(spark: SparkSession, export_folder: str) -> DataFrame:
    """Load sales recovered from files with invalid headers exactly once and return the KPIs."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(sandbox.put_files, sandbox.put_catalogue)
    medallion.run(warehouse)
    for _ in range(2):
        bronze.admit_recovered(warehouse)
        medallion.run(warehouse)
    return kpi_tables.union_kpi_tables(warehouse)


def medallion_withdraw_files(
    spark: SparkSession, export_folder: str, suffix: str = "_fix.csv"
) -> DataFrame:
    """Roll back files whose names end in `suffix` across all layers and return the fact table."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(sandbox.put_raw_tables, sandbox.put_catalogue)
    medallion.run(warehouse)
    corrections.withdraw_files(warehouse, F.col("source_file").endswith(suffix))
    return warehouse.fact.read().select(*FACT.names)


def archive_rebuild_history(spark: SparkSession, export_folder: str) -> DataFrame:
    """Run twice, rebuild from the archive with the revised catalogue, and return both KPI sets."""
    sandbox = Sandbox(spark, export_folder)
    staging_dir = f"{sandbox.root}/outbox"
    revised_catalogue_path = f"{sandbox.root}/revised_catalogue.csv"
    paths, *_ = run_concurrently(
        spark,
        lambda: sandbox.write_files(sandbox.export.file_lines(), staging_dir),
        lambda: write_catalogue(
            sandbox.export.revised_catalogue(), revised_catalogue_path
        ),
        sandbox.put_catalogue,
    )
    for area in ("archive/", "landing/"):
        relative_paths = [
            path.removeprefix(area) for path in paths if path.startswith(area)
        ]
        sandbox.land(f"{staging_dir}/{area}", relative_paths)
        medallion.run(sandbox.warehouse)
    before_df = durable(kpi_tables.union_kpi_tables(sandbox.warehouse))

    medallion.rebuild(sandbox.reconfigured(catalogue_path=revised_catalogue_path))
    after_df = kpi_tables.union_kpi_tables(sandbox.reconfigured())
    return before_df.selectExpr("'before' AS stage", "*").union(
        after_df.selectExpr("'after'", "*")
    )


def archive_replay(spark: SparkSession, export_folder: str) -> DataFrame:
    """Restore the archive, rebuild all layers and return the union of the KPI tables."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(sandbox.put_files, sandbox.put_catalogue)
    medallion.replay(warehouse)
    return kpi_tables.union_kpi_tables(warehouse)


def silver_schema_check(spark: SparkSession, export_folder: str) -> DataFrame:
    """Run bronze and silver, then check that the stored table has the eleven business columns."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(sandbox.put_files, sandbox.put_catalogue)
    bronze.run(warehouse)
    silver.run(warehouse)
    return check_columns(warehouse.sales.rows.read(), BUSINESS)
