"""Queries that replay an export through the streaming jobs.

All rows in the export arrive as files in two batches, regardless of event time, so corrections
can arrive before the records they correct. The stream is stopped and restarted between
batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.dates import month_index
from retailflow.plans import silver
from retailflow.plans.sandbox import Sandbox
from retailflow.plans.warehouse import Warehouse
from retailflow.queries.landing import read_raw_records
from retailflow.runtime import run_concurrently
from retailflow.schemas import SALE
from retailflow.sources.tables import Table
from retailflow.streaming import layers, live

NUM_BATCHES = 2


def stream_bronze_ingest(spark: SparkSession, export_folder: str) -> DataFrame:
    """Ingest files on arrival, exactly once across a restart, and return the raw tables."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.warehouse
    staging_dir = f"{sandbox.root}/outbox"
    paths = sandbox.write_files(sandbox.export.landed_lines(), staging_dir)
    for batch_index in range(NUM_BATCHES):
        batch_paths = paths[batch_index::NUM_BATCHES]
        moves = {
            f"{staging_dir}/{path}": f"{sandbox.files_root}/{path}"
            for path in batch_paths
        }
        warehouse.files.move_all(moves)
        layers.start_bronze(warehouse).awaitTermination()
    return read_raw_records(warehouse)


def stream_silver_merge(spark: SparkSession, export_folder: str) -> DataFrame:
    """Upsert the raw streams into the unified table and return that table."""
    sandbox = Sandbox(spark, export_folder)
    sandbox.put_catalogue()
    warehouse = _run_stream_in_batches(sandbox, _raw_rows(sandbox), layers.start_silver)
    return warehouse.sales.rows.read().select(*SALE.names)


def stream_kpi_store_monthly(spark: SparkSession, export_folder: str) -> DataFrame:
    """Stream monthly revenue per store, with corrections replacing previously counted amounts."""
    sandbox = Sandbox(spark, export_folder)
    table = _run_stream_in_batches(
        sandbox, _raw_rows(sandbox), live.start_store_revenue
    ).live_store_monthly
    return table.read().select("year_month", "store_name", "line_count", "revenue_eur")


def stream_load_monitor(spark: SparkSession, export_folder: str) -> DataFrame:
    """Stream data quality metrics for incoming raw rows by store and load date."""
    sandbox = Sandbox(spark, export_folder)
    sandbox.put_catalogue()
    return _run_stream_in_batches(
        sandbox, _raw_rows(sandbox), live.start_load_monitor
    ).live_load_quality.read()


def stream_top_products(spark: SparkSession, export_folder: str) -> DataFrame:
    """Stream the top ten products by revenue and by quantity."""
    return _run_unified_stream(
        spark, export_folder, live.start_top_products
    ).live_top_products.read()


def stream_revenue_windows(spark: SparkSession, export_folder: str) -> DataFrame:
    """Stream revenue per store and category over four-week windows that slide weekly."""
    warehouse = _run_unified_stream(spark, export_folder, live.start_revenue_windows)
    return warehouse.live_revenue_windows.read()


def _raw_rows(sandbox: Sandbox) -> dict[Table, DataFrame]:
    return {
        sandbox.warehouse.raw[store]: feed_df.withColumn(
            "store_id", F.lit(store.store_id)
        )
        for store, feed_df in sandbox.export.feeds().items()
    }


def _run_unified_stream(
    spark: SparkSession,
    export_folder: str,
    start: Callable[[Warehouse], StreamingQuery],
) -> Warehouse:
    """Load booked sales into the unified table in batches of alternate months and stream them.

    As in production, the next batch is written while the stream processes the previous one.
    """
    sandbox = Sandbox(spark, export_folder, publish_changes=True)
    warehouse = sandbox.warehouse
    sales_df = sandbox.export.sales()
    batch_index_col = F.pmod(F.zeroifnull(month_index("sale_date")), F.lit(NUM_BATCHES))

    def write_batch(batch_index: int) -> None:
        silver.import_history(warehouse, sales_df.where(batch_index_col == batch_index))

    def run_stream() -> None:
        start(warehouse).awaitTermination()

    write_batch(0)
    for batch_index in range(1, NUM_BATCHES):
        silver.run(warehouse)
        run_concurrently(spark, run_stream, partial(write_batch, batch_index))
    silver.run(warehouse)
    run_stream()
    return warehouse


def _run_stream_in_batches(
    sandbox: Sandbox,
    rows: Mapping[Table, DataFrame],
    start: Callable[[Warehouse], StreamingQuery],
) -> Warehouse:
    """Append each table's rows in batches, running the stream after each batch."""
    warehouse = sandbox.warehouse
    write_tasks = [
        partial(sandbox.write_parts, df, 2 * NUM_BATCHES) for df in rows.values()
    ]
    paths_by_table = dict(zip(rows, run_concurrently(warehouse.spark, *write_tasks)))
    for batch_index in range(NUM_BATCHES):
        for table, paths in paths_by_table.items():
            table.add_files(batch_index + 1, paths[batch_index::NUM_BATCHES])
        start(warehouse).awaitTermination()
    return warehouse
