"""Landing zone queries: file discovery, validation and bronze ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import landing, landing_audit
from retailflow.operators.harmonise import union_feeds
from retailflow.plans import archive, bronze
from retailflow.plans.sandbox import Sandbox
from retailflow.plans.warehouse import Warehouse
from retailflow.schemas import RECORD
from retailflow.sources.export import ExportReader

LOADED_RECORD_COLUMNS = ("store_id", "source_file", *RECORD.names)


def read_raw_records(warehouse: Warehouse) -> DataFrame:
    """Return the union of all raw tables with standardised column names."""
    return union_feeds(warehouse.feeds()).select(*LOADED_RECORD_COLUMNS)


def landing_discovery(spark: SparkSession, export_folder: str) -> DataFrame:
    """List each landing file with its line count and whether it is selected for ingestion."""
    export = ExportReader(spark, export_folder)
    return landing.discover_files(export.landed_lines(), export.stores)


def landing_header_check(spark: SparkSession, export_folder: str) -> DataFrame:
    """Check each selected file's header against its store's schema to catch misaligned columns."""
    export = ExportReader(spark, export_folder)
    headers_df = landing.check_headers(_validate_landed_lines(export), export.stores)
    return headers_df.select(
        *landing.FILE_KEY, "status", "missing_columns", "record_count"
    )


def landing_rejected_lines(spark: SparkSession, export_folder: str) -> DataFrame:
    """Quarantine invalid landing lines with their source location and rejection reason."""
    sandbox = Sandbox(spark, export_folder)
    bronze.quarantine_lines(
        sandbox.warehouse, 1, _validate_landed_lines(sandbox.export)
    )
    return sandbox.warehouse.rejected_lines.read().drop("load_id")


def landing_recover_by_header(spark: SparkSession, export_folder: str) -> DataFrame:
    """Recover records from files with reordered, missing or extra columns, matching by name."""
    sandbox = Sandbox(spark, export_folder)
    bronze.recover_records(sandbox.warehouse, _validate_landed_lines(sandbox.export))
    return sandbox.warehouse.recovered_records.read().select(*LOADED_RECORD_COLUMNS)


def landing_type_inference(spark: SparkSession, export_folder: str) -> DataFrame:
    """Infer the type that fits all values, and the most common type, per landing file and field."""
    records_df = landing.parse_accepted_records(
        _validate_landed_lines(ExportReader(spark, export_folder))
    )
    return landing_audit.infer_types(records_df)


def landing_duplicate_files(spark: SparkSession, export_folder: str) -> DataFrame:
    """Find each store's duplicate files by content and pair each with its original."""
    return landing_audit.find_duplicate_files(
        ExportReader(spark, export_folder).file_lines()
    )


def bronze_ingest_all_stores(spark: SparkSession, export_folder: str) -> DataFrame:
    """The bronze job on an empty warehouse; returns the raw tables."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(sandbox.put_files)
    bronze.run(warehouse)
    return read_raw_records(warehouse)


def bronze_append_store(
    spark: SparkSession, export_folder: str, store_id: str = "paris"
) -> DataFrame:
    """Run an incremental bronze load for one store and return its raw table, flagging new rows."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.warehouse
    store = warehouse.settings.store(store_id)
    existing_feeds = {store: sandbox.export.feeds()[store]}
    sandbox.prepare(
        sandbox.put_files, lambda: bronze.import_feeds(warehouse, existing_feeds)
    )
    is_new = F.col("load_id") > warehouse.load_journal.latest().number
    bronze.run(warehouse, [store])
    raw_df = warehouse.raw[store].read()
    return raw_df.select(*store.dialect.columns, "source_file", is_new.alias("is_new"))


def archive_restore(spark: SparkSession, export_folder: str) -> DataFrame:
    """Restore archived files to landing and report each outcome and landing file line count."""
    sandbox = Sandbox(spark, export_folder)
    warehouse = sandbox.prepare(sandbox.put_files)
    return archive.build_restore_report(warehouse, archive.restore(warehouse))


def _validate_landed_lines(export: ExportReader) -> landing.InspectedFiles:
    return landing.inspect_lines(export.landed_lines(), export.stores)
