"""Bronze and silver streaming jobs. Load a layer with its stream or its batch job, never both."""

from __future__ import annotations

from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from retailflow.operators.harmonise import union_feeds
from retailflow.plans import bronze, silver
from retailflow.plans.file_log import classify_landed_files
from retailflow.plans.tracked import ChangeTrackedTable
from retailflow.plans.warehouse import Warehouse
from retailflow.settings import MergePolicy
from retailflow.sources.landing import is_stream_unsafe_name, scan_batch, stream_folders
from retailflow.streaming import runner


def start_bronze(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Ingest files as they land, processing all pending files as one load.

    Each file name is ingested only once per store: a redelivered file stays in landing. A rejected
    file is ingested once it has been corrected.
    """
    settings = warehouse.settings
    for store in settings.stores:
        warehouse.files.make_folder(f"{settings.landing_root}/{store.folder}")
        warehouse.raw[store].create()

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        bronze.resume_interrupted_load(warehouse)
        landed = classify_landed_files(warehouse)
        if pending_files := landed.new + landed.mended:
            # Some files in a replayed micro-batch have already been archived.
            is_replay = (
                warehouse.load_journal.latest().details.get("batch_id") == batch_id
            )
            by_name = is_replay or any(
                is_stream_unsafe_name(file.name) for file in chain(*landed)
            )
            with scan_batch(lines_df, landed.new, landed.mended, by_name) as scanned_df:
                step = bronze.ingest_scanned_lines(
                    warehouse, scanned_df, pending_files, batch_id=batch_id
                )
            bronze.finalize_load(warehouse, step)
            if missed_files := sorted(set(pending_files) - set(step.details["read"])):
                step = bronze.ingest_files(warehouse, missed_files, batch_id=batch_id)
                bronze.finalize_load(warehouse, step)

    stream_df = stream_folders(warehouse.spark, settings.landing_root, settings.stores)
    return runner.start(warehouse, "bronze", stream_df, process_batch, every)


def start_silver(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Merge raw rows into the unified table as they arrive. The catalogue is read at startup."""
    if "load_id" in warehouse.sales.progress():
        raise ValueError(
            "the unified table is kept by the batch job; a stream would merge twice"
        )
    lookup = silver.load_lookup(warehouse)
    policy = warehouse.settings.merge

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            warehouse.sales,
            silver.to_unified_lines(raw_df, lookup, policy),
            policy,
            batch_id,
        )
        if warehouse.settings.publish_changes:
            silver.publish_changes(warehouse)

    return runner.start(
        warehouse, "silver", read_raw_stream(warehouse), process_batch, every
    )


def read_raw_stream(warehouse: Warehouse) -> DataFrame:
    """Union all raw tables into one stream."""
    stores = warehouse.settings.stores
    return union_feeds({store: warehouse.raw[store].read_stream() for store in stores})


def merge_batch(
    table: ChangeTrackedTable, lines_df: DataFrame, policy: MergePolicy, batch_id: int
) -> None:
    """Merge a micro-batch idempotently. The result does not depend on batch order."""
    if table.progress().get("batch_id") != batch_id:
        table.merge(lines_df, replace(policy, newer_only=True), batch_id=batch_id)
