"""End-to-end pipeline: run the bronze, silver and gold layers in order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.money import sum_euros
from retailflow.operators.harmonise import union_feeds
from retailflow.operators.joins import materialise_lookup
from retailflow.plans import archive, bronze, corrections, gold, silver
from retailflow.plans.warehouse import Warehouse
from retailflow.schemas import LINEAGE
from retailflow.sources.tables import create_small_df

log = logging.getLogger(__name__)


def run(warehouse: Warehouse) -> None:
    """Run the pipeline from the landed files to the KPI tables.

    Handles initial runs, scheduled runs and restarts: each layer resumes interrupted work, then
    processes new data. No table is written if there is nothing new.
    """
    warehouse.register()
    corrections.finish_withdrawal(warehouse)
    bronze.run(warehouse)
    silver.run(warehouse)
    gold.run(warehouse)


def replay(warehouse: Warehouse) -> list[archive.RestoreResult]:
    """Bring the archived files back and build an empty warehouse from them and the landed ones.

    Only the newest file of each name counts, and all get one load time. Returns the earlier
    deliveries that are thus left out; `rebuild` includes them. Nothing is dropped to make room:
    take fresh names with `Settings.generation`, and use `serve` once the result is approved.
    """
    if warehouse.files.list_names(warehouse.root):
        raise ValueError(
            f"a replay needs an empty warehouse, but {warehouse.root} is in use"
        )
    skipped_files = [
        result
        for result in archive.restore(warehouse)
        if result.outcome == "skipped"
        or result.file_name.startswith(f"{archive.SUPERSEDED}/")
    ]
    for folder, name, _ in skipped_files:
        log.warning("the replay leaves out the earlier delivery %s/%s", folder, name)
    run(warehouse)
    return skipped_files


def rebuild(warehouse: Warehouse) -> list[archive.ArchivedFile]:
    """Rebuild all layers from the full archive and promote them to the live table names.

    Files keep their ingestion timestamps, so deduplication picks the same rows as before.
    Withdrawals and repairs are reapplied. Returns the superseded files that were loaded. The old
    tables stay live until the new ones are complete, and a failed rebuild resumes where it stopped.
    """
    bronze.resume_interrupted_load(warehouse)
    progress = warehouse.sales.progress()
    if progress.get("has_imports") or bronze.has_imports(warehouse):
        raise ValueError(
            "the warehouse holds imported rows, which the archive cannot restore"
        )
    archived_files = archive.list_archived_files(warehouse)
    superseded_files = [entry for entry in archived_files if entry.superseded]
    for entry in superseded_files:
        log.info("the rebuild includes the superseded delivery %s", entry.file.path)

    label = f"rebuild{warehouse.handovers.latest().number + 1}"
    new_warehouse = Warehouse(warehouse.spark, warehouse.settings.generation(label))
    bronze.load_archived(new_warehouse, archived_files)
    if warehouse.withdrawn_rows.exists():
        withdrawn_files_df = (
            warehouse.withdrawn_rows.read().select(*LINEAGE.names).distinct()
        )
        corrections.withdraw_files(
            new_warehouse,
            F.struct(*LINEAGE.names).isin(materialise_lookup(withdrawn_files_df)),
        )
    silver.run(new_warehouse)
    if progress.get("repaired_through"):
        corrections.repair_quarantined(new_warehouse)
    gold.run(new_warehouse)
    serve(warehouse, label)
    return superseded_files


def serve(warehouse: Warehouse, label: str) -> None:
    """Promote a generation's tables to the live names used by readers and all later runs."""
    new_warehouse = Warehouse(warehouse.spark, warehouse.settings.generation(label))
    last_gold_run = new_warehouse.gold_journal.latest()
    if not (last_gold_run.number and last_gold_run.finished):
        raise ValueError(f"the generation {label} has not been built to its end")
    warehouse.hand_over(new_warehouse)


def compact(warehouse: Warehouse) -> None:
    """Compact the small files that frequent merges leave in the unified and fact tables."""
    warehouse.sales.compact()
    gold.run(warehouse)


def status(warehouse: Warehouse) -> DataFrame:
    """Return row counts per layer, revenue and the landing file count for each configured store."""
    settings = warehouse.settings

    def count_landing_files(folder: str) -> int:
        return len(
            list(warehouse.files.list_files(f"{settings.landing_root}/{folder}", True))
        )

    file_counts = [
        (store.store_id, count_landing_files(store.folder)) for store in settings.stores
    ]
    report_df = create_small_df(
        warehouse.spark, file_counts, "store_id string, files_left bigint"
    )
    layers = {
        "raw_rows": (union_feeds(warehouse.feeds()), []),
        "unified_rows": (warehouse.sales.rows.read(), []),
        "fact_rows": (
            warehouse.fact.read(),
            [sum_euros("amount_eur").alias("revenue_eur")],
        ),
    }
    for name, (layer_df, extra_aggs) in layers.items():
        counts_df = layer_df.groupBy("store_id").agg(
            F.count("*").alias(name), *extra_aggs
        )
        report_df = report_df.join(counts_df, "store_id", "left")
    return report_df.fillna(0, list(layers)).select(
        "store_id", *layers, "revenue_eur", "files_left"
    )
