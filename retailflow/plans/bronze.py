"""Bronze: load each landed file once into its store's raw table, then archive it.

A load and its files are recorded in the journal before any table changes. Each table's
partition for that load is then committed with a single rename. After an interruption at any
point, the next run writes only the missing partitions and moves only the remaining files.
"""

from __future__ import annotations

import codecs
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from itertools import groupby, islice
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators import landing
from retailflow.operators.harmonise import Feeds
from retailflow.operators.landing import FILE_KEY, InspectedFiles
from retailflow.plans import archive
from retailflow.plans.file_log import classify_landed_files
from retailflow.plans.warehouse import Warehouse
from retailflow.runtime import cached, run_concurrently, releasing_scratch
from retailflow.schemas import TIMESTAMP_NTZ, RECORD
from retailflow.settings import Store
from retailflow.sources.journal import JournalEntry
from retailflow.sources.landing import (
    StoreFile,
    split_into_batches,
    build_file_listing,
    restore_file_names,
    scanning,
    file_starts_with,
    filter_unchanged_files,
)
from retailflow.sources.tables import Table

log = logging.getLogger(__name__)

# Maps (store_id, file_name) to whether the header is valid, for files with at least one line.
HeaderValidity = dict[tuple[str, str], bool]


def run(
    warehouse: Warehouse, stores: Sequence[Store] = (), max_loads: int | None = None
) -> None:
    """Load and archive landed files for the given stores, or for all stores by default.

    A backlog is split into loads that share one load time, so batch size does not affect results.
    If a run fails or stops after `max_loads`, the run that resumes it reuses that load time.
    """
    for store in stores or warehouse.settings.stores:
        warehouse.raw[store].create()
    resume_interrupted_load(warehouse)
    backlog = classify_landed_files(warehouse, stores).unread()
    for files, details in islice(
        _plan_loads(warehouse, backlog, by_header=False), max_loads
    ):
        finalize_load(warehouse, ingest_files(warehouse, files, **details))


def admit_recovered(warehouse: Warehouse) -> None:
    """Load rejected files once, mapping columns by header name, and archive them.

    A file whose header lacks the sale ID or date column stays in landing.
    """
    resume_interrupted_load(warehouse)
    recoverable_files = []
    for files in _batch_files(warehouse, classify_landed_files(warehouse).refused):
        with _scan_and_validate_files(warehouse, files) as examined:
            layouts = landing.find_recoverable_files(
                examined, warehouse.settings.stores
            )
            file_keys = set(layouts.select(*FILE_KEY).collect())
        recoverable_files += [
            file for file in files if (file.store_id, file.name) in file_keys
        ]
    for files, details in _plan_loads(warehouse, recoverable_files, by_header=True):
        finalize_load(warehouse, ingest_files(warehouse, files, **details))


def load_archived(
    warehouse: Warehouse, archived_files: Sequence[archive.ArchivedFile]
) -> None:
    """Load archived files in place with their original load times, skipping any already loaded."""
    for table in warehouse.raw.values():
        table.create()
    resume_interrupted_load(warehouse)
    processed = {
        file
        for load in warehouse.load_journal.after(0)
        for file in _get_files_by_role(load, "read")
    }
    pending = sorted(entry for entry in archived_files if entry.file not in processed)
    for (load_time, by_header), group in groupby(pending, lambda entry: entry[:2]):
        details = {
            "ingested_at": load_time.isoformat(),
            "by_header": by_header,
            "archived": True,
        }
        for files in _batch_files(warehouse, [entry.file for entry in group]):
            finalize_load(warehouse, ingest_files(warehouse, files, **details))


def ingest_files(
    warehouse: Warehouse, files: Sequence[StoreFile], **details: Any
) -> JournalEntry:
    """Write the records of `files` as one load, which stays open until they are archived."""
    with scanning(warehouse.spark, files) as scanned:
        return ingest_scanned_lines(warehouse, scanned, files, **details)


def ingest_scanned_lines(
    warehouse: Warehouse, scanned: DataFrame, files: Sequence[StoreFile], **details: Any
) -> JournalEntry:
    """Write scanned lines as one load. `files` must include all of their source files."""
    journal = warehouse.load_journal
    details = {"ingested_at": _next_load_time(journal.latest())} | details
    with _validate_scanned_lines(warehouse, scanned, files) as (
        examined,
        header_validity,
    ):
        read_files = [
            file
            for file in files
            if (file.store_id, file.name) in header_validity
            or file.size <= len(codecs.BOM_UTF8)
        ]
        rejected_files = [
            file
            for file in read_files
            if not (
                header_validity.get((file.store_id, file.name))
                or details.get("by_header")
            )
        ]
        load = journal.begin(read=read_files, refused=rejected_files, **details)
        _write_load(warehouse, load, examined)
    log.info(
        "load %d: read %d files and refused %d",
        load.number,
        len(read_files),
        len(rejected_files),
    )
    return load


def finalize_load(warehouse: Warehouse, load: JournalEntry) -> None:
    """Archive the files of a written load and mark it as ready for the silver job."""
    if not load.details.get("archived"):
        loaded_files = filter_unchanged_files(warehouse.files, _get_loaded_files(load))
        archive.archive_files(
            warehouse, loaded_files, datetime.fromisoformat(load.details["ingested_at"])
        )
    warehouse.load_journal.finish(load)


def resume_interrupted_load(warehouse: Warehouse) -> None:
    """Complete the last load if it was interrupted."""
    load = warehouse.load_journal.latest()
    if load.finished:
        return
    if "read" not in load.details:
        raise RuntimeError(
            "an import of raw tables was interrupted; run the import again"
        )
    log.warning("load %d was interrupted and is completed now", load.number)
    tables = _get_load_tables(warehouse, load)
    files = _get_files_by_role(load, "read")
    for table in tables:
        table.recover()
    for folder in {file.folder for file in files}:
        restore_file_names(warehouse.files, folder)
    if not all(table.has_partition(load.number) for table in tables):
        with _scan_and_validate_files(
            warehouse, filter_unchanged_files(warehouse.files, files)
        ) as examined:
            _write_load(warehouse, load, examined)
    finalize_load(warehouse, load)


def import_feeds(warehouse: Warehouse, feeds: Feeds) -> None:
    """Append externally loaded rows to the raw tables as one load, preserving their lineage."""
    journal = warehouse.load_journal
    load = journal.latest()
    if load.finished or "read" in load.details:
        resume_interrupted_load(warehouse)
        load = journal.begin(ingested_at=_next_load_time(load))

    def get_latest_load_time() -> datetime:
        load_times = reduce(
            DataFrame.union, (feed.select("ingested_at") for feed in feeds.values())
        )
        latest = F.greatest(
            F.max("ingested_at"), _timestamp_literal(load.details["ingested_at"])
        )
        return load_times.select(latest).collect()[0][0]

    def write_feed(store: Store) -> None:
        rows = feeds[store].withColumn("store_id", F.lit(store.store_id))
        warehouse.raw[store].add_partition(load.number, rows)

    load_time, *_ = run_concurrently(
        warehouse.spark,
        get_latest_load_time,
        *[partial(write_feed, store) for store in feeds],
    )
    journal.finish(load, ingested_at=load_time.isoformat())


def has_imports(warehouse: Warehouse) -> bool:
    """Return whether any raw rows came from `import_feeds`, and so have no file in the archive."""
    return any("read" not in load.details for load in warehouse.load_journal.after(0))


def quarantine_lines(
    warehouse: Warehouse, load_id: int, examined: InspectedFiles
) -> None:
    """Write a load's rejected lines. There are few, so they are rebalanced to avoid small files."""
    rejected = landing.rejected_lines(examined)
    warehouse.rejected_lines.add_partition(load_id, rejected.hint("rebalance"))


def recover_records(warehouse: Warehouse, examined: InspectedFiles) -> None:
    """Overwrite the table of records recovered from files with an invalid header.

    They are kept separate from the raw tables for manual review before `admit_recovered`.
    """
    records = landing.to_raw_rows(
        landing.recovered_records(examined, warehouse.settings.stores)
    )
    now = _timestamp_literal(_next_load_time(warehouse.load_journal.latest()))
    warehouse.recovered_records.replace(records.withColumn("ingested_at", now))


def recover_refused(warehouse: Warehouse) -> None:
    """Run `recover_records` on the files that earlier loads rejected and left in landing."""
    with _scan_and_validate_files(
        warehouse, classify_landed_files(warehouse).refused
    ) as examined:
        recover_records(warehouse, examined)


def _plan_loads(
    warehouse: Warehouse, backlog: Sequence[StoreFile], by_header: bool
) -> Iterator[tuple[list[StoreFile], dict[str, Any]]]:
    """Yield the files and journal details for each load.

    Every load but a run's last records the run's latest file modification time as a watermark.
    Files that sort after that load by name and are no newer resume the run; others start a new one.
    """
    last_load = warehouse.load_journal.latest()
    remaining = set()
    if "run_until" in last_load.details and last_load.details["by_header"] == by_header:
        last_file_key = max(
            (file.store_id, file.name) for file in _get_files_by_role(last_load, "read")
        )
        remaining = {
            file
            for file in backlog
            if (file.store_id, file.name) > last_file_key
            and file.modified <= last_load.details["run_until"]
        }
    runs = {
        last_load.details.get("ingested_at"): remaining,
        _next_load_time(last_load): set(backlog) - remaining,
    }
    for load_time, files in runs.items():
        batches = _batch_files(warehouse, sorted(files))
        watermark = {"run_until": max((file.modified for file in files), default=0)}
        for batch in batches:
            details = {"ingested_at": load_time, "by_header": by_header}
            yield batch, details if batch is batches[-1] else details | watermark


def _batch_files(
    warehouse: Warehouse, files: Sequence[StoreFile]
) -> list[list[StoreFile]]:
    settings = warehouse.settings
    return list(
        split_into_batches(files, settings.max_load_files, settings.max_load_bytes)
    )


@contextmanager
def _scan_and_validate_files(
    warehouse: Warehouse, files: Sequence[StoreFile]
) -> Iterator[InspectedFiles]:
    with scanning(warehouse.spark, files) as scanned, _validate_scanned_lines(
        warehouse, scanned, files
    ) as result:
        yield result[0]


@contextmanager
def _validate_scanned_lines(
    warehouse: Warehouse, scanned: DataFrame, files: Sequence[StoreFile]
) -> Iterator[tuple[InspectedFiles, HeaderValidity]]:
    """Validate scanned lines, caching them to read files once and keep split boundaries stable."""
    stores = warehouse.settings.stores
    files_by_key = {(file.store_id, file.name): file for file in files}
    with releasing_scratch(), cached(landing.with_field_count(scanned)) as lines:
        examined = landing.inspect_scan(lines, stores)
        file_results = examined.files.collect()
        if bom_starts := [
            row.doubtful_start
            for row in file_results
            if row.doubtful_start is not None
            and file_starts_with(
                warehouse.files,
                files_by_key[row.store_id, row.file_name],
                codecs.BOM_UTF8,
            )
        ]:
            examined = landing.inspect_scan(
                landing.with_bom_restored(lines, bom_starts), stores
            )
            file_results = examined.files.collect()
        yield examined, {
            (row.store_id, row.file_name): row.header_ok for row in file_results
        }


def _write_load(
    warehouse: Warehouse, load: JournalEntry, examined: InspectedFiles
) -> None:
    stores = warehouse.settings.stores
    by_header = load.details.get("by_header")
    ingested_at = _timestamp_literal(load.details["ingested_at"])
    records = (
        landing.recovered_records(examined, stores)
        if by_header
        else landing.parse_accepted_records(examined)
    )
    rows = landing.to_raw_rows(records).withColumn("ingested_at", ingested_at)

    def write_records(store: Store) -> None:
        store_rows = rows.where(F.col("store_id") == store.store_id)
        renamed = store_rows.withColumnsRenamed(
            dict(zip(RECORD.names, store.dialect.columns))
        )
        warehouse.raw[store].add_partition(load.number, renamed)

    def write_file_log() -> None:
        status = (
            F.lit("admitted") if by_header else F.coalesce("status", F.lit("empty"))
        )
        files = build_file_listing(warehouse.spark, _get_files_by_role(load, "read"))
        entries = files.join(landing.check_headers(examined, stores), FILE_KEY, "left")
        warehouse.file_log.add_partition(
            load.number,
            entries.withColumns({"status": status, "ingested_at": ingested_at}),
        )

    writes = [
        partial(write_records, store) for store in _get_load_stores(warehouse, load)
    ]
    if not by_header:
        writes.append(partial(quarantine_lines, warehouse, load.number, examined))
    run_concurrently(warehouse.spark, *writes, write_file_log)


def _get_load_tables(warehouse: Warehouse, load: JournalEntry) -> list[Table]:
    tables = [
        *(warehouse.raw[store] for store in _get_load_stores(warehouse, load)),
        warehouse.file_log,
    ]
    return (
        tables if load.details.get("by_header") else [*tables, warehouse.rejected_lines]
    )


def _get_load_stores(warehouse: Warehouse, load: JournalEntry) -> list[Store]:
    store_ids = {file.store_id for file in _get_loaded_files(load)}
    return [store for store in warehouse.settings.stores if store.store_id in store_ids]


def _get_files_by_role(load: JournalEntry, role: str) -> set[StoreFile]:
    return {StoreFile(*fields) for fields in load.details.get(role, ())}


def _get_loaded_files(load: JournalEntry) -> set[StoreFile]:
    return _get_files_by_role(load, "read") - _get_files_by_role(load, "refused")


def _next_load_time(last_load: JournalEntry) -> str:
    """Return UTC now, kept strictly increasing despite clock skew so later loads take precedence."""
    now = datetime.now(UTC).replace(tzinfo=None)
    if last_load_time := last_load.details.get("ingested_at"):
        now = max(
            now, datetime.fromisoformat(last_load_time) + timedelta(microseconds=1)
        )
    return now.isoformat()


def _timestamp_literal(timestamp: str) -> Column:
    return F.lit(timestamp).cast(TIMESTAMP_NTZ)
