"""Move store files between the landing and archive folders. No file is ever overwritten."""

from __future__ import annotations

import codecs
from collections import defaultdict
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.csv_text import has_content
from retailflow.operators.landing import FILE_KEY
from retailflow.plans.file_log import WAS_LOADED
from retailflow.plans.warehouse import Warehouse
from retailflow.settings import Store
from retailflow.sources.landing import (
    StoreFile,
    is_sales_file,
    restore_file_names,
    scanning,
    file_starts_with,
)
from retailflow.sources.tables import create_small_df

SUPERSEDED = "superseded"
_DEFAULT_LOAD_TIME = datetime(1970, 1, 2)


class ArchivedFile(NamedTuple):
    """An archived file, its load time, and whether its columns were mapped by header name."""

    ingested_at: datetime
    by_header: bool
    file: StoreFile
    superseded: bool


class RestoreResult(NamedTuple):
    """The outcome of restoring an archived file: restored, skipped or ignored."""

    folder: str
    file_name: str
    outcome: str


def archive_files(
    warehouse: Warehouse, loaded_files: Collection[StoreFile], loaded_at: datetime
) -> None:
    """Archive loaded files, first moving any with the same name to the superseded subfolder."""
    settings, fs = warehouse.settings, warehouse.files
    superseded_moves, archive_moves = {}, {}
    for file in loaded_files:
        folder = f"{settings.archive_root}/{settings.store(file.store_id).folder}"
        target = archive_moves[file.path] = f"{folder}/{file.name}"
        superseded_moves[target] = (
            f"{folder}/{SUPERSEDED}/{loaded_at:%Y%m%dT%H%M%S%f}/{file.name}"
        )
    fs.move_all(
        {target: superseded_moves[target] for target in fs.existing(superseded_moves)}
    )
    fs.move_all(archive_moves)


def list_archived_files(warehouse: Warehouse) -> list[ArchivedFile]:
    """List all archived CSV files, including superseded ones, in load order.

    Versions of a file are matched to its logged loads, newest first. Versions that predate
    the warehouse sort before all logged loads.
    """
    loads, archived_files = defaultdict(list), []
    log_entries = warehouse.file_log.read().where(WAS_LOADED)
    for row in log_entries.select(*FILE_KEY, "ingested_at", "status").toLocalIterator():
        loads[row.store_id, row.file_name].append(
            (row.ingested_at, row.status == "admitted")
        )
    for store in warehouse.settings.stores:
        versions_seen = defaultdict(int)
        for file, superseded in _iter_files_newest_first(warehouse, store):
            index = versions_seen[file.name]
            file_loads = sorted(loads[store.store_id, file.name], reverse=True)
            fallback = _DEFAULT_LOAD_TIME - timedelta(microseconds=index), False
            archived_files.append(
                ArchivedFile(
                    *(file_loads[index] if index < len(file_loads) else fallback),
                    file,
                    superseded,
                )
            )
            versions_seen[file.name] += 1
    return sorted(archived_files)


def _iter_files_newest_first(
    warehouse: Warehouse, store: Store
) -> Iterator[tuple[StoreFile, bool]]:
    fs = warehouse.files
    root = f"{warehouse.settings.archive_root}/{store.folder}"
    timestamps = sorted(fs.list_names(f"{root}/{SUPERSEDED}"), reverse=True)
    for folder in [
        root,
        *(f"{root}/{SUPERSEDED}/{timestamp}" for timestamp in timestamps),
    ]:
        restore_file_names(fs, folder)
        for entry in fs.list_files(folder):
            if is_sales_file(entry.name):
                yield StoreFile(store.store_id, folder, *entry), folder != root


def restore(warehouse: Warehouse) -> list[RestoreResult]:
    """Move archived CSV files back to landing, skipping names that already exist there."""
    settings, fs = warehouse.settings, warehouse.files
    landing_names = {}
    for store in settings.stores:
        fs.make_folder(f"{settings.landing_root}/{store.folder}")
        landing_names[store.folder] = set(
            fs.list_names(f"{settings.landing_root}/{store.folder}")
        )
    results, moves = [], {}
    for path, _, _ in sorted(fs.list_files(settings.archive_root, recursive=True)):
        folder, _, name = path.partition("/")
        if folder not in landing_names or not is_sales_file(name):
            outcome = "ignored"
        elif name in landing_names[folder]:
            outcome = "skipped"
        else:
            moves[f"{settings.archive_root}/{path}"] = f"{settings.landing_root}/{path}"
            outcome = "restored"
        results.append(RestoreResult(folder, name, outcome))
    fs.move_all(moves)
    return results


def build_restore_report(
    warehouse: Warehouse, results: Collection[RestoreResult]
) -> DataFrame:
    """Return each `restore` outcome with the non-blank line count of the same-named landing file."""
    root = warehouse.settings.landing_root
    landing_entries = {
        entry.name: entry for entry in warehouse.files.list_files(root, recursive=True)
    }
    matching_files = [
        StoreFile(folder, f"{root}/{folder}", name, entry.size, entry.modified)
        for folder, name, _ in results
        if (entry := landing_entries.get(f"{folder}/{name}"))
    ]
    counts = _line_counts(warehouse, matching_files)
    return create_small_df(
        warehouse.spark,
        [(*row, counts.get((row.folder, row.file_name))) for row in results],
        "store_id string, file_name string, outcome string, landing_line_count bigint",
    )


def _line_counts(
    warehouse: Warehouse, files: Collection[StoreFile]
) -> dict[tuple[str, str], int]:
    """Count non-blank lines per file. A BOM-only first line counts, though it is read as blank."""
    non_blank = has_content(F.col("line_text"))
    counts = {}
    first_line_non_blank = F.min(
        F.struct("split_start", "scan_no", non_blank.alias("filled"))
    )["filled"]
    with scanning(warehouse.spark, files) as lines:
        rows = (
            lines.groupBy(*FILE_KEY)
            .agg(F.count_if(non_blank), first_line_non_blank)
            .collect()
        )
        file_stats = {row[:2]: row[2:] for row in rows}
        for file in files:
            count, is_exact = file_stats.get((file.store_id, file.name), (0, False))
            has_bom_line = not is_exact and file_starts_with(
                warehouse.files, file, codecs.BOM_UTF8
            )
            counts[file.store_id, file.name] = count + has_bom_line
    return counts
