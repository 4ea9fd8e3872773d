"""Classify the files in the landing folders against the file log."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import functions as F

from retailflow.operators.landing import FILE_KEY
from retailflow.plans.warehouse import Warehouse
from retailflow.settings import Store
from retailflow.sources.landing import (
    StoreFile,
    list_sales_files,
    build_file_listing_for_join,
)

WAS_LOADED = "status IN ('ok', 'admitted')"


class LandedFiles(NamedTuple):
    """Landed CSV files, grouped by the load history of their file names.

    new: no file with this name has been read.
    mended: a file with this name was rejected and has since changed.
    repeated: a file with this name was already loaded.
    refused: this exact file was rejected. It is skipped so its lines are quarantined only once.
    """

    new: list[StoreFile]
    mended: list[StoreFile]
    repeated: list[StoreFile]
    refused: list[StoreFile]

    def unread(self) -> list[StoreFile]:
        """Return the files that have not been read in their current state."""
        return sorted(self.new + self.mended + self.repeated)


def classify_landed_files(
    warehouse: Warehouse, stores: Sequence[Store] = ()
) -> LandedFiles:
    """List the landed files for `stores` (default: all) and classify them using the file log."""
    settings = warehouse.settings
    files = list_sales_files(
        warehouse.files, settings.landing_root, stores or settings.stores
    )
    category_by_file = {}
    if files and warehouse.file_log.exists():
        category_sql = f"""CASE
            WHEN bool_or(NOT {WAS_LOADED} AND log.size = now.size AND log.modified = now.modified)
                THEN 'refused'
            WHEN bool_or({WAS_LOADED}) THEN 'repeated'
            ELSE 'mended' END"""
        listing_df = build_file_listing_for_join(warehouse.spark, files).alias("now")
        history_by_file = (
            warehouse.file_log.read()
            .alias("log")
            .join(listing_df, FILE_KEY)
            .groupBy(*FILE_KEY)
        )
        category_by_file = {
            row[:2]: row[2]
            for row in history_by_file.agg(F.expr(category_sql)).collect()
        }
    landed_files = LandedFiles([], [], [], [])
    for file in files:
        getattr(
            landed_files, category_by_file.get((file.store_id, file.name), "new")
        ).append(file)
    return landed_files
