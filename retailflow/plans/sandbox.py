"""A temporary deployment, seeded from an export, for trial runs of any job."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import bronze, gold, silver
from retailflow.plans.upsert import prepare_inserts
from retailflow.plans.warehouse import Warehouse
from retailflow.runtime import run_concurrently, new_scratch_path
from retailflow.settings import Settings
from retailflow.sources.catalogue import write_catalogue
from retailflow.sources.export import ExportReader
from retailflow.sources.text_files import write_text_files


class Sandbox:
    """An isolated set of folders and namespaces on the cluster's shared storage.

    The `put_` methods seed it with unmodified export data, using the layout of a live deployment.
    """

    def __init__(
        self, spark: SparkSession, export_folder: str, **settings: Any
    ) -> None:
        self.root = new_scratch_path(spark, "sandbox")
        self.files_root = f"{self.root}/files"
        namespace_prefix = self.root.rpartition("/")[2]
        sandbox_settings = Settings(
            landing_root=f"{self.files_root}/landing",
            archive_root=f"{self.files_root}/archive",
            catalogue_path=f"{self.root}/catalogue.csv",
            warehouse_root=f"{self.root}/warehouse",
            bronze_namespace=f"{namespace_prefix}_bronze",
            silver_namespace=f"{namespace_prefix}_silver",
            gold_namespace=f"{namespace_prefix}_gold",
            **settings,
        )
        self.warehouse = Warehouse(spark, sandbox_settings)
        self.export = ExportReader(spark, export_folder, sandbox_settings.stores)

    def prepare(self, *steps: Callable[[], Any]) -> Warehouse:
        """Run the given `put_` methods concurrently and return the warehouse."""
        run_concurrently(self.warehouse.spark, *steps)
        return self.warehouse

    def reconfigured(self, **settings: Any) -> Warehouse:
        """Return a warehouse over the same tables with the given settings overridden."""
        return Warehouse(
            self.warehouse.spark, replace(self.warehouse.settings, **settings)
        )

    def booked_by_month(self) -> DataFrame:
        """Return the exported sales in the same layout as a scan of the unified table."""
        return prepare_inserts(
            self.export.sales(), 0, self.warehouse.settings.rows_per_cell
        )

    def put_files(self) -> None:
        """Write the exported files to the landing and archive folders."""
        self.write_files(self.export.file_lines(), self.files_root)

    def put_catalogue(self) -> None:
        """Write the exported catalogue as a CSV file."""
        write_catalogue(self.export.catalogue(), self.warehouse.settings.catalogue_path)

    def put_raw_tables(self) -> None:
        """Seed the raw tables with the exported feeds as a single unmerged load."""
        bronze.import_feeds(self.warehouse, self.export.feeds())

    def put_unified_table(self) -> None:
        """Seed the unified table with the exported sales."""
        silver.import_history(self.warehouse, self.export.sales())

    def put_fact_table(self) -> None:
        """Seed the fact table with the exported sales in euros, without a unified table."""
        gold.write_fact(self.warehouse, self.booked_by_month())

    def put_unified_and_fact_tables(self) -> None:
        """Seed both the unified and fact tables with the exported sales."""
        self.put_unified_table()
        gold.run(self.warehouse, with_kpis=False)

    def land(self, source_root: str, paths: Sequence[str]) -> None:
        """Move files from `source_root` to landing, backing up any with the same name first."""
        files = self.warehouse.files
        landing_root = self.warehouse.settings.landing_root
        backup_paths = {
            f"{landing_root}/{path}": f"{self.root}/replaced/{path}" for path in paths
        }
        files.move_all(
            {path: backup_paths[path] for path in files.existing(backup_paths)}
        )
        files.move_all(
            {f"{source_root}/{path}": f"{landing_root}/{path}" for path in paths}
        )

    @staticmethod
    def write_files(lines_df: DataFrame, root: str) -> list[str]:
        """Write exported lines to area/store_id/file_name under `root` and return those paths."""
        path = F.concat_ws("/", "area", "store_id", "file_name")
        return write_text_files(lines_df.withColumn("path", path), root)

    def write_parts(self, df: DataFrame, num_parts: int) -> list[str]:
        """Write `df` as Parquet files of at most ceil(row count / `num_parts`) rows each.

        Returns the file paths in row order.
        """
        folder = f"{self.root}/outbox/{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_parts)).parquet(
            folder
        )
        file_names = sorted(self.warehouse.files.list_names(folder))
        return [f"{folder}/{name}" for name in file_names if name.endswith(".parquet")]
