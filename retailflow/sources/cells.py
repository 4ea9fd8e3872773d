"""Sales tables partitioned by month, then into size-bounded subpartitions called cells.

Corrections rewrite whole cells. A cell holds consecutive rows written by one task of one merge.
Unlike fixed range partitioning on sale ID, this bounds both cell size and cell count whether the
IDs are dense, sparse, duplicated or null.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.runtime import run_concurrently
from retailflow.sources.tables import Partition, Table

CELL = ("year_month", "cell")
SMALL_FILE_BYTES = 2 * 1024 * 1024

# None represents sales with a null date. Set size depends on the date range, not data volume.
Months = set[str | None]


class CellTable(Table):
    """A table partitioned by CELL. Each cell name is prefixed with its merge ID."""

    def read_cells(self, cells: Collection[Partition]) -> DataFrame:
        """Read the given cells, pruning all other partitions."""
        cell_keys = sorted("/".join(filter(None, cell)) for cell in cells)
        months_df = self.read_partitions({month for month, _ in cells})
        return months_df.where(F.concat_ws("/", *CELL).isin(cell_keys))

    def cells_of_merge(self, merge_id: int) -> set[Partition]:
        """Return the cells created by the given merge."""
        return {
            (month, name.removeprefix("cell="))
            for month in self.partitions()
            for name in self.files.list_names(self._partition_folder(month))
            if name.startswith(f"cell={merge_id}-")
        }

    def replace_months(self, df: DataFrame, months: Months) -> None:
        """Overwrite the given month partitions with `df`, which must not read from this table."""

        def overwrite_month(month: str | None) -> None:
            month_df = df.where(F.col(self.partition).eqNullSafe(month))
            self._overwrite_folder(month_df, self._partition_folder(month), CELL[1:])

        run_concurrently(
            self.spark, *[partial(overwrite_month, month) for month in months]
        )
        self._sync_partitions()

    def fragmented_months(self) -> Months:
        """Return the months with multiple Parquet files averaging under SMALL_FILE_BYTES."""

        def is_fragmented(month: str | None) -> bool:
            entries = self.files.list_files(
                self._partition_folder(month), recursive=True
            )
            sizes = [entry.size for entry in entries if entry.name.endswith(".parquet")]
            return len(sizes) > 1 and sum(sizes) / len(sizes) < SMALL_FILE_BYTES

        return set(filter(is_fragmented, self.partitions()))
