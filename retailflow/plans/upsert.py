"""Upserts into cell-partitioned tables. Inserts are appended; only changed cells are rewritten."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from retailflow.functions.dates import month_index, year_month
from retailflow.functions.money import line_amount
from retailflow.operators.joins import fits_broadcast, is_broadcastable
from retailflow.operators.merge import (
    STRAY_FLAG_COLUMN,
    ChangeSet,
    reorder_for_compression,
    plan_merge,
)
from retailflow.operators.sieve import BitmapFilter
from retailflow.runtime import sortable_tasks
from retailflow.schemas import TIMESTAMP_NTZ, ROW_ID
from retailflow.settings import MergePolicy
from retailflow.sources.cells import CELL, CellTable, Months

_SALE_IDS_PER_BLOCK = 1 << 18
_CELL_SIZE_RATIO_BOUNDS = (1 / 32, 2)
_MIN_FILE_BYTES = 256 * 1024


def assign_new_cells(
    sales: DataFrame,
    merge_id: int,
    rows_per_cell: int,
    clustered_months: Mapping[int, str] | None = None,
) -> DataFrame:
    """Partition sales for writing, adding `year_month`, a new `cell` and a unique id in `place`.

    Loads are skewed towards one month, so each month is repartitioned by sale id block, and
    adaptive execution splits oversized partitions. Clustering by id lets later merges skip files.
    `clustered_months` maps month index to `year_month` for months that skip the shuffle and sort,
    except for rows flagged as out of order. `cell` and `place` are only stable once written.
    """
    partition_id = "shiftright(place, 33)"
    chunk_id = f"place % {1 << 33} div {rows_per_cell}"
    is_clustered, parts = F.lit(False), []
    if clustered_months:
        month = month_index("sale_date")
        month_labels = F.map_from_arrays(
            F.lit(list(clustered_months)), F.lit(list(clustered_months.values()))
        )
        is_clustered = _is_in_order(sales) & month.isin(list(clustered_months))
        parts.append(
            sales.where(is_clustered).withColumn("year_month", month_labels[month])
        )
    with_month = (
        sales if "year_month" in sales.columns else sales.select("*", year_month())
    )
    parts.append(
        reorder_for_compression(with_month.where(~is_clustered))
        .withColumn("block", F.expr(f"nvl(sale_id, 0) div {_SALE_IDS_PER_BLOCK}"))
        .hint("rebalance", "year_month", "block")
        .select(*with_month.columns)
        .sortWithinPartitions("year_month", "sale_id")
    )
    return (
        reduce(DataFrame.union, parts)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn(
            "cell", F.expr(f"concat_ws('-', {merge_id}, {partition_id}, {chunk_id})")
        )
    )


def prepare_inserts(sales: DataFrame, merge_id: int, rows_per_cell: int) -> DataFrame:
    """Assign new cells and row ids to the sales being inserted.

    `line_amount` is a wide decimal, so it is cheaper to recompute than to shuffle and sort.
    """
    with_cells = assign_new_cells(
        sales, merge_id, rows_per_cell, _find_clustered_months(sales, rows_per_cell)
    )
    numbered = with_cells.withColumnRenamed("place", "row_no")
    return numbered.withColumns(
        {"line_amount": line_amount(), "added_in": F.lit(merge_id)}
    )


def _find_clustered_months(sales: DataFrame, rows_per_cell: int) -> dict[int, str]:
    """Map month index to `year_month` for months already partitioned into suitably sized cells.

    Partition sizes are measured by scanning the dates. All other sales need a shuffle.
    """
    clustered_months = (
        sales.where(_is_in_order(sales))
        .select("sale_date", F.spark_partition_id().alias("task"))
        .groupBy(month_index("sale_date").alias("month"), "task")
        .agg(F.count("*").alias("size"), F.min("sale_date").alias("day"))
        .groupBy("month")
        .agg(F.avg("size").alias("size"), year_month(F.min("day")))
        .where(
            F.col("size").between(
                *(ratio * rows_per_cell for ratio in _CELL_SIZE_RATIO_BOUNDS)
            )
        )
    )
    return {row.month: row.year_month for row in clustered_months.collect()}


def _is_in_order(sales: DataFrame) -> Column:
    is_out_of_order = (
        F.col(STRAY_FLAG_COLUMN) if STRAY_FLAG_COLUMN in sales.columns else F.lit(False)
    )
    return ~is_out_of_order & F.isnotnull("sale_date")


def plan_upsert(
    table: CellTable, source: DataFrame, policy: MergePolicy
) -> tuple[ChangeSet, Months]:
    """Plan an upsert of a materialised `source` into `table`; return the changes and their months.

    If the merge key includes the date, only those months are read. Otherwise a match may be in any
    month. Either way, filtering on each store's sale id range lets the scan skip files.

    Many target rows ingested no earlier than the source suggest that it is being redelivered.
    """
    source_stats = (
        source.groupBy(F.trunc("sale_date", "month").alias("sale_date"), "store_name")
        .agg(
            F.min("sale_id").alias("low"),
            F.max("sale_id").alias("high"),
            F.count("*").alias("lines"),
            F.min("ingested_at").cast("string").alias("first_load"),
        )
        .withColumn("year_month", year_month())
        .collect()
    )
    months = {row.year_month for row in source_stats}
    if "sale_date" in policy.keys:
        shared_months = months & table.partitions()
        in_range = _in_sale_id_range(
            [row for row in source_stats if row.year_month in shared_months], policy
        )
        target = table.read_partitions(shared_months).where(in_range)
    else:
        target = table.read().where(_in_sale_id_range(source_stats, policy))
    source_count = sum(row.lines for row in source_stats)
    min_ingested_at = min(
        (row.first_load for row in source_stats if row.first_load), default=None
    )
    is_recent = F.col("ingested_at") >= F.lit(min_ingested_at).try_cast(TIMESTAMP_NTZ)
    ((target_count, recent_count),) = target.agg(
        F.count("*"), F.count_if(is_recent)
    ).collect()
    expect_duplicates = recent_count > source_count / 2 and not fits_broadcast(
        source, source_count
    )
    with sortable_tasks(source.sparkSession, source_count + target_count):
        return plan_merge(target, source, policy, expect_duplicates), months


def _in_sale_id_range(source_stats: list[Row], policy: MergePolicy) -> Column:
    """Build a predicate matching sale ids within their store's range in `source_stats`."""
    bounds_by_store = defaultdict(list)
    for row in source_stats:
        if row.low is not None and (row.year_month or policy.matches_undated):
            bounds_by_store[row.store_name] += [row.low, row.high]
    predicates = [
        (F.col("store_name") == store)
        & F.col("sale_id").between(min(bounds), max(bounds))
        for store, bounds in bounds_by_store.items()
    ]
    return reduce(
        or_, predicates, F.isnull("sale_id") & F.lit(policy.skip_known_keyless)
    )


class Patch:
    """Persisted updates and the cells they affect. Applying a patch is idempotent.

    cells: the cells that contain an affected row before or after the update.
    vacated: the cells that may be empty after the update.
    """

    def __init__(self, updates: DataFrame) -> None:
        previous_month = year_month("previous.sale_date").alias("former")
        update_counts = (
            updates.groupBy(*CELL, previous_month, "removed").count().collect()
        )
        destination_cells = {
            (row.year_month, row.cell) for row in update_counts if not row.removed
        }
        self.cells = destination_cells | {
            (row.former, row.cell) for row in update_counts
        }
        self.vacated = self.cells - destination_cells
        self._updates = updates
        self._count = sum(row["count"] for row in update_counts)

    def applied_to(self, table: CellTable) -> DataFrame:
        """Return the rows of the affected cells with the updates applied by row id.

        Unchanged rows in large files are not shuffled. The rest are repartitioned by cell, so
        small files do not accumulate across patches. Row ids are broadcast as a bitmap, 64
        consecutive ids per word, so filtering out the replaced rows needs no shuffle either.
        """
        ids = self._updates.select(*ROW_ID.names)
        rows = table.read_cells(self.cells)
        in_large_file = F.col("_metadata.file_size") >= _MIN_FILE_BYTES
        large_file_rows, to_compact = rows.where(in_large_file), rows.where(
            ~in_large_file
        )
        word_index = "shiftright(row_no, 6)"
        mask = "shiftleft(1L, int(row_no & 63))"
        by_word = ids.groupBy(
            F.col("added_in").alias("_merge"), F.expr(word_index).alias("_word")
        )
        bitmap = by_word.agg(F.expr(f"bit_or({mask}) AS _bits"))
        if fits_broadcast(bitmap, self._count) or is_broadcastable(bitmap):
            is_replaced = F.expr(
                f"added_in = _merge AND {word_index} = _word AND (_bits & {mask}) != 0"
            )
            unchanged, to_compact = (
                df.join(bitmap.hint("broadcast"), is_replaced, "left_anti")
                for df in (large_file_rows, to_compact)
            )
        else:
            id_filter = BitmapFilter.of(ids, *ROW_ID.names)
            unchanged, to_compact = id_filter.failing(
                large_file_rows
            ), to_compact.union(id_filter.passing(large_file_rows))
            to_compact = to_compact.join(ids.hint("merge"), ROW_ID.names, "left_anti")
        updated = self._updates.where("NOT removed").select(*table.schema.names)
        to_shuffle = reorder_for_compression(
            updated.unionByName(to_compact).drop("line_amount")
        )
        compacted = to_shuffle.hint("rebalance", *CELL).sortWithinPartitions(
            *CELL, "sale_id"
        )
        return unchanged.unionByName(compacted.withColumn("line_amount", line_amount()))

    def write(self, table: CellTable, patched_rows: DataFrame) -> None:
        """Overwrite the affected cells with the result of `applied_to`."""
        table.replace_partitions(patched_rows, self.vacated)
