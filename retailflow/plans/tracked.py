"""A sales table with change tracking for each merge."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.dates import year_month
from retailflow.functions.money import line_amount
from retailflow.operators import merge
from retailflow.operators.merge import ChangeSet
from retailflow.plans.upsert import (
    Patch,
    prepare_inserts,
    assign_new_cells,
    plan_upsert,
)
from retailflow.runtime import (
    run_concurrently,
    durable,
    durable_columns,
    releasing_scratch,
    sortable_tasks,
)
from retailflow.settings import MergePolicy
from retailflow.sources.cells import CellTable, Months
from retailflow.sources.journal import Journal, JournalEntry
from retailflow.sources.tables import StagedOverwrite, Table, create_empty_df

log = logging.getLogger(__name__)


class _StagedRewrite(NamedTuple):
    """A merge's logged updates and the staged content of their cells (None if no updates)."""

    patch: Patch
    draft: StagedOverwrite
    content: DataFrame | None


@dataclass(frozen=True)
class ChangeTrackedTable:
    """A table of current rows, with an update log and a journal that assigns merge IDs.

    Inserts make up most of a merge and are written only once, tagged with the merge ID. Updates
    and deletes are logged with their pre-images before they are applied.

    Write methods accept checkpoint values as keyword arguments, such as the last merged load ID.
    The checkpoint is saved when the merge completes and is returned by `progress`.
    """

    rows: CellTable
    updates: Table
    journal: Journal
    rows_per_cell: int

    def last_merge(self) -> int:
        """Return the ID of the last finished merge, or 0 if there is none."""
        return self.journal.last_finished().number

    def progress(self) -> dict[str, Any]:
        """Return the input checkpoint recorded by completed merges."""
        return self.journal.last_finished().details.get("progress", {})

    def fill(self, sales_df: DataFrame, **progress: Any) -> int:
        """Append `sales_df` without deduplicating and return the merge ID."""
        self.recover()
        step = self.journal.begin()
        with sortable_tasks(sales_df.sparkSession):
            self._insert(step, sales_df)
        months = {month for month, _ in self.rows.cells_of_merge(step.number)}
        return self._close(step, months, progress)

    @releasing_scratch()
    def merge(self, source_df: DataFrame, policy: MergePolicy, **progress: Any) -> int:
        """Upsert `source_df`, creating the table if needed, and return the merge ID.

        The source is materialised first so it is read and parsed only once. line_amount is
        excluded because it is slow to write and can be recomputed from price and quantity.
        """
        self.recover()
        with sortable_tasks(self.rows.spark), sortable_tasks(source_df.sparkSession):
            source_df = durable_columns(source_df.drop("line_amount"))
            source_df = source_df.withColumn("line_amount", line_amount())
            if not self.rows.partitions():
                return self.fill(
                    merge.deduplicate_sales(source_df, policy.keys), **progress
                )
            return self._change(*plan_upsert(self.rows, source_df, policy), progress)

    @releasing_scratch()
    def apply(self, changes: ChangeSet, **progress: Any) -> int:
        """Apply a precomputed change set as a separate merge and return the merge ID.

        The changes may be derived from this table, provided `recover` was called first.
        """
        with sortable_tasks(self.rows.spark):
            updates_df, inserts_df = run_concurrently(
                self.rows.spark, *[partial(durable_columns, df) for df in changes]
            )
            months = {
                month
                for (month,) in inserts_df.select(year_month()).distinct().collect()
            }
            return self._change(ChangeSet(updates_df, inserts_df), months, progress)

    def compact(self) -> Months:
        """Compact small cells in a merge with no data changes and return the compacted months."""
        self.recover()
        if months := self.rows.fragmented_months():
            self._repack(self.journal.begin(repacked=sorted(months, key=str)))
        return months

    def recover(self) -> None:
        """Finalise an interrupted merge so that its input can be retried safely.

        Updates are rolled forward because they are idempotent. Inserts are rolled back because
        a retry would duplicate keyless rows. The checkpoint does not advance.
        """
        step = self.journal.latest()
        if step.finished:
            return
        log.warning("merge %d into %s was interrupted", step.number, self.rows.name)
        self.rows.recover()
        self.updates.recover()
        if "repacked" in step.details:
            self._repack(step)
            return
        if uncommitted_cells := self.rows.cells_of_merge(step.number):
            self.rows.replace_partitions(
                create_empty_df(self.rows.spark, self.rows.schema), uncommitted_cells
            )
        self._close_after(self._rewrite(step), step, set(), {}, complete=False)

    def months_since(self, merge_id: int, details_key: str = "months") -> Months:
        """Return the months possibly modified after `merge_id`, or those compacted ("repacked")."""
        later_steps = self.journal.after(merge_id)
        return {
            month for step in later_steps for month in step.details.get(details_key, ())
        }

    def changes_since(self, merge_id: int) -> ChangeSet:
        """Return the net changes after `merge_id`, reading only the affected months."""
        is_new = F.col("added_in") > merge_id
        inserts_df = self.rows.read_partitions(self.months_since(merge_id)).where(
            is_new
        )
        updates_df = self.updates.read().where((F.col("merge_id") > merge_id) & ~is_new)
        if self.last_merge() - merge_id > 1:
            updates_df = durable(merge.collapse_updates(updates_df))
        return ChangeSet(updates_df, inserts_df)

    def _insert(self, step: JournalEntry, sales_df: DataFrame) -> None:
        self.rows.append(prepare_inserts(sales_df, step.number, self.rows_per_cell))

    def _change(
        self, changes: ChangeSet, months: Months, progress: dict[str, Any]
    ) -> int:
        """Apply a change set. Inserts go to new cells, so updates can be staged concurrently."""
        step = self.journal.begin()

        def stage_updates() -> _StagedRewrite:
            self.updates.add_partition(step.number, changes.updates)
            return self._rewrite(step)

        rewrite, _ = run_concurrently(
            self.rows.spark, stage_updates, lambda: self._insert(step, changes.inserts)
        )
        return self._close_after(rewrite, step, months, progress)

    def _rewrite(self, step: JournalEntry) -> _StagedRewrite:
        patch = Patch(self.updates.read_partitions({step.number}))
        staging = self._draft(step)
        staged_df = (
            staging.of(lambda: patch.applied_to(self.rows)) if patch.cells else None
        )
        return _StagedRewrite(patch, staging, staged_df)

    def _close_after(
        self,
        rewrite: _StagedRewrite,
        step: JournalEntry,
        months: Months,
        progress: dict[str, Any],
        complete: bool = True,
    ) -> int:
        patch, staging, staged_df = rewrite
        if staged_df is not None:
            patch.write(self.rows, staged_df)
        self._close(
            step, months | {month for month, _ in patch.cells}, progress, complete
        )
        staging.discard()
        return step.number

    def _repack(self, step: JournalEntry) -> None:
        months = set(step.details["repacked"])
        staging = self._draft(step)

        def build_compacted_rows() -> DataFrame:
            return assign_new_cells(
                self.rows.read_partitions(months), step.number, self.rows_per_cell
            )

        self.rows.replace_months(staging.of(build_compacted_rows), months)
        self._close(step, set(), {})
        staging.discard()

    def _draft(self, step: JournalEntry) -> StagedOverwrite:
        return StagedOverwrite(self.rows, f"merge_{step.number}")

    def _close(
        self,
        step: JournalEntry,
        months: Months,
        progress: dict[str, Any],
        complete: bool = True,
    ) -> int:
        """Finish the merge's journal entry, carrying over months from preceding failed attempts."""
        last_details = self.journal.last_finished().details
        carried_over_months = (
            () if last_details.get("complete", True) else last_details["months"]
        )
        self.journal.finish(
            step,
            months=sorted({*months, *carried_over_months}, key=str),
            progress={**last_details.get("progress", {}), **progress},
            complete=complete,
        )
        log.info(
            "merge %d into %s touched %d months",
            step.number,
            self.rows.name,
            len(months),
        )
        return step.number
