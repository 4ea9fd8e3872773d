"""Gold layer: keep the euro fact table and the KPI tables in sync with the unified table."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.kpis import to_fact
from retailflow.operators.merge import change_feed
from retailflow.plans import kpi_tables
from retailflow.plans.upsert import Patch
from retailflow.plans.warehouse import Warehouse
from retailflow.runtime import releasing_scratch, sortable_tasks

log = logging.getLogger(__name__)

# Gold layer state: the merge_id, the exchange rates, and whether the KPIs have been written.
State = dict[str, Any]


@releasing_scratch()
def run(warehouse: Warehouse, with_kpis: bool = True) -> None:
    """Update the gold tables from the unified table and the configured exchange rates.

    The first run is a full build. Later runs are incremental, so their cost scales with the
    merged changes rather than the full history. If a run skips the KPIs, the next run that
    includes them rebuilds them.
    """
    warehouse.sales.recover()
    rates = {currency: str(rate) for currency, rate in warehouse.settings.rates.items()}
    target_state = {
        "merge_id": warehouse.sales.last_merge(),
        "rates": rates,
        "has_kpis": with_kpis,
    }
    journal = warehouse.gold_journal
    last_run_id, last_state, _ = journal.last_finished()
    interrupted_states = [step.details for step in journal.after(last_run_id)]
    if (
        last_state in (target_state, target_state | {"has_kpis": True})
        and not interrupted_states
    ):
        return

    step = journal.begin(**target_state)
    change_feed_df = None
    if interrupted_states:
        _recover_failed_run(warehouse, last_state, [*interrupted_states, target_state])
    elif not last_state:
        write_fact(warehouse, warehouse.sales.rows.read())
    else:
        change_feed_df = _merge_changes_into_fact(warehouse, last_state["merge_id"])
        if last_state["rates"] != rates:
            restate(warehouse)

    if (
        with_kpis
        and change_feed_df is not None
        and last_state["has_kpis"]
        and last_state["rates"] == rates
    ):
        kpi_tables.refresh(
            warehouse,
            warehouse.sales.months_since(last_state["merge_id"]),
            change_feed_df,
        )
    elif with_kpis:
        kpi_tables.rebuild(warehouse)
    journal.finish(step)
    log.info("the gold tables are up to date with merge %d", target_state["merge_id"])


def build(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Rebuild the fact table and all KPI tables from unified sales."""
    write_fact(warehouse, sales_df)
    kpi_tables.rebuild(warehouse)


def write_fact(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Overwrite the fact table. `sales_df` must have row IDs and be partitioned by cell."""
    with sortable_tasks(warehouse.spark):
        warehouse.fact.replace(_build_fact_rows(warehouse, sales_df))


def restate(warehouse: Warehouse) -> None:
    """Recompute all fact rows at the configured exchange rates, without a shuffle."""
    with sortable_tasks(warehouse.spark):
        warehouse.fact.replace_partitions(
            _build_fact_rows(warehouse, warehouse.fact.read())
        )


def _merge_changes_into_fact(warehouse: Warehouse, merge_id: int) -> DataFrame:
    """Merge the sales changed since `merge_id` into the fact table; return them as a change feed.

    Rows are located by row ID and cell, which avoids a second join on the merge keys. The
    overwrite is not staged, because rows lost in a failure can be rebuilt from the unified table.
    """
    fact = warehouse.fact
    changes = warehouse.sales.changes_since(merge_id)
    if warehouse.sales.months_since(merge_id, "repacked"):
        _rebuild_changed_months(warehouse, merge_id)
    else:
        patch = Patch(_build_fact_rows(warehouse, changes.updates))
        with sortable_tasks(warehouse.spark):
            if patch.cells:
                patch.write(fact, patch.applied_to(fact))
            fact.append(_build_fact_rows(warehouse, changes.inserts))
    return change_feed(changes)


def _recover_failed_run(
    warehouse: Warehouse, last_state: State, attempts: list[State]
) -> None:
    """Rewrite all fact rows a failed run may have written, since its progress is unknown."""
    log.warning("the last gold run was interrupted and is done again")
    warehouse.fact.recover()
    warehouse.revenue_store_monthly.recover()
    if all(attempt["rates"] == last_state.get("rates") for attempt in attempts):
        _rebuild_changed_months(warehouse, last_state["merge_id"])
    else:
        write_fact(warehouse, warehouse.sales.rows.read())


def _rebuild_changed_months(warehouse: Warehouse, merge_id: int) -> None:
    """Rebuild the months that were modified or compacted since `merge_id`."""
    sales = warehouse.sales
    months = sales.months_since(merge_id) | sales.months_since(merge_id, "repacked")
    with sortable_tasks(warehouse.spark):
        warehouse.fact.replace_months(
            _build_fact_rows(warehouse, sales.rows.read()), months
        )


def _build_fact_rows(warehouse: Warehouse, sales_df: DataFrame) -> DataFrame:
    return to_fact(sales_df, warehouse.settings.rates).withColumn(
        "built_at", F.current_timestamp()
    )
