"""Historical corrections: withdraw loaded files and repair quarantined values."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators import revisions
from retailflow.operators.catalogue import with_null_source_labels
from retailflow.operators.harmonise import (
    Feeds,
    is_repairable,
    union_feeds,
    with_notation_repaired,
)
from retailflow.operators.joins import materialise_lookup
from retailflow.operators.sieve import build_sale_filter
from retailflow.plans import bronze, gold, silver
from retailflow.plans.warehouse import Warehouse
from retailflow.runtime import run_concurrently, durable_columns, releasing_scratch
from retailflow.schemas import LINEAGE, RECORD
from retailflow.settings import Store
from retailflow.sources.tables import StagedOverwrite

log = logging.getLogger(__name__)

_RAW_CONSUMER_STREAMS = ("silver", "store_revenue", "load_monitor")


def withdraw_files(warehouse: Warehouse, chosen: Column) -> None:
    """Remove loaded files from all layers and restore the sales they overwrote.

    `chosen` is a predicate on store_id, source_file and ingested_at. Matching rows move to the
    withdrawn_rows table. The files stay in the archive, and a rebuild withdraws them again.
    """
    if warehouse.files.existing(
        [warehouse.stream_folder(name) for name in _RAW_CONSUMER_STREAMS]
    ):
        raise ValueError(
            "a stream follows the raw tables and would read rewritten rows again"
        )
    bronze.resume_interrupted_load(warehouse)
    finish_withdrawal(warehouse)
    store_dfs = [
        df.withColumnsRenamed(dict(zip(store.dialect.columns, RECORD.names)))
        for store, df in warehouse.feeds().items()
    ]
    withdrawn_df = reduce(DataFrame.unionByName, store_dfs).where(chosen)
    if not withdrawn_df.isEmpty():
        step = warehouse.withdrawal_journal.begin()
        warehouse.withdrawn_rows.add_partition(
            step.number, withdrawn_df.hint("rebalance")
        )
        finish_withdrawal(warehouse)
    silver.run(warehouse)
    gold.run(warehouse)


@releasing_scratch()
def finish_withdrawal(warehouse: Warehouse) -> None:
    """Delete a pending withdrawal's rows from the raw tables and the unified table."""
    step = warehouse.withdrawal_journal.latest()
    if step.finished:
        return
    warehouse.withdrawn_rows.recover()
    withdrawn_files_df = materialise_lookup(
        warehouse.withdrawn_rows.read().select(*LINEAGE.names).distinct()
    )
    partitions_df = warehouse.withdrawn_rows.read_partitions({step.number}).select(
        "store_id", "load_id"
    )
    loads_by_store = defaultdict(set)
    for store_id, load_id in partitions_df.distinct().collect():
        loads_by_store[store_id].add(load_id)

    def rewrite_raw_partitions(store_id: str) -> StagedOverwrite:
        table = warehouse.raw[warehouse.settings.store(store_id)]
        table.recover()
        staging = StagedOverwrite(table, f"withdrawal_{step.number}")
        raw_df = table.read_partitions(loads_by_store[store_id])
        retained_df = staging.of(
            lambda: raw_df.join(withdrawn_files_df, LINEAGE.names, "left_anti")
        )
        table.replace_partitions(
            retained_df, vacated={(load_id,) for load_id in loads_by_store[store_id]}
        )
        return staging

    staged_overwrites = run_concurrently(
        warehouse.spark,
        *[partial(rewrite_raw_partitions, store_id) for store_id in loads_by_store],
    )
    _restore_sales(warehouse, withdrawn_files_df)
    warehouse.withdrawal_journal.finish(step)
    for staging in staged_overwrites:
        staging.discard()
    log.info(
        "withdrawal %d took rows out of %d raw tables", step.number, len(loads_by_store)
    )


def _restore_sales(warehouse: Warehouse, withdrawn_files_df: DataFrame) -> None:
    sales = warehouse.sales
    policy = warehouse.settings.merge
    sales.recover()
    raw_df = union_feeds(
        silver.read_feeds(warehouse, 0, sales.progress().get("load_id", 0))
    )
    preimages_df = (
        sales.updates.read()
        .select("previous.*")
        .join(withdrawn_files_df, LINEAGE.names, "left_anti")
    )
    affected_df = durable_columns(
        sales.rows.read().join(withdrawn_files_df, LINEAGE.names, "left_semi")
    )
    sale_filter = build_sale_filter(affected_df)
    candidates_df = durable_columns(sale_filter.passing(raw_df))
    sales.apply(
        revisions.plan_withdrawal(
            affected_df,
            silver.to_unified_lines(
                candidates_df, silver.load_lookup(warehouse), policy
            ),
            with_null_source_labels(sale_filter.passing(preimages_df)),
            policy.keys,
        )
    )


@releasing_scratch()
def repair_quarantined(warehouse: Warehouse) -> None:
    """Reparse invalid values using each store's formats and merge the repaired rows.

    Raw rows are not modified. The unified table ends up as if the values had parsed on the
    first load, and only rows that are still invalid remain in quarantine. The next gold run
    updates the euro tables. Only rows that may share a sale ID with a repairable row are cast
    and translated again.
    """
    finish_withdrawal(warehouse)
    silver.run(warehouse)
    sales = warehouse.sales
    policy = warehouse.settings.merge
    lookup_df = silver.load_lookup(warehouse)
    sales.recover()
    merged_load_id = sales.progress().get("load_id", 0)
    is_merged = F.col("load_id") <= merged_load_id
    raw_feeds = {store: df.where(is_merged) for store, df in warehouse.feeds().items()}

    def materialise_feeds(build_feed: Callable[[Store], DataFrame]) -> Feeds:
        write_tasks = [
            partial(durable_columns, build_feed(store)) for store in raw_feeds
        ]
        return dict(zip(raw_feeds, run_concurrently(warehouse.spark, *write_tasks)))

    def with_sale_key(store: Store) -> DataFrame:
        sale_id = F.col(store.dialect.columns[0])
        return raw_feeds[store].withColumns(
            {"store_name": F.lit(store.name), "sale_id": sale_id}
        )

    def unify_feeds(feeds: Feeds, apply_repairs: bool) -> DataFrame:
        is_eligible = F.lit(apply_repairs)
        prepared_feeds = {
            store: with_notation_repaired(store, feeds[store], is_eligible)
            for store in feeds
        }
        return silver.to_unified_lines(union_feeds(prepared_feeds), lookup_df, policy)

    repairable_feeds = materialise_feeds(
        lambda store: raw_feeds[store].where(is_repairable(store))
    )
    sale_filter = build_sale_filter(union_feeds(repairable_feeds))
    before_after_df = unify_feeds(repairable_feeds, apply_repairs=False).union(
        unify_feeds(repairable_feeds, apply_repairs=True)
    )
    candidates_df = unify_feeds(
        materialise_feeds(lambda store: sale_filter.passing(with_sale_key(store))),
        apply_repairs=True,
    )
    target_df = sale_filter.passing(sales.rows.read())
    changes = revisions.plan_repair(
        target_df, candidates_df, before_after_df, policy.keys
    )
    sales.apply(changes, repaired_through=merged_load_id)
    silver.screen_repaired(warehouse)
