"""Silver layer: maintain a typed, translated and deduplicated table of all stores' sales."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators import catalogue, merge
from retailflow.operators.harmonise import (
    Feeds,
    harmonise,
    split_valid_invalid,
    union_feeds,
    with_notation_repaired,
)
from retailflow.operators.joins import materialise_lookup
from retailflow.operators.sieve import build_sale_filter
from retailflow.plans.warehouse import Warehouse
from retailflow.runtime import run_concurrently, durable_columns, releasing_scratch
from retailflow.schemas import LINEAGE, RECORD, SALE, SOURCE_LABELS
from retailflow.settings import MergePolicy
from retailflow.sources.catalogue import read_catalogue


def run(warehouse: Warehouse) -> None:
    """Incrementally merge the loads added since the last run. Earlier loads are not reread."""
    sales = warehouse.sales
    sales.rows.create()
    progress = sales.progress()
    if "batch_id" in progress:
        raise ValueError(
            "the unified table is kept by a stream; the batch job would merge twice"
        )
    merged_load_id = progress.get("load_id", 0)
    last_load_id = warehouse.load_journal.last_finished().number
    if last_load_id > merged_load_id:
        merge_feeds(
            warehouse,
            read_feeds(warehouse, merged_load_id, last_load_id),
            load_id=last_load_id,
        )
    if warehouse.settings.publish_changes:
        publish_changes(warehouse)


def read_feeds(warehouse: Warehouse, after_load_id: int, through_load_id: int) -> Feeds:
    """Read the raw loads in (`after_load_id`, `through_load_id`], reapplying earlier repairs."""
    in_load_range = F.col("load_id").between(after_load_id + 1, through_load_id)
    feeds = {store: df.where(in_load_range) for store, df in warehouse.feeds().items()}
    repaired_through = warehouse.sales.progress().get("repaired_through", 0)
    if repaired_through <= after_load_id:
        return feeds
    is_eligible = F.col("load_id") <= repaired_through
    return {
        store: with_notation_repaired(store, df, is_eligible)
        for store, df in feeds.items()
    }


def load_lookup(warehouse: Warehouse) -> DataFrame:
    """Build the translation lookup from the configured catalogue file."""
    catalogue_df = read_catalogue(warehouse.spark, warehouse.settings.catalogue_path)
    return catalogue.build_translation_lookup(catalogue_df)


def to_unified_lines(
    raw_df: DataFrame, lookup_df: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Cast and translate unioned raw rows to the unified table's schema."""
    return _select_stored_columns(
        catalogue.translate(harmonise(raw_df), lookup_df), policy
    )


@releasing_scratch()
def merge_feeds(warehouse: Warehouse, feeds: Feeds, **progress: Any) -> int:
    """Upsert raw rows into the unified table, creating it if needed, and return the merge ID."""
    policy = warehouse.settings.merge
    source_df = to_unified_lines(union_feeds(feeds), load_lookup(warehouse), policy)
    return warehouse.sales.merge(source_df, policy, **progress)


def import_history(warehouse: Warehouse, sales_df: DataFrame) -> int:
    """Backfill sales that predate the warehouse, in one or more calls, and return the merge ID."""
    if warehouse.sales.progress().keys() - {"has_imports"}:
        raise ValueError(
            "history can only be imported before raw rows have been merged"
        )
    history_df = catalogue.with_null_source_labels(sales_df.select(*SALE.names))
    return warehouse.sales.fill(history_df, has_imports=True)


@releasing_scratch()
def publish_changes(warehouse: Warehouse, start_after: int = 0) -> None:
    """Append unpublished changes to the change feed consumed by downstream jobs.

    A new feed starts with a full snapshot as inserts, unless its consumers already have a
    snapshot as of merge `start_after`.
    """
    warehouse.sales.recover()
    feed_table = warehouse.change_feed
    last_merge_id = warehouse.sales.last_merge()
    published_merge_id = max(map(int, feed_table.partitions()), default=start_after)
    if last_merge_id > published_merge_id:
        feed_table.add_partition(
            last_merge_id,
            merge.change_feed(warehouse.sales.changes_since(published_merge_id)),
        )


@releasing_scratch()
def relabel(
    warehouse: Warehouse,
    earlier_catalogue: str | None = None,
    feeds: Feeds | None = None,
) -> int:
    """Apply the current catalogue to previously merged sales and return the merge ID.

    Labels affect which row survives deduplication, so keyed sales are recomputed from `feeds`
    (default: all merged loads). If `earlier_catalogue` gives the path of the version they were
    translated with, only sales affected by the catalogue changes are recomputed. Rows without a
    complete key are retranslated from their stored source labels.
    """
    sales = warehouse.sales
    policy = warehouse.settings.merge
    sales.recover()
    last_load_id = sales.progress().get(
        "load_id", warehouse.load_journal.last_finished().number
    )
    raw_df = union_feeds(feeds or read_feeds(warehouse, 0, last_load_id)).where(
        "needs_translation"
    )
    has_key = merge.has_complete_key(policy.keys)
    source_df = harmonise(raw_df).where(has_key)
    target_df = sales.rows.read()
    catalogue_df = read_catalogue(warehouse.spark, warehouse.settings.catalogue_path)
    if earlier_catalogue:
        changed_pairs_df = catalogue.find_changed_pairs(
            read_catalogue(warehouse.spark, earlier_catalogue), catalogue_df
        )
        changed_labels_df = changed_pairs_df.select(
            *catalogue.ENGLISH_KEY_COLUMNS
        ).toDF(*catalogue.LABEL_COLUMNS)
        keys_df = source_df.join(
            materialise_lookup(changed_labels_df), catalogue.LABEL_COLUMNS
        ).select(*policy.keys)
        affected_keys_df = materialise_lookup(keys_df.distinct())
        sale_filter = build_sale_filter(affected_keys_df)
        source_df = (
            harmonise(sale_filter.passing(raw_df))
            .where(has_key)
            .join(affected_keys_df, list(policy.keys))
        )
        target_df = sale_filter.passing(target_df)

    lookup_df = catalogue.build_translation_lookup(catalogue_df)
    relabelled_df = merge.get_latest_per_key(
        _select_stored_columns(catalogue.translate(source_df, lookup_df), policy),
        policy.keys,
    )
    updates_df = merge.build_updates(
        materialise_lookup(relabelled_df), target_df, MergePolicy(policy.keys)
    )
    has_same_lineage = (
        "ingested_at = previous.ingested_at AND source_file = previous.source_file"
    )
    keyless_updates_df = catalogue.retranslate(sales.rows.read(), lookup_df).select(
        *updates_df.columns
    )
    updates_df = updates_df.where(has_same_lineage).union(keyless_updates_df)
    return sales.apply(merge.ChangeSet(updates_df, inserts=relabelled_df.limit(0)))


def screen_feeds(warehouse: Warehouse, feeds: Feeds | None = None) -> None:
    """Validate raw rows (default: all) and overwrite the accepted and quarantine tables."""
    watermarks = {} if feeds else _get_raw_watermarks(warehouse)
    valid_df, invalid_df = split_valid_invalid(
        union_feeds(feeds or read_feeds(warehouse, 0, watermarks["load_id"]))
    )
    step = warehouse.screening_journal.begin(**watermarks)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.accepted_rows.replace(valid_df),
        lambda: warehouse.quarantined_rows.replace(invalid_df.hint("rebalance")),
    )
    warehouse.screening_journal.finish(step)


@releasing_scratch()
def screen_repaired(warehouse: Warehouse) -> None:
    """Revalidate rows after a repair, with the same result as `screen_feeds`.

    Repairs never modify valid rows, so only the quarantine table is read if the last validation
    finished and the raw tables have not changed since.
    """
    journal = warehouse.screening_journal
    watermarks = _get_raw_watermarks(warehouse)
    last_step = journal.latest()
    repaired_through = warehouse.sales.progress().get("repaired_through")
    if not (
        last_step.finished
        and last_step.details == watermarks
        and repaired_through == watermarks["load_id"]
    ):
        screen_feeds(warehouse)
        return
    quarantined_df = durable_columns(warehouse.quarantined_rows.read())
    feeds = {}
    for store in warehouse.settings.stores:
        store_df = quarantined_df.where(F.col("store_id") == store.store_id).select(
            *RECORD.names, *LINEAGE.names
        )
        raw_df = store_df.toDF(*store.dialect.columns, *LINEAGE.names)
        feeds[store] = with_notation_repaired(store, raw_df, F.lit(True))
    valid_df, invalid_df = split_valid_invalid(union_feeds(feeds))
    step = journal.begin(**watermarks)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.accepted_rows.append(valid_df.hint("rebalance")),
        lambda: warehouse.quarantined_rows.replace(invalid_df.hint("rebalance")),
    )
    journal.finish(step)


def _get_raw_watermarks(warehouse: Warehouse) -> dict[str, int]:
    return {
        "load_id": warehouse.load_journal.last_finished().number,
        "withdrawal_id": warehouse.withdrawal_journal.last_finished().number,
    }


def _select_stored_columns(translated_df: DataFrame, policy: MergePolicy) -> DataFrame:
    is_keyless = ~merge.has_complete_key(policy.keys)
    source_label_cols = [
        F.when(is_keyless, F.col(name)).alias(name) for name in SOURCE_LABELS.names
    ]
    return translated_df.select(*SALE.names, *source_label_cols)
