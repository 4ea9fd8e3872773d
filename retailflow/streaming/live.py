"""Streaming KPIs.

These queries use no watermark, because sales can arrive months late and must still be counted.
Their state holds one row per output group, never one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.operators import kpis
from retailflow.operators.catalogue import LABEL_COLUMNS, translate
from retailflow.operators.feed_audit import summarise_load_quality
from retailflow.operators.harmonise import harmonise
from retailflow.operators.merge import change_feed
from retailflow.plans import kpi_tables, silver
from retailflow.plans.warehouse import Warehouse
from retailflow.runtime import durable
from retailflow.schemas import SALE, SOURCE_LABELS, TEXT
from retailflow.sources.tables import isin_null_safe, create_small_df
from retailflow.streaming import runner
from retailflow.streaming.layers import merge_batch, read_raw_stream


def start_store_revenue(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream monthly revenue per store from the raw tables, without waiting for translation.

    A correction must replace the previously counted amount, so the current version of each sale is
    kept in a ledger, with its label and location columns nulled. Each micro-batch applies its
    signed ledger deltas to the running totals, so no month is recomputed.
    """
    ledger = warehouse.live_sales
    settings = warehouse.settings
    unused_cols = [*LABEL_COLUMNS, *SOURCE_LABELS.names, "city", "country"]

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        null_cols = dict.fromkeys(unused_cols, F.lit(None).cast(TEXT))
        projected_df = lines_df.withColumns(null_cols).select(
            *SALE.names, *SOURCE_LABELS.names
        )
        merge_batch(ledger, projected_df, settings.merge, batch_id)
        months = ledger.months_since(ledger.last_merge() - 1)
        totals_df = kpis.finalise_aggregates(
            _refresh_store_totals(warehouse).where(isin_null_safe("year_month", months))
        )
        kpi_tables.replace_months(warehouse.live_store_monthly, totals_df, months)

    stream_df = harmonise(read_raw_stream(warehouse)).drop(*LABEL_COLUMNS)
    return runner.start(warehouse, "store_revenue", stream_df, process_batch, every)


def start_load_monitor(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream counts of invalid, untranslated and late raw rows per store and load date."""
    lines_df = translate(
        harmonise(read_raw_stream(warehouse)), silver.load_lookup(warehouse)
    )

    def process_batch(counts_df: DataFrame, _: int) -> None:
        warehouse.live_load_quality.replace(counts_df)

    return runner.start(
        warehouse,
        "load_monitor",
        summarise_load_quality(lines_df),
        process_batch,
        every,
        "complete",
    )


def start_top_products(
    warehouse: Warehouse, every: str | None = None, size: int = 10
) -> StreamingQuery:
    """Stream the top `size` products by revenue and by quantity.

    Each micro-batch emits only updated totals, which are ranked against the stored top products.
    All products are re-ranked only if a return or correction may have moved another into the top N.
    """
    aggregates_table = warehouse.live_product_tallies
    top_products_table = warehouse.live_top_products

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates_table.add_partition(batch_id, durable(batch_df).hint("rebalance"))
        changed_df = aggregates_table.read_partitions({batch_id}).drop("batch_id")
        previous_top_rows = top_products_table.read().collect()
        previous_top_df = (
            top_products_table.read().drop("ranked_by", "rank_no").distinct()
        )
        candidates_df = kpis.finalise_aggregates(changed_df).select(
            previous_top_df.columns
        )
        top_rows = kpis.get_top_products(
            previous_top_df.join(changed_df, "product_name", "left_anti").unionByName(
                candidates_df
            ),
            size,
        ).collect()
        if batch_id > 0 and not _rank_cutoffs_not_lowered(
            previous_top_rows, top_rows, size
        ):
            latest_agg = F.max_by(F.struct(*kpis.AGGREGATE_COLUMNS), "batch_id").alias(
                "newest"
            )
            latest_df = aggregates_table.read().groupBy("product_name").agg(latest_agg)
            totals_df = kpis.finalise_aggregates(
                latest_df.select("product_name", "newest.*")
            )
            top_rows = kpis.get_top_products(totals_df, size).collect()
        top_products_table.replace(
            create_small_df(
                warehouse.spark, top_rows, top_products_table.schema.toDDL()
            ).coalesce(1)
        )

    stream_df = kpis.compute_partial_aggregates(
        _read_fact_stream(warehouse), "product_name"
    )
    return runner.start(
        warehouse, "top_products", stream_df, process_batch, every, "update"
    )


def start_revenue_windows(
    warehouse: Warehouse, every: str | None = None, weeks: int = 4
) -> StreamingQuery:
    """Stream revenue per store and category in `weeks`-week sliding windows starting each Monday.

    The state holds weekly aggregates, so each sale is aggregated once rather than once per window.
    """
    group_cols = ("store_name", "category")
    dated_df = _read_fact_stream(warehouse).where("sale_date IS NOT NULL")
    weekly_df = kpis.compute_partial_aggregates(
        dated_df.withColumn("week", F.trunc("sale_date", "week")), "week", *group_cols
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        window_starts = F.array(
            *[F.date_sub("week", 7 * week_offset) for week_offset in range(weeks)]
        )
        exploded_df = batch_df.withColumn("window_start", F.explode(window_starts))
        windows_df = kpis.finalise_aggregates(
            kpis.merge_partial_aggregates(exploded_df, "window_start", *group_cols)
        )
        warehouse.live_revenue_windows.replace(
            windows_df.withColumn("window_end", F.date_add("window_start", 7 * weeks))
        )

    return runner.start(
        warehouse, "revenue_windows", weekly_df, process_batch, every, "complete"
    )


def _refresh_store_totals(warehouse: Warehouse) -> DataFrame:
    """Apply pending ledger changes to the totals per month and store, and return the totals.

    The totals are stored in one small file with the last merge ID, so no change is applied twice.
    """
    table = warehouse.live_store_tallies
    ledger = warehouse.live_sales
    group_cols = kpi_tables.STORE_MONTH
    applied_merge_id = table.read().select(F.max("merge_id")).first()[0] or 0
    if applied_merge_id < ledger.last_merge():
        changes_df = kpis.to_fact(
            change_feed(ledger.changes_since(applied_merge_id)),
            warehouse.settings.rates,
        )
        combined_df = (
            table.read()
            .drop("merge_id")
            .unionByName(kpis.compute_partial_aggregates(changes_df, *group_cols))
        )
        totals_df = durable(
            kpis.merge_partial_aggregates(combined_df, *group_cols)
        ).coalesce(1)
        table.replace(totals_df.withColumn("merge_id", F.lit(ledger.last_merge())))
    return table.read().drop("merge_id")


def _rank_cutoffs_not_lowered(before: list[Row], after: list[Row], size: int) -> bool:
    """Return whether the top-N cutoffs of both rankings are at least as high as before.

    If so, no product with unchanged totals can have entered either ranking.
    """

    def get_cutoffs(top_rows: list[Row]) -> dict[str, tuple]:
        metric_cols = {"revenue": "revenue_eur", "quantity": "total_quantity"}
        return {
            row.ranked_by: (-row[metric_cols[row.ranked_by]], row.product_name)
            for row in top_rows
            if row.rank_no == size
        }

    old, new = get_cutoffs(before), get_cutoffs(after)
    return len(old) == len(new) == 2 and all(
        new[metric] <= old[metric] for metric in old
    )


def _read_fact_stream(warehouse: Warehouse) -> DataFrame:
    """Stream the unified table's change feed as fact rows in euros.

    Streaming the table's own files would double-count old rows, because merges rewrite them.
    """
    if not warehouse.settings.publish_changes:
        raise ValueError(
            "this indicator follows the change feed; turn publish_changes on"
        )
    return kpis.to_fact(warehouse.change_feed.read_stream(), warehouse.settings.rates)
