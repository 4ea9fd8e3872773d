"""Check the rows, column names and types of each exact query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from retailflow.queries import (
    catalogue,
    catalogue_sql,
    feeds,
    feeds_sql,
    kpis,
    kpis_sql,
    landing,
    landing_sql,
    reports,
    reports_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    unified,
    unified_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    landing.landing_discovery: landing_sql.LANDED_FILES,
    landing.landing_header_check: landing_sql.HEADER_CHECKS,
    landing.landing_rejected_lines: landing_sql.REJECTED_LINES,
    landing.landing_recover_by_header: landing_sql.RECOVERED_RECORDS,
    landing.landing_type_inference: landing_sql.INFERRED_TYPES,
    landing.landing_duplicate_files: landing_sql.DUPLICATE_FILES,
    landing.bronze_ingest_all_stores: landing_sql.LOADED_RECORDS,
    landing.bronze_append_store: landing_sql.PARIS_AFTER_APPEND,
    landing.archive_restore: landing_sql.RESTORE_OUTCOMES,
    feeds.feed_harmonise: feeds_sql.HARMONISED_LINES,
    feeds.feed_quarantine: feeds_sql.QUARANTINED_ROWS,
    feeds.feed_fault_counts: feeds_sql.ERROR_COUNTS,
    feeds.feed_profile: feeds_sql.COLUMN_PROFILES,
    feeds.bronze_load_log: feeds_sql.LOAD_LOG,
    feeds.merge_key_conflicts: feeds_sql.KEY_CONFLICTS,
    feeds.redated_sales: feeds_sql.REDATED_SALE_IDS,
    feeds.late_arrivals: feeds_sql.ARRIVAL_LAGS,
    feeds.layer_reconciliation: feeds_sql.RECONCILIATION,
    feeds.sale_version_history: feeds_sql.SALE_VERSIONS,
    feeds.revenue_as_of: feeds_sql.REVENUE_AT_MONTH_ENDS,
    catalogue.catalogue_load: catalogue_sql.CATALOGUE_LOOKUP,
    catalogue.catalogue_translate: catalogue_sql.TRANSLATED_LABELS,
    catalogue.catalogue_conflicts: catalogue_sql.DUPLICATE_KEYS,
    catalogue.unmatched_catalogue: catalogue_sql.UNMATCHED_LABELS,
    catalogue.catalogue_edition_changes: catalogue_sql.EDITION_CHANGES,
    catalogue.catalogue_retranslate: catalogue_sql.RELABELLED_SALES,
    catalogue.product_alias_groups: catalogue_sql.ALIAS_FAMILIES,
    unified.silver_unified_sales: unified_sql.UNIFIED_SALES,
    unified.silver_merge_sales: unified_sql.MERGED_SALES,
    unified.silver_merge_null_safe: unified_sql.MERGED_WITHOUT_KNOWN_KEYLESS,
    unified.silver_merge_redated: unified_sql.MERGED_BY_SALE_ID,
    unified.silver_change_feed: unified_sql.MERGE_CHANGES,
    unified.quarantine_repair: unified_sql.REPAIRED_SALES,
    kpis.gold_sales_fact: kpis_sql.SALES_FACT,
    kpis.gold_build_tables: kpis_sql.BOOKED_KPIS,
    kpis.gold_fact_merge: kpis_sql.MERGED_FACT,
    kpis.kpi_revenue_monthly: kpis_sql.MONTHLY_REVENUE,
    kpis.kpi_revenue_store_monthly: kpis_sql.MONTHLY_STORE_REVENUE,
    kpis.kpi_products_by_quantity: kpis_sql.PRODUCTS_BY_QUANTITY,
    kpis.kpi_products_by_revenue: kpis_sql.PRODUCTS_BY_REVENUE,
    kpis.kpi_refresh_touched_months: kpis_sql.REFRESHED_STORE_REVENUE,
    kpis.kpi_products_from_changes: kpis_sql.MERGED_PRODUCT_TOTALS,
    kpis.merge_preview: kpis_sql.MERGE_EFFECT,
    kpis.fx_restatement: kpis_sql.RESTATEMENT_EFFECT,
    kpis.unmatched_rates: kpis_sql.SALES_WITHOUT_RATE,
    runs.medallion_first_run: runs_sql.FIRST_RUN_KPIS,
    runs.medallion_scheduled_run: runs_sql.SCHEDULED_RUN_KPIS,
    runs.medallion_restart: runs_sql.STORE_STATUS,
    runs.medallion_backlog: runs_sql.FIRST_RUN_KPIS,
    runs.medallion_admit_recovered: runs_sql.ADMITTED_KPIS,
    runs.medallion_withdraw_files: runs_sql.FACT_WITHOUT_FIX_FILES,
    runs.archive_rebuild_history: runs_sql.KPIS_BEFORE_AND_AFTER_REBUILD,
    runs.archive_replay: runs_sql.REPLAY_KPIS,
    runs.silver_schema_check: runs_sql.BUSINESS_COLUMN_COUNTS,
    reports.missing_sale_days: reports_sql.DAYS_WITHOUT_SALES,
    reports.sale_id_gaps: reports_sql.SALE_ID_GAPS,
    reports.price_outliers: reports_sql.PRICE_OUTLIERS,
    reports.top_products: reports_sql.LEADERBOARDS,
    reports.top_products_store_month: reports_sql.TOP_PRODUCTS_BY_STORE_MONTH,
    reports.revenue_cube: reports_sql.CUBE_TOTALS,
    reports.revenue_growth: reports_sql.MONTHLY_GROWTH,
    reports.daily_revenue_trend: reports_sql.DAILY_TREND,
    reports.price_volume_bridge: reports_sql.YEARLY_BRIDGE,
    reports.product_abc_classes: reports_sql.ABC_CLASSES,
    reports.product_price_by_store: reports_sql.PRICES_BY_STORE,
    reports.price_elasticity: reports_sql.CATEGORY_ELASTICITIES,
    streams.stream_bronze_ingest: landing_sql.LOADED_RECORDS,
    streams.stream_silver_merge: unified_sql.UNIFIED_SALES,
    streams.stream_kpi_store_monthly: streams_sql.LIVE_STORE_REVENUE,
    streams.stream_load_monitor: streams_sql.LOAD_QUALITY,
    streams.stream_top_products: reports_sql.LEADERBOARDS,
    streams.stream_revenue_windows: streams_sql.FOUR_WEEK_REVENUE,
}
EXPORT_FIXTURES = ("sample_export", "awkward_export", "empty_export")
MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, as one query leaves most cores idle during planning."""

    def compare(query, export_dir):
        assert_matches_sql(query(spark, export_dir), SQL_BY_QUERY[query], export_dir)

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["export"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (query, export): pool.submit(compare, query, request.getfixturevalue(export))
        for query, export in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", EXPORT_FIXTURES)
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, export):
    comparisons[query, export].result()
