"""Tests that results stay correct when executors lose all shuffle files and cached blocks."""

import pytest

from retailflow.plans import bronze
from retailflow.queries import (
    catalogue,
    catalogue_sql,
    landing,
    landing_sql,
    reports,
    reports_sql,
)
from tests.support import assert_matches_sql, simulate_executor_loss


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (catalogue.product_alias_groups, catalogue_sql.ALIAS_FAMILIES),
        (reports.product_abc_classes, reports_sql.ABC_CLASSES),
    ],
    ids=["components", "running_sums"],
)
def test_checkpointed_results_survive_executor_loss(
    spark, small_export, query, statement
):
    result_df = query(spark, small_export)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, statement, small_export)


def test_line_numbers_are_stable_when_files_are_reread(
    spark, small_export, monkeypatch
):
    original_write_load = bronze._write_load

    def write_after_executor_loss(*args):
        simulate_executor_loss(spark)
        original_write_load(*args)

    monkeypatch.setattr(bronze, "_write_load", write_after_executor_loss)
    records_df = landing.bronze_ingest_all_stores(spark, small_export)
    assert_matches_sql(records_df, landing_sql.LOADED_RECORDS, small_export)
