"""Tests for pre-filtering rows that cannot match any key in a lookup table."""

import pytest
from pyspark.sql import functions as F

from retailflow.llm import listing
from retailflow.llm.listing import LookupTable
from retailflow.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import bag


@pytest.fixture
def no_list_is_short(configure):
    configure({BROADCAST_LIMIT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})


def passing(spark, listed, rows):
    candidates = LookupTable(spark.range(listed), "id").candidates(
        spark.range(rows), "id"
    )
    return {row.id for row in candidates.collect()}


def test_filter_has_no_false_negatives_and_few_false_positives(spark, no_list_is_short):
    candidate_ids = passing(spark, listed=5_000, rows=55_000)
    assert (
        candidate_ids >= set(range(5_000))
        and len(candidate_ids) < 5_000 + 0.05 * 50_000
    )


def test_saturated_filter_has_no_false_negatives(spark, no_list_is_short, monkeypatch):
    monkeypatch.setattr(listing, "MAX_BLOCKS", 2)
    assert passing(spark, listed=5_000, rows=6_000) == set(range(6_000))


@pytest.mark.parametrize("ids", [[], [None, 9100, 9100, 9001]])
def test_splits_all_rows_into_candidates_and_non_candidates(
    spark, no_list_is_short, ids
):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "lane_0", F.lit(0)
    )
    lookup = LookupTable(
        documents(spark, [(key,) for key in ids], "doc_id long"), "doc_id"
    )
    candidates = bag(lookup.candidates(docs, "doc_id"))
    non_candidates = bag(lookup.others(docs, "doc_id"))
    assert candidates + non_candidates == bag(docs)
    assert {row[0] for row in candidates} == set(ids)


def test_broadcastable_lookup_table_skips_filter(spark):
    df = spark.range(10)
    lookup = LookupTable(spark.range(3), "id")
    assert lookup.candidates(df, "id") is df and lookup.others(df, "id").isEmpty()
