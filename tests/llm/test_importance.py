"""Tests for importance resampling. Texts are synthetic, including the low-quality ones."""

import math

import pytest

from retailflow.llm import importance, queries
from retailflow.llm.corpus import read_table
from retailflow.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag, list_checkpoints, get_physical_plan


def test_weight_is_target_to_raw_likelihood_ratio(spark):
    raw = documents(spark, [(1, "a b"), (2, "a c")])
    target = documents(spark, [(1, "a b")])
    model = importance.fit(raw, target, smoothing=1)
    log_weights = dict(
        importance.resample(raw, model).select("doc_id", "log_weight").collect()
    )
    # "a" and its start-of-text bigram are equally likely under both models; the target favours "b" and "a b".
    assert log_weights == pytest.approx(
        {1: 2 * math.log(2 / 1.5), 2: 2 * math.log(1 / 1.5)}
    )


def test_samples_documents_in_proportion_to_weight(spark):
    raw = documents(spark, [(n, "ab"[n % 2]) for n in range(40_000)])
    model = importance.fit(
        raw, documents(spark, [(0, "a")] * 3 + [(0, "b")]), smoothing=1e-9
    )
    sample_counts = bag(importance.filter_selected(raw, model, k=1000), "text")
    # Each text has one unigram and one bigram, so the weights are 1.5 ** 2 and 0.5 ** 2 (9:1).
    assert sample_counts.total() == 1000 and sample_counts["a",] == pytest.approx(
        900, abs=30
    )


def test_selects_top_k_gumbel_keys_regardless_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 20) + " buy now!!!" * (n % 3)) for n in range(60)
    ] + EDGE_CASE_ROWS
    docs = with_clashing_columns(documents(spark, rows))
    model = importance.fit(docs, docs.where("doc_id % 3 = 0"))
    resampled = importance.resample(docs, model, k=35).collect()

    keys = sorted(
        (row.gumbel_key for row in resampled if (row.text or "").strip()), reverse=True
    )
    top_keys = set(keys[:35])
    assert len(resampled) == len(rows) and all(
        row.selected == (row.gumbel_key in top_keys) for row in resampled
    )
    selected = importance.filter_selected(docs.coalesce(1), model, k=35)
    assert selected.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(
        selected
    )
    assert set(bag(selected, "doc_id", "selected")) == {
        (r.doc_id, "kept") for r in resampled if r.selected
    }


def test_selection_agrees_with_held_out_labels(spark, sample_export):
    docs, labels = (
        read_table(spark, sample_export, name) for name in ("documents", "labels")
    )
    model = importance.fit_to_labels(docs, labels.where("doc_id % 3 != 0"))
    held_out = importance.resample(docs, model).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    counts = bag(held_out, "quality", "selected")
    assert (
        counts[1, True] > 20 * counts[1, False]
        and counts[0, False] > 3 * counts[0, True]
    )


@pytest.mark.parametrize("limit", [10**6, -1])
def test_selection_is_robust_to_noisy_unrepresentative_labels(spark, configure, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})

    def generate_low_quality_text(seed):
        return generate_text(seed, 60).replace(" ", " | ")

    rows = [
        (n, generate_text(n, 60) if n < 100 else generate_low_quality_text(n))
        for n in range(120)
    ]
    labels = [(n, int(n < 100)) for n in range(80, 120)]
    labels += [(80, 1), (100, 1), (2, None), (None, 0), (777, 0)]
    docs = documents(spark, rows)
    model = importance.fit_to_labels(docs, documents(spark, labels, LABELS_SCHEMA))
    assert sorted(bag(importance.filter_selected(docs, model))) == rows[:100]


def test_selects_all_rows_without_labels_and_handles_empty_input(spark):
    docs = documents(spark, [(n, generate_text(n, 9)) for n in range(3)])
    labels = documents(spark, [], LABELS_SCHEMA)
    assert bag(
        importance.filter_selected(docs, importance.fit_to_labels(docs, labels))
    ) == bag(docs)
    empty = documents(spark, [])
    assert (
        importance.resample(empty, importance.fit_to_labels(empty, labels)).collect()
        == []
    )


def test_report_covers_all_documents_and_leaves_no_checkpoints(spark, small_export):
    checkpoints_before = list_checkpoints(spark)
    report = queries.quality_selection(spark, small_export)
    assert list_checkpoints(spark) <= checkpoints_before
    assert bag(report, "doc_id") == bag(
        read_table(spark, small_export, "documents"), "doc_id"
    )
