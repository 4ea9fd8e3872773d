"""Tests for shard sizes and shuffle uniformity."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from retailflow.llm import queries, sharding
from retailflow.llm.corpus import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import bag, simulate_executor_loss, get_physical_plan


def expected_shard_positions(n_rows, n_shards):
    return Counter((i % n_shards, i // n_shards) for i in range(n_rows))


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_assigns_one_slot_per_row_with_exact_shard_sizes(spark, shards):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    sharded = sharding.shuffle_into_shards(docs, shards, segment_rows=2)
    assert bag(sharded, "shard", "slot") == expected_shard_positions(
        len(EDGE_CASE_ROWS), shards
    )
    assert bag(sharded.drop("shard", "slot")) == bag(docs.drop("shard", "slot"))


def test_empty_input_returns_no_rows(spark):
    assert sharding.shuffle_into_shards(documents(spark, []), 3).collect() == []


def test_transfer_counts_follow_hypergeometric_distribution():
    source_sizes = np.array([3, 0, 4, 5])
    target_sizes = np.array([5, 7])
    observed = Counter(
        sharding.sample_transfer_counts(source_sizes, target_sizes, 2, seed)[0]
        for seed in range(3000)
    )
    for count in range(5):
        probability = math.comb(5, count) * math.comb(7, 4 - count) / math.comb(12, 4)
        assert observed[count] / 3000 == pytest.approx(probability, abs=0.025)


def test_transfer_matrix_preserves_marginals_for_a_trillion_rows():
    source_sizes = np.array([5, 0, 3, 1, 1]) * 10**11
    target_sizes = np.full(8, 125 * 10**9)
    matrix = np.array(
        [
            sharding.sample_transfer_counts(source_sizes, target_sizes, n, seed=-1)
            for n in range(5)
        ]
    )
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


def test_order_is_random_and_reproducible_after_executor_loss(spark):
    sharded = sharding.shuffle_into_shards(
        spark.range(0, 20_000, 1, 3), 4, segment_rows=1000
    )
    assert get_physical_plan(sharded).count(") Exchange") == 1
    rows = bag(sharded)
    simulate_executor_loss(spark)
    assert bag(sharded) == rows

    ids, shards, slots = np.array(sorted(rows)).T
    assert np.abs(np.corrcoef([ids, shards, slots, slots % 1000])[0, 1:]).max() < 0.03
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(1 / 4, abs=0.015)
    assert (
        bag(sharding.shuffle_into_shards(spark.range(0, 20_000, 1, 3), 4, 1, 1000))
        != rows
    )


def test_files_sorted_by_name_are_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.shuffle_into_shards(spark.range(101), 2), str(tmp_path / "out")
    )
    for shard, size in enumerate([51, 50]):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) == 4 and slots == list(range(size))


def test_report_has_size_checksum_and_position_for_each_document(spark, small_export):
    report = queries.shard_layout(spark, small_export)
    docs = (
        read_table(spark, small_export, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert bag(report, "doc_id", "size", "text_crc32") == Counter(expected)
    assert bag(report, "shard", "slot") == expected_shard_positions(len(docs), 24)
