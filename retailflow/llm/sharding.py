"""Uniform random shuffle into exactly sized shards (Gustedt, J. Discrete Algorithms 6, 2008).

Under a uniform permutation, the matrix of row counts sent from each source partition to each target
follows a multivariate hypergeometric distribution. This transfer matrix is sampled first. Each
partition then permutes its rows and splits them according to its row of the matrix. After the
exchange, each target permutes the rows it received. This needs one shuffle and no global sort.

The targets are consecutive segments of a shard, so no task has to hold a whole shard. The full
matrix is never materialised either: each task derives its own row from the seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.batches import ship_library, to_struct_array
from retailflow.runtime import durable

SEGMENT_ROWS = 50_000
# `monotonically_increasing_id` puts the row index in the lower 33 bits and the partition id above.
_ROW_INDEX_BITS = 33


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    Shard sizes differ by at most one row, with larger shards first, and all row permutations are
    equally likely. Assignment ignores column values, so nulls, long texts and duplicates need no
    special handling. If there are fewer rows than shards, the trailing shards are empty. The result
    is deterministic for a given seed and input partitioning. The input is first materialised to
    shared storage so that retried tasks see exactly the rows that were counted.
    """
    if shards < 1 or segment_rows < 1:
        raise ValueError("shards and segment_rows must be positive")
    spark = docs.sparkSession
    row = F.struct("*").alias("row")
    snapshot = durable(
        docs.drop("shard", "slot").select(row, F.monotonically_increasing_id())
    )
    snapshot = snapshot.toDF("row", "origin")
    counts = dict(
        snapshot.groupBy(F.shiftright("origin", _ROW_INDEX_BITS)).count().collect()
    )
    source_sizes = np.array(
        [counts.get(n, 0) for n in range(max(counts, default=0) + 1)]
    )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    segments_per_shard = math.ceil(
        max(n_partitions, source_sizes.sum() / segment_rows) / shards
    )
    segment_sizes = _split_evenly(
        _split_evenly(source_sizes.sum(), shards), segments_per_shard
    )
    shuffle_window = Window.partitionBy("segment").orderBy(
        F.xxhash64(F.lit(seed), "origin"), "origin"
    )
    return (
        snapshot.withColumn(
            "target", _assign_target_segments(spark, source_sizes, segment_sizes, seed)
        )
        .select("row", "origin", "target.*")
        .repartitionById(segment_sizes.size, "segment")
        .withColumn(
            "slot", F.col("first_slot") + F.row_number().over(shuffle_window) - 1
        )
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shuffle_into_shards` to a new directory, partitioned by shard.

    Each segment is one Parquet file. Reading the files in name order yields rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _split_evenly(totals: np.ndarray, n_parts: int) -> np.ndarray:
    quotient, remainder = np.divmod(np.asarray(totals)[..., None], n_parts)
    return quotient + (np.arange(n_parts) < remainder)


def _assign_target_segments(
    spark: SparkSession, source_sizes: np.ndarray, segment_sizes: np.ndarray, seed: int
) -> Column:
    """Map `origin` to a struct of the row's target segment, its shard and its first slot."""
    ship_library(spark)
    broadcast_sizes = spark.sparkContext.broadcast((source_sizes, segment_sizes))

    def assign_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        source_rows, segment_rows = broadcast_sizes.value
        first_slots = (segment_rows.cumsum(axis=1) - segment_rows).ravel()

        @lru_cache(maxsize=1)
        def get_assignments(source: int) -> np.ndarray:
            counts = sample_transfer_counts(
                source_rows, segment_rows.ravel(), source, seed
            )
            segment_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            return _create_rng(seed, source, source + 1).permutation(segment_ids)

        for batch in batches:
            partitions, row_indices = np.divmod(batch.to_numpy(), 1 << _ROW_INDEX_BITS)
            segment = np.empty(len(batch), np.int32)
            for source in np.unique(partitions).tolist():
                segment[partitions == source] = get_assignments(source)[
                    row_indices[partitions == source]
                ]
            shard = segment // segment_rows.shape[1]
            yield to_struct_array(
                segment=segment, shard=shard, first_slot=first_slots[segment]
            )

    return F.arrow_udf(assign_segments, "segment int, shard int, first_slot long")(
        "origin"
    )


def sample_transfer_counts(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that one source partition sends to each target.

    Bisects the range of sources until one remains, sampling the lower half's share of the target
    slots at each step. Each sample is seeded by its range, so it is consistent across sources.
    """
    start, end = 0, len(source_sizes)
    while end - start > 1:
        mid = (start + end) // 2
        lower_counts = sample_hypergeometric(
            _create_rng(seed, start, end), target_sizes, source_sizes[start:mid].sum()
        )
        if source < mid:
            end, target_sizes = mid, lower_counts
        else:
            start = mid
            target_sizes = target_sizes - lower_counts
    return target_sizes


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count for each category.

    NumPy's sampler is limited to a population of one billion. This version applies Bernoulli
    sampling, then corrects any surplus or shortfall the same way. Every step treats items
    symmetrically, so all subsets of the requested size are equally likely.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _create_rng(seed: int, start: int, end: int) -> np.random.Generator:
    return np.random.default_rng([start, end, seed % (1 << 64)])
