"""Compute hashed word shingle sets and count the shingles unique to each document."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from retailflow.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    ship_library,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from retailflow.llm.columns import text_or_empty
from retailflow.llm.words import GOLDEN_RATIO_64, Words, build_byte_classes, mix64

SHINGLES_PER_BUCKET = 3_000_000
_WORD_BYTE_CLASSES = build_byte_classes(rb"[^\x20\x09-\x0D]")
_POSTING_BATCH_BYTES = 2 << 20
_NO_OWNER = np.iinfo(np.int64).min


def shingle_set(shingle_words: int, with_shingles: bool) -> Column:
    """Shingle `text` into a struct of `set_key` (set digest), `size` and optionally `shingles`."""

    def build_shingle_structs(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingle_sets(texts, shingle_words)
        digests = [
            hashlib.sha256(shingles[a:b]).digest()[:16] for a, b in pairwise(offsets)
        ]
        fields = {"set_key": pa.array(digests, pa.binary()), "size": np.diff(offsets)}
        if with_shingles:
            fields["shingles"] = to_list_array(shingles.view(np.int64), offsets)
        return to_struct_array(**fields)

    schema = "set_key binary, size long" + (
        ", shingles array<long>" if with_shingles else ""
    )
    return sliced_udf(build_shingle_structs, schema)(text_or_empty())


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = Words.of(texts, _WORD_BYTE_CLASSES)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than `width` words still forms a single shingle.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = mix64(hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def count_unshared(
    docs: DataFrame, shingle_words: int, total_shingles: int
) -> DataFrame:
    """Count the shingles that appear in no other row, as `unshared` per non-null `doc_id`.

    Documents with no unshared shingles are omitted.

    This is the only shuffle over every shingle in the corpus, so shingles are packed into arrays
    and identified by a bucket plus 32 hash bits. Collisions count as shared, which makes the result
    a lower bound. Shingles are deduplicated within each slice of documents so that frequent ones
    do not skew a bucket, and the number of buckets scales with `total_shingles`.
    """
    spark = docs.sparkSession
    ship_library(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * max(
        1, math.ceil(total_shingles / (n_partitions * SHINGLES_PER_BUCKET))
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(_NO_OWNER).to_numpy()
            for row_slice in iter_slices(batch["text"], _POSTING_BATCH_BYTES):
                shingles, offsets = _compute_shingle_sets(
                    batch["text"][row_slice], shingle_words
                )
                distinct_mask, singleton_mask = _distinct_and_singleton_masks(shingles)
                owners = np.where(
                    singleton_mask,
                    np.repeat(ids[row_slice], np.diff(offsets)),
                    _NO_OWNER,
                )
                shingles = shingles.compress(distinct_mask)
                owners = owners.compress(distinct_mask)
                yield _pack_buckets((shingles >> 32) % n_buckets, owners, shingles)

    def find_unshared(bucket: pa.Table) -> pa.Table:
        owners, hashes = _unpack_buckets(bucket)
        owners = owners.compress(
            _distinct_and_singleton_masks(hashes)[1] & (owners != _NO_OWNER)
        )
        owners, counts = np.unique(owners, return_counts=True)
        return pa.table(
            _pack_buckets(mix64(owners.view(np.uint64)) % n_buckets, owners, counts)
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        counts = pa.table(_unpack_buckets(bucket), names=["doc_id", "n"])
        sums = counts.group_by("doc_id", use_threads=False).aggregate([("n", "sum")])
        return pa.table({"doc_id": sums["doc_id"], "unshared": sums["n_sum"]})

    def apply_by_bucket(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            df.repartitionById(n_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    packed_schema = "bucket int, owners array<long>, values array<int>"
    postings = docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        emit_postings, packed_schema
    )
    return apply_by_bucket(
        apply_by_bucket(postings, find_unshared, packed_schema),
        sum_counts,
        "doc_id long, unshared long",
    )


def _distinct_and_singleton_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence of each distinct value and for values that occur once."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    distinct_mask, singleton_mask = np.empty((2, len(values)), bool)
    distinct_mask[order], singleton_mask[order] = (
        is_boundary[:-1],
        is_boundary[:-1] & is_boundary[1:],
    )
    return distinct_mask, singleton_mask


def _pack_buckets(
    buckets: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, preserving owner order for better compression."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets)
    non_empty_buckets = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes[non_empty_buckets])
    return pa.record_batch(
        {
            "bucket": non_empty_buckets.astype(np.int32),
            "owners": to_list_array(owners[order], offsets),
            "values": to_list_array(values.astype(np.int32)[order], offsets),
        }
    )


def _unpack_buckets(table: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in ("owners", "values")]
