"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, NeurIPS 2023).

Two bag-of-n-gram models are fitted, one on target text and one on all raw text. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to the weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import sum_segments, sliced_udf
from retailflow.llm.bucket_counts import count_buckets
from retailflow.llm.columns import text_or_empty
from retailflow.llm.listing import LookupTable
from retailflow.llm.words import Words, build_byte_classes, mix64
from retailflow.operators.ordering import with_row_number
from retailflow.runtime import durable, releasing_scratch

BUCKET_BITS = 16
_STEPS_PER_UNIT = 10
_TOKEN_BYTE_CLASSES = build_byte_classes(rb"[\w\x80-\xFF]", rb"\S")


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target to raw probability for each hash bucket.

    The default sample size is the number of documents whose log weight exceeds the threshold `bar`.
    """

    log_ratios: np.ndarray
    bar: float = 0.0


def fit(raw: DataFrame, target: DataFrame, smoothing: float = 5.0) -> ImportanceModel:
    """Fit a model on the hashed unigram and bigram counts of `text` in both DataFrames.

    Each bucket of the target model gets `smoothing` pseudocounts, and the raw model a proportional
    amount, which down-weights rare features. If either DataFrame has no words, all weights are 1.
    """
    labelled_dfs = [
        df.select(F.lit(label).alias("label"), text_or_empty().alias("text"))
        for label, df in enumerate((raw, target))
    ]
    n_buckets = 1 << BUCKET_BITS
    raw_counts, target_counts = count_buckets(
        labelled_dfs[0].union(labelled_dfs[1]),
        (2, n_buckets),
        lambda batch: np.bincount(
            _extract_features(batch)[0].ravel(), minlength=n_buckets
        ),
    )
    if not raw_counts.any():
        return ImportanceModel(np.zeros(n_buckets))
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return ImportanceModel(
        np.log((target_counts + smoothing) / (expected_counts + smoothing))
    )


@releasing_scratch()
def fit_to_labels(docs: DataFrame, labels: DataFrame) -> ImportanceModel:
    """Fit a model targeting documents with `quality` 1, and tune its threshold on all labels.

    `bar` is the lowest threshold that minimises misclassifications. Unlike the positive label rate,
    it stays valid when the labelled sample is biased. Null labels and labels with no matching
    document are ignored, and a document with several labels takes the lowest. If there are no
    negative labels, every document passes the threshold.
    """
    doc_labels = (
        labels.select(
            F.col("doc_id").try_cast(docs.schema["doc_id"].dataType), "quality"
        )
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    label_lookup = LookupTable(durable(doc_labels), "doc_id")
    texts = docs.select("doc_id", "text")
    labelled_docs = label_lookup.candidates(texts, "doc_id").join(
        label_lookup.rows, "doc_id"
    )
    model = fit(docs, labelled_docs.where("good"))

    # Bins widen with the distance from zero, so at most a few hundred are collected.
    histogram = (
        _with_log_weight(labelled_docs, model)
        .where("log_weight IS NOT NULL")
        .groupBy(F.ceil(F.asinh("log_weight") * _STEPS_PER_UNIT))
        .agg(F.sum(F.expr("if(good, 1, -1)")))
    )
    errors, candidates = 0, [(0, -math.inf)]
    for bin_index, error_delta in sorted(histogram.collect()):
        errors += error_delta
        candidates.append((errors, math.sinh(bin_index / _STEPS_PER_UNIT)))
    return replace(model, bar=min(candidates)[1])


def resample(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Add `log_weight`, `gumbel_key` and a `selected` flag that marks the top `k` keys.

    `k` defaults to the number of rows whose log weight exceeds `model.bar`. A text that is null or
    has no words gets a null weight and key and is never selected. The noise depends only on `seed`,
    `doc_id` and `text`, so task retries are deterministic. Duplicate rows therefore tie, and all
    rows tied with the k-th are selected. Only the keys go through a distributed sort; texts are
    never shuffled.
    """
    gumbel_key = F.col("log_weight") + _gumbel_noise(seed)
    scored_docs = _with_log_weight(docs, model).withColumn("gumbel_key", gumbel_key)
    with releasing_scratch():
        keys = durable(scored_docs.select("log_weight", "gumbel_key").dropna())
        if k is None:
            k = keys.where(F.col("log_weight") > model.bar).count()
        top_k = with_row_number(keys, [F.desc("gumbel_key")], "place").where(
            F.col("place") <= k
        )
        cutoff = F.lit(top_k.select(F.min("gumbel_key")).first()[0])
    return scored_docs.withColumn(
        "selected", F.coalesce(F.col("gumbel_key") >= cutoff, F.lit(False))
    )


def filter_selected(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows selected by `resample`, with their original columns."""
    packed_docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return resample(packed_docs, model, k, seed).where("selected").select("row.*")


def _with_log_weight(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    log_weight_udf = sliced_udf(
        lambda texts: _compute_log_weights(texts, broadcast_model.value), "double"
    )
    return docs.withColumn("log_weight", log_weight_udf(text_or_empty()))


def _gumbel_noise(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return -F.log(-F.log((bits + 0.5) / float(1 << 52)))


def _compute_log_weights(texts: pa.Array, model: ImportanceModel) -> pa.Array:
    buckets, offsets = _extract_features(texts)
    log_weights = sum_segments(model.log_ratios.take(buckets).sum(axis=0), offsets)
    return pa.array(log_weights, mask=np.diff(offsets) == 0)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and the bigram ending at it, plus per-text offsets.

    Tokens are case-sensitive words and runs of punctuation. A bigram is hashed from the difference
    of its token hashes, so that all repeated-token bigrams ("the the") share one feature.
    """
    words = Words.of(texts, _TOKEN_BYTE_CLASSES, fold_case=False)
    token_hashes = words.hashes()
    prev_hashes = np.append(np.uint64(0), token_hashes)
    prev_hashes[words.bounds] = 0
    feature_hashes = np.stack([token_hashes, mix64(token_hashes - prev_hashes[:-1])])
    return (feature_hashes >> (64 - BUCKET_BITS)).view(np.int64), words.bounds
