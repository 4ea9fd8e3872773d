"""Corpus reports with one row per document. Each takes a SparkSession and a corpus directory."""

from __future__ import annotations

import hashlib
from collections.abc import Buffer, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import (
    bpe,
    decontamination,
    importance,
    jaccard_join,
    language_id,
    licences,
    sharding,
    token_counts,
)
from retailflow.llm.batches import get_offsets, sliced_udf, to_struct_array
from retailflow.llm.columns import text_or_empty, with_struct_fields
from retailflow.llm.corpus import read_table
from retailflow.llm.tokenizer_files import tokenizer_path
from retailflow.runtime import new_scratch_path

SHARDS = 24
CONTEXT_TOKENS = 512
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 10-grams and the items it matches."""
    contamination = decontamination.find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report near-duplicate links and connected components (Jaccard >= 0.9 on 3-word shingles)."""
    docs = read_table(spark, corpus_dir, "documents")
    return jaccard_join.find_jaccard_components(docs, shingle_words=3, threshold=0.9)


def document_licences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's confirmed licence families and its top-ranked finding."""
    docs = read_table(spark, corpus_dir, "documents")
    best_finding_expr = (
        "array_max(transform(findings, f -> struct(f.confirmed, f.probability, f))).f"
    )
    return (
        licences.detect_licences(docs, licences.fit(docs))
        .withColumn("best", F.expr(best_finding_expr))
        .select(
            "doc_id",
            "n_paragraphs",
            F.size("findings").alias("n_findings"),
            (F.size("licences") > 0).alias("has_licence"),
            F.array_join("licences", ",").alias("licences"),
            "best.*",
        )
    )


def quality_selection(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report importance weights and resampling results, targeting documents labelled good."""
    docs = read_table(spark, corpus_dir, "documents")
    model = importance.fit_to_labels(docs, read_table(spark, corpus_dir, "labels"))
    resampled = importance.resample(docs, model)
    return resampled.select("doc_id", "log_weight", "gumbel_key", "selected")


def shard_layout(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's position after a uniform shuffle into 24 shards of equal row count."""
    sharded = sharding.shuffle_into_shards(
        read_table(spark, corpus_dir, "documents"), SHARDS
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count tokens with a cold cache and flag documents over the 512-token context limit."""
    counts = token_counts.count_tokens(
        read_table(spark, corpus_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER),
        new_scratch_path(spark, "token_counts"),
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, corpus_dir, "documents").withColumn("held_out", fold == 0)
    model = language_id.fit(docs.where("NOT held_out"))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def encoding_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute SHA-256 digests of each document's token ids and of their decoded bytes."""
    codec = bpe.Codec(spark, tokenizer_path(ENCODING_RANKS))

    def compute_digests(texts: pa.Array) -> pa.Array:
        encoded = codec.encode(texts)
        ids = encoded.flatten().to_numpy().astype("<u4")
        offsets = get_offsets(encoded)
        return to_struct_array(
            n_tokens=np.diff(offsets),
            ids_sha256=_sha256(ids[start:end] for start, end in pairwise(offsets)),
            decoded_sha256=_sha256(codec.decode(encoded).to_pylist()),
        )

    digest_udf = sliced_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return with_struct_fields(docs, digest_udf(text_or_empty())).drop("text")


def _sha256(contents: Iterable[Buffer]) -> pa.Array:
    return pa.array([hashlib.sha256(content).hexdigest() for content in contents])
