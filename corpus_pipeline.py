"""Training corpus pipeline: the stages from raw documents to token ids, and a job to run them.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the labels and benchmark tables. All stages but the last preserve the input columns, whatever their
names; the last overwrites any that collide with its output columns. Text is never truncated.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import bpe, decontamination, importance, jaccard_join, language_id
from retailflow.llm.corpus import read_table
from retailflow.llm.queries import ENCODING_RANKS
from retailflow.llm.tokenizer_files import tokenizer_path
from retailflow.runtime import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop those matching no known language.

    Drops documents whose text is null, has no letters, or has a top language probability below
    0.5. A null lang does not exclude a document unless lang is null for all documents.
    """
    return language_id.filter_by_language(docs, language_id.fit(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by importance weight, favouring those similar to the ones labelled good.

    The sample size is the number of good documents estimated from the labels. Documents with null
    text or no words are dropped. Duplicate rows are kept or dropped together. If there are no
    labels, all remaining documents are kept.
    """
    model = importance.fit_to_labels(docs, read_table(spark, sf_dir, "labels"))
    return importance.filter_selected(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles.

    Keeps the first document of each group, with null doc_id ordered last. Duplicate rows are
    reduced to one, and documents without words are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from each document and update n_chars.

    Fully contaminated documents are dropped. All other rows are kept, including duplicates and
    rows with null text.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.remove_contaminated_spans(
        docs, benchmark_df, length_column="n_chars"
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token_ids and n_tokens columns. Null or empty text produces no tokens."""
    encoded_df = bpe.encode(docs, tokenizer_path(ENCODING_RANKS))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table.

    Each stage's output is materialised as Parquet in shared storage, so losing an executor never
    recomputes an earlier stage. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on a corpus, and write the encoded documents to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    run(spark, options.corpus_folder).write.parquet(options.output_folder)


if __name__ == "__main__":
    main()
