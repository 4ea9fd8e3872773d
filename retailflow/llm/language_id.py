"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.batches import sliced_udf, to_struct_array
from retailflow.llm.bucket_counts import count_buckets
from retailflow.llm.char_ngrams import CharNgrams, to_code_points
from retailflow.llm.columns import text_or_empty, with_struct_fields
from retailflow.llm.logistic import softmax

UNDETERMINED = "und"
NGRAM_LENGTHS = range(1, 5)
BUCKET_BITS = 16
MAX_LANGUAGES = 256
_WORD_SEPARATOR = ord(" ")
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and per-bucket log-probabilities for each language (at most 64 MB)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit(labelled_docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a model on the n-gram counts of `text`, grouped by `lang`.

    Rows with a null in either column are ignored, and duplicate rows are counted each time.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    examples = labelled_docs.select(F.col("lang").cast("string"), "text").dropna()
    counts_by_lang = dict(
        sorted(examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts_by_lang:
        return LanguageModel(
            (), np.zeros(0), np.zeros((0, 1 << BUCKET_BITS), np.float32)
        )

    label = F.array_position(F.lit(list(counts_by_lang)), F.col("lang")) - 1
    ngram_counts = smoothing + count_buckets(
        examples.select(label.alias("label"), text_or_empty().alias("text")),
        (len(counts_by_lang), 1 << BUCKET_BITS),
        lambda texts: _extract_ngrams(texts).column_sums(),
    )
    doc_counts = np.array(list(counts_by_lang.values()))
    return LanguageModel(
        tuple(counts_by_lang),
        np.log(doc_counts / doc_counts.sum()),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and its probability `score`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the first language by name. Each row is classified from its text alone,
    so no shuffle is needed.
    """
    return with_struct_fields(docs, _prediction_column(docs.sparkSession, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    Rows are returned unchanged. `languages` defaults to every language in the model.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    prediction = _prediction_column(docs.sparkSession, model)
    return (
        docs.select(F.struct("*").alias("row"), prediction.alias("found"))
        .where(
            F.col("found.lang_pred").isin(allowed_languages)
            & (F.col("found.score") >= min_score)
        )
        .select("row.*")
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = sliced_udf(
        lambda texts: _predict_batch(texts, broadcast_model.value),
        "lang_pred string, score double",
        _SLICE_BYTES,
    )
    return predict_udf(text_or_empty())


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    language_names = pa.array([*model.languages, UNDETERMINED])
    predicted_labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        ngrams = _extract_ngrams(texts)
        log_likelihoods = np.column_stack(
            [ngrams.times(row) for row in model.log_probabilities]
        )
        # Each n-gram length covers the same characters, so scale down to avoid overconfidence.
        posterior = softmax((model.log_priors + log_likelihoods) / len(NGRAM_LENGTHS))
        has_letter = np.diff(ngrams.bounds) > 1
        predicted_labels[has_letter] = posterior[has_letter].argmax(axis=1)
        scores[has_letter] = posterior[has_letter].max(axis=1)
    return to_struct_array(
        lang_pred=language_names.take(predicted_labels), score=scores
    )


def _extract_ngrams(texts: pa.Array) -> CharNgrams:
    """Extract n-grams from each text's lower-cased letters, padding words with single spaces."""
    code_points, offsets = to_code_points([f" {text} " for text in texts.to_pylist()])
    code_points = _build_normalisation_table().take(code_points)
    keep_mask = code_points != _WORD_SEPARATOR
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(positions, offsets)
    return CharNgrams.of(
        code_points.take(positions), offsets, NGRAM_LENGTHS, BUCKET_BITS
    )


@cache
def _build_normalisation_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    letters = np.flatnonzero(np.char.isalpha(characters))
    table = np.full(len(characters), _WORD_SEPARATOR, np.uint32)
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table
