"""Tests for language identification, using synthetic languages."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import language_id, queries
from retailflow.llm.char_ngrams import CharNgrams, to_code_points
from retailflow.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {"aa": "etaoinshr", "bb": "etaoinslu", "cc": "абвгдеиоя"}


def make_labelled_samples(seeds, n_words):
    return [
        (lang, generate_text(seed, n_words, ALPHABETS[lang]))
        for lang in ALPHABETS
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_samples(range(20), 100), (None, "unlabelled"), ("dd", None)]
    return language_id.fit(
        with_clashing_columns(documents(spark, rows, LABELLED_SCHEMA))
    )


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["", "a", "abcab", "", "字bc", "ab"]
    lengths = range(2, 4)
    ngrams = CharNgrams.of(*to_code_points(texts), lengths, bits=20)
    expected = Counter(
        (
            row,
            CharNgrams.of(
                *to_code_points([text[i : i + n]]), range(n, n + 1), 20
            ).buckets[0, 0],
        )
        for row, text in enumerate(texts)
        for n in lengths
        for i in range(len(text) - n + 1)
    )
    assert Counter(zip(*ngrams.entries())) == expected
    assert ngrams.times(np.ones(1 << 20)).tolist() == [0, 0, 7, 0, 3, 1]


def test_classifies_held_out_documents_using_full_text(spark, model):
    mixed_language_row = (
        "bb",
        f"{generate_text(0, 500, ALPHABETS['aa'])} {generate_text(0, 60_000, ALPHABETS['bb'])}",
    )
    rows = [
        *make_labelled_samples(range(100, 130), 8),
        ("cc", generate_text(0, 5, ALPHABETS["cc"]).upper()),
        mixed_language_row,
    ]
    predictions = language_id.identify_language(
        documents(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == tuple(ALPHABETS)
    assert all(
        row.lang == row.lang_pred and 0.5 < row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 ٣ ½ _ ́"),
        (2, generate_text(0, 9, ALPHABETS["cc"])),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    predictions = language_id.identify_language(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter

    filtered = language_id.filter_by_language(docs, model, min_score=0)
    assert bag(filtered) == bag(docs.where(F.col("text").rlike(r"\p{L}")))
    cc_docs = language_id.filter_by_language(
        docs.where("doc_id IN (2, 9100)"), model, languages=["cc"]
    )
    assert bag(cc_docs, "doc_id") == {(2,): 1}


def test_handles_ties_and_empty_input_and_rejects_too_many_languages(spark):
    ambiguous_docs = documents(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    predictions = language_id.identify_language(
        ambiguous_docs, language_id.fit(ambiguous_docs)
    )
    assert bag(predictions, "lang_pred", "score") == {("a", 0.5): 2}

    untrained_model = language_id.fit(ambiguous_docs.limit(0))
    assert bag(
        language_id.identify_language(ambiguous_docs, untrained_model), "lang_pred"
    ) == {("und",): 2}
    assert (
        language_id.filter_by_language(documents(spark, []), untrained_model).collect()
        == []
    )
    with pytest.raises(ValueError, match="more than 256"):
        language_id.fit(spark.range(300).selectExpr("id AS lang", "'x' AS text"))


def test_report_is_accurate_on_held_out_split(spark, sample_export):
    docs = read_table(spark, sample_export, "documents")
    report = (
        queries.document_languages(spark, sample_export)
        .where("held_out")
        .join(docs, "doc_id")
    )
    match_counts = bag(report, F.col("lang") == F.col("lang_pred"))
    assert (
        150 < match_counts.total() < 250
        and match_counts[True,] >= 0.98 * match_counts.total()
    )
