"""Tests for cached token counts against reference tokenizers on full texts. Texts are synthetic."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailflow.llm import queries
from retailflow.llm.corpus import read_table
from retailflow.llm.token_counts import count_tokens
from retailflow.llm.tokenizer_files import tokenizer_path
from retailflow.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import bag

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "　",
    "'s",
    "'",
    "a",
    "é",
    "7",
    "!",
    "字",
]
WHITESPACE_ROWS = [
    (n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=12))) for n in range(500)
]


def make_reference_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, tmp_path, name):
    rows = EDGE_CASE_ROWS + WHITESPACE_ROWS
    token_counter = make_reference_token_counter(name)
    docs = with_clashing_columns(documents(spark, rows))
    expected = [
        (doc_id, len((text or "").encode()), token_counter(text), False)
        for doc_id, text in rows
    ]
    assert bag(count_tokens(docs, tokenizer_path(name), str(tmp_path))) == Counter(
        expected
    )


@pytest.mark.parametrize("broadcast_limit", [10**6, -1])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, configure, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})

    def run_and_get_cache_stats(name, *texts):
        docs = documents(spark, list(enumerate(texts)))
        token_counts = count_tokens(docs, tokenizer_path(name), str(tmp_path)).collect()
        return [row.cache_hit for row in sorted(token_counts)], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert run_and_get_cache_stats(BYTE_LEVEL_TOKENIZER_FILE, "a", "a", None, "") == (
        [False] * 4,
        2,
    )
    assert run_and_get_cache_stats(BYTE_LEVEL_TOKENIZER_FILE, "a", "b", "b") == (
        [True, False, False],
        3,
    )
    files = set(tmp_path.rglob("*"))
    assert (
        run_and_get_cache_stats(BYTE_LEVEL_TOKENIZER_FILE, "b", None)
        == ([True, True], 3)
        and set(tmp_path.rglob("*")) == files
    )
    assert run_and_get_cache_stats("piece_bpe_32k.model", "a") == ([False], 4)


def test_nfc_equivalent_texts_share_cache_entry(spark, tmp_path):
    docs = documents(spark, [(1, "café"), (2, "café")])
    token_counts = count_tokens(
        docs,
        tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE),
        str(tmp_path),
        unicode_form="NFC",
    )
    assert bag(token_counts, "n_bytes", "n_tokens") == {
        (5, make_reference_token_counter(BYTE_LEVEL_TOKENIZER_FILE)("café")): 2
    }
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    token_counts = count_tokens(
        documents(spark, []), tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), str(tmp_path)
    )
    assert token_counts.collect() == []


def test_report_flags_documents_over_token_limit(spark, small_export):
    token_counter = make_reference_token_counter(BYTE_LEVEL_TOKENIZER_FILE)
    docs = read_table(spark, small_export, "documents").collect()
    expected = [
        (doc.doc_id, token_counter(doc.text), token_counter(doc.text) > 512)
        for doc in docs
    ]
    report = queries.document_token_counts(spark, small_export)
    assert bag(report, "doc_id", "n_tokens", "over_limit") == Counter(expected)
