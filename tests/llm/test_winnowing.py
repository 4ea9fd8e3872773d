"""Tests for winnowing against a pure-Python reference implementation. Texts are synthetic."""

import zlib

import pytest
import regex

from retailflow.llm import winnowing
from retailflow.llm.winnowing import BASE, MODULUS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan

PAIR_SCHEMA = "text string, other string"


def reference_fingerprints(text, k, w):
    words = regex.findall(r"[\p{L}\p{N}]{1,24}", (text or "").lower())
    word_hashes = [zlib.crc32(word.encode()) % MODULUS for word in words]
    word_hashes += [0] * (k - len(word_hashes) if word_hashes else 0)
    hashes, rolling_hash = [], 0
    for position, word_hash in enumerate(word_hashes):
        outgoing_term = word_hashes[position - k] * BASE**k if position >= k else 0
        rolling_hash = (rolling_hash * BASE + word_hash - outgoing_term) % MODULUS
        hashes += [rolling_hash] * (position >= k - 1)
    starts = range(max(len(hashes) - w + 1, 1) if hashes else 0)
    min_positions = {
        min(range(len(hashes))[start : start + w], key=lambda i: (hashes[i], -i))
        for start in starts
    }
    return [(hashes[position], position) for position in sorted(min_positions)]


@pytest.mark.parametrize(("k", "w"), [(5, 8), (1, 1), (6, 7)])
def test_fingerprints_match_reference_implementation(spark, k, w):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_text(n, n)) for n in range(16)],
        (16, "a b " * 20),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    fingerprinted = winnowing.with_fingerprints(docs, gram_words=k, window=w).collect()
    assert len(fingerprinted) == len(rows)
    for row in fingerprinted:
        assert (
            list(map(tuple, row.fingerprints)) == reference_fingerprints(row.text, k, w)
            and row.row == "kept"
        )


def test_shared_twelve_word_passage_yields_common_fingerprint_at_same_offset(spark):
    def pad_passage(seed, passage, n_prefix_words):
        return f"{generate_text(seed, n_prefix_words)} {passage} {generate_text(-seed, 20)}"

    passages = {n: generate_text(n, 12, letters="qwxyz") for n in range(1, 40)}
    rows = [
        (pad_passage(n, passage, 7), pad_passage(n + 50, passage.upper(), 30))
        for n, passage in passages.items()
    ]
    for row in winnowing.with_fingerprints(
        documents(spark, rows, PAIR_SCHEMA), {"other": "other"}
    ).collect():
        shifted = {
            (hash_value, position + 23) for hash_value, position in row.fingerprints
        }
        assert (
            shifted & set(map(tuple, row.other_fingerprints)) and 0 < row.near_other < 1
        )


def test_similarity_is_one_for_equivalent_texts_and_zero_for_disjoint_texts(spark):
    rows = [
        ("One two.", "one,  TWO"),
        (None, ""),
        (None, "word"),
        (generate_text(1, 50), generate_text(2, 50)),
    ]
    fingerprinted = winnowing.with_fingerprints(
        documents(spark, rows, PAIR_SCHEMA), {"other": "other"}
    )
    assert [row.near_other for row in fingerprinted.collect()] == [1, 1, 0, 0]


def test_runs_without_udfs_or_shuffles_and_handles_empty_input(spark):
    fingerprinted = winnowing.with_fingerprints(
        spark.range(1).selectExpr("string(id) AS text")
    )
    assert not any(
        node in get_physical_plan(fingerprinted)
        for node in ("Python", "Arrow", "Exchange")
    )
    ((hash_value, _),) = reference_fingerprints("0", 5, 8)
    assert (
        fingerprinted.select(
            winnowing.format_fingerprints(fingerprinted.fingerprints)
        ).first()[0]
        == f"{hash_value:X}@0"
    )
    assert winnowing.with_fingerprints(documents(spark, [])).collect() == []
