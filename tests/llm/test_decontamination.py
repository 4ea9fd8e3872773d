"""Tests for FM-index decontamination against a brute-force scan. Texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from retailflow.llm import decontamination, queries, queries_sql
from retailflow.llm.fm_index import NOT_FOUND, FMIndex, build_suffix_array
from retailflow.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    ITEMS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, bag, list_checkpoints, get_physical_plan

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
QUESTION = generate_text("question", 25)
ANSWER = generate_text("answer", 14)
BENCHMARK = [
    *[(10, QUESTION), (10, QUESTION), (9, QUESTION.upper()), (2, ANSWER)],
    *[
        (3, "two, words"),
        (4, "ha " * 12),
        (5, "字字"),
        (None, "x"),
        (6, None),
        (7, "..."),
    ],
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"Début é {QUESTION} fin. {ANSWER}"),
    (2, " -- ".join(QUESTION.split()[3:13])),
    (3, " ".join(QUESTION.split()[3:12])),
    (4, " ".join(QUESTION.split()[12:15])),
    (5, f"{ANSWER} {QUESTION}"),
]


def brute_force_decontaminate(text, window=10):
    """Return (n_words, n_hit, item_ids, clean_text) by checking every n-gram at every position."""

    def tokenize(raw_text):
        return [word.encode().lower() for word in WORD_PATTERN.findall(raw_text or "")]

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = tokenize(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                item_ids.add(item_id)
    matches = list(WORD_PATTERN.finditer(text or ""))
    removed_offsets = set()
    for i in hit_positions:
        end = matches[i + 1].start() if i + 1 in hit_positions else matches[i].end()
        removed_offsets.update(range(matches[i].start(), end))
    clean_text = text and "".join(
        char for i, char in enumerate(text) if i not in removed_offsets
    )
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        clean_text,
    )


@pytest.mark.parametrize("alphabet", [1, 2, 40])
def test_fm_index_finds_all_occurrences(alphabet):
    rng = random.Random(alphabet)
    symbols = [*rng.choices(range(alphabet), k=639), alphabet]
    expected_suffix_array = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected_suffix_array

    index = FMIndex(np.array(symbols))
    probes = [*symbols[:50], NOT_FOUND, *symbols[:0:-1][:50]]
    ends = np.arange(6, len(probes))
    lengths = ends % 6 + 1
    rows, counts = index.search(np.array(probes), ends, lengths)
    for end, length, row, count in zip(ends, lengths, rows, counts):
        phrase = probes[end - length : end]
        expected = [i for i in range(len(symbols)) if symbols[i : i + length] == phrase]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize(
    "limits",
    [{}, {"shard_bytes": 100, "block_bytes": 400}],
    ids=["whole", "shards_and_blocks"],
)
def test_hits_match_brute_force_scan(spark, limits):
    docs = with_clashing_columns(documents(spark, ROWS))
    benchmark = documents(spark, BENCHMARK, ITEMS_SCHEMA)
    result = decontamination.find_contamination(docs, benchmark, **limits).collect()

    assert Counter((row.doc_id, row.text) for row in result) == Counter(ROWS)
    for row in result:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.clean_text,
        ) == brute_force_decontaminate(row.text)
        assert (
            sum(span.n_words for span in row.spans) == row.n_hit and row.row == "kept"
        )
    assert [len(row.spans) for row in result if row.doc_id in range(6)] == [
        2,
        1,
        0,
        0,
        1,
    ]


def test_multi_pass_scan_checkpoints_only_hits_above_broadcast_limit(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: -1})
    incompressible = random.Random(0).randbytes(100_000).hex()
    rows = [
        *ROWS[-5:],
        ROWS[-1],
        (None, None),
        (6, f"{QUESTION} {incompressible} {ANSWER}"),
    ]
    docs = documents(spark, rows)
    benchmark = documents(spark, BENCHMARK, ITEMS_SCHEMA)
    checkpoints_before = list_checkpoints(spark)
    result = decontamination.find_contamination(
        docs, benchmark, block_bytes=500
    ).collect()

    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.clean_text,
        ) == brute_force_decontaminate(row.text)
    checkpoint_files = [
        file
        for folder in list_checkpoints(spark) - checkpoints_before
        for file in folder.iterdir()
    ]
    assert 0 < sum(file.stat().st_size for file in checkpoint_files) < 20_000


def test_span_removal_changes_only_contaminated_rows_without_shuffle(spark):
    docs = with_clashing_columns(documents(spark, ROWS)).selectExpr(
        "*", "-1L AS n_chars"
    )
    benchmark = documents(spark, BENCHMARK, ITEMS_SCHEMA)
    cleaned = decontamination.remove_contaminated_spans(
        docs, benchmark, length_column="n_chars"
    )

    expected = Counter()
    for doc_id, text in ROWS:
        n_words, n_hit, _, clean_text = brute_force_decontaminate(text)
        expected[doc_id, clean_text, len(clean_text) if n_hit else -1] += (
            not 0 < n_words == n_hit
        )
    assert cleaned.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(
        cleaned
    )
    assert bag(cleaned, "doc_id", "text", "n_chars") == expected


def test_handles_empty_corpus_and_empty_benchmark(spark):
    docs = documents(spark, ROWS[-2:])
    benchmark = documents(spark, BENCHMARK, ITEMS_SCHEMA)
    assert (
        decontamination.find_contamination(documents(spark, []), benchmark).collect()
        == []
    )
    assert bag(
        decontamination.remove_contaminated_spans(docs, benchmark.limit(0))
    ) == bag(docs)


def test_report_matches_reference_sql(spark, sample_export):
    report = queries.benchmark_contamination(spark, sample_export)
    assert_matches_sql(report, queries_sql.BENCHMARK_HITS, sample_export)
