"""Tests for the Jaccard join against a brute-force pairwise comparison. Texts are synthetic."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from retailflow.llm import jaccard_join, queries, queries_sql
from retailflow.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, bag, list_checkpoints


def generate_near_duplicates(seed, count, n_words, max_edits):
    rng = random.Random(seed)
    base_words = generate_text(seed, n_words).split()
    for _ in range(count):
        edited = base_words[: n_words - rng.randint(0, 2)]
        for _ in range(rng.randint(0, max_edits)):
            edited[rng.randrange(len(edited))] = f"edit{rng.randrange(5)}"
        yield " ".join(edited)


def make_numbered_text(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


TEXTS = [
    *generate_near_duplicates("tight", 60, 200, 1),
    *generate_near_duplicates("loose", 60, 90, 3),
    *[text for seed in range(8) for text in generate_near_duplicates(seed, 3, 40, 1)],
    *[
        f"{generate_text('footer', 60)} {generate_text(seed, seed)}"
        for seed in range(20)
    ],
    *[make_numbered_text(start, start + 100) for start in range(0, 60, 4)],
    *[make_numbered_text(1000, end) for end in (1008, 1009, 1010, 1011, 1012)],
]
ROWS = [
    *zip(random.Random(0).sample(range(-50, 500), len(TEXTS)), TEXTS),
    *EDGE_CASE_ROWS,
]


def brute_force_jaccard(rows, width, threshold):
    """Yield each row's shingle count and the row indices of its neighbours and connected component."""
    shingle_sets = []
    min_similarity = Fraction(str(threshold))
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    neighbours = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a & b and len(a & b) >= min_similarity * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for i, shingles in enumerate(shingle_sets):
        component, frontier = set(), {i}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[j] for j in frontier)) - component
        yield len(shingles), neighbours[i], component


def smallest_id(reached):
    return min((ROWS[j][0] for j in reached if ROWS[j][0] is not None), default=None)


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the block limits so that any cluster of more than a few texts exceeds one block."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 600)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 6)


@pytest.mark.parametrize(
    ("width", "threshold", "crowded"), [(3, 0.9, False), (5, 0.8, True), (1, 0.5, True)]
)
def test_links_and_components_match_brute_force(
    spark, request, configure, width, threshold, crowded
):
    if crowded:
        request.getfixturevalue("tiny_blocks")
        configure(
            {BROADCAST_LIMIT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
        )
    docs = with_clashing_columns(documents(spark, ROWS))
    reference = brute_force_jaccard(ROWS, width, threshold)
    expected = [
        (doc_id, size, smallest_id(component), len(neighbours))
        for (doc_id, _), (size, neighbours, component) in zip(ROWS, reference)
    ]
    assert bag(jaccard_join.find_jaccard_components(docs, width, threshold)) == Counter(
        expected
    )


@pytest.mark.parametrize(("limit", "narrow_tables"), [(10**6, 3), (-1, 4)])
def test_deduplication_keeps_one_row_per_component(
    spark, tiny_blocks, configure, limit, narrow_tables
):
    configure({BROADCAST_LIMIT_SETTING: limit})
    docs = with_clashing_columns(documents(spark, ROWS))
    checkpoints_before = list_checkpoints(spark)
    deduplicated = jaccard_join.drop_near_duplicates(docs)
    assert len(list_checkpoints(spark) - checkpoints_before) == narrow_tables
    components = {
        frozenset(component) for _, _, component in brute_force_jaccard(ROWS, 5, 0.8)
    }

    rows = bag(deduplicated)
    assert deduplicated.dtypes == docs.dtypes and rows <= bag(docs)
    assert Counter(row[0] for row in rows.elements()) == Counter(
        map(smallest_id, components)
    )


def test_adaptive_prefix_extends_only_over_rare_shingles(spark):
    common = list(range(1000, 1100))
    shingle_sets = [
        [*range(11), *common[:89]],
        [*range(100, 114), *common[:86]],
        list(range(200, 300)),
    ]
    rows = [
        (node, 100, 1, shingles)
        for node, shingles in enumerate(shingle_sets * 2 + [common] * 200)
    ]
    nodes = documents(
        spark, rows, "node long, size long, copies long, shingles array<long>"
    )
    prefixes = jaccard_join.compute_adaptive_prefixes(nodes, Fraction(9, 10)).where(
        "node < 3"
    )
    actual = sorted(bag(prefixes, "node", "matches", "prefix_length"))
    assert actual == [(0, 1, 11), (1, 4, 14), (2, 7, 17)]


def test_tight_near_duplicate_cluster_skips_pairwise_comparison(
    spark, tiny_blocks, monkeypatch
):
    tile_counts = []
    original_tiles = jaccard_join._tiles

    def tiles_spy(*args):
        tiles = original_tiles(*args)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    docs = documents(
        spark, [(n, f"{generate_text('page', 80)} visitor{n}") for n in range(500)]
    )
    assert bag(
        jaccard_join.find_jaccard_components(docs), "component_id", "n_links"
    ) == {(0, 499): 500}
    assert tile_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.find_jaccard_components(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_export):
    report = queries.similar_documents(spark, sample_export)
    assert_matches_sql(report, queries_sql.JACCARD_COMPONENTS, sample_export)
