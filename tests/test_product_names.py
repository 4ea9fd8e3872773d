"""Test edit-distance matching and connected components against brute-force implementations."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest

from retailflow.operators.components import connected_components
from retailflow.queries import catalogue
from retailflow.queries.inputs_sql import LAYER_CTES
from retailflow.sources.tables import create_small_df
from tests.exports import make_booked_sale, write_export
from tests.support import bag, run_sql


def plain(name):
    return name.strip(" ").lower()


def is_within_edit_distance(left, right, max_edits):
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch is None:
        return True
    offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[mismatch + i :], right[mismatch + j :], max_edits - 1
        )
        for i, j in offsets
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def add_typos(rng, name, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos] + rng.choice(["", *"abÉ 🎁"]) + name[pos + rng.randint(0, 1) :]
        )
    return name


@pytest.fixture(scope="module")
def typo_export(tmp_path_factory):
    """Write an export of synthetic names of 0 to 2,000 characters with up to three typos each."""
    rng = random.Random(5)
    lengths = [*range(14), *range(4, 14), 17, 36, 64, 65, 2000]
    names = ["".join(rng.choices("abcé🎁", k=length)) for length in lengths]
    typos = [add_typos(rng, name, rng.randint(0, 3)) for name in names * 14]
    return write_export(
        tmp_path_factory.mktemp("typos"),
        booked_sales=[make_booked_sale(product_name=name) for name in [*typos, None]],
        feed_tokyo=[
            (1, "", name, "", "", "", datetime(2024, 1, 1), "") for name in typos
        ],
        product_catalogue=[(name, "Bags", None, None) for name in names],
    )


@pytest.fixture(
    params=["typo_export", "small_export", "awkward_export", "empty_export"]
)
def export(request):
    return request.getfixturevalue(request.param)


def test_spelling_groups_match_single_edit_connected_components(spark, export):
    sql = "SELECT product_name FROM booked_sales WHERE product_name IS NOT NULL"
    line_counts = Counter(name for (name,) in run_sql(sql, export))
    normalised = {name: plain(name) for name in line_counts}
    edges = [
        (a, b)
        for a, b in combinations(line_counts, 2)
        if is_within_edit_distance(normalised[a], normalised[b], 1)
    ]
    expected = []
    for name, group in find_connected_components(line_counts, edges).items():
        canonical_name = min(group, key=lambda member: (-line_counts[member], member))
        expected.append(
            (
                name,
                line_counts[name],
                canonical_name,
                len(group),
                sum(map(line_counts.get, group)),
            )
        )

    assert bag(catalogue.product_spelling_groups(spark, export)) == Counter(expected)


def test_suggestions_are_the_nearest_catalogue_names(spark, export):
    known_names = {
        name
        for (name,) in run_sql(
            f"{LAYER_CTES} SELECT product_name_en FROM lookup", export
        )
    }
    feed_counts = run_sql(
        f"{LAYER_CTES} SELECT product_name, count(*) FROM english GROUP BY ALL", export
    )
    normalised = {name: plain(name) for name in sorted(known_names)}

    def find_nearest_match(text):
        candidates = [
            name
            for name in normalised
            if is_within_edit_distance(text, normalised[name], 2)
        ]
        matches = (
            (name, n)
            for n in range(3)
            for name in candidates
            if is_within_edit_distance(text, normalised[name], n)
        )
        return next(matches, (None, None))

    unmatched = [
        (name, count)
        for name, count in feed_counts
        if name is not None and name not in known_names
    ]
    expected = [
        (name, count, *find_nearest_match(plain(name))) for name, count in unmatched
    ]
    assert bag(catalogue.catalogue_match_suggestions(spark, export)) == Counter(
        expected
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, leaf) for leaf in range(1001, 1400)]
    edges = [*chain, *star, *star, (2000, 2000)]
    components_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)

    expected = [list(range(401)), list(range(1000, 1400)), [2000]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
