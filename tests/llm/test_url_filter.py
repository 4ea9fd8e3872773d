"""Tests for URL filtering rules and the URL classifier. URLs are synthetic."""

import random
from collections import Counter

import pytest

from retailflow.llm import url_filter
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import bag

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = {"net/": "block", "example.net/en/": "allow", "Shop.example.com": "block"}
CASES = [
    (
        "https://WWW.Example.NET/en/1?to=http://x/#y",
        "www.example.net",
        "/en/1",
        "example.net/en/",
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/"),
    ("https://badexample.net/en/1", "badexample.net", "/en/1", "net/"),
    ("ftp://net/", "net", "/", "net/"),
    ("https://example.net?x=/en/", "example.net", "", None),
    ("https://example.internet/", "example.internet", "/", None),
    ("https://shop.example.com#top", "shop.example.com", "", "Shop.example.com"),
    ("https://ÉCOLE.example:80/a\nb", "École.example:80", "/a\nb", None),
    ("https://a.example/" + "x" * 200_000, "a.example", "/" + "x" * 200_000, None),
    *[(url, "", "", None) for url in (None, None, "", "example.net/en/", "://")],
]


def make_labelled_urls(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        subdomain, path = generate_text(f"{seed} {i}", 2).replace(".", "").split()
        spam_word = rng.choice(["casino", "pills"])
        subdomain, path = [
            (subdomain, path),
            (f"{subdomain}-{spam_word}", path),
            (subdomain, f"{path}/{spam_word}"),
        ][i % 3]
        yield f"https://{subdomain}.example.org/{path}", i % 3 > 0


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_urls(0, 600), (None, True), ("https://a.example/", None)]
    return url_filter.fit(documents(spark, rows, LABELLED_SCHEMA), max_examples=500)


def test_classifies_held_out_urls_by_host_and_path(spark, model):
    classified = url_filter.classify_urls(
        documents(spark, list(make_labelled_urls(1, 300)), LABELLED_SCHEMA), model
    )
    counts = bag(classified, "blocked", "verdict")
    assert counts[True, "block"] + counts[False, "allow"] >= 294


def test_longest_matching_rule_overrides_model(spark, model):
    pages = with_clashing_columns(
        documents(spark, [case[:1] for case in CASES], "url string")
    )
    classified = url_filter.classify_urls(pages, model, RULES).collect()

    assert Counter(
        (row.url, row.host, row.path, row.rule) for row in classified
    ) == Counter(CASES)
    for row in classified:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert (
            row.verdict == RULES.get(row.rule, model_verdict)
            and 0 <= row.block_probability <= 1
        )


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    empty = documents(spark, [], LABELLED_SCHEMA)
    untrained_model = url_filter.fit(empty)
    assert url_filter.classify_urls(empty, untrained_model).collect() == []
    classified = url_filter.classify_urls(
        documents(spark, list(make_labelled_urls(0, 3)), LABELLED_SCHEMA),
        untrained_model,
    )
    assert bag(classified, "block_probability", "verdict") == {(0.5, "allow"): 3}
    with pytest.raises(ValueError, match="allow or block"):
        url_filter.classify_urls(empty, untrained_model, {"net/": "deny"})
