"""URL classification with explicit rules, falling back to logistic regression."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import sliced_udf
from retailflow.llm.char_ngrams import CharNgrams, to_code_points
from retailflow.llm.columns import text_or_empty
from retailflow.llm.logistic import SparseExamples, fit_softmax

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = range(3, 6)
BUCKET_BITS = 17
MAX_EXAMPLES = 20_000
MAX_RULES = 1_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlModel:
    """Coefficients for the log odds of blocking: a bias and bucket weights for host and path."""

    weights: np.ndarray
    bias: float


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` and `path`, parsed from `url`. Both are empty if it is null or lacks `://`.

    The host follows the first `://` and ends at `/`, `?` or `#`; its ASCII letters are lowercased.
    The path follows the host and ends at `?` or `#`.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": lower_host, "path": path})


def fit(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, penalty: float = 1e-4
) -> UrlModel:
    """Train the model on a DataFrame with `url` and boolean `blocked` columns.

    Rows with nulls and duplicate rows are dropped. Larger inputs are sampled by hash down to
    `max_examples` rows. With no training examples, the model predicts 0.5 for every URL.
    """
    distinct = labelled.select("url", F.col("blocked").cast("int")).dropna().distinct()
    sample = distinct.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_examples)
    table = with_host_and_path(sample).toArrow()
    entries = []
    for part, (ngrams, scale) in enumerate(
        _extract_features(table["host"], table["path"])
    ):
        rows, buckets = ngrams.entries()
        entries.append((rows, buckets + (part << BUCKET_BITS), scale[rows]))
    rows, buckets, values = map(np.concatenate, zip(*entries))
    active_buckets, columns = np.unique(buckets, return_inverse=True)
    examples = SparseExamples(rows, columns, values, table["blocked"].to_numpy())
    coefficients, biases = fit_softmax(examples, 2, len(active_buckets), penalty)
    weights = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    weights.put(active_buckets, coefficients[1] - coefficients[0])
    return UrlModel(weights, float(biases[1] - biases[0]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `block_probability`, the matching `rule` (or null) and the `verdict`.

    `rules` maps up to `MAX_RULES` patterns such as `example.com/ads/` to allow or block. A pattern
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    match takes precedence, with ties broken by the longer host. If no rule matches, the URL is
    blocked when its probability exceeds `threshold`. A null or malformed URL is treated as an
    empty host and path, so its score depends only on the model's bias. Rows are classified
    independently, without a shuffle.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    score_udf = sliced_udf(
        lambda path, host: _predict_probabilities(host, path, broadcast_model.value),
        "double",
    )
    matched_rule = _match_rule(rules or {})
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        with_host_and_path(pages)
        .withColumn("block_probability", score_udf("path", "host"))
        .withColumns(
            {
                "rule": matched_rule[0],
                "verdict": F.coalesce(matched_rule[1], model_verdict),
            }
        )
    )


def _match_rule(rules: Mapping[str, str]) -> Column:
    """Return the best matching rule as a [pattern, verdict] array, or null if none matches."""
    if len(rules) > MAX_RULES or not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(
            f"give at most {MAX_RULES} rules, each saying {ALLOW} or {BLOCK}"
        )
    candidates = []
    for pattern in sorted(
        rules, key=lambda rule: (len(rule), f"{rule}/".index("/")), reverse=True
    ):
        host, slash, path = pattern.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(
            f".{host.encode().lower().decode()}"
        )
        rule_matches = host_matches & F.col("path").startswith(slash + path)
        candidates.append(F.when(rule_matches, F.lit([pattern, rules[pattern]])))
    return F.coalesce(*candidates, F.lit(None).cast("array<string>"))


def _predict_probabilities(
    hosts: pa.Array, paths: pa.Array, model: UrlModel
) -> pa.Array:
    parts = zip(_extract_features(hosts, paths), model.weights)
    log_odds = model.bias + sum(
        ngrams.times(weights) * scale for (ngrams, scale), weights in parts
    )
    return pa.array((1 + np.tanh(log_odds / 2)) / 2)


def _extract_features(
    hosts: pa.Array, paths: pa.Array
) -> Iterator[tuple[CharNgrams, np.ndarray]]:
    """Yield character n-grams and length normalisation factors for hosts, then for paths.

    Normalisation keeps long strings from dominating the score.
    """
    for part in (hosts, paths):
        code_points, offsets = to_code_points(
            [f"^{text}$" for text in part.to_pylist()]
        )
        yield CharNgrams.of(code_points, offsets, NGRAM_LENGTHS, BUCKET_BITS), np.diff(
            offsets
        ) ** -0.5
