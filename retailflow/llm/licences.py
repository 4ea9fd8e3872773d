"""Licence notice detection using a paragraph classifier, confirmed by template matching.

The classifier is a multinomial logistic regression over binary word unigram and bigram features.
Its classes are the licence families and `unknown`, and its probabilities are calibrated on a
holdout set. The vocabulary is limited to roughly a thousand n-grams from licence wording, which
keeps the model small enough to embed in the query as a literal. Inference therefore uses only
built-in array functions on each row, with no joins, shuffles or Python UDFs.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, product
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.columns import let, extract_words, text_or_empty, with_struct_fields
from retailflow.llm.licence_templates import (
    FAMILIES,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    LicenceFamily,
)
from retailflow.llm.logistic import SparseExamples, fit_softmax, softmax

UNKNOWN = "unknown"
MAX_BACKGROUND_SAMPLES = 600
MIN_TEMPLATE_MATCH = 0.75
LINE_BREAK = "\n"
_EXAMPLES_PER_NOTICE = 12
_SYNTHETIC_NEGATIVE_COUNT = 800
_HOLDOUT_INTERVAL = 4
_TABLE_SLOTS = 1024


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated weights, biases and template n-grams for each class, with `unknown` first."""

    classes: tuple[str, ...]
    biases: list[float]
    weights: dict[int, list[float]]
    templates: list[list[list[int]]]


def fit(
    background: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    max_background: int = MAX_BACKGROUND_SAMPLES,
    l2_penalty: float = 1e-4,
) -> LicenceModel:
    """Train the classifier on licence wording mixed with paragraphs from `background.text`.

    Up to `max_background` paragraphs are sampled at random. Those that match no template are
    labelled `unknown`, as are hard negatives and random sequences of licence words. `background`
    may be empty. A quarter of the examples are held out to calibrate the temperature and the
    bias of `unknown`.
    """
    spark = background.sparkSession
    rng = random.Random(0)
    positives = [_generate_positive_examples(family) for family in families.values()]
    texts_by_class = [_generate_negative_examples(positives, rng), *positives]
    ngrams_by_class = _compute_ngram_sets(spark, texts_by_class)
    templates = _compute_ngram_sets(
        spark, [[], *map(_get_templates, families.values())]
    )
    vocabulary = sorted(set().union(*chain(*ngrams_by_class)))
    background_ngrams = [
        ngrams
        for ngrams in _sample_paragraph_ngrams(background, max_background, vocabulary)
        if all(
            len(ngrams & template) < MIN_TEMPLATE_MATCH * len(template)
            for template in chain(*templates)
        )
    ]

    contexts = [set()] * (2 * len(background_ngrams) + 1) + background_ngrams
    examples = [
        (ngrams, 0) for ngrams in [set()] * _EXAMPLES_PER_NOTICE + background_ngrams
    ]
    for label, class_ngrams in enumerate(ngrams_by_class):
        examples += [(ngrams | rng.choice(contexts), label) for ngrams in class_ngrams]
    rng.shuffle(examples)
    n_holdout = len(examples) // _HOLDOUT_INTERVAL
    holdout = _table(examples[:n_holdout], vocabulary)
    training = _table(examples[n_holdout:], vocabulary)

    weights, biases = fit_softmax(
        training, len(texts_by_class), len(vocabulary), l2_penalty
    )
    scale, shift = _fit_calibration(holdout.logits(weights, biases), holdout.labels)
    return LicenceModel(
        (UNKNOWN, *families),
        (biases * scale + shift).round(2).tolist(),
        dict(zip(vocabulary, (weights.T * scale).round(2).tolist())),
        [
            [sorted(template) for template in class_templates]
            for class_templates in templates
        ],
    )


def detect_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_template_match: float = MIN_TEMPLATE_MATCH,
    paragraph_break: str = LINE_BREAK,
) -> DataFrame:
    """Classify every paragraph of `text`, and add `n_paragraphs`, `findings` and `licences`.

    Text is split into paragraphs on the `paragraph_break` regex. A paragraph produces a finding
    when its probability of `unknown` is below 0.5. Each finding holds the zero-based `paragraph`
    index, the most likely `family` (the first on a tie), its `probability`, `template_match` (the
    highest fraction of a template's n-grams found in the paragraph) and `confirmed` (whether that
    fraction reaches `min_template_match`). `licences` is the sorted list of distinct family names
    from the confirmed findings.

    Null or empty text counts as one empty paragraph with no findings. Duplicate rows get
    identical results.
    """

    def summarise(predictions: Column) -> Column:
        findings = F.filter(predictions, lambda prediction: prediction.isNotNull())
        confirmed = F.filter(predictions, lambda prediction: prediction["confirmed"])
        return F.struct(
            F.size(predictions).alias("n_paragraphs"),
            findings.alias("findings"),
            F.array_sort(F.array_distinct(confirmed["family"])).alias("licences"),
        )

    def classify(paragraph: Column, index: Column) -> Column:
        return let(
            _hash_ngrams(paragraph),
            lambda ngrams: _classify_paragraph(
                ngrams, index, model, min_template_match
            ),
        )

    paragraphs = F.split(text_or_empty(), paragraph_break)
    return with_struct_fields(docs, let(F.transform(paragraphs, classify), summarise))


def class_probabilities(paragraph: Column, model: LicenceModel) -> Column:
    """Return the calibrated probability of each class for a non-null paragraph."""
    return _predict_probabilities(_hash_ngrams(paragraph), model)


def _hash_ngrams(paragraph: Column) -> Column:
    """Hash the word unigrams and bigrams of a paragraph."""

    def append_bigrams(words: Column) -> Column:
        n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
        left = F.slice(words, 1, n_bigrams)
        right = F.slice(words, 2, n_bigrams)
        return F.concat(words, F.zip_with(left, right, lambda a, b: F.xxhash64(a, b)))

    normalised = F.replace(paragraph, F.lit("icence"), F.lit("icense"))
    return let(
        F.transform(extract_words(normalised), lambda word: F.xxhash64(word)),
        append_bigrams,
    )


def _predict_probabilities(ngrams: Column, model: LicenceModel) -> Column:
    # Spark map lookups are linear scans, so bucket the weights by hash into many small maps.
    buckets: list[dict[int, list[float]]] = [{} for _ in range(_TABLE_SLOTS)]
    for ngram, weights in model.weights.items():
        buckets[ngram % _TABLE_SLOTS][ngram] = weights
    weight_table = _nested_literal(buckets, "array<map<string, array<double>>>").cast(
        "array<map<long, array<double>>>"
    )

    def compute_logits(maps: Column) -> Column:
        def get_weights(ngram: Column) -> Column:
            return F.try_element_at(
                F.get(maps, ngram.bitwiseAND(_TABLE_SLOTS - 1)), ngram
            )

        known_ngrams = F.array_distinct(
            F.filter(ngrams, lambda ngram: get_weights(ngram).isNotNull())
        )
        return F.aggregate(
            known_ngrams,
            _nested_literal(model.biases, "array<double>"),
            lambda acc, ngram: F.zip_with(acc, get_weights(ngram), lambda a, b: a + b),
        )

    def normalise(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda a, b: a + b)
        return let(
            total,
            lambda denominator: F.transform(exp_logits, lambda x: x / denominator),
        )

    def exponentiate(logits: Column) -> Column:
        return let(
            F.array_max(logits),
            lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
        )

    return let(let(let(weight_table, compute_logits), exponentiate), normalise)


def _classify_paragraph(
    ngrams: Column, index: Column, model: LicenceModel, min_match: float
) -> Column:
    """Return the finding for a paragraph, or null if `unknown` has a probability of 0.5 or more."""

    def build_finding(probabilities: Column) -> Column:
        family_probabilities = F.slice(probabilities, 2, len(model.classes))
        best_class = F.array_position(
            family_probabilities, F.array_max(family_probabilities)
        )
        match_ratios = F.transform(
            F.get(
                _nested_literal(model.templates, "array<array<array<long>>>"),
                best_class,
            ),
            lambda template: F.size(F.array_intersect(ngrams, template))
            / F.size(template),
        )
        return F.when(
            probabilities[0] < 0.5,
            F.struct(
                index.alias("paragraph"),
                F.get(F.lit(list(model.classes)), best_class).alias("family"),
                F.array_max(family_probabilities).alias("probability"),
                F.array_max(match_ratios).alias("template_match"),
                (F.array_max(match_ratios) >= min_match).alias("confirmed"),
            ),
        )

    return let(_predict_probabilities(ngrams, model), build_finding)


def _nested_literal(value: Any, schema: str) -> Column:
    """Encode a nested value as a single JSON literal, which Spark parses once at planning time."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def _generate_positive_examples(family: LicenceFamily) -> list[str]:
    grants = [
        grant.format(name) for name, grant in product(family.names, GRANT_TEMPLATES)
    ]
    return grants + list(family.notices) * _EXAMPLES_PER_NOTICE


def _generate_negative_examples(
    positives: list[list[str]], rng: random.Random
) -> list[str]:
    """Generate negatives that, like ordinary prose, share words but not phrases with licences."""
    words = sorted(
        {word for text in chain(*positives) for word in text.split() if word.isalpha()}
    )
    word_samples = [
        rng.choices(words, k=rng.randint(1, 20))
        for _ in range(_SYNTHETIC_NEGATIVE_COUNT)
    ]
    negatives = [
        sample + rng.sample(HARD_NEGATIVES, rng.randint(0, 2))
        for sample in word_samples
    ]
    return [*HARD_NEGATIVES * 4, *map(" ".join, negatives)]


def _get_templates(family: LicenceFamily) -> list[str]:
    """Return the family's names, without leading articles, followed by its notices."""
    names = [name.split(" ") for name in family.names]
    stripped_names = [
        " ".join(words[words[0] in ("a", "an", "the") :]) for words in names
    ]
    return [*stripped_names, *family.notices]


def _compute_ngram_sets(
    spark: SparkSession, groups: Sequence[Sequence[str]]
) -> list[list[set[int]]]:
    """Compute each text's n-gram set with the same Spark expression used for inference."""
    texts = _nested_literal(groups, "array<array<string>>")
    ngrams = F.transform(
        texts, lambda group: F.transform(group, lambda text: _hash_ngrams(text))
    )
    return [
        list(map(set, group))
        for group in spark.range(0, 1, 1, 1).select(ngrams).first()[0]
    ]


def _sample_paragraph_ngrams(
    docs: DataFrame, max_samples: int, vocabulary: list[int]
) -> list[set[int]]:
    """Return in-vocabulary n-grams for up to `max_samples` paragraphs, one per sampled document."""
    paragraphs = (
        docs.sample(min(1.0, 2 * max_samples / max(docs.count(), 1)), seed=0)
        .select(
            F.xxhash64("text").alias("draw"),
            F.split(text_or_empty(), LINE_BREAK).alias("all"),
        )
        .select("draw", F.get("all", F.pmod("draw", F.size("all"))).alias("paragraph"))
        .distinct()
    )
    known_ngrams = F.array_intersect(
        _hash_ngrams(F.col("paragraph")), _nested_literal(vocabulary, "array<long>")
    )
    return [
        set(row[0])
        for row in paragraphs.orderBy("draw")
        .limit(max_samples)
        .select(known_ngrams)
        .collect()
    ]


def _table(
    examples: list[tuple[set[int], int]], vocabulary: list[int]
) -> SparseExamples:
    rows = np.repeat(np.arange(len(examples)), [len(ngrams) for ngrams, _ in examples])
    columns = np.searchsorted(
        vocabulary, [ngram for ngrams, _ in examples for ngram in sorted(ngrams)]
    )
    return SparseExamples(
        rows, columns, np.ones(len(rows)), np.array([label for _, label in examples])
    )


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid search for the logit scale and `unknown` bias shift that minimise log loss."""
    unknown_mask = np.eye(logits.shape[1])[0]

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = softmax(logits * params[0] + unknown_mask * params[1])
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    scale, shift = min(
        product(np.geomspace(0.5, 2, 13), np.linspace(-2, 2, 17)), key=log_loss
    )
    return scale, unknown_mask * shift
