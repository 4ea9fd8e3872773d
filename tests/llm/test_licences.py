"""Tests for licence detection on wording not seen in training. Notices are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailflow.llm import licences, queries
from retailflow.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag, get_physical_plan

LICENCE_NOTICES = {
    "Copyright 2020 A. Nobody. This library is provided under the MIT licence.": "MIT",
    "you may use this tool according to the apache license, version 2.0": "Apache",
    "Our parser ships under a BSD 3-Clause license; see COPYING.": "BSD",
    "Covered by the GNU General Public License, version 2 or later.": "GPL",
    "Covered by the GNU Lesser General Public License, version 3 or later.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "Photo: A. Nobody, shared under CC BY 4.0": "CC-BY",
    "Text may be reused under CC BY-SA 3.0; other terms may apply.": "CC-BY-SA",
    "Slides published under CC BY-NC-ND 4.0": "CC-BY-NC",
    "This dataset is made available under CC0 1.0": "public-domain",
    "© 2021 Example Press. ALL RIGHTS RESERVED": "all-rights-reserved",
    f"{generate_text(1, 80)} Released under the MIT License. {generate_text(2, 80)}": "MIT",
}
NON_LICENCE_TEXTS = [
    "My cousin teaches at MIT.",
    "Wir fahren mit Licht.",
    "Apache helicopters flew over the general public.",
    "His driving license was taken under the new law.",
    "The table was reserved for all of us.",
    "You can copy the recipe and modify it as you like, free of any worry.",
    generate_text(3, 300),
]


@pytest.fixture(scope="module")
def model(spark):
    return licences.fit(
        documents(
            spark, [(n, generate_text(n, 40)) for n in range(100)] + EDGE_CASE_ROWS
        )
    )


def test_detects_unseen_notices_in_correct_paragraph(spark, model):
    rows = [
        (n, f"{NON_LICENCE_TEXTS[n % 7]}\n\n{text}\n{generate_text(n, 9)}")
        for n, text in enumerate(LICENCE_NOTICES)
    ]
    scanned = (
        licences.detect_licences(documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licences for row in scanned] == [
        [family] for family in LICENCE_NOTICES.values()
    ]
    assert {
        (row.n_paragraphs, *(f.paragraph for f in row.findings)) for row in scanned
    } == {(4, 2)}


def test_non_licence_paragraphs_are_unknown_and_probabilities_sum_to_one(spark, model):
    paragraphs = documents(spark, list(enumerate(NON_LICENCE_TEXTS)))
    classified = paragraphs.select(licences.class_probabilities(F.col("text"), model))
    for (probabilities,) in classified.collect():
        assert probabilities[0] > 0.5 and sum(probabilities) == pytest.approx(1)


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    partial_notice = "Redistribution and use in source and binary forms, with or without modification"
    (row,) = licences.detect_licences(
        documents(spark, [(1, partial_notice)]), model
    ).collect()
    assert [(f.family, f.confirmed) for f in row.findings] == [("BSD", False)]
    assert row.licences == []


def test_preserves_edge_case_rows_without_udfs_shuffles_or_joins(spark, model):
    repeated_notices = "License: Apache-2.0\nAll rights reserved.\nLicense: Apache-2.0"
    rows = [*EDGE_CASE_ROWS, (1, f"{generate_text(0, 40_000)}\n{repeated_notices}")]
    scanned = licences.detect_licences(
        with_clashing_columns(documents(spark, rows)), model
    )

    expected = [
        (doc_id, "Apache all-rights-reserved" * (doc_id == 1), "kept")
        for doc_id, _ in rows
    ]
    assert bag(scanned, "doc_id", F.array_join("licences", " "), "row") == Counter(
        expected
    )
    assert not any(
        node in get_physical_plan(scanned)
        for node in ("Python", "Arrow", "Exchange", "Join")
    )


def test_fit_on_empty_input_still_trains_on_templates(spark):
    empty = documents(spark, [])
    model = licences.fit(empty)
    assert licences.detect_licences(empty, model).collect() == []
    (row,) = licences.detect_licences(
        documents(spark, [(1, "License: MPL-2.0")]), model
    ).collect()
    assert row.licences == ["MPL"]


def test_report_flags_only_documents_with_licence_notice(spark, sample_export):
    docs = read_table(spark, sample_export, "documents")
    report = queries.document_licences(spark, sample_export).join(docs, "doc_id")
    has_notice = F.col("text").rlike(
        "(?i)(licensed|released) under|all rights reserved"
    )
    assert set(bag(report, "has_licence", has_notice)) == {(True, True), (False, False)}
