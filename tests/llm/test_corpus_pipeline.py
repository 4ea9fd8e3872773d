"""End-to-end pipeline tests on a corpus with injected defects. Texts are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailflow.llm import bpe
from retailflow.llm.queries import ENCODING_RANKS
from retailflow.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    ITEMS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import simulate_executor_loss

PASSAGE = generate_text("passage", 20)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(60)} | {
    60: generate_text("long", 30_000)
}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 150).upper().replace(" ", "!! ") for n in range(100, 120)
}
CONTAMINATED_TEXT = f"{generate_text('before', 70)} qq {PASSAGE.rstrip('.')} qq {generate_text('after', 70)}"
ROWS = [
    *CLEAN_DOCS.items(),
    *LOW_QUALITY_DOCS.items(),
    *[
        (200, CLEAN_DOCS[1]),
        (201, f"{CLEAN_DOCS[2]} the end"),
        (3, CLEAN_DOCS[3]),
        (None, CLEAN_DOCS[4]),
    ],
    *[(300, None), (301, ""), (302, "12 345")],
    (400, CONTAMINATED_TEXT),
]


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    docs = with_clashing_columns(documents(spark, rows)).withColumns(
        {
            "lang": F.when(F.col("doc_id") % 7 > 0, "xx"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    documents(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    documents(spark, benchmark_items, ITEMS_SCHEMA).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def watched_stages(monkeypatch):
    """Check each filter stage's schema and simulate executor loss before its output is written."""

    def wrap_stage(stage):
        def run(spark, docs, corpus_dir):
            result = stage(spark, docs, corpus_dir)
            assert result.dtypes == docs.dtypes
            simulate_executor_loss(spark)
            return result

        return run

    *filter_stages, final_stage = corpus_pipeline.STAGES
    stages = [
        *[(name, wrap_stage(stage)) for name, stage in filter_stages],
        final_stage,
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)


def test_removes_defects_and_preserves_clean_documents(spark, tmp_path, watched_stages):
    labels = [*[(n, 1) for n in range(30)], *[(n, 0) for n in LOW_QUALITY_DOCS]]
    corpus_dir = write_corpus(spark, tmp_path, ROWS, labels, [(1, PASSAGE)])
    encoded = corpus_pipeline.run(spark, corpus_dir)
    result = bpe.decode(encoded, tokenizer_path(ENCODING_RANKS)).collect()

    actual = sorted((row.doc_id, row.text) for row in result)
    assert actual == [
        *CLEAN_DOCS.items(),
        (400, CONTAMINATED_TEXT.replace(PASSAGE.rstrip("."), "")),
    ]
    for row in result:
        assert row.decoded.decode() == row.text and row.row == "kept"
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result.collect() == [] and "n_tokens" in result.columns
