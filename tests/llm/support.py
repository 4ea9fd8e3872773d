"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from retailflow.sources.tables import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
ITEMS_SCHEMA = "item_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """row found result label size count node block shingles origin segment target
    content good place first second host path rule verdict score n_words spans item_ids selected
    shard slot findings token_ids fingerprints text_hash own_hash leader lang_pred""".split()


def generate_text(seed, num_words, letters="etaoinshrdlu", vocab_size=400):
    """Generate sentences of synthetic words. Texts with the same `letters` share a language."""
    vocab_rng = random.Random(letters)
    vocab = [
        "".join(vocab_rng.choices(letters, k=vocab_rng.randint(2, 8)))
        for _ in range(vocab_size)
    ]
    rng = random.Random(seed)
    words = rng.choices(
        vocab, [1 / rank for rank in range(3, vocab_size + 3)], k=num_words
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "Two words",
    "two  WORDS\n",
    "Ünïcödé İß 字字 \U0001f381́ nul\x00byte no break",
    "it's  they'll\n\n 12,5 <|endoftext|>  end ",
    "a" * 30_000,
    "ha " * 5_000,
    generate_text("long", 40_000),
]
# All edge-case texts, a duplicate row, an ID shared by two texts, and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9000),
    *[(9100, generate_text("twice", 30))] * 2,
    (9100, generate_text("other", 30)),
    (None, generate_text("nameless", 30)),
    (None, None),
]


def documents(spark, rows, schema_ddl=DOCUMENTS_SCHEMA):
    return create_small_df(spark, rows, schema_ddl).coalesce(3)


def with_clashing_columns(df):
    """Add columns that collide with the operators' column names, plus one that needs quoting."""
    return df.withColumns(dict.fromkeys([*CLASHING_NAMES, "a.b c"], F.lit("kept")))
