"""Tests for the backtracking BPE encoder against tiktoken, and for decoding. Texts are synthetic."""

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from retailflow.llm import bpe, queries
from retailflow.llm.bpe_vocabulary import Vocabulary, parse_ranks
from retailflow.llm.corpus import read_table
from retailflow.llm.splitting import PreTokenizer
from retailflow.llm.tokenizer_files import read_tokenizer, tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import bag

BYTES = [bytes([value]) for value in range(256)]
ALPHABETS = [
    "ab",
    "aA ",
    " \n",
    "=-",
    "0123456789",
    "ationer",
    "éß字の\U0001f381",
    ".!\x00\x1c\x85 ",
]


def make_rank_file(tokens):
    return b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )


def make_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    rank_by_token = {token: rank for rank, token in parse_ranks(ranks).items()}
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=rank_by_token, special_tokens={}
    )
    return encoding.encode_ordinary


def generate_random_strings(count, alphabets=ALPHABETS):
    rng = random.Random(0)
    for _ in range(count):
        yield "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 40)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", queries.ENCODING_RANKS])
def test_piece_encoding_matches_tiktoken(name):
    ranks = read_tokenizer(tokenizer_path(name))
    vocabulary = Vocabulary(ranks)
    reference_encode = make_reference_encoder(ranks, "(?s).+")
    runs = [char * length for char in "a=- .0" for length in range(1, 140)]
    for piece in [*generate_random_strings(4000), *runs]:
        assert vocabulary.encode(piece.encode()) == reference_encode(piece)


@pytest.mark.parametrize("seed", range(10))
def test_small_vocabularies_with_ties_and_unreachable_tokens_match_tiktoken(seed):
    rng, tokens = random.Random(seed), [b"a", b"b"]
    while len(tokens) < 14:
        tokens = sorted({*tokens, rng.choice(tokens) + rng.choice(tokens)})
    ranks = make_rank_file(BYTES + sorted(tokens, key=len)[2:])
    vocabulary = Vocabulary(ranks)
    reference_encode = make_reference_encoder(ranks, ".+")
    for piece in generate_random_strings(300, ["ab", "aaab"]):
        assert vocabulary.encode(piece.encode()) == reference_encode(piece)


def test_rejects_invalid_rank_files():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary(make_rank_file(BYTES[1:]))
    with pytest.raises(ValueError, match="ranks before"):
        Vocabulary(make_rank_file([*BYTES, b"abc", b"ab"]))


@pytest.mark.parametrize("before", ["a", "1", "!"])
def test_pre_tokenizer_boundaries_match_tiktoken_across_unicode(before):
    pairs = [before.encode() + byte for byte in BYTES]
    reference_encode = make_reference_encoder(make_rank_file(BYTES + pairs))
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    texts = [before + chr(code_point) for code_point in code_points]
    pieces_per_text = PreTokenizer(bpe.SPLIT_PATTERN).split(pa.array(texts))
    unsplit_texts = {
        text for text, pieces in zip(texts, pieces_per_text) if pieces == [text]
    }
    assert not unsplit_texts ^ {
        text for text in texts if reference_encode(text)[0] >= len(BYTES)
    }


def test_rejects_pattern_with_capturing_groups():
    with pytest.raises(ValueError, match="capturing groups"):
        PreTokenizer(r"(\w)+")


def test_document_encoding_matches_tiktoken_and_round_trips(spark):
    path = tokenizer_path(queries.ENCODING_RANKS)
    texts = [
        *generate_random_strings(300),
        "new letter \u0558's and digit \U00011de0'll",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    reference_encode = make_reference_encoder(read_tokenizer(path))
    docs = with_clashing_columns(documents(spark, rows))
    decoded = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(decoded) == len(rows)
    for row in decoded:
        text = row.text or ""
        assert (row.token_ids, row.decoded, row.row) == (
            reference_encode(text),
            text.encode(),
            "kept",
        )
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_null_or_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [64, 65], [64, None], [-1], [10**6], [65]]
    encoded = documents(
        spark, [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = bpe.decode(encoded, tokenizer_path(queries.ENCODING_RANKS)).collect()
    assert [row.decoded for row in decoded] == [
        None,
        b"",
        b"ab",
        None,
        None,
        None,
        b"b",
    ]


def test_report_contains_token_id_and_text_digests(spark, small_export):
    reference_encode = make_reference_encoder(
        read_tokenizer(tokenizer_path(queries.ENCODING_RANKS))
    )
    expected = Counter()
    for doc in read_table(spark, small_export, "documents").collect():
        ids = np.array(reference_encode(doc.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        )
        expected[doc.doc_id, len(ids), *digests] += 1
    assert bag(queries.encoding_digests(spark, small_export)) == expected
