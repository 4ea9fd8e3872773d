"""Byte-level BPE encoding and decoding of documents, producing the same token ids as tiktoken.

The rank file is broadcast, and each Python worker builds its lookup tables once. Rows are
processed independently, so there is no shuffle, and per-worker caches are bounded.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from retailflow.llm.batches import lengths_to_offsets, to_list_array, sliced_udf
from retailflow.llm.bpe_vocabulary import BoundedCache, Vocabulary, parse_ranks
from retailflow.llm.columns import text_or_empty
from retailflow.llm.splitting import PreTokenizer
from retailflow.llm.tokenizer_files import read_tokenizer

# Pre-tokenisation regex used by GPT-2 and related vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_CACHE_SIZE = 340_000
_MAX_CACHED_PIECE_LENGTH = 32
_IDS_PER_BATCH = 1 << 18


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add `token_ids` by encoding the full `text` with the ranks in a `.tiktoken` file.

    Each match of `pattern` is encoded independently in linear time. Special tokens are treated as
    ordinary text. Null or empty text produces an empty list, and duplicate rows get identical ids.
    """
    encode_udf = sliced_udf(
        Codec(docs.sparkSession, rank_file, pattern).encode, "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The output is binary because a partial token sequence may end mid-character. The result is null
    if the list is null or contains a null or an out-of-vocabulary id.
    """
    decode_udf = sliced_udf(
        Codec(encoded_df.sparkSession, rank_file).decode, "binary", _IDS_PER_BATCH
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


class Codec:
    """Executor-side BPE encoder and decoder that operates on one slice of rows at a time.

    Each Python operator in a task runs in its own process. Jobs that process the ids further can
    save memory by using a codec directly and doing all the work in a single function.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._splitter = PreTokenizer(pattern)
        self._ranks = spark.sparkContext.broadcast(read_tokenizer(rank_file))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must be non-null."""
        encode_piece = _build_piece_cache(self._ranks.value).__getitem__
        encoded = [
            b"".join(map(encode_piece, pieces))
            for pieces in self._splitter.split(texts)
        ]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in encoded])
        return to_list_array(np.frombuffer(b"".join(encoded), np.int32), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        decode_table = _build_decode_table(self._ranks.value)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = decode_table.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(decode_table)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(token_bytes, offsets), b""),
            None,
        )


@lru_cache(maxsize=1)
def _build_piece_cache(rank_file: bytes) -> BoundedCache:
    """Build a cache mapping text pieces to their token ids, packed as 32-bit integers."""
    encode_piece = Vocabulary(rank_file).encode
    return BoundedCache(
        lambda piece: array("i", encode_piece(piece.encode())).tobytes(),
        PIECE_CACHE_SIZE,
        is_worth_keeping=lambda piece: len(piece) <= _MAX_CACHED_PIECE_LENGTH,
    )


@lru_cache(maxsize=1)
def _build_decode_table(rank_file: bytes) -> pa.Array:
    tokens = parse_ranks(rank_file)
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
