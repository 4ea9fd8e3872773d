"""Token counts computed once per distinct text and tokenizer, and cached across runs.

The cache is an append-only Parquet table of content_digest and n_tokens, partitioned by
tokenizer_digest. Concurrent writers may append duplicate counts, which is harmless.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from retailflow.llm.batches import sliced_udf
from retailflow.llm.columns import text_or_empty
from retailflow.llm.listing import LookupTable
from retailflow.llm.tokenizer_files import read_tokenizer
from retailflow.operators.joins import prepare_for_skew_join
from retailflow.runtime import durable
from retailflow.sources.files import FileSystemClient
from retailflow.sources.tables import create_small_df

WORD_CACHE_BYTES = 128 << 20
_BYTES_PER_WORD = 100
_CACHE_KEY = "content_digest"
_CACHE_SCHEMA = f"{_CACHE_KEY} binary, n_tokens long"
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_TEXTS_PER_CALL = 4096


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_path: str,
    unicode_form: str | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `cache_hit` for each row of `docs`.

    `tokenizer_file` is a sentencepiece `.model` or a tokenizers `.json` file. Texts are counted in
    full, without added special tokens, truncation or padding. Content is normalised before hashing
    and counting: nulls become empty strings, invalid UTF-8 is repaired, and `unicode_form` (such as
    NFC) is applied if given. `n_bytes` is the size of the normalised content.

    Only distinct, uncached texts are encoded, and their counts are appended to the cache before
    this function returns. Map-side deduplication keeps heavily duplicated texts from becoming hot
    keys. Duplicate rows and rows with null ids are preserved; other columns are ignored. Changing
    the tokenizer file or library version changes the digest and starts a new cache partition.
    """
    spark = docs.sparkSession
    library = "sentencepiece" if tokenizer_file.endswith(".model") else "tokenizers"
    model = read_tokenizer(tokenizer_file)
    digest = hashlib.sha256(
        f"{library} {version(library)} ".encode() + model
    ).hexdigest()
    partition_path = f"{cache_path.rstrip('/')}/tokenizer_digest={digest}"

    contents = docs.select(
        "doc_id", _normalise_text(unicode_form).alias("content")
    ).withColumn(_CACHE_KEY, F.unhex(F.sha2("content", 256)))
    n_bytes = F.octet_length("content").cast("long").alias("n_bytes")
    doc_keys = durable(contents.select("doc_id", n_bytes, _CACHE_KEY))
    distinct_keys = doc_keys.select(_CACHE_KEY).distinct()
    misses = durable(
        distinct_keys.join(_read_cache(spark, partition_path), _CACHE_KEY, "left_anti")
    )
    if n_misses := misses.count():
        broadcast_model = spark.sparkContext.broadcast(model)
        count_udf = sliced_udf(
            lambda texts: pa.array(
                _build_token_counter(library, broadcast_model.value)(texts.to_pylist()),
                pa.int64(),
            ),
            "long",
        )
        uncached = _get_uncached_contents(
            contents, misses, are_few=2 * n_misses < doc_keys.count()
        )
        uncached.select(_CACHE_KEY, count_udf("content").alias("n_tokens")).write.mode(
            "append"
        ).parquet(partition_path)

    counts = (
        _read_cache(spark, partition_path)
        .groupBy(_CACHE_KEY)
        .agg(F.min("n_tokens").alias("n_tokens"))
        .join(misses.withColumn("missed", F.lit(True)), _CACHE_KEY, "left")
    )
    return doc_keys.join(prepare_for_skew_join(counts), _CACHE_KEY, "left").select(
        "doc_id", "n_bytes", "n_tokens", F.isnull("missed").alias("cache_hit")
    )


def _get_uncached_contents(
    contents: DataFrame, misses: DataFrame, are_few: bool
) -> DataFrame:
    """Return one text per cache miss. Filtering before the shuffle helps when most are cached."""
    texts = contents.select(_CACHE_KEY, "content")
    missing_keys = misses.hint("merge")
    if are_few:
        lookup = LookupTable(misses, _CACHE_KEY)
        texts = lookup.candidates(texts, _CACHE_KEY)
        missing_keys = lookup.rows
    return texts.dropDuplicates([_CACHE_KEY]).join(
        missing_keys, _CACHE_KEY, "left_semi"
    )


def _normalise_text(unicode_form: str | None) -> Column:
    if unicode_form is None:
        return text_or_empty()

    def normalise(texts: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize(unicode_form, text) for text in texts.to_pylist()]
        )

    return sliced_udf(normalise, "string")(text_or_empty())


def _read_cache(spark: SparkSession, partition_path: str) -> DataFrame:
    if not FileSystemClient(spark).exists(partition_path):
        return create_small_df(spark, [], _CACHE_SCHEMA)
    return spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)


@lru_cache(maxsize=1)
def _build_token_counter(
    library: str, model: bytes
) -> Callable[[list[str]], list[int]]:
    if library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(processor.encode(text)) for text in texts]
    return _TokenCounter(Tokenizer.from_buffer(model))


class _TokenCounter:
    """Counts tokens with the tokenizers library.

    A plain byte-level tokenizer starts a new piece at every space before a word, so a text's count
    is the sum of its per-word counts. In that case, only words missing from an in-memory cache
    need to be encoded.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._tokenizer = tokenizer
        self._after_space: dict[str, int] = {}
        self._held_bytes = 0
        self._adds_up = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens
            )
        )
        self._added = [token.content for token in added_tokens]

    def __call__(self, texts: list[str]) -> list[int]:
        if self._held_bytes > WORD_CACHE_BYTES:
            self._after_space, self._held_bytes = {}, 0
        word_cache = self._after_space
        word_lists = [self._words(text) for text in texts]
        prefix_counts = self._lengths([words.pop(0) for words in word_lists])
        uncached_words = list(set().union(*word_lists).difference(word_cache))
        word_cache.update(
            zip(uncached_words, self._lengths([f" {word}" for word in uncached_words]))
        )
        self._held_bytes += sum(map(len, uncached_words)) + _BYTES_PER_WORD * len(
            uncached_words
        )
        return [
            sum(map(word_cache.__getitem__, words), count)
            for count, words in zip(prefix_counts, word_lists)
        ]

    def _words(self, text: str) -> list[str]:
        # An added token ends the preceding segment, which changes how its whitespace is split.
        if self._adds_up and not any(token in text for token in self._added):
            return _SPACE_BEFORE_WORD.split(text)
        return [text]

    def _lengths(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]
