"""Detect and remove benchmark contamination using an FM-index over each shard of training text.

Each task splits its documents into shards, indexes one shard at a time and searches it for a block
of benchmark windows. Matches are exact because words are dictionary-encoded rather than hashed. A
single block needs no shuffle or materialisation. With multiple blocks, only the hits are persisted
between passes, and the final pass joins them back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import (
    to_list_array,
    concat_ranges,
    sliced_udf,
    to_struct_array,
)
from retailflow.llm.columns import text_or_empty, with_struct_fields
from retailflow.llm.fm_index import NOT_FOUND, FMIndex
from retailflow.llm.listing import LookupTable
from retailflow.llm.words import Words, build_byte_classes
from retailflow.runtime import durable, releasing_scratch

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20
_BYTES_PER_ITEM = 64
_WORD_BYTE_CLASSES = build_byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPANS_TYPE = "array<struct<first_word long, n_words long, start long, end long>>"
_HIT_COLUMN_TYPES = {"item_ids": "array<string>", "spans": _SPANS_TYPE}
_FINDINGS_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}, clean_text string"


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its `text` and benchmark items (`item_id`, `text`).

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is `window_words` consecutive words of an item, or all words of a shorter item. Every
    word inside a matched window counts as a hit. Adds these columns:

    - `n_words` and `n_hit`: the total and matched word counts;
    - `item_ids`: the sorted, distinct ids of the matched items, as strings;
    - `spans`: each contiguous match, as `first_word`, `n_words` and character offsets `start:end`;
    - `clean_text`: the text with those spans removed.

    Null or empty text has no words and is unchanged. Items without words match nothing; items with
    a null id produce hits but are omitted from `item_ids`. Duplicate rows get identical results. A
    document larger than `shard_bytes` gets its own shard. At most `block_bytes` of items, or one
    oversized item, are broadcast at a time; larger benchmarks take one corpus pass per block.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    input_df = docs.withColumns(
        {
            name: F.array().cast(data_type)
            for name, data_type in _HIT_COLUMN_TYPES.items()
        }
    )
    with releasing_scratch() as persist_result:
        pass_hits, windows_bc = [], None
        for items in _blocks(benchmark_df, block_bytes):
            if windows_bc is not None:
                pass_hits.append(
                    durable(
                        _hits_by_text(
                            _run_search_pass(input_df, windows_bc, shard_bytes)
                        )
                    )
                )
                windows_bc.unpersist()
            windows_bc = docs.sparkSession.sparkContext.broadcast(
                _BenchmarkWindows.of(items, window_words)
            )
        prior_hits_df = (
            persist_result(_combine_pass_hits(pass_hits)) if pass_hits else None
        )
    result_df = _run_search_pass(
        input_df if prior_hits_df is None else _with_hits(input_df, prior_hits_df),
        windows_bc,
        shard_bytes,
    )
    return result_df.withColumn("clean_text", F.coalesce("clean_text", "text"))


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Remove the spans found by `find_contamination` from `text`, preserving the input columns.

    A document is dropped only if all its words match, and documents without hits are unchanged.
    For the rest, `length_column`, if present, is updated to the new character count. Words that
    become adjacent after a removal are not searched again.
    """
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    if length_column in docs.columns:
        length = F.length("clean_text").cast(docs.schema[length_column].dataType)
        cleaned_row = cleaned_row.withField(length_column, length)
    nested_df = docs.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(nested_df, benchmark_df, window_words)
        .where("n_hit = 0 OR n_hit < n_words")
        .select(
            F.when(F.col("n_hit") > 0, cleaned_row).otherwise(F.col("row")).alias("row")
        )
        .select("row.*")
    )


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Dictionary-encoded sliding word windows over a block of benchmark items.

    Window i is `words[ends[i] - lengths[i]:ends[i]]` and belongs to item `item_ids[items[i]]`.
    """

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(
        cls, items: list[tuple[str | None, str]], window_words: int
    ) -> _BenchmarkWindows:
        words = Words.of(
            pa.array([text for _, text in items], pa.string()), _WORD_BYTE_CLASSES
        )
        word_ids, vocabulary = words.encoded()
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, window_words).astype(np.int32)
        window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        ends = concat_ranges(words.bounds[:-1] + lengths, window_counts).astype(
            np.int32
        )
        item_indices = np.repeat(np.arange(len(items), dtype=np.int32), window_counts)
        return cls(
            vocabulary,
            word_ids,
            ends,
            lengths[item_indices],
            item_indices,
            [item_id for item_id, _ in items],
        )


def _blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield distinct items in size-bounded blocks, or one empty block if there are no items."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    block, total_bytes = [], 0
    for item_id, text in items_df.hint("rebalance").toLocalIterator(
        prefetchPartitions=True
    ):
        item_bytes = len(f"{item_id}{text}".encode()) + _BYTES_PER_ITEM
        if block and total_bytes + item_bytes > block_bytes:
            yield block
            block, total_bytes = [], 0
        block.append((item_id, text))
        total_bytes += item_bytes
    yield block


def _run_search_pass(
    df: DataFrame, windows_bc: Broadcast[_BenchmarkWindows], shard_bytes: int
) -> DataFrame:
    search_udf = sliced_udf(
        lambda *shard: _search_shard(*shard, windows_bc.value),
        _FINDINGS_SCHEMA,
        shard_bytes,
    )
    return with_struct_fields(df, search_udf(text_or_empty(), "item_ids", "spans"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _hits_by_text(result_df: DataFrame) -> DataFrame:
    """Return the hits from one pass, deduplicated by text digest."""
    return (
        result_df.where("n_hit > 0")
        .select(_text_digest(), *_HIT_COLUMN_TYPES)
        .dropDuplicates(["digest"])
    )


def _combine_pass_hits(pass_hits: list[DataFrame]) -> DataFrame:
    """Aggregate hits from multiple passes into one row per text. Spans may still overlap."""
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMN_TYPES
    ]
    return reduce(DataFrame.union, pass_hits).groupBy("digest").agg(*agg_exprs)


def _with_hits(df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Populate the empty `item_ids` and `spans` by joining to the persisted hits on text digest."""
    lookup = LookupTable(hits_df, "digest")
    keyed_df = df.select(_text_digest(), F.struct("*").alias("row"))
    updated_row = F.col("row")
    for name in _HIT_COLUMN_TYPES:
        updated_row = updated_row.withField(name, F.coalesce(name, f"row.{name}"))
    return (
        lookup.candidates(keyed_df, "digest")
        .join(lookup.rows, "digest", "left")
        .select(updated_row.alias("row"))
        .union(lookup.others(keyed_df, "digest").select("row"))
        .select("row.*")
    )


def _search_shard(
    texts: pa.Array,
    prior_item_ids: pa.Array,
    prior_spans: pa.Array,
    windows: _BenchmarkWindows,
) -> pa.Array:
    """Search one shard for one block of windows and merge the hits with those from prior passes."""
    words = Words.of(texts, _WORD_BYTE_CLASSES)
    starts, lengths, item_ids_by_text = _find_occurrences(words, windows)
    flat_prior_spans = prior_spans.flatten()
    prior_starts = flat_prior_spans.field("first_word").to_numpy() + np.repeat(
        words.bounds[:-1], prior_spans.value_lengths().to_numpy()
    )
    starts = np.concatenate([starts, prior_starts])
    ends = starts + np.concatenate(
        [lengths, flat_prior_spans.field("n_words").to_numpy()]
    )
    starts, ends = _merge_spans(starts, ends, words.bounds)

    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    byte_offsets = np.stack(
        [words.text_starts[text_indices], words.starts[starts], words.ends[ends - 1]]
    )
    continuation_bytes = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    text_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    spans = to_list_array(
        to_struct_array(
            first_word=starts - words.bounds[text_indices],
            n_words=ends - starts,
            start=char_starts - text_starts,
            end=char_ends - text_starts,
        ),
        np.searchsorted(starts, words.bounds),
    )
    clean_texts = [None] * len(texts)
    item_ids = prior_item_ids.to_pylist()
    for row in np.unique(text_indices).tolist():
        clean_texts[row] = _remove_spans(texts[row].as_py(), spans[row].as_py())
        item_ids[row] = sorted(item_ids_by_text.get(row, set()).union(item_ids[row]))
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_hit=np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        spans=spans,
        clean_text=pa.array(clean_texts, pa.string()),
    )


def _find_occurrences(
    words: Words, windows: _BenchmarkWindows
) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]]]:
    """Return each match's starting word index and length, and the matched item ids per text."""
    word_ids, vocabulary = words.encoded()
    # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
    sentinel_indices = np.arange(len(words.bounds) - 1)
    index = FMIndex(
        np.insert(word_ids, words.bounds[1:], len(vocabulary) + sentinel_indices)
    )
    symbols = (
        pc.index_in(windows.vocabulary, vocabulary).fill_null(NOT_FOUND).to_numpy()
    )
    rows, counts = index.search(symbols[windows.words], windows.ends, windows.lengths)

    # Many items may share a window, so deduplicate to locate each phrase only once.
    matched_windows = np.flatnonzero(counts)
    (rows, counts, lengths), phrase_ids = np.unique(
        [
            rows[matched_windows],
            counts[matched_windows],
            windows.lengths[matched_windows],
        ],
        axis=1,
        return_inverse=True,
    )
    item_ids_by_phrase: list[set[str]] = [set() for _ in rows]
    for phrase_id, item_index in zip(
        phrase_ids.ravel().tolist(), windows.items[matched_windows].tolist()
    ):
        if windows.item_ids[item_index] is not None:
            item_ids_by_phrase[phrase_id].add(windows.item_ids[item_index])

    positions = index.locate(concat_ranges(rows, counts))
    text_indices = np.searchsorted(words.bounds[1:] + sentinel_indices, positions)
    match_phrase_ids = np.repeat(np.arange(len(rows)), counts)
    item_ids_by_text: dict[int, set[str]] = {}
    for text_index, phrase_id in set(
        zip(text_indices.tolist(), match_phrase_ids.tolist())
    ):
        item_ids_by_text.setdefault(text_index, set()).update(
            item_ids_by_phrase[phrase_id]
        )
    return positions - text_indices, lengths[match_phrase_ids], item_ids_by_text


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = np.searchsorted(offsets, starts, "right")
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends))
