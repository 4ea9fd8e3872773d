"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each word k-gram gets a Karp-Rabin rolling hash, and the minimum is selected from each window of w
hashes, taking the rightmost on a tie. Two texts that share w + k - 1 consecutive words are
guaranteed to share a fingerprint, and matches shorter than k words are ignored, as are case,
punctuation and whitespace. Only built-in, per-row array functions are used, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import let, extract_words, text_or_empty

GRAM_WORDS = 5
WINDOW = 8
# The rolling hash is a polynomial in BASE, modulo the largest 32-bit prime.
MODULUS = 4_294_967_291
BASE = 1_000_000_007
_POSITION_BITS = 31
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def winnow(
    text: Column | str, gram_words: int = GRAM_WORDS, window: int = WINDOW
) -> Column:
    """Return a text's fingerprints in order, as structs of `hash` and zero-based word `position`.

    A text with fewer than `gram_words` words is treated as one k-gram, and fewer than `window`
    k-grams as one window. The result is therefore empty only if the text is null or has no
    letters or digits.
    """
    if gram_words < 1 or window < 1:
        raise ValueError("gram_words and window must be positive")
    word_hashes = F.transform(
        extract_words(text_or_empty(text)), lambda word: F.crc32(word) % MODULUS
    )
    # Pack the inverted position into the low bits so that ties resolve to the rightmost hash.
    keys = F.transform(
        _fold_sliding_windows(word_hashes, gram_words, _combine_hashes),
        lambda gram_hash, position: F.shiftleft(gram_hash, _POSITION_BITS)
        + (_LAST_POSITION - position),
    )
    min_keys = F.array_distinct(
        _fold_sliding_windows(keys, window, lambda left, right, _: F.least(left, right))
    )
    return F.transform(
        min_keys,
        lambda key: F.struct(
            F.shiftright(key, _POSITION_BITS).alias("hash"),
            (_LAST_POSITION - key.bitwiseAND(_LAST_POSITION))
            .cast("int")
            .alias("position"),
        ),
    )


def _combine_hashes(left: Column, right: Column, right_words: int) -> Column:
    """Extend the rolling hash `left` with `right`, the hash of the next `right_words` words."""
    # Use the residue closest to zero to keep the product within 63 bits.
    factor = (pow(BASE, right_words, MODULUS) + MODULUS // 2) % MODULUS - MODULUS // 2
    return F.pmod(left * factor + F.coalesce(right, F.lit(0)), F.lit(MODULUS))


def _fold_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Fold each sliding window of `width` values. A shorter, non-empty array is one window.

    Array functions carry no state between elements, so overlapping windows share work through
    recursive doubling. `combine` computes a window's value from its left part, its right part
    and the right part's length. The right part is null past the end of the array.
    """

    def merge_adjacent(
        left: Column, left_width: int, right: Column, right_width: int
    ) -> Column:
        shifted_right = F.slice(right, left_width + 1, F.size(right))
        return F.zip_with(left, shifted_right, lambda a, b: combine(a, b, right_width))

    def fold_windows(elements: Column, length: int) -> Column:
        if length == 1:
            return elements
        if length % 2:
            return merge_adjacent(
                fold_windows(elements, length - 1), length - 1, elements, 1
            )
        half = length // 2
        return let(
            fold_windows(elements, half),
            lambda halves: merge_adjacent(halves, half, halves, half),
        )

    def fold_full_windows(elements: Column) -> Column:
        return F.slice(
            fold_windows(elements, width),
            1,
            F.greatest(F.size(elements) - width + 1, F.lit(1)),
        )

    return let(values, fold_full_windows)


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprint arrays by hash, or 1 if both are empty."""
    hashes = first["hash"], second["hash"]
    ratio = F.try_divide(
        F.size(F.array_intersect(*hashes)), F.size(F.array_union(*hashes))
    )
    return F.coalesce(ratio, F.lit(1.0))


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as a string of hex hashes and positions, e.g. `9A3F01C2@0 77B0E5@6`."""
    formatted = F.transform(
        fingerprints, lambda fp: F.concat_ws("@", F.hex(fp["hash"]), fp["position"])
    )
    return F.array_join(formatted, " ")


def with_fingerprints(
    docs: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    gram_words: int = GRAM_WORDS,
    window: int = WINDOW,
) -> DataFrame:
    """Add `fingerprints`, computed deterministically from `text` by `winnow`.

    `compare_with` maps names to other text columns. For each name, `<name>_fingerprints` holds
    that column's fingerprints and `near_<name>` their `jaccard_similarity` to `fingerprints`.
    """
    other_columns = compare_with or {}
    text_columns = {"fingerprints": "text"} | {
        f"{name}_fingerprints": other_columns[name] for name in other_columns
    }
    fingerprinted = docs.withColumns(
        {name: winnow(text_columns[name], gram_words, window) for name in text_columns}
    )
    fingerprints = F.col("fingerprints")
    return fingerprinted.withColumns(
        {
            f"near_{name}": jaccard_similarity(
                fingerprints, F.col(f"{name}_fingerprints")
            )
            for name in other_columns
        }
    )
