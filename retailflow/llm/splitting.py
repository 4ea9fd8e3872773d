"""Pre-tokenization: split text into pieces that a byte-level tokenizer encodes independently."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tiktoken import Encoding

# A Unicode noncharacter, so no future version will classify it as a letter, digit or whitespace.
_UNASSIGNED = chr(0xFFFF)
_SURROGATES = slice(0xD800, 0xE000)


class PreTokenizer:
    """Splits text with a regex pattern at the same boundaries as tiktoken.

    The `regex` package may support a newer Unicode version. tiktoken treats the newly assigned
    characters as neither letters nor digits, so they are masked during splitting.
    """

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._newer = _find_newer_unicode_characters()

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the list of pieces for each text. Texts must be non-null."""
        newer_char_flags = pc.match_substring_regex(texts, self._newer).to_pylist()
        for text, has_newer_chars in zip(texts.to_pylist(), newer_char_flags):
            if has_newer_chars:
                masked = regex.sub(self._newer, _UNASSIGNED, text)
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                yield self._pattern.findall(text)


@cache
def _find_newer_unicode_characters() -> str:
    """Build a character class of code points assigned in `regex` but unassigned in tiktoken.

    tiktoken does not expose its Unicode version, so probe it with a single-byte vocabulary. The
    resulting token ids are the bytes of exactly those characters that its pattern matches.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    assigned = regex.sub(
        r"[\p{Cn}\p{Co}]+", "", code_points.tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    probe = Encoding(
        "probe", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    unassigned = set(
        map(ord, bytes(probe.encode_ordinary(assigned + _UNASSIGNED)).decode())
    )
    range_starts = sorted(point for point in unassigned if point - 1 not in unassigned)
    range_ends = sorted(point for point in unassigned if point + 1 not in unassigned)
    return (
        "["
        + "".join(f"{start:c}-{end:c}" for start, end in zip(range_starts, range_ends))
        + "]"
    )
