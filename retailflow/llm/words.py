"""Vectorised word tokenisation and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from retailflow.llm.batches import lengths_to_offsets, get_offsets

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the one-based index of its first matching pattern, or 0."""

    def classify_byte(byte: bytes) -> int:
        return next(
            (n for n, pattern in enumerate(patterns, 1) if re.match(pattern, byte)), 0
        )

    return bytes(classify_byte(bytes([value])) for value in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as offsets into a byte buffer.

    Word i is `data[starts[i]:ends[i]]`. Text t contains the words `bounds[t]:bounds[t + 1]`.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: bytes, fold_case: bool = True) -> Words:
        """Tokenise non-null texts into runs of bytes of the same class, skipping class 0.

        Case folding applies to ASCII letters only.
        """
        offsets = get_offsets(texts)
        data = (
            texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
            if offsets[-1]
            else b""
        )
        data = data.lower() if fold_case else data
        offsets = offsets - offsets[0]
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
        starts = boundaries[word_runs]
        return cls(
            data,
            offsets,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, offsets),
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        encoded_words = words_and_gaps.take(
            np.arange(0, len(offsets) - 1, 2)
        ).dictionary_encode()
        return encoded_words.indices.to_numpy(), encoded_words.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_offsets = lengths_to_offsets(chunk_counts)
        byte_offsets = 8 * np.arange(chunk_offsets[-1]) + np.repeat(
            self.starts - 8 * chunk_offsets[:-1], chunk_counts
        )
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - byte_offsets).view(
            np.uint64
        )
        chunks = uint64_view[byte_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining_bytes * GOLDEN_RATIO_64), chunk_offsets[:-1]
        )
