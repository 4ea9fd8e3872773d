"""Hashed character n-gram features, represented as a sparse matrix with one row per text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from retailflow.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)
from retailflow.llm.words import GOLDEN_RATIO_64


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets delimiting each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) for text in texts])


@dataclass(frozen=True)
class CharNgrams:
    """Hashed character n-grams for a batch of texts.

    `buckets[j, i]` is the hash bucket of the n-gram of the j-th length starting at character i.
    N-grams that would extend past the end of their text get the sentinel bucket `width`.
    """

    buckets: np.ndarray
    bounds: np.ndarray
    width: int

    @classmethod
    def of(
        cls, code_points: np.ndarray, offsets: np.ndarray, lengths: range, bits: int
    ) -> CharNgrams:
        """Hash all n-grams of the given lengths into 2 ** `bits` buckets."""
        buckets = np.empty((len(lengths), len(code_points)), np.int64)
        hashes = np.zeros(len(code_points), np.uint64)
        for length in range(1, lengths.stop):
            next_chars = code_points[length - 1 :]
            hashes[: len(next_chars)] += next_chars
            hashes *= GOLDEN_RATIO_64
            if length in lengths and len(code_points):
                row = buckets[lengths.index(length)]
                np.right_shift(hashes, 64 - bits, out=row.view(np.uint64))
                invalid_starts = (offsets[1:, None] - np.arange(1, length)).ravel()
                row[invalid_starts[invalid_starts >= 0]] = 1 << bits
        return cls(buckets, offsets, 1 << bits)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product, summing the n-gram weights for each text."""
        padded = np.append(weights.astype(np.float64), 0.0)
        return sum(sum_segments(padded.take(row), self.bounds) for row in self.buckets)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket of every valid n-gram."""
        is_valid = self.buckets < self.width
        return (
            np.broadcast_to(offsets_to_segment_ids(self.bounds), is_valid.shape)[
                is_valid
            ],
            self.buckets[is_valid],
        )

    def column_sums(self) -> np.ndarray:
        """Count the n-grams in each bucket across all texts."""
        return np.bincount(self.buckets.ravel(), minlength=self.width + 1)[:-1]
