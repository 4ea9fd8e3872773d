"""An FM-index (Ferragina and Manzini, FOCS 2000) with vectorised batch search."""

from __future__ import annotations

import numpy as np

from retailflow.llm.batches import lengths_to_offsets

NOT_FOUND = -1


class BitVector:
    """A packed bit vector with cumulative popcounts per 64-bit word for O(1) rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per tree level.

    Uses Claude and Navarro's wavelet matrix layout: on each level all left children precede all
    right children, so no pointers are needed. Levels start at the least significant bit, which
    sorts the leaves by symbol.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.smaller = lengths_to_offsets(np.bincount(symbols))
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, positions, symbols & (1 << bit) != 0)
        return positions - self.smaller[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            go_right = level.get(positions)
            symbols |= go_right.astype(np.int64) << bit
            positions = self._descend(level, positions, go_right)
        return symbols, positions - self.smaller[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, go_right: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(positions)
        return np.where(go_right, level.zeros + ones_before, positions - ones_before)


class FMIndex:
    """An FM-index over a sequence of integer symbols.

    Every symbol must be less than the sequence length, and the last symbol must be unique.
    Stores the Burrows-Wheeler transform in a wavelet tree and samples one suffix position in every
    `sample_rate`. A row is an index into the suffix array.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_rate == 0
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern `symbols[end - length:end]`.

        Returns the first matching row and the match count for each pattern. Patterns must be
        non-empty. `NOT_FOUND` marks a symbol that does not occur in the indexed sequence.
        """
        symbol_offsets = self._transform.smaller
        last_symbols = symbols[ends - 1]
        row_ranges = np.where(
            last_symbols == NOT_FOUND,
            0,
            [symbol_offsets[last_symbols], symbol_offsets[last_symbols + 1]],
        )
        active = np.arange(len(ends))
        for n_matched in range(1, lengths.max(initial=0)):
            active = active[
                (row_ranges[0, active] < row_ranges[1, active])
                & (lengths[active] > n_matched)
            ]
            prev_symbols = symbols[ends[active] - n_matched - 1]
            row_ranges[:, active[prev_symbols == NOT_FOUND]] = 0
            active = active[prev_symbols != NOT_FOUND]
            prev_symbols = prev_symbols[prev_symbols != NOT_FOUND]
            row_ranges[:, active] = symbol_offsets[prev_symbols] + self._transform.rank(
                prev_symbols, row_ranges[:, active]
            )
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._transform.smaller[symbols] + ranks
            positions[pending] += 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * size + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[tied] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length *= 2
    return suffix_array
