"""Byte-pair encoding by backtracking over longest matches (van Antwerpen and Neubeck, 2024).

Two tokens are compatible if BPE on their concatenated bytes yields the same two tokens. Exactly
one tokenisation of a text has all adjacent pairs compatible, and it is the one BPE produces. The
encoder therefore picks the longest token compatible with the previous one, and backtracks if there
is none. It reaches each position at most once, so it runs in time linear in the text length.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Hashable
from typing import Any

import ahocorasick

PAIR_CACHE_SIZE = 170_000
_NONE = -1


class BoundedCache(dict):
    """A cache that computes values on a miss and evicts all entries when full."""

    def __init__(
        self,
        compute: Callable[[Any], Any],
        capacity: int,
        is_worth_keeping: Callable[[Any], bool] = lambda _: True,
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._is_worth_keeping = is_worth_keeping

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(self) >= self._capacity:
            self.clear()
        if self._is_worth_keeping(key):
            self[key] = value
        return value


class Vocabulary:
    """A BPE vocabulary loaded from a tiktoken rank file. Bytes are stored as Latin-1 strings.

    Every single byte must be a token, and each merged token must rank after its two components, as
    in any BPE-trained vocabulary. Other files raise ValueError.
    """

    def __init__(self, rank_file: bytes) -> None:
        self._ranks = {
            token.decode("latin-1"): rank
            for rank, token in parse_ranks(rank_file).items()
        }
        if not all(chr(byte) in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._size = size = max(self._ranks.values()) + 1
        self._lengths = [0] * size
        self._shorter = [_NONE] * size
        self._parts: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._fits = BoundedCache(
            lambda pair: self._compatible(*divmod(pair, size)), PAIR_CACHE_SIZE
        )
        self._matcher = ahocorasick.Automaton()

        reachable = self._recover_merges()
        for token, rank in reachable.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next(
                (reachable[p] for p in prefixes if p in reachable), _NONE
            )
            self._lengths[rank] = len(token)
            self._matcher.add_word(token, (len(token) - 1, rank))
        self._matcher.make_automaton()
        if any(
            len(self._backtrack(token)) == 2
            for token in self._ranks.keys() - reachable.keys()
        ):
            raise ValueError(
                "a token ranks before one of the tokens that it is merged from"
            )

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece as token ids. A piece already in the vocabulary is never split."""
        text = piece.decode("latin-1")
        return [self._ranks[text]] if text in self._ranks else self._backtrack(text)

    def _backtrack(self, text: str) -> list[int]:
        lengths = self._lengths
        next_prefix = self._shorter
        is_compatible = self._fits
        size = self._size
        end = len(text)
        longest_match = [_NONE] * (end + 1)
        for last_index, (offset, token) in self._matcher.iter(text):
            longest_match[last_index - offset] = token

        tokens: list[int] = []
        position, token = 0, longest_match[0]
        while position < end:
            if token == _NONE:
                token = tokens.pop()
                position -= lengths[token]
                token = next_prefix[token]
            elif not tokens or is_compatible[tokens[-1] * size + token]:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
            else:
                token = next_prefix[token]
        return tokens

    def _recover_merges(self) -> dict[str, int]:
        """Reconstruct each token's merge pair and return the tokens reachable by merging."""
        reachable = {
            token: rank for token, rank in self._ranks.items() if len(token) == 1
        }
        for token, rank in sorted(self._ranks.items(), key=lambda entry: entry[1]):
            for split_index in range(1, len(token)):
                pair = reachable.get(token[:split_index]), reachable.get(
                    token[split_index:]
                )
                if None not in pair and self._compatible(*pair):
                    self._parts[rank], self._merges[pair], reachable[token] = (
                        pair,
                        rank,
                        rank,
                    )
                    break
        return reachable

    def _compatible(self, left: int, right: int) -> bool:
        """Check that no higher-priority merge crosses the boundary between two tokens.

        Merges are undone in reverse order. Rank ties go to the leftmost merge, which is why the
        limit differs between the two sides.
        """
        rank_limit = self._size
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False


def parse_ranks(rank_file: bytes) -> dict[int, bytes]:
    """Parse `<base64 token> <rank>` lines into a mapping from token id to bytes."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {int(rank): base64.b64decode(token) for token, rank in lines}
