"""Exact byte-pair encoding (BPE) of a single word in linear time, without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding their concatenated text yields the same two tokens. The encoder therefore
takes the longest matching token, checks it against the previous token, and backtracks to shorter
matches when needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable
from typing import Any

import ahocorasick

from wearcast.validation import InputError

MAX_CACHED_PAIRS = 2**19


class BoundedCache(dict):
    """A cache that computes values on a miss and is cleared when it would exceed ``capacity``."""

    def __init__(self, compute: Callable[[Any], Any], capacity: int):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self.capacity:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class MergeTable:
    """A BPE vocabulary built from ranked merges of the symbols ``chr(0)`` to ``chr(n_symbols - 1)``.

    Token IDs are assigned to the base symbols first, then to the merges in rank order. Merges of
    incompatible tokens are unreachable and are skipped.
    """

    def __init__(self, n_symbols: int, merges: Iterable[tuple[str, str]]):
        self.texts = list(map(chr, range(n_symbols)))
        self._numbers = {text: token_id for token_id, text in enumerate(self.texts)}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        missing_parts = set()
        for left, right in merges:
            pair = self._numbers.get(left), self._numbers.get(right)
            if None in pair:
                missing_parts.update(
                    part for part in (left, right) if part not in self._numbers
                )
            elif self.are_compatible(*pair):
                token = self._numbers[left + right] = self._merged[pair] = len(
                    self.texts
                )
                self._parts[token] = pair
                self.texts.append(left + right)
        if missing_parts & self._numbers.keys():
            raise InputError(
                "A merge ranks before the merge that makes one of its parts"
            )

        self._lengths = list(map(len, self.texts))
        self._shorter = list(map(self._longest_proper_prefix, self.texts))
        self._compatible = BoundedCache(self._is_compatible_pair, MAX_CACHED_PAIRS)
        self._matcher = ahocorasick.Automaton()
        for token in self._parts:
            self._matcher.add_word(self.texts[token], (token, self._lengths[token] - 1))
        self._matcher.make_automaton()

    def _longest_proper_prefix(self, text: str) -> int | None:
        prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
        return next(
            (self._numbers[prefix] for prefix in prefixes if prefix in self._numbers),
            None,
        )

    def _is_compatible_pair(self, pair_key: int) -> bool:
        return self.are_compatible(*divmod(pair_key, len(self.texts)))

    def are_compatible(self, left: int, right: int) -> bool:
        """Return whether both tokens can be built without a merge crossing their boundary.

        Merges are undone in reverse rank order. Each pair exposed at the boundary must rank after
        the merge that consumes one of its tokens. On equal ranks, the leftmost merge applies first.
        """
        merged, parts = self._merged, self._parts
        rank_limit = math.inf
        while merged.get((left, right), rank_limit) >= rank_limit:
            if left > right:
                if left not in parts:
                    return True
                rank_limit, left = left, parts[left][1]
            else:
                if right not in parts:
                    return True
                rank_limit, right = right + 1, parts[right][0]
        return False

    def encode(self, symbols: str) -> list[int]:
        """Encode a word as token IDs in linear time, backtracking at most once per position."""
        if symbols in self._numbers:
            return [self._numbers[symbols]]
        longest_matches = list(map(ord, symbols))
        if not symbols or not self._parts:
            return longest_matches
        for match_end, (token, end_offset) in self._matcher.iter(symbols):
            longest_matches[match_end - end_offset] = token

        lengths = self._lengths
        prefix_tokens = self._shorter
        compatible = self._compatible
        vocab_size, n_symbols = len(lengths), len(symbols)
        tokens = []
        dead_ends = set()
        start = 0
        token = longest_matches[0]
        while True:
            end = start + lengths[token]
            if end not in dead_ends and (
                not start or compatible[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                if end == n_symbols:
                    return tokens
                start, token = end, longest_matches[end]
            else:
                while prefix_tokens[token] is None:
                    dead_ends.add(start)
                    token = tokens.pop()
                    start -= lengths[token]
                token = prefix_tokens[token]
