"""Tokens of recent words, so that a word that comes again is not encoded again."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tarmac.llm.text import BYTE_CODES, large_table, span_hashes

#: Given starts and ends of words: their tokens in a row, and where each word's begin, with the end of the last.
Encode = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class WordStore:
    """Holds up to 2 ** `slots` words with `room` tokens in all, and starts afresh when full."""

    def __init__(self, slots: int = 19, room: int = 1 << 21):
        self.shift = np.uint64(64 - slots)
        self.words = large_table(1 << slots, np.uint64)
        self.place, self.count = large_table(1 << slots, np.int32), large_table(1 << slots, np.int32)
        self.tokens, self.used = large_table(room, np.int32), 0

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, encode: Encode) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of tokens, and where in it each word's tokens start and how many they are."""
        hashes = span_hashes(BYTE_CODES[data], starts, ends)
        slots = (hashes >> self.shift).astype(np.int64)
        new = np.flatnonzero(self.words[slots] != hashes)
        first, n = self.place[slots].astype(np.int64), self.count[slots].astype(np.int64)
        if not len(new):
            return self.tokens, first, n
        unique, at, word = np.unique(hashes[new], return_index=True, return_inverse=True)
        tokens, begin = encode(starts[new[at]], ends[new[at]])
        if self.used + len(tokens) > len(self.tokens):
            self.words[:] = 0
            self.used = 0
            if len(new) < len(hashes) or len(tokens) > len(self.tokens):
                # Words found before the store was cleared are gone: work out all of this piece.
                _, at, word = np.unique(hashes, return_index=True, return_inverse=True)
                tokens, begin = encode(starts[at], ends[at])
                return tokens, begin[word], np.diff(begin)[word]
        self.tokens[self.used : self.used + len(tokens)] = tokens
        counts, begin = np.diff(begin), begin[:-1] + self.used
        self.used += len(tokens)
        first[new], n[new] = begin[word], counts[word]
        slots = (unique >> self.shift).astype(np.int64)
        self.words[slots] = unique
        stayed = self.words[slots] == unique
        self.place[slots[stayed]], self.count[slots[stayed]] = begin[stayed], counts[stayed]
        return self.tokens, first, n


def gather(tokens: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words in a row, and where each word's begin, with the end of the last."""
    total = np.concatenate([[0], np.cumsum(n)])
    return tokens.take(np.arange(total[-1]) + np.repeat(first - total[:-1], n)), total
