"""Byte-pair segmentation as a path search, for many words at once.

Merging pairs by rank gives exactly one segmentation of a word: the one in which
each two neighbours would stay apart if merged on their own. So the last token
of every prefix is the longest vocabulary entry that ends there and may stand
after the last token of what precedes it. An automaton over the vocabulary's
bytes finds the entries that end at each byte; whether two tokens may stand side
by side is worked out once and then looked up. All distinct words of a batch
advance together, a byte at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tarmac.llm.text import HashIndex, large_table, mix

NEVER = np.int32(2**31 - 1)


def merge_history(units: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> tuple[int, int] | None:
    """The last pair merged when these units end up as one token; None if they don't."""
    last = None
    while len(units) > 1:
        best = min((pairs[p][0], i) for i, p in enumerate(zip(units, units[1:])) if p in pairs) if any(
            p in pairs for p in zip(units, units[1:])
        ) else None
        if best is None:
            return None
        i = best[1]
        last = (units[i], units[i + 1])
        units = [*units[:i], pairs[last][1], *units[i + 2 :]]
    return last


@dataclass
class Merges:
    """A vocabulary with its merges, in the compact form that is sent to tasks.

    `automaton` finds tokens in a text, except those that never occur; `rank` is the
    place of the merge that makes it, -1 for a token that nothing makes; `left`
    and `right` the two tokens it is made from.
    """

    automaton: Automaton
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def build(cls, strings: list[bytes], units: Iterable[list[int]], pairs: dict[tuple[int, int], tuple[int, int]]) -> Merges:
        """`units`: the unmade tokens of each token; `pairs`: rank and result of each merge."""
        strings = list(strings)
        rank, left, right = (np.full(len(strings), -1, np.int32) for _ in range(3))
        ranks = {made: r for r, made in pairs.values()}
        for token, parts in enumerate(units):
            if len(parts) > 1:
                last = merge_history(parts, pairs)
                if last is None or pairs[last][1] != token:
                    strings[token] = b""  # merging its own bytes gives something else
                else:
                    rank[token], (left[token], right[token]) = ranks[token], last
        keys = np.array([(a << 32) | b for a, b in pairs], np.uint64)
        return cls(Automaton(strings), rank, left, right, keys, np.array([r for r, _ in pairs.values()], np.int32))

    @cached_property
    def _pairs(self) -> HashIndex:
        return HashIndex(mix(self.pair_keys))

    @cached_property
    def _known(self) -> tuple[np.ndarray, np.ndarray]:
        return large_table(1 << 20, np.uint64), large_table(1 << 20, bool)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether token b may follow token a. Recent answers are kept, in bounded space."""
        keys, answers = self._known
        key = ((a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)) + np.uint64(1)
        slot = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        result = answers[slot]
        new = np.flatnonzero(keys[slot] != key)
        if len(new):
            found = self._never_merge(a[new], b[new])
            result[new] = found
            keys[slot[new]] = key[new]
            # Two new pairs can share a slot: keep the answer of the one whose key stayed.
            stayed = keys[slot[new]] == key[new]
            answers[slot[new[stayed]]] = found[stayed]
        return result

    def _never_merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges of both tokens, latest first, and look at what met at the border.

        Two tokens that met there would have merged if their rank came before
        the merges that took either away; of equal ranks, the left one is first.
        """
        result = np.ones(len(a), bool)
        live, l, r = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        left_until, right_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            key = (l.astype(np.uint64) << np.uint64(32)) | r.astype(np.uint64)
            at = self._pairs.find(mix(key))
            rank = np.where(at >= 0, self.pair_ranks[at], NEVER)
            merged = (rank < left_until) & (rank <= right_until)
            result[live[merged]] = False
            born_l, born_r = self.rank[l], self.rank[r]
            go = ~merged & (np.maximum(born_l, born_r) >= 0)
            live, l, r, born_l, born_r, left_until, right_until = (
                x[go] for x in (live, l, r, born_l, born_r, left_until, right_until)
            )
            later = born_l > born_r
            left_until, right_until = np.where(later, born_l, left_until), np.where(later, right_until, born_r)
            l, r = np.where(later, self.right[l], l), np.where(later, r, self.left[r])
        return result

    def segment(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, Path]:
        """Number of tokens of each word, and what `tokens` needs to read them."""
        auto = self.automaton
        order = np.argsort(starts - ends, kind="stable")
        starts, size = starts[order], (ends - starts)[order]
        base = np.concatenate([[0], np.cumsum(size + 1)])[:-1]
        last = np.full(int((size + 1).sum()), -1, np.int32)
        count = np.zeros(len(last), np.int32)
        state = np.zeros(len(size), np.int32)
        shorter_first = -size
        for k in range(int(size[0]) if len(size) else 0):
            active = int(np.searchsorted(shorter_first, -k, side="left"))
            state[:active] = auto.step(state[:active], data[starts[:active] + k])
            token = auto.longest[state[:active]]
            before = base[:active] + k + 1 - auto.length[token]
            todo = np.flatnonzero(before > base[:active])
            while len(todo):
                todo = todo[~self.stay_apart(last[before[todo]], token[todo])]
                token[todo] = auto.shorter[token[todo]]
                before[todo] = base[todo] + k + 1 - auto.length[token[todo]]
                todo = todo[before[todo] > base[todo]]
            here = base[:active] + k + 1
            last[here] = token
            count[here] = count[before] + 1
        result = np.zeros(len(size), np.int64)
        result[order] = count[base + size]
        return result, order, (last, base, size)

    def tokens(self, counts: np.ndarray, order: np.ndarray, path: Path) -> tuple[np.ndarray, np.ndarray]:
        """The words' tokens one after another, and where each word's start."""
        last, base, size = path
        offsets = np.concatenate([[0], np.cumsum(counts)])
        result = np.zeros(offsets[-1], np.int32)
        write, at, begin = offsets[order + 1] - 1, base + size, base
        while len(at):
            go = at > begin
            write, at, begin = write[go], at[go], begin[go]
            token = last[at]
            result[write] = token
            write, at = write - 1, at - self.automaton.length[token]
        return result, offsets


Path = tuple[np.ndarray, np.ndarray, np.ndarray]


class Automaton:
    """Finds the longest vocabulary entry that ends at each byte of a text.

    Its nodes are the beginnings of all entries. Only the steps to longer
    beginnings are stored; where there is none, the node's fallback goes on.
    """

    def __init__(self, strings: list[bytes]):
        edges: dict[int, int] = {}  # from node and byte to node
        depth, token_at = [0], [-1]
        node_of = np.zeros(len(strings), np.int64)
        for token, string in enumerate(strings):
            node = 0
            for k, byte in enumerate(string):
                node = edges.setdefault(node << 8 | byte, len(depth))
                if node == len(depth):
                    depth.append(k + 1)
                    token_at.append(-1)
            if string:
                token_at[node], node_of[token] = token, node
        keys, self.child = np.fromiter(edges.keys(), np.int64), np.fromiter(edges.values(), np.int32)
        self.edges = HashIndex(mix(keys))
        self.longest = np.array(token_at, np.int32)
        # The fallback of a node is the longest other suffix of its bytes that is a node.
        self.fallback = np.zeros(len(depth), np.int32)
        level = np.array(depth)[self.child]
        for k in range(1, int(level.max(initial=0)) + 1):
            own = np.flatnonzero(level == k)
            nodes, parent = self.child[own], keys[own] >> 8
            if k > 1:
                self.fallback[nodes] = self.step(self.fallback[parent], keys[own] & 255)
            self.longest[nodes] = np.where(self.longest[nodes] < 0, self.longest[self.fallback[nodes]], self.longest[nodes])
        self.length = np.array([len(s) for s in strings], np.int64)
        self.shorter = self.longest[self.fallback[node_of]]

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The node that each node leads to with its next byte."""
        result, live = np.zeros(len(nodes), np.int32), np.arange(len(nodes))
        while len(live):
            place = self.edges.find(mix(nodes.astype(np.int64) << 8 | data))
            found = place >= 0
            result[live[found]] = self.child[place[found]]
            go = ~found & (nodes > 0)
            live, nodes, data = live[go], self.fallback[nodes[go]], data[go]
        return result
