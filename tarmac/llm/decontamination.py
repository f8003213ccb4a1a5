"""Finds passages of a benchmark in documents, small edits included.

If a passage of n characters occurs in a document with at most e edits, the two
share at least n + 1 - q - q * e runs of q characters, and these lie on
neighbouring diagonals: their places in the document and in the passage differ
by nearly the same distance. So shared runs are counted in overlapping bands of
diagonals, and only where a band holds enough of them is the passage aligned
with the document, within that band.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import HashIndex, Texts, byte_view, each_piece, large_table
from tarmac.session import stored

#: Length of the shared runs, a power of two by how they are hashed, and edits allowed for each character of a passage.
Q, EDITS = 8, 0.1
#: Characters of passages that are searched for at once; more are searched in several rounds.
BLOCK = 4_000_000
#: Shared runs counted, and characters aligned, at once.
HITS, CELLS = 1 << 22, 1 << 21
#: A cost in an alignment's cells, whose lower bits hold where it starts.
COST = 1 << 32
#: Stands where a window has no character.
NOTHING = 0xFFFFFFFF


@functools.cache
def folded() -> np.ndarray:
    """Each code point in lower case, every white space as a blank."""
    table = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x3000 + 1):
        if len(low := chr(i).lower()) == 1:
            table[i] = 0x20 if chr(i).isspace() else ord(low)
    return table


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded characters with runs of blanks as one, each one's place in its text, and the texts' offsets."""
    data, offsets = texts
    parts = [data[a:b].tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
    size = np.array([len(p) // 4 for p in parts], np.int64)
    code = folded().take(np.frombuffer(b"".join(parts), np.uint32))
    first = np.concatenate([[0], np.cumsum(size)])
    blank = code == 0x20
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep[:1] = True
    keep[first[:-1][first[:-1] < len(code)]] = True
    at = np.flatnonzero(keep)
    new = np.searchsorted(at, first)
    return code[at], at - np.repeat(first[:-1], np.diff(new)), new


def runs(code: np.ndarray) -> np.ndarray:
    """Hashes of all runs of Q characters, each put together from two halves."""
    if len(code) < Q:
        return np.zeros(0, np.uint64)
    h, half = code.astype(np.uint64), 1
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93):
        h = h[:-half] * np.uint64(factor) + h[half:]
        half *= 2
    return (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


class Passages:
    """Passages with an index of their runs, sent to every task."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids = ids
        self.code, _, self.first = characters(byte_view(texts))
        size = np.diff(self.first)
        # Fewer edits are allowed where as many could leave no run untouched.
        self.edits = np.maximum(0, np.minimum((size * EDITS).astype(np.int64), (size - Q) // Q))
        self.least = size + 1 - Q - Q * self.edits
        self.width = np.maximum(16, self.edits + 1)
        # Diagonals an alignment may use: its band, and the edits that lead out of it on either side.
        self.reach = self.width + 3 * self.edits + 1
        #: Added to diagonals, so that none is negative.
        self.shift = int((size + self.width).max(initial=0))
        hashes, starts = runs(self.code), np.arange(max(0, len(self.code) - Q + 1))
        owner = np.searchsorted(self.first, starts, side="right") - 1
        whole = starts + Q <= self.first[owner + 1]
        hashes, self.item, self.place = self.thinned(hashes[whole], owner[whole], (starts - self.first[owner])[whole])
        order = np.argsort(hashes, kind="stable")
        self.item, self.place = self.item[order], self.place[order]
        unique, self.begin, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.index = HashIndex(unique)
        self.seen = large_table(1 << 20, np.bool_).copy()
        self.seen[(unique >> np.uint64(44)).astype(np.int64)] = True

    def thinned(self, hashes: np.ndarray, item: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs with few places for one that a passage repeats very often, such as one of dashes.

        An occurrence shares each of its runs at another place of the text, so it is
        enough to count such a place once in each band. Places as far apart as a band
        is wide reach all the bands that those between them do.
        """
        order = np.lexsort((hashes, item))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(item[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
        times = np.empty(len(order), np.int64)
        times[order] = np.diff(np.append(np.flatnonzero(new), len(order)))[np.cumsum(new) - 1]
        often = times > 2 * (np.diff(self.first)[item] // self.width[item] + 2)
        if not often.any():
            return hashes, item, place
        step = self.width[item[often]]
        below = place[often] // step * step
        cells = [np.stack([x, hashes[often].view(np.int64), item[often]]) for x in (below, below + step)]
        below, again, owner = np.unique(np.concatenate(cells, 1), axis=1)
        rare = ~often
        return np.append(hashes[rare], again.view(np.uint64)), np.append(item[rare], owner), np.append(place[rare], below)

    def bands(self, code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, passage and number of each band of diagonals that holds enough shared runs."""
        hashes = runs(code)
        at = np.flatnonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
        known = self.index.find(hashes[at])
        at, known = at[known >= 0], known[known >= 0]
        owner = np.searchsorted(first, at, side="right") - 1
        whole = at + Q <= first[owner + 1]
        at, known, owner = at[whole], known[whole], owner[whole]
        bands = (len(code) + self.shift) // 16 + 2
        keys, shared = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in blocks(self.count[known], HITS):
            n = self.count[known[a:b]]
            total = np.cumsum(n)
            entry = np.arange(total[-1]) + np.repeat(self.begin[known[a:b]] - (total - n), n)
            item = self.item[entry]
            band, rest = np.divmod(np.repeat(at[a:b], n) - self.place[entry] + self.shift, self.width[item])
            again = np.flatnonzero((rest < self.edits[item]) & (band > 0))  # such a diagonal also ends the band before
            key = (np.repeat(owner[a:b], n) * len(self.ids) + item) * bands + band
            for found, part in zip((keys, shared), np.unique(np.concatenate([key, key[again] - 1]), return_counts=True)):
                found.append(part)
        key, parts = np.unique(np.concatenate(keys), return_inverse=True)
        shared = np.bincount(parts, np.concatenate(shared), len(key))
        pair, band = np.divmod(key, bands)
        text, item = np.divmod(pair, max(1, len(self.ids)))
        enough = shared >= self.least[item]
        return text[enough], item[enough], band[enough]

    def regions(self, texts: Texts) -> Iterator[tuple[np.ndarray, ...]]:
        """Text and passage of each such band, with the characters to align and their places one after another, in blocks."""
        code, origin, first = characters(texts)
        text, item, band = self.bands(code, first)
        size = self.window(item)
        low = band * self.width[item] - self.shift - self.edits[item]
        for a, b in blocks(size, CELLS):
            n = size[a:b]
            place = np.arange(n.sum()) + np.repeat(low[a:b] - (np.cumsum(n) - n), n)
            begin, end = (np.repeat(first[text[a:b] + i], n) for i in (0, 1))
            inside = (place >= begin) & (place < end)
            place = np.clip(place, begin, end - 1)
            yield text[a:b], item[a:b], np.where(inside, code[place], NOTHING).astype(np.uint32), origin[place]

    def window(self, item: np.ndarray) -> np.ndarray:
        """How many characters of a text an alignment with each passage reads."""
        return self.reach[item] + np.diff(self.first)[item]

    def align(self, text: np.ndarray, item: np.ndarray, window: np.ndarray, origin: np.ndarray) -> np.ndarray:
        """Text, passage, start, end and edits of each match of a passage, as rows of a matrix.

        Passages of similar length are aligned together, so that no window is
        filled up to more than about twice its size.
        """
        length = self.window(item)
        begin = np.cumsum(length) - length
        classes = np.frexp(length)[1]
        found = [np.zeros((5, 0), np.int64)]
        for c in np.unique(classes):
            own = np.flatnonzero(classes == c)
            column = np.arange(length[own].max())
            filled = np.where(column < length[own][:, None], window[np.minimum(begin[own][:, None] + column, len(window) - 1)], NOTHING)
            at, start, end, edits = self.advance(item[own], filled)
            at = own[at]
            start, end = (origin[begin[at] + np.minimum(x, length[at] - 1)] for x in (start, end))
            found.append(np.stack([text[at], item[at], start, end + 1, edits]))
        return np.concatenate(found, 1)

    def advance(self, item: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, ...]:
        """Window, first and last place in it, and edits of each match.

        Row by row, all alignments advance by one character of their passage. A
        cell holds the cost so far and, in its lower bits, where the match began.
        """
        # Longest passages first, so that those not yet at their end stand together.
        order = np.argsort(-np.diff(self.first)[item], kind="stable")
        item, window = item[order], window[order]
        size, reach = np.diff(self.first)[item], int(self.reach[item].max())
        window = np.pad(window, ((0, 0), (0, max(0, int(size.max()) + reach - window.shape[1]))), constant_values=NOTHING)
        step = np.arange(reach)
        cost = np.repeat(step[None], len(item), 0)
        found = [np.zeros((4, 0), np.int64)]
        for row in range(int(size.max()) + 1):
            going = int(np.searchsorted(-size, -row, side="left"))
            at, cell = np.nonzero(cost[going:] < COST * (self.edits[item[going : len(cost)]] + 1)[:, None])
            at += going
            edits, start = np.divmod(cost[at, cell], COST)
            found.append(np.stack([order[at], start, cell + row - 1, edits]))
            cost = cost[:going]
            if not going:
                break
            own = self.code[self.first[item[:going]] + row]
            new = cost + COST * (window[:going, row : row + reach] != own[:, None])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + COST)
            cost = np.minimum.accumulate(new - COST * step, 1) + COST * step
        return tuple(np.concatenate(found, 1))

    def occurrences(self, matches: np.ndarray) -> np.ndarray:
        """The matches without those that are a better one moved by a few edits; overlapping ones become one."""
        matches = matches[:, np.lexsort(matches[[3, 2, 4, 1, 0]])]
        new = np.ones(matches.shape[1], bool)
        new[1:] = (matches[:, 1:] != matches[:, :-1]).any(0)
        matches = matches[:, new]
        rows, own, last = [], [], None
        for t, i, a, b, e in (m for at in range(0, matches.shape[1], 1 << 16) for m in matches[:, at : at + (1 << 16)].T.tolist()):
            if last != (t, i):
                rows += joined(own)
                # Chosen places are further apart than a cell is wide, so each cell holds one at most.
                last, own, starts, ends, wide = (t, i), [], {}, {}, 2 * int(self.edits[i]) + 1
            if not (close(starts, a, wide) or close(ends, b, wide)):
                starts[a // wide], ends[b // wide] = a, b
                own.append([t, i, a, b, e])
        rows += joined(own)
        return np.array(rows, np.int64).reshape(-1, 5).T


def close(cells: dict[int, int], place: int, wide: int) -> bool:
    """Whether a place among those in `cells`, each `wide`, is less than that away."""
    cell = place // wide
    return any(abs(cells.get(c, place + wide) - place) < wide for c in (cell - 1, cell, cell + 1))


def joined(matches: list[list[int]]) -> list[list[int]]:
    """Matches of one passage in one text by place, with overlapping ones as one that has the fewest edits."""
    rows: list[list[int]] = []
    for t, i, a, b, e in sorted(matches):
        if rows and a < rows[-1][3]:
            rows[-1][3:] = max(b, rows[-1][3]), min(e, rows[-1][4])
        else:
            rows.append([t, i, a, b, e])
    return rows


def blocks(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Neighbouring entries in blocks whose sizes sum up to about `most`."""
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // most)) + 1
    return [(a, b) for a, b in zip([0, *cuts], [*cuts, len(sizes)]) if a < b]


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", passage: str = "text") -> DataFrame:
    """(key, item, start, end, edits) for each occurrence of a passage in a document.

    Case and the amount of white space don't count. Occurrences of one passage
    that overlap are given as one, with the fewest edits among them; start and end
    are places in the document's characters. Null texts hold nothing. Passages that are null
    or shorter than Q characters are not looked for. A longer benchmark is
    searched for in blocks, so its size in a task is bounded; a passage that many
    items share is searched for once.
    """
    chosen = benchmark.select(F.col(item).alias("item"), F.col(passage).alias("passage")).where(F.length("passage") >= Q)
    # Numbers are written down, so that each later read finds the same ones.
    numbered = stored(chosen.select("passage").distinct().withColumn("__passage", F.monotonically_increasing_id()), "passages")
    blocks = -(-(numbered.agg(F.sum(F.length("passage"))).first()[0] or 1) // BLOCK)
    names = [key, "__passage", "start", "end", "edits"]
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, __passage long, start long, end long, edits long"
    result = None
    for block in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(
            Passages(rows.column("__passage").to_pylist(), rows.column("passage").combine_chunks())
        )

        def run(batches, shared=shared):
            passages = shared.value
            items = pa.array(passages.ids, pa.int64())
            for batch in batches:
                matches, waiting, cells = [], [], 0
                for start, _, texts in each_piece(batch.column(text)):
                    for where, *region in passages.regions(texts):
                        waiting.append((start + where, *region))
                        cells += len(region[1])
                        if cells >= CELLS:
                            matches.append(passages.align(*map(np.concatenate, zip(*waiting))))
                            waiting, cells = [], 0
                if waiting:
                    matches.append(passages.align(*map(np.concatenate, zip(*waiting))))
                if matches:
                    where, which, *spans = passages.occurrences(np.concatenate(matches, 1))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(key).take(pa.array(where)), items.take(pa.array(which)), *map(pa.array, spans)], names=names
                    )

        found = docs.select(key, text).mapInArrow(run, schema)
        result = found if result is None else result.unionByName(found)
    items = chosen.join(numbered, "passage").select("__passage", F.col("item").alias(item))
    return result.join(items, "__passage").select(key, item, "start", "end", "edits")
