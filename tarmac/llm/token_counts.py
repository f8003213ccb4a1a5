"""Token counts of a byte-level BPE vocabulary, from finite-state machines.

A first transducer cuts a text into words. It reads classes of characters, and
its transitions say where a word begins. Its state at a place depends on all
before it, so a text is cut into chunks that are read in parallel from every
state at once. Each chunk then is a map from the state before it to the state
after it; the maps are composed in a prefix scan, which tells the state each
chunk really starts in. A second automaton counts the tokens of each distinct
word.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField

from tarmac.llm.merges import Merges
from tarmac.llm.text import BYTE_CODES, Texts, add_text_columns, large_table, span_hashes, sums_by_text

#: Classes of characters. The letters of English contractions have their own.
END, BLANK, GAP, APOSTROPHE, NUMBER, OTHER, LETTER, DMST, E, L, RV = range(11)
#: States: what the word read so far ends in. GAPS: two blanks or more; BLANKS: the last of them a plain one.
START, LETTERS, NUMBERS, OTHERS, ONE_BLANK, ONE_GAP, BLANKS, GAPS, QUOTE, QUOTE_RV, QUOTE_L = range(11)
#: Marks on a transition: a word begins at this character, at the one before it.
HERE, BEFORE = 1, 2
GAP_CODES = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CHUNK, SETTLED = 128, 8


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.uint8)
    table[GAP_CODES], table[0x20], table[0x27] = GAP, BLANK, APOSTROPHE
    for letters, kind in (("dmst", DMST), ("e", E), ("l", L), ("rv", RV)):
        table[[ord(c) for c in letters]] = kind
    return table


@functools.cache
def word_transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks, for each state and class."""
    letters = {LETTER, DMST, E, L, RV}
    begin = {BLANK: ONE_BLANK, GAP: ONE_GAP, APOSTROPHE: QUOTE, NUMBER: NUMBERS, OTHER: OTHERS} | dict.fromkeys(letters, LETTERS)
    joined = begin | {APOSTROPHE: OTHERS, BLANK: BLANKS, GAP: GAPS}  # what follows a blank in its word
    states, marks = np.zeros((11, 11), np.uint8), np.zeros((11, 11), np.uint8)
    for state in range(11):
        for kind in range(1, 11):
            new = (begin[kind], HERE)
            space = kind in (BLANK, GAP)
            if state == LETTERS:
                new = (LETTERS, 0) if kind in letters else new
            elif state == NUMBERS:
                new = (NUMBERS, 0) if kind == NUMBER else new
            elif state == OTHERS:
                new = (OTHERS, 0) if kind in (OTHER, APOSTROPHE) else new
            elif state == ONE_BLANK:
                new = (joined[kind], 0)
            elif state == ONE_GAP:
                new = (joined[kind], 0) if space else new
            elif state == BLANKS:
                new = (joined[kind], 0 if space else BEFORE)
            elif state == GAPS:
                new = (joined[kind], 0) if space else (begin[kind], HERE | BEFORE)
            elif state == QUOTE:
                ends = {DMST: START, RV: QUOTE_RV, L: QUOTE_L, OTHER: OTHERS, APOSTROPHE: OTHERS}
                new = (ends[kind], 0) if kind in ends else new
            elif state in (QUOTE_RV, QUOTE_L):
                if kind == (E if state == QUOTE_RV else L):
                    new = (START, 0)
                else:
                    new = (LETTERS, BEFORE) if kind in letters else (begin[kind], HERE | BEFORE)
            states[state, kind], marks[state, kind] = new
        marks[state, END] = BEFORE if state in (QUOTE_RV, QUOTE_L) else 0
    return states, marks


def run_transducer(kinds: np.ndarray) -> np.ndarray:
    """The marks of every character, from composing the chunks' state maps."""
    states, marks = word_transducer()
    chunks = -(-len(kinds) // CHUNK)
    grid = np.zeros((CHUNK, chunks), np.uint8)
    padded = np.zeros(chunks * CHUNK, np.uint8)
    padded[: len(kinds)] = kinds
    grid[:] = padded.reshape(chunks, CHUNK).T
    flat, marks = states.T.ravel(), marks.T.ravel()  # by class, then state
    maps = np.repeat(np.arange(11, dtype=np.uint8)[:, None], chunks, 1)
    for column in grid[:SETTLED]:
        maps = flat.take(column * np.intp(11) + maps)
    # By now most chunks end up in the same state from everywhere: one run is enough for them.
    apart = np.flatnonzero((maps != maps[0]).any(0))
    state, several = maps[0], maps[:, apart]
    for column in grid[SETTLED:]:
        state = flat.take(column * np.intp(11) + state)
        several = flat.take(column[apart] * np.intp(11) + several)
    maps = np.repeat(state[None], 11, 0)
    maps[:, apart] = several
    step = 1
    while step < chunks:
        maps[:, step:] = compose(maps, step)
        step *= 2
    state = np.concatenate([np.zeros(1, np.uint8), maps[START, :-1]])
    result = np.empty((CHUNK, chunks), np.uint8)
    for row, column in zip(result, grid):
        at = column * np.intp(11) + state
        row[:] = marks.take(at)
        state = flat.take(at)
    return result.T.ravel()[: len(kinds)]


def compose(maps: np.ndarray, step: int) -> np.ndarray:
    """Each map after the one `step` places before it."""
    return np.take_along_axis(maps[:, step:], maps[:, :-step].astype(np.intp), 0)


def word_starts(texts: Texts, special: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, in bytes, and where special tokens do."""
    data, offsets = texts
    first = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[first].astype(np.int64)
    wide = np.flatnonzero(code >= 0xC0)
    lead, at = code[wide], first[wide]
    tail = [data[np.minimum(at + k, len(data) - 1)].astype(np.int64) & 63 for k in (1, 2, 3)]
    two, three = (lead & 31) << 6 | tail[0], (lead & 15) << 12 | tail[0] << 6 | tail[1]
    four = (lead & 7) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2]
    code[wide] = np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))
    kinds = character_classes()[np.minimum(code, 0x10FFFF)]
    found = []
    for token in special:
        text, at = data.tobytes(), -1
        while (at := text.find(token, at + 1)) >= 0:
            if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + len(token) - 1, side="right"):
                kinds[np.searchsorted(first, at) : np.searchsorted(first, at + len(token))] = END
                found.append(at)
    # An end follows each text, so that the next one starts afresh.
    ends = np.searchsorted(first, offsets[1:])
    whole = np.insert(kinds, ends, END)
    marks = run_transducer(whole)
    begins = (marks & HERE) > 0
    begins[:-1] |= (marks[1:] & BEFORE) > 0
    begins = np.delete(begins, ends + np.arange(len(ends)))
    return np.union1d(first[begins], found).astype(np.int64), np.array(sorted(found), np.int64)


def byte_characters() -> dict[str, int]:
    """The printable character by which such vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_byte_bpe(path: str) -> tuple[Merges, list[bytes]]:
    """Merges and special tokens from a tokenizer's JSON file, read where the session runs."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, codes = spec["model"]["vocab"], byte_characters()
    size = max(vocabulary.values()) + 1
    strings, units = [b""] * size, [[] for _ in range(size)]
    for text, token in vocabulary.items():
        strings[token] = bytes(codes[c] for c in text)
        units[token] = [vocabulary[c] for c in text]
    pairs = {}
    for rank, merge in enumerate(spec["model"]["merges"]):
        a, b = merge.split(" ") if isinstance(merge, str) else merge
        pairs[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
    return Merges.build(strings, units, pairs), [t["content"].encode() for t in spec.get("added_tokens", [])]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """`docs` with n_bytes, n_tokens and over_limit.

    Counts are those of the tokenizer in the JSON file `tokenizer`, without
    tokens that mark a text's ends. The vocabulary's special tokens count as one
    where a text holds them. Null and empty texts have none. Columns of `docs`
    that bear a new name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer))

    def prepare():
        merges, special = shared.value
        # Counts of recent words by hash, in bounded space.
        words, counts = large_table(1 << 21, np.uint64), large_table(1 << 21, np.int32)

        def compute(texts: Texts) -> list:
            data, offsets = texts
            if not len(data):
                none = np.zeros(len(offsets) - 1, np.int64)
                return [none, none, none > 0]
            starts, singles = word_starts(texts, special)
            ends = np.append(starts[1:], len(data))
            hashes = span_hashes(BYTE_CODES[data], starts, ends)
            slots = (hashes >> np.uint64(43)).astype(np.int64)
            n = counts[slots].astype(np.int64)
            new = np.flatnonzero(words[slots] != hashes)
            if len(new):
                unique, at, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
                found = merges.segment(data, starts[new[at]], ends[new[at]])[0]
                n[new] = found[inverse]
                slots = (unique >> np.uint64(43)).astype(np.int64)
                words[slots] = unique
                stayed = words[slots] == unique
                counts[slots[stayed]] = found[stayed]
            n[np.searchsorted(starts, singles)] = 1
            n = sums_by_text(n, np.searchsorted(starts, offsets))
            return [np.diff(offsets), n, n > limit]

        return compute

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    return add_text_columns(docs, text, fields, prepare)
