"""Arrow and NumPy helpers shared by the text operators.

Spark deals out the work; inside a task, texts are handled as one byte buffer
with offsets, in pieces of a quarter of a megabyte. So a task's memory is bounded by its
longest single text and not by the size of an Arrow batch, and the pieces' arrays
stay small enough for the processor's caches.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text handled at once. A longer text is handled alone, and whole.
PIECE_BYTES = 1 << 18

#: ASCII white space: blank and the controls from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

Texts = tuple[np.ndarray, np.ndarray]


def large_table(shape: int | tuple[int, int], dtype: type) -> np.ndarray:
    """A zeroed lookup table in ordinary memory pages.

    NumPy asks for huge pages for arrays from 4 MB on. Where memory is
    fragmented, getting them takes far longer than filling the table.
    """
    size = int(np.prod(shape)) * np.dtype(dtype).itemsize
    return np.frombuffer(bytearray(size), dtype).reshape(shape)


def byte_view(column: pa.Array) -> Texts:
    """A string or binary column as bytes and len + 1 offsets; null reads as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    full = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return full[at[0] : at[-1]], at - at[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about `limit` bytes each, or one longer text."""
    start = 0
    while start < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = max(stop, start + 1)
        yield start, stop
        start = stop


def each_piece(column: pa.Array) -> Iterator[tuple[int, int, Texts]]:
    data, offsets = byte_view(column)
    for start, stop in pieces(offsets):
        a, b = offsets[start], offsets[stop]
        yield start, stop, (data[a:b], offsets[start : stop + 1] - a)


def add_text_columns(
    df: DataFrame, text: str, fields: list[StructField], prepare: Callable[[], Callable[[Texts], list]]
) -> DataFrame:
    """`df` with columns computed from its text column, in Arrow batches.

    `prepare()` runs once in each task and returns the function that turns one
    piece of texts into one array for each field. Columns of `df` that bear a
    new column's name are replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new or c == text]
    schema = StructType([df.schema[c] for c in kept if c.lower() not in new] + fields)
    names = [f.name for f in schema.fields][: len(schema.fields) - len(fields)]

    def run(batches):
        compute = prepare()
        for batch in batches:
            column = batch.column(text)
            for start, stop, texts in each_piece(column):
                part = batch.slice(start, stop - start)
                added = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in names] + added, names=names + [f.name for f in fields]
                )

    return df.select(*(df[c] for c in kept)).mapInArrow(run, schema)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any bits can serve as a key."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


#: One odd 64-bit value for each byte, and the base of the rolling hash with its inverse.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
BASE = 0xC2B2AE3D27D4EB4F
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a code sequence; equal spans hash alike anywhere."""
    size = 1 << max(16, int(len(codes) + 1).bit_length())
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(BASE, size)[: len(codes)], out=total[1:])
    h = (total[ends] - total[starts]) * _powers(BASE_INVERSE, size)[starts]
    return mix(h + (ends - starts).astype(np.uint64))


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the white-space-separated words, and each text's first word number."""
    data, offsets = texts
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~SPACE[data]
    begins = solid[1:-1] & ~solid[:-2]
    stops = solid[1:-1] & ~solid[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = solid[1:-1][inner]
    stops[inner - 1] = solid[1:-1][inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with A-Z lower-cased, and each text's first word number."""
    starts, ends, first = word_spans(texts)
    return span_hashes(BYTE_CODES[LOWER[texts[0]]], starts, ends), first


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, whose values start at `first`."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind in "iu" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


class HashIndex:
    """Finds the places of 64-bit keys in an array of distinct ones, many at a time."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.mask = np.uint64((1 << max(4, int(4 * len(keys)).bit_length())) - 1)
        slots = (keys & self.mask).astype(np.int64)
        self.table = large_table(int(self.mask) + 1, np.int32)
        self.table -= 1
        self.table[slots] = np.arange(len(keys))
        crowded = np.flatnonzero(self.table[slots] != np.arange(len(keys)))
        self.crowded = crowded[np.argsort(keys[crowded])]
        self.crowded_keys = keys[self.crowded]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        place = self.table[(keys & self.mask).astype(np.int64)].astype(np.int64)
        missed = np.flatnonzero((place < 0) | (self.keys[place] != keys))
        place[missed] = -1
        if len(self.crowded) and len(missed):
            at = np.minimum(np.searchsorted(self.crowded_keys, keys[missed]), len(self.crowded) - 1)
            place[missed] = np.where(self.crowded_keys[at] == keys[missed], self.crowded[at], -1)
        return place
