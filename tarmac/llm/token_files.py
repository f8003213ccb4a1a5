"""Token files for training: compact, and open at any token.

A file holds whole documents in the order of their keys. Token numbers are stored
as directly addressable codes. The first level has the lowest eight bits of every
number, and a bitmap says which numbers go on. The next level has the next eight
bits of those only, and so on. How many bits are set before each 64th one is
stored as well, so a token's place in the next level is known at once: reading one
takes a look at each level and decodes nothing else.

Layout, all numbers little-endian:

    8 bytes   DACIDS1 and a line feed
    4 x u64   documents, tokens, the file's place among all files, levels
    i64 each  the documents' keys
    u64 each  where each document ends, in tokens
    per level u64 length n; n bytes; ceil(n / 64) x u64 bitmap; ceil(n / 64) x u32 bits set before
    1 byte    a line feed

Next to the files is a table of them with the number of tokens before each, so
that the file of any token of the whole corpus is found as well.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.text import LOWER, Texts, each_piece, word_spans
from tarmac.llm.word_store import WordStore, gather

MAGIC = b"DACIDS1\n"
#: Tokens after which a file is closed; a longer document has a file of its own.
FILE_TOKENS = 1 << 21
#: Files whose names and starts are sent to every task, at most.
BROADCAST_FILES = 500_000

#: Bytes at whose meeting a word can be cut: letters and digits, and marks that open neither special tokens nor contractions.
PLAIN, MARK = 1, 4
KINDS = np.zeros(256, np.uint8)
KINDS[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = PLAIN
KINDS[[*b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = MARK


def pack_levels(ids: np.ndarray) -> list[bytes]:
    """Directly addressable codes of the numbers, as the parts of a file from its levels on."""
    levels, parts = 0, []
    ids = ids.astype(np.uint32)
    while len(ids):
        more = ids > 0xFF
        bits = np.zeros(-(-len(ids) // 64) * 8, np.uint8)
        packed = np.packbits(more, bitorder="little")
        bits[: len(packed)] = packed
        words = bits.view("<u8")
        before = np.cumsum(np.bitwise_count(words), dtype=np.uint32) - np.bitwise_count(words)
        parts += [np.uint64(len(ids)).tobytes(), ids.astype(np.uint8).tobytes(), words.tobytes(), before.astype("<u4").tobytes()]
        ids, levels = ids[more] >> np.uint32(8), levels + 1
    return [np.uint64(levels).tobytes(), *parts]


class TokenFile:
    """Reads a token file, given as bytes or as anything that holds bytes, such as a memory map."""

    def __init__(self, data: bytes):
        self.data, self.at = memoryview(data), len(MAGIC)
        if self.data[: self.at] != MAGIC or self.data[-1:] != b"\n":
            raise ValueError("not a whole token file")
        documents, self.tokens, self.place, levels = (int(n) for n in self._take("<u8", 4))
        self.keys, self.ends = self._take("<i8", documents), self._take("<u8", documents).astype(np.int64)
        self.levels = []
        for _ in range(levels):
            n = int(self._take("<u8", 1)[0])
            self.levels.append((self._take("u1", n), self._take("<u8", -(-n // 64)), self._take("<u4", -(-n // 64))))

    def _take(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, count, self.at)
        self.at += found.nbytes
        return found

    def read(self, start: int, stop: int) -> np.ndarray:
        """The tokens from place `start` of this file up to `stop`."""
        result, live = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for level, (low, words, before) in enumerate(self.levels):
            if start == stop:
                break
            result[live] |= low[start:stop].astype(np.uint32) << np.uint32(8 * level)
            first = start // 64
            bits = np.unpackbits(words[first : -(-stop // 64)].view(np.uint8), bitorder="little")[start - 64 * first :][: stop - start]
            live = live[bits.view(bool)]
            passed = np.uint64((1 << start % 64) - 1)
            start = int(before[first]) + int(np.bitwise_count(words[first] & passed))
            stop = start + len(live)
        return result

    def document(self, k: int) -> np.ndarray:
        """The tokens of the k-th document."""
        return self.read(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


@dataclass
class TextTokenizer:
    """A tokenizer of the tokenizers library, as its JSON text.

    `by_word` says that it drops white space, ignores the case of A-Z and never has
    letters or digits in one token with ASCII punctuation, but for apostrophes. Each
    distinct word is then encoded once for as long as it is remembered.
    """

    spec: str
    by_word: bool

    @cached_property
    def library(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        return Tokenizer.from_str(self.spec)

    @cached_property
    def recent(self) -> WordStore:
        return WordStore(20, 1 << 22)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The token numbers of all texts, without added ones, and where each text's begin."""
        data, offsets = texts

        def each(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            whole = data.tobytes()
            coded = self.library.encode_batch_fast([whole[a:b].decode() for a, b in zip(starts, ends)], add_special_tokens=False)
            ids = [c.ids for c in coded]
            return np.array([i for x in ids for i in x], np.int32), np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])

        if not self.by_word:
            return each(offsets[:-1], offsets[1:])
        if not (data == ord("<")).any():  # it opens special tokens, whose case counts
            data = LOWER[data]
        starts, ends = word_parts((data, offsets))
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ids, begin = gather(*self.recent.look_up(data, starts, ends, each))
        return ids, begin[np.searchsorted(starts, offsets)]


def word_parts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words, cut wherever an ASCII letter or digit meets punctuation."""
    starts, ends, _ = word_spans(texts)
    kind = KINDS[texts[0]]
    cuts = np.flatnonzero(kind[:-1] + kind[1:] == PLAIN + MARK) + 1
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


def read_tokenizer(path: str, by_word: bool) -> TextTokenizer:
    """The tokenizer of a JSON file, read where the session runs, without truncation or padding."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return TextTokenizer(json.dumps(spec | {"truncation": None, "padding": None}), by_word)


def pack(keys: list[np.ndarray], sizes: list[np.ndarray], ids: list[np.ndarray], place: int) -> bytes:
    """A token file with these documents."""
    keys, ends, ids = np.concatenate(keys).astype("<i8"), np.cumsum(np.concatenate(sizes)).astype("<u8"), np.concatenate(ids)
    levels = pack_levels(ids)
    head = np.array([len(keys), len(ids), place], "<u8")
    return b"".join([MAGIC, head.tobytes(), levels[0], keys.tobytes(), ends.tobytes(), *levels[1:], b"\n"])


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", by_word: bool = False,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Write the token numbers of whole texts as token files into the new folder `path`.

    Documents are in ascending order of their keys, whole numbers; `end_id` follows
    each, and is all there is of a null or empty text. Documents with a null key are
    left out, and repeated ones stay. Strings of special tokens in a text are treated
    as the tokenizer does by default. `by_word` makes this much faster, for a
    tokenizer of the kind that `TextTokenizer` describes.

    `path` gets the folder `files` and the table `index`: each file's name, documents,
    tokens and start, the number of tokens in all files before it. Spark's own writers
    move finished files into place, so a lost task leaves none behind.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer, by_word))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens, place = ([], [], []), 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            names = batch.column("key").to_numpy()
            for start, stop, texts in each_piece(batch.column("text")):
                ids, begin = shared.value.encode(texts)
                for part, new in zip(held, (names[start:stop], np.diff(begin) + 1, np.insert(ids, begin[1:], end_id))):
                    part.append(new)
                tokens += len(held[2][-1])
                if tokens >= file_tokens:
                    yield pa.RecordBatch.from_arrays([pa.array([pack(*held, place)])], names=["file"])
                    held, tokens, place = ([], [], []), 0, place + 1
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([pack(*held, place)])], names=["file"])

    ordered = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    whole = ordered.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(encode, "file binary")
    # The text writer puts a string's bytes into a file as they are, then a line feed.
    whole.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(f"{path}/files")

    # One small row for each file tells how many tokens come before it.
    heads = read_files(spark, path).select("name", F.substring("content", 1, 32).alias("head")).mapInArrow(
        read_heads, "name string, documents long, tokens long, place long"
    )
    before = F.sum("tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    heads.select("name", "documents", "tokens", F.coalesce(before, F.lit(0)).alias("start")).write.parquet(f"{path}/index")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(name, content) of each token file."""
    files = spark.read.format("binaryFile").load(f"{path}/files").where("length > 0")
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")


def read_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = np.frombuffer(b"".join(batch.column("head").to_pylist()), "<i8").reshape(-1, 4)
        yield pa.RecordBatch.from_arrays(
            [batch.column("name"), *(pa.array(numbers[:, k]) for k in (1, 2, 3))], names=["name", "documents", "tokens", "place"]
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) for each document in the token files that were written to `path`.

    start counts the tokens of all documents before it. ids has the document's
    tokens, its end included, as 32-bit little-endian numbers one after another.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, before in zip(batch.column("content"), batch.column("start").to_pylist()):
                file = TokenFile(content.as_buffer())
                ends = np.concatenate([[0], file.ends])
                ids = file.read(0, file.tokens).astype("<u4")
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(file.keys), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.keys), pa.array(ends[:-1] + before), binary.cast(pa.binary())], names=["key", "start", "ids"]
                )

    index = spark.read.parquet(f"{path}/index").select("name", "start")
    if index.count() <= BROADCAST_FILES:
        index = F.broadcast(index)
    return read_files(spark, path).join(index, "name").select("content", "start").mapInArrow(read, "key long, start long, ids binary")
