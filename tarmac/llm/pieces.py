"""SentencePiece encoding and decoding as a path search.

The model is compiled once: a normaliser that writes blanks as the model does,
the pieces with their merges, and a byte token for each byte that no piece
covers. Composing it with a text gives a graph of all ways to write the text in
pieces. An edge costs nothing if merging would leave its piece beside the one
before it, and is closed otherwise; one path stays open, and it is the shortest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from tarmac.llm.merges import Merges
from tarmac.llm.text import Texts, add_text_columns, byte_view
from tarmac.llm.word_store import WordStore, gather

#: How the model writes a blank. Inside this module a blank is a plain one again.
MARK = "▁"


@dataclass
class PieceModel:
    merges: Merges
    strings: list[bytes]

    @cached_property
    def pool(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces' bytes in a row, and each piece's start and length."""
        length = np.array([len(s) for s in self.strings])
        return np.frombuffer(b"".join(self.strings), np.uint8), np.cumsum(length) - length, length

    @cached_property
    def recent(self) -> WordStore:
        return WordStore()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of normalised texts, and where each text's start."""
        data, offsets = texts
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        # No piece goes on after a blank that follows another character.
        blank = data == 0x20
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))

        def each(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return self.merges.tokens(*self.merges.segment(data, starts, ends))

        tokens, begin = gather(*self.recent.look_up(data, starts, ends, each))
        return tokens, begin[np.searchsorted(starts, offsets)]

    def decode(self, tokens: np.ndarray, first: np.ndarray) -> Texts:
        """The texts that token lists stand for, still with the blank that normalising put in front."""
        pool, start, length = self.pool
        n = length[tokens]
        total = np.concatenate([[0], np.cumsum(n)])
        take = np.arange(total[-1]) + np.repeat(start[tokens] - total[:-1], n)
        return pool[take], total[first]


def check_rules(model: bytes) -> None:
    """Raise ValueError for a model whose type or normalising rules differ from those followed here."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, trained = spec.normalizer_spec, spec.trainer_spec
    differ = {
        "is not of the byte-pair type": trained.model_type != trained.BPE,
        "replaces characters": bool(rules.precompiled_charsmap),
        "removes extra blanks": rules.remove_extra_whitespaces,
        "puts no blank in front": not rules.add_dummy_prefix or trained.treat_whitespace_as_suffix,
        "keeps blanks as they are": not rules.escape_whitespaces,
    }
    if any(differ.values()):
        raise ValueError("the SentencePiece model " + ", ".join(k for k, v in differ.items() if v))


def read_model(path: str) -> PieceModel:
    """Compile a byte-pair SentencePiece model with byte fallback, read where the session runs.

    It must leave characters as they are and put one blank in front of a text.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    check_rules(model.serialized_model_proto())
    size = model.get_piece_size()
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    names = [model.id_to_piece(i).replace(MARK, " ") for i in range(size)]
    own = {n: i for i, n in enumerate(names) if not special[i] and not model.is_byte(i)}
    order = {i: r for r, i in enumerate(sorted(own.values(), key=lambda i: (-model.get_score(i), i)))}
    units, pairs = [[] for _ in range(size)], {}
    for name, i in own.items():
        units[i] = [own[c] for c in name] if all(c in own for c in name) else []
        for k in range(1, len(name)):
            if name[:k] in own and name[k:] in own:
                pairs[own[name[:k]], own[name[k:]]] = (order[i], i)
    strings = [b"" if special[i] else names[i].encode() for i in range(size)]
    single = {s for s in strings if len(s) == 1}
    spelled = list(strings)
    for i in range(size):
        if model.is_byte(i):
            spelled[i] = bytes([int(names[i][1:-1], 16)])
            strings[i] = b"" if spelled[i] in single else spelled[i]
    return PieceModel(Merges.build(strings, units, pairs), spelled)


def normalised(column: pa.Array) -> pa.Array:
    """Texts with the model's blank as a plain one, and one more in front of any that isn't empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    column = pc.replace_substring(column, MARK, " ")
    front = pc.if_else(pc.equal(pc.binary_length(column), 0), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    return pc.binary_join_element_wise(front, column, pa.scalar("", pa.large_string()))


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """`docs` with piece_ids, n_pieces and restored.

    piece_ids is what the SentencePiece model in the file `model` makes of the
    whole text, without tokens for its ends. restored says whether decoding them
    gives the text back; only a text that holds the model's own mark for a blank
    comes back changed, with plain blanks. Null and empty texts have no pieces.
    Columns of `docs` that bear a new name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model))

    def prepare():
        compiled = shared.value

        def compute(texts: Texts) -> list:
            data, offsets = texts
            column = pa.LargeStringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(np.ascontiguousarray(data))
            )
            ready, at = byte_view(normalised(column))
            tokens, first = compiled.encode((ready, at))
            back, ends = compiled.decode(tokens, first)
            filled = (np.diff(offsets) > 0).astype(np.int64)
            kept = np.ones(len(back), bool)
            kept[ends[:-1][filled > 0]] = False
            same = np.diff(ends) - filled == np.diff(offsets)
            if same.all():
                wrong = np.concatenate([[0], np.cumsum(back[kept] != data)])
                same = wrong[offsets[1:]] == wrong[offsets[:-1]]
            else:
                whole = back.tobytes()
                same = np.array([
                    whole[a + f : b] == data[c:d].tobytes()
                    for a, b, c, d, f in zip(ends[:-1], ends[1:], offsets[:-1], offsets[1:], filled)
                ])
            ids = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens))
            return [ids, np.diff(first), same]

        return compute

    fields = [
        StructField("piece_ids", ArrayType(IntegerType())), StructField("n_pieces", LongType()), StructField("restored", BooleanType())
    ]
    return add_text_columns(docs, text, fields, prepare)


def decode_pieces(docs: DataFrame, model: str, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """`docs` with the text that its lists of piece numbers stand for; null lists give null.

    Null numbers and those outside the vocabulary are skipped. Bytes that form
    no character are replaced by U+FFFD.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model))
    others = [c for c in docs.columns if c.lower() != text.lower()]

    def run(batches):
        compiled = shared.value
        for batch in batches:
            texts = []
            for row in batch.column(ids):
                known = [i for i in row.as_py() or [] if i is not None and 0 <= i < len(compiled.strings)]
                spelled = b"".join(compiled.strings[i] for i in known).decode("utf-8", "replace")
                texts.append(spelled.removeprefix(" ") if row.is_valid else None)
            columns = [batch.column(c) for c in others if c != "__ids"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.string())], names=others + [text])

    return docs.select(*others).mapInArrow(run, StructType([docs.schema[c] for c in others]).add(text, StringType()))
