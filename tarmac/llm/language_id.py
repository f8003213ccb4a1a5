"""Language identification by prediction by partial matching.

Each language has a variable-order tree of byte contexts with the counts of the
bytes that followed. A text's code length under a language is the sum of
-log2 P(byte | context), where a context that has not seen the byte escapes to
its next shorter one, down to a uniform byte. The language with the shortest
code wins. Statistics are frozen after training, so every text is scored alike,
whatever came before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tarmac.llm.text import Texts, add_text_columns, each_piece
from tarmac.session import keep

#: Longest context, in bytes.
ORDER = 3
#: A byte after a context is stored if the two make up this share of their language's
#: training bytes, so a language has at most 1 / MIN_SHARE of them for each length of
#: context, however large the corpus is.
MIN_SHARE = 1e-5
UNDETERMINED = "und"
#: A text is in a language if it takes at most MARGIN times the bits a byte that
#: this share of the language's texts stays within, and SPARE bits in all, as a
#: text of a few bytes tells little.
TYPICAL, MARGIN, SPARE = 0.99, 1.5, 64


def _grams(texts: Texts) -> np.ndarray:
    """Each byte with the ORDER bytes before it, as one integer; zero bytes precede a text."""
    data, offsets = texts
    first = offsets[:-1][offsets[:-1] < len(data)]
    gram, before = data.astype(np.uint32), data
    for k in range(1, ORDER + 1):
        before = np.concatenate([np.zeros(1, np.uint8), before[:-1]])
        before[first] = 0
        gram |= before.astype(np.uint32) << np.uint32(8 * k)
    return gram


def count_grams(rows: DataFrame, text: str, language: str) -> DataFrame:
    """Counts of (language, gram) over all rows, summed within each task before the shuffle."""

    def run(batches):
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts):
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            for code in pc.unique(batch.column(language)).to_pylist():
                own = batch.filter(pc.equal(batch.column(language), code))
                for _, _, texts in each_piece(own.column(text)):
                    parts = held.setdefault(code, [])
                    parts.append(np.unique(_grams(texts), return_counts=True))
                    if len(parts) > 16:
                        held[code] = [merged(parts)]
        for code, parts in held.items():
            grams, counts = merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([code] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                names=["language", "gram", "n"],
            )

    chosen = rows.select(F.col(language).cast("string").alias(language), text)
    partial = chosen.where(F.col(language).isNotNull() & F.col(text).isNotNull()).mapInArrow(
        run, "language string, gram long, n long"
    )
    return partial.groupBy("language", "gram").agg(F.sum("n").alias("n"))


@dataclass
class ContextTrees:
    """The languages' frozen trees, laid out for lookup.

    `symbol` maps a byte to its place among the stored bytes; `state` maps the
    last ORDER symbols to the longest stored context; `bits` has the code length
    of each symbol after each context, one column for each language.
    """

    languages: list[str]
    symbol: np.ndarray
    state: np.ndarray
    bits: np.ndarray

    def lengths(self, texts: Texts) -> np.ndarray:
        """Code length in bits of each text under each language."""
        data, offsets = texts
        if not len(data):
            return np.zeros((len(offsets) - 1, len(self.languages)))
        width, blank = int(self.symbol.max()) + 1, self.symbol[:1]
        now = before = self.symbol[data]
        first = offsets[:-1][offsets[:-1] < len(data)]
        context = np.zeros(len(data), np.int32)
        for k in range(ORDER):
            before = np.concatenate([blank, before[:-1]])
            before[first] = blank
            context += before * np.int32(width**k)
        rows = self.bits.take(self.state.take(context) * np.int32(width) + now, axis=0)
        total = np.add.reduceat(rows, np.minimum(offsets[:-1], len(data) - 1), axis=0, dtype=np.float64)
        total[np.diff(offsets) == 0] = 0
        return total


def count_contexts(counts: DataFrame) -> DataFrame:
    """Counts of (language, length, gram), the gram being a byte with `length` bytes before it, over all grams."""
    lengths = [F.struct(F.lit(k).alias("length"), F.col("gram").bitwiseAND(256 ** (k + 1) - 1).alias("gram")) for k in range(ORDER + 1)]
    each = counts.select("language", "n", F.explode(F.array(*lengths)).alias("part"))
    return each.groupBy("language", "part.length", "part.gram").agg(F.sum("n").alias("n"))


def build_trees(languages: list[str], owner: np.ndarray, lengths: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Trees from gram counts; owner[i] is the language number of gram i, lengths[i] the bytes of context in it.

    A gram's shorter forms must be there as well.
    """
    digits = [(grams >> (8 * k)) & 255 for k in range(ORDER + 1)]
    stored = np.unique(np.concatenate([*digits, [0]]))
    symbol = np.full(256, len(stored), np.int64)  # all bytes never stored share the last place
    symbol[stored] = np.arange(len(stored))
    width = len(stored) + 1
    digits = [symbol[d] for d in digits]
    chance = np.full((1, width, len(languages)), 1 / 256)
    tables, state, base = [], np.zeros(width**ORDER, np.int32), 0
    known = np.zeros(1, np.int64)
    everything = np.arange(width**ORDER)
    for order in range(ORDER + 1):
        own = lengths == order
        code = sum((digits[k + 1][own] * width**k for k in range(order)), np.zeros(own.sum(), np.int64))
        contexts, at = np.unique(code, return_inverse=True)
        if not len(contexts):
            contexts = np.zeros(1, np.int64)
        seen = np.zeros((len(contexts), width, len(languages)))
        np.add.at(seen, (at, digits[0][own], owner[own]), counts[own])
        shorter = np.searchsorted(known, contexts % width ** max(order - 1, 0)) if order else np.zeros(1, np.int64)
        total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
        chance = np.where(seen > 0, seen / np.maximum(total + distinct, 1), escape * chance[shorter])
        tables.append(-np.log2(chance).astype(np.float32))
        tail = everything % width**order
        place = np.minimum(np.searchsorted(contexts, tail), len(contexts) - 1)
        state = np.where(contexts[place] == tail, base + place, state).astype(np.int32)
        base, known = base + len(contexts), contexts
    bits = np.concatenate(tables)
    return ContextTrees(languages, symbol.astype(np.int32), state, bits.reshape(len(bits) * width, len(languages)))


def fit_languages(rows: DataFrame, text: str = "text", language: str = "lang", min_share: float = MIN_SHARE) -> ContextTrees:
    """Context trees from the rows whose text and language are not null.

    All of these rows are counted, for each length of context on its own. Of
    each length, only grams above `min_share` of their language's bytes reach
    the driver. Without any such row, no language is learned and every text is
    undetermined.
    """
    counts = keep(count_grams(rows, text, language))
    totals = {r["language"]: r["n"] for r in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    least = F.lit(None).cast("double")
    for code in languages:
        least = F.when(F.col("language") == code, totals[code] * min_share).otherwise(least)
    stored = count_contexts(counts).where(F.col("n") >= least).toArrow()
    counts.unpersist()
    place = {code: i for i, code in enumerate(languages)}
    owner = np.array([place[x] for x in stored.column("language").to_pylist()], np.int64)
    return build_trees(languages, owner, *(stored.column(c).to_numpy() for c in ("length", "gram", "n")))


def predict_languages(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """`docs` with lang_pred, score and bits_per_byte.

    score is the winner's share of the languages' likelihoods, all languages
    being equally likely beforehand. A null text and one without any letter get
    `und` with score 0. Of languages that tie, the first by name wins.
    bits_per_byte is the winner's code length, high for text in no learned
    language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def prepare():
        model = shared.value

        def compute(texts: Texts) -> list:
            data, offsets = texts
            size = np.diff(offsets)
            column = pa.LargeStringArray.from_buffers(
                len(size), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(np.ascontiguousarray(data))
            )
            known = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
            if not model.languages:
                none = np.zeros(len(size))
                return [pa.array([UNDETERMINED] * len(size)), none, none]
            lengths = model.lengths(texts)
            best = lengths.argmin(1)
            least = lengths[np.arange(len(best)), best]
            score = 1 / np.exp2(np.maximum(least[:, None] - lengths, -1000)).sum(1)
            names = np.array(model.languages, dtype=object)[best]
            names[~known] = UNDETERMINED
            return [pa.array(names, pa.string()), np.where(known, score, 0.0), least / np.maximum(size, 1)]

        return compute

    fields = [
        StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("bits_per_byte", DoubleType())
    ]
    return add_text_columns(docs, text, fields, prepare)


def is_held_out(key: Column, folds: int, fold: int = 2) -> Column:
    """Whether a row is kept out of training: a fixed function of its key alone."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def fit_limits(rows: DataFrame, text: str = "text", language: str = "lang") -> dict[str, float]:
    """The most bits a byte that a text of each language takes.

    A quarter of the labelled texts is judged by trees learned from the others,
    since trees code the texts they have learned from too well. A language of
    which no text in that quarter is told right has no limit.
    """
    labelled = rows.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).dropna()
    held_out = is_held_out(F.col("text"), 4)
    judged = predict_languages(labelled.where(held_out), fit_languages(labelled.where(~held_out)))
    typical = F.percentile_approx("bits_per_byte", TYPICAL, 10_000)
    found = judged.where(F.col("lang") == F.col("lang_pred")).groupBy("lang").agg(typical.alias("typical")).collect()
    return {r["lang"]: MARGIN * r["typical"] for r in found}


def within_limits(limits: dict[str, float], text: str = "text") -> Column:
    """Whether a row with its predicted language also fits it: false for text in no learned language."""
    fits = F.col("lang_pred") != UNDETERMINED
    for code, limit in limits.items():
        fits &= (F.col("lang_pred") != code) | (F.col("bits_per_byte") <= limit + SPARE / F.octet_length(text))
    return fits
