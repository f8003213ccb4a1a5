"""How far the sources of a language differ in their use of words.

Each partition folds its documents into stripes: for each language and term, the
number of documents and occurrences by source. A task's stripes are handed on
whenever they fill their room, and Spark merges them by term. A merged stripe
holds all there is to know of its term, so it gives the term's share in every
divergence at once, and only sums of shares remain to be added up.

Shares of terms and their divergences are whole numbers, exact at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import LOWER, Texts, each_piece
from tarmac.session import stored

#: Rows of stripes that a task gathers before it hands them on.
ROOM = 1 << 20
#: Counts, of terms by sources, that a task compares at once.
CELLS = 1 << 20
#: Languages whose table of sources is sent to every task, up to so many sources in all.
BROADCAST_SOURCES = 1_000_000
#: Shares are given in parts of this.
WHOLE = 1_000_000_000
#: Bytes that belong to terms: letters, and all of the characters beyond ASCII.
TERM = np.zeros(256, bool)
TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

STRIPES = "lang string, source string, term string, documents long, count long"
KEYS = ["lang", "source", "term"]


def terms(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """The terms of a piece of texts, with A-Z lower-cased, and the text that each is from."""
    data, offsets = texts
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = TERM[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner], stops[inner - 1] = inside[1:-1][inner], inside[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = LOWER[data[inside[1:-1]]]
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(letters))
    return found, np.searchsorted(offsets, starts, side="right") - 1


def summed(parts: list[pa.Table]) -> pa.Table:
    whole = pa.concat_tables(parts).group_by(KEYS, use_threads=False).aggregate([("documents", "sum"), ("count", "sum")])
    return whole.rename_columns({"documents_sum": "documents", "count_sum": "count"}).select([*KEYS, "documents", "count"])


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of whole documents. Each language and source also has the empty term, in each of its documents."""
    parts, held = [], 0
    for batch in batches:
        for start, stop, texts in each_piece(batch.column("text")):
            found, row = terms(texts)
            # Every document is in one row more, that of the empty term.
            term = pa.concat_arrays([found, pa.array([""] * (stop - start), pa.large_string())]).dictionary_encode()
            row = np.concatenate([row, np.arange(stop - start)])
            key = row.astype(np.int64) * len(term.dictionary) + term.indices.to_numpy()
            pair, count = np.unique(key, return_counts=True)
            row, code = np.divmod(pair, len(term.dictionary))
            place = pa.array(row + start)
            parts.append(pa.table({
                "lang": batch.column("lang").take(place), "source": batch.column("source").take(place),
                "term": term.dictionary.take(pa.array(code)).cast(pa.string()), "documents": np.ones(len(row), np.int64), "count": count,
            }))
            held += len(row)
            if held > ROOM:
                parts = [summed(parts)]
                held = len(parts[0])
                if held > ROOM // 2:
                    yield from parts[0].to_batches()
                    parts, held = [], 0
    if parts:
        yield from summed(parts).to_batches()


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(WHOLE * count / total) for 0 < count <= total, by long division, so that no product overflows."""
    result = np.zeros(np.broadcast_shapes(count.shape, total.shape), np.int64)
    rest = count
    for _ in range(3):  # WHOLE is 1000 ** 3
        digit, rest = np.divmod(rest * 1000, total)
        result = result * 1000 + digit
    return result + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def emitter(top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What merged stripes add to the divergences of their language's sources.

    Two sources are a `pair`, with the sum over some stripes. A source and a term
    that it uses more than its language does are a `term`; of some stripes, those
    that can be among the `top` ones are given.
    """

    def emit(batches):
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.filter(pc.equal(langs.indices, code))
                names, totals = (rows.slice(0, 1).column(c).flatten() for c in ("sources", "totals"))
                step = max(1, CELLS // len(names))
                for start in range(0, len(rows), step):
                    for source, part, items, values in diverge(rows.slice(start, step), names, totals.to_numpy()):
                        same = [pa.repeat(pa.scalar(v, pa.string()), len(items)) for v in (lang, source, part)]
                        made = pa.table([*same, items, pa.array(values)], names=["lang", "source", "part", "item", "value"])
                        if part == "term":
                            made = made.take(pc.sort_indices(made, [("value", "descending"), ("item", "ascending")])[:top])
                        yield from made.to_batches()

    return emit


def diverge(rows: pa.RecordBatch, names: pa.Array, totals: np.ndarray) -> Iterator[tuple[str, str, pa.Array, np.ndarray]]:
    """(source, part, items, values) for stripes of one language, whose sources are `names`."""
    kept = rows.column("kept")[0].as_py()
    rows = rows.filter(pc.not_equal(rows.column("term"), ""))
    stripe = rows.column("stripe")
    term = np.repeat(np.arange(len(rows)), pc.list_value_length(stripe).to_numpy())
    stripe = stripe.flatten()
    counts = np.zeros((len(rows), len(names)), np.int64)
    counts[term, pc.index_in(stripe.field("source"), names).to_numpy()] = stripe.field("count").to_numpy()
    p, q = shares(counts + 2, totals + 2 * kept), shares(counts.sum(1) + 2, totals.sum() + 2 * kept)
    for i, source in enumerate(names.to_pylist()):
        others = np.flatnonzero(np.arange(len(names)) != i)
        yield source, "pair", names.take(pa.array(others)), divergence(p[:, i : i + 1], p).sum(0)[others]
        more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
        yield source, "term", rows.column("term").take(pa.array(more)), divergence(p[more, i], q[more])


def audit_sources(
    docs: DataFrame, least: int = 10, top: int = 10, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of each language differ.

    Terms are runs of letters and of characters beyond ASCII, with A-Z lower-cased;
    those in fewer than `least` documents of a language are left out there. A term's
    share in a source, in billionths, is p = 1 + floor(10^9 (c + 2) / (N + 2 V)): c
    its count there, N that of all kept terms, V how many are kept. Two shares
    diverge by floor((p - q)^2 / (p + q)).

    Part `pair` has each other source of the language with the sum of divergences
    over all kept terms, 0 if there are none. Part `term` has the `top` terms that
    the source uses more than the language as a whole, by divergence. Ranks go by
    value, largest first, and then by item. Null texts, languages and sources read
    as empty ones. Other columns are ignored, and repeated documents count again.
    """
    whole = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    merged = stored(
        whole.mapInArrow(fold, STRIPES).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
        .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("stripe"))
        .where((F.col("documents") >= least) | (F.col("term") == "")), "stripes",
    )
    real = F.col("term") != ""
    entries = merged.select("lang", "term", F.explode("stripe").alias("s"))
    totals = entries.groupBy("lang", "s.source").agg(F.sum(F.when(real, F.col("s.count")).otherwise(0)).alias("total"))
    languages = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("all"))
    languages = languages.join(merged.groupBy("lang").agg(F.count_if(real).alias("kept")), "lang")
    languages = stored(languages.select("lang", "kept", F.col("all.source").alias("sources"), F.col("all.total").alias("totals")), "sources")
    if (languages.agg(F.sum(F.size("sources"))).first()[0] or 0) <= BROADCAST_SOURCES:
        languages = F.broadcast(languages)
    found = merged.join(languages, "lang").select("lang", "term", "stripe", "kept", "sources", "totals").mapInArrow(
        emitter(top), "lang string, source string, part string, item string, value long"
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
