"""Text scores from a log-bilinear language model.

The model predicts each token from the one before it. Its outputs are the
commonest words, and classes of the other words by ending; a word of a class
then has its smoothed share of the class. Each output and each context has a
vector, and the score of an output after a context is their product plus a bias.
The vectors are trained in NumPy with noise-contrastive estimation, in its
expected form over the counts of all adjacent pairs of the training texts. While
the outputs' vectors stand still, each context's own can be fitted without the
others, and the other way round. So tasks fit blocks of either side in turn, each
from the pairs of its block, and only vectors pass through the driver. What
normalises the scores after a context is worked out with it, so scoring a token is
one product of two vectors.

The number of outputs grows as the square root of the training tokens. Their
pairs, and the work of training, then grow in proportion to the tokens.

Word counts cover all training texts. Counts of frequent words travel to the
tasks; those of the others are joined by shuffle, as their number grows with
the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import BYTE_CODES, LOWER, HashIndex, Texts, each_piece, mix, span_hashes, word_spans
from tarmac.session import stored

#: Words that are outputs of their own: GROWTH times the square root of the training
#: tokens, WORDS at least. Classes for all others.
WORDS, GROWTH, CLASSES = 768, 0.5, 256
#: Pairs that a task counts at once.
PAIRS = 1 << 19
#: Words with this share of the training tokens have their counts sent to every
#: task: 1 / FREQUENT of them at most, about 20 MB.
FREQUENT = 1e-6
#: Numbers in a vector, noise tokens for each one seen, and the weight that keeps vectors short.
SIZE, NOISE, RIDGE = 48, 10, 2.0
#: How often both sides are fitted, Newton steps in each fit, and the longest step.
ROUNDS, STEPS, REACH = 5, 2, 3.0
#: Vectors that are fitted together, and how many of the other side they meet at a time.
BLOCK, CHUNK = 128, 256
#: The token that ends each text, and precedes its first word.
END = int(mix(np.zeros(1, np.uint64) + np.uint64(77))[0])


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each token, each text's end included, and each text's first token."""
    data = LOWER[texts[0]]
    starts, ends, first = word_spans(texts)
    count = len(first) - 1
    place = np.arange(len(starts)) + np.repeat(np.arange(count), np.diff(first))
    hashes = np.full(len(starts) + count, END, np.uint64)
    hashes[place] = span_hashes(BYTE_CODES[data], starts, ends)
    classes = np.zeros(len(hashes), np.int64)
    if len(starts):
        last = data[ends - 1].astype(np.int64)
        classes[place] = (last * 37 + np.where(ends - starts > 1, data[ends - 2], 0)) % CLASSES
    return hashes, classes, first + np.arange(count + 1)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def count_tokens(rows: DataFrame, text: str) -> DataFrame:
    """(token, class, n) over all rows, summed within each Arrow batch before the shuffle."""

    def run(batches):
        for batch in batches:
            found = [tokens(t)[:2] for _, _, t in each_piece(batch.column(text))]
            if found:
                hashes = np.concatenate([h for h, _ in found])
                unique, at, n = np.unique(hashes, return_index=True, return_counts=True)
                classes = np.concatenate([c for _, c in found])[at]
                yield pa.RecordBatch.from_arrays(
                    [_signed(unique), pa.array(classes.astype(np.int32)), pa.array(n)], names=["token", "class", "n"]
                )

    partial = rows.select(text).mapInArrow(run, "token long, class int, n long")
    return partial.groupBy("token").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class Outputs:
    """Frequent tokens, commonest first, with their counts; the first ones are outputs."""

    frequent: HashIndex
    counts: np.ndarray
    words: int

    def of(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The output of each token, and its place among the frequent ones or -1."""
        place = self.frequent.find(hashes)
        return np.where((place >= 0) & (place < self.words), place, self.words + classes), place


def count_pairs(rows: DataFrame, text: str, outputs: Outputs) -> DataFrame:
    """(context, output, n) for each output that follows another one, over all rows."""
    shared = rows.sparkSession.sparkContext.broadcast(outputs)
    size = outputs.words + CLASSES

    def counted(cells):
        cells, n = np.unique(np.concatenate(cells), return_counts=True)
        columns = [pa.array((cells // size).astype(np.int32)), pa.array((cells % size).astype(np.int32)), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, names=["context", "output", "n"])

    def run(batches):
        cells, held = [], 0
        end, _ = shared.value.of(np.array([END], np.uint64), np.zeros(1, np.int64))
        for batch in batches:
            for _, _, texts in each_piece(batch.column(text)):
                hashes, classes, _ = tokens(texts)
                now, _ = shared.value.of(hashes, classes)
                cells.append(np.concatenate([end, now[:-1]]) * size + now)
                held += len(now)
                if held > PAIRS:
                    yield counted(cells)
                    cells, held = [], 0
        if cells:
            yield counted(cells)

    partial = rows.select(text).mapInArrow(run, "context int, output int, n long")
    return partial.groupBy("context", "output").agg(F.sum("n").alias("n"))


@dataclass
class Vectors:
    """Vectors of contexts and outputs, the outputs' biases, and what normalises the scores after each context."""

    context: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    total: np.ndarray

    def log10(self, before: np.ndarray, now: np.ndarray) -> np.ndarray:
        """log10 P(now | before) of each pair."""
        found = [np.zeros(0)]
        for i in range(0, len(now), 1 << 14):
            b, n = before[i : i + (1 << 14)], now[i : i + (1 << 14)]
            score = np.einsum("ij,ij->i", self.context.take(b, 0), self.output.take(n, 0))
            found.append((score + self.bias[n] - self.total[b]) / np.log(10))
        return np.concatenate(found)


def block_pairs(pairs: DataFrame, own: str, other: str, size: int) -> DataFrame:
    """(block, cells): all pairs of BLOCK outputs at most. They are dealt in turn, which spreads the frequent ones.

    Each output also has a cell without a count, so that no block is missing.
    """
    blocks = -(-size // BLOCK)
    each = F.col("id").cast("int")
    cells = pairs.select(F.col(own).alias("own"), F.col(other).alias("other"), F.col("n").cast("float").alias("n")).union(
        pairs.sparkSession.range(size).select(each, each, F.lit(0).cast("float"))
    )
    dealt = cells.select((F.col("own") % blocks).alias("block"), F.struct("own", "other", "n").alias("cell"))
    return stored(dealt.repartition(blocks, "block").groupBy("block").agg(F.collect_list("cell").alias("cells")), "pair-blocks")


def fit_rows(own: np.ndarray, weight: np.ndarray, cells: tuple[np.ndarray, ...], others: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Vectors that best tell their pairs with `others` from noise; each ends with its bias.

    `cells` has the row, the other side's place and the count of each pair seen, by
    place. Noise pairs up both sides by their weights alone. Instead of drawn
    samples, each Newton step takes the expectation over all pairs and all noise.
    """
    row, place, n = cells
    for _ in range(STEPS):
        slope, curve = RIDGE * own, np.zeros((len(own), (SIZE + 1) ** 2), np.float32)
        for a in range(0, len(others), CHUNK):
            part = others[a : a + CHUNK]
            i, j = np.searchsorted(place, (a, a + len(part)))
            seen = np.zeros((len(own), len(part)), np.float32)
            seen[row[i:j], place[i:j] - a] = n[i:j]
            every = seen + weight[:, None] * weights[a : a + CHUNK]
            x = np.hstack([part[:, :-1], np.ones((len(part), 1), np.float32)])
            chance = 1 / (1 + np.exp(-np.clip(own @ x.T + part[:, -1], -30, 30)))
            slope += (every * chance - seen) @ x
            curve += (every * chance * (1 - chance)) @ (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        curve = curve.reshape(len(own), SIZE + 1, SIZE + 1) + RIDGE * np.eye(SIZE + 1)
        step = np.linalg.solve(curve, slope.astype(np.float64)[:, :, None])[:, :, 0]
        length = np.sqrt((step**2).sum(1, keepdims=True))
        own = (own - step * np.minimum(1, REACH / np.maximum(length, REACH))).astype(np.float32)
    return own


def log_totals(contexts: np.ndarray, outputs: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """The logarithm of what the scores of all outputs after each context add up to."""
    total = np.full(len(contexts), -np.inf)
    for a in range(0, len(outputs), CHUNK):
        scores = contexts @ outputs[a : a + CHUNK].T + bias[a : a + CHUNK]
        total = np.logaddexp(total, np.logaddexp.reduce(scores.astype(np.float64), axis=1))
    return total


def fit_side(blocks: DataFrame, own: np.ndarray, others: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All vectors of one side, fitted to those of the other in tasks, and their log totals."""
    size = len(counts)
    shared = blocks.sparkSession.sparkContext.broadcast((own, others, counts))

    def run(batches):
        own, others, counts = shared.value
        weights = ((counts + 1) * np.sqrt(NOISE / (counts.sum() + size))).astype(np.float32)
        bias = others[:, -1] + np.log(counts + 1).astype(np.float32)
        step = -(-size // BLOCK)
        for batch in batches:
            for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells")):
                row, place, n = (c.to_numpy() for c in cells.values.flatten())
                order = np.argsort(place, kind="stable")
                order = order[n[order] > 0]
                ids = np.arange(block, size, step, dtype=np.int32)
                found = fit_rows(own[ids], weights[ids], (row[order] // step, place[order], n[order]), others, weights)
                total = log_totals(found[:, :-1], others[:, :-1], bias)
                vectors = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), SIZE + 1).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([pa.array(ids), vectors, pa.array(total)], names=["id", "vector", "total"])

    found = blocks.mapInArrow(run, "id int, vector array<float>, total double").toArrow().sort_by("id")
    shared.destroy()
    vectors = found.column("vector").combine_chunks().flatten().to_numpy()
    return vectors.reshape(size, SIZE + 1), found.column("total").to_numpy()


def train_vectors(pairs: DataFrame, size: int, seed: int = 7) -> Vectors:
    """Noise-contrastive training on (context, output, n), the counts of distinct pairs of `size` outputs."""
    pairs = stored(pairs, "pairs")
    by_context, by_output = block_pairs(pairs, "context", "output", size), block_pairs(pairs, "output", "context", size)
    counts = np.zeros(size)
    for r in pairs.groupBy("output").agg(F.sum("n").alias("n")).collect():
        counts[r["output"]] = r["n"]
    random = np.random.default_rng(seed)
    contexts, outputs = random.normal(0, 0.1, (2, size, SIZE + 1)).astype(np.float32)
    contexts[:, -1], outputs[:, -1] = 0, -np.log(NOISE)
    for _ in range(ROUNDS):
        outputs, _ = fit_side(by_output, outputs, contexts, counts)
        contexts, total = fit_side(by_context, contexts, outputs, counts)
    return Vectors(contexts[:, :-1], outputs[:, :-1], outputs[:, -1] + np.log(counts + 1), total)


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text: its key, n_tokens, n_known, train_tokens, base_score and score.

    base_score is the log10 probability under smoothed word counts, score that
    under the log-bilinear model; both are spread over the distinct training
    tokens and one unknown. `training` holds the rows to learn from. A null text
    counts as empty: its end is its only token. Keys must be distinct.
    """
    counts = stored(count_tokens(training, text), "token-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, distinct = total[0], total[1]
    head = counts.where((F.col("n") >= n * FREQUENT) | (F.col("token") == _signed(np.array([END], np.uint64))[0].as_py())).toArrow()
    hashes, often = head.column("token").to_numpy().view(np.uint64), head.column("n").to_numpy()
    order = np.lexsort((hashes, -often, hashes != END))  # the end is always an output
    words = min(max(WORDS, int(GROWTH * np.sqrt(n))), len(order))
    outputs = Outputs(HashIndex(hashes[order]), often[order], words)
    vectors = train_vectors(count_pairs(training, text, outputs), words + CLASSES)
    # Each class shares its probability by count plus one; the unknown token has one in every class.
    shares = np.ones(CLASSES)
    for r in counts.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        shares[r["class"]] += r["n"]
    chosen = head.column("class").to_numpy()[order][:words]
    np.subtract.at(shares, chosen, often[order][:words] + 1)
    base = np.log10(n + distinct + 1.0)
    shared = docs.sparkSession.sparkContext.broadcast((outputs, vectors, np.log10(shares)))

    def run(batches):
        outputs, vectors, shares = shared.value
        logs = np.log10(outputs.counts + 1.0)
        for batch in batches:
            for start, stop, texts in each_piece(batch.column(text)):
                hashes, classes, first = tokens(texts)
                now, place = outputs.of(hashes, classes)
                before = np.concatenate([now[:1], now[:-1]])
                before[first[:-1]] = now[first[1:] - 1]
                known = place >= 0
                log = np.where(known, logs[place] if len(logs) else 0.0, 0.0)
                own = now < outputs.words
                model = vectors.log10(before, now) + np.where(own, 0.0, log - shares[classes])
                owner = np.repeat(np.arange(stop - start), np.diff(first))
                rare = np.flatnonzero(~known)
                keys = batch.column(key).slice(start, stop - start)
                sums = [np.bincount(owner, w, stop - start) for w in (log, model)]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.nulls(stop - start, pa.int64()), pa.array(np.diff(first))]
                    + [pa.array(np.bincount(owner, known, stop - start).astype(np.int64))]
                    + [pa.array(x) for x in sums],
                    names=names,
                )
                blank = np.zeros(len(rare))
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(owner[rare])), _signed(hashes[rare]), pa.array(blank.astype(np.int64))]
                    + [pa.array(blank.astype(np.int64)), pa.array(blank), pa.array(blank)],
                    names=names,
                )

    names = [key, "token", "n_tokens", "n_known", "log", "model"]
    kind = docs.schema[key].dataType.simpleString()
    scored = stored(
        docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, token long, n_tokens long, n_known long, log double, model double"),
        "token-scores",
    )
    rare = scored.where(F.col("token").isNotNull()).select(key, "token")
    log = F.log10(F.col("n") + 1)
    looked_up = rare.join(counts.select("token", "n").where(F.col("n") < max(n * FREQUENT, 1)), "token").select(
        key, F.lit(0).cast("long").alias("n_tokens"), F.lit(1).cast("long").alias("n_known"), log.alias("log"), log.alias("model")
    )
    parts = scored.where(F.col("token").isNull()).drop("token").unionByName(looked_up)
    sums = parts.groupBy(key).agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "log", "model")))
    return sums.select(
        key, "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log") - F.col("n_tokens") * F.lit(float(base))).alias("base_score"), F.col("model").alias("score"),
    )
