"""Hard negatives: rows of another label that score nearly as high as a true match.

Scores are inner products of whole numbers, and exact. They are worked out in
residues: the matrices are reduced modulo several small primes, multiplied in
32-bit floats, where no sum of a block is ever rounded, and the products are put
together again by the Chinese remainder theorem.

Anchors and rows are dealt out in blocks, and every block of anchors meets every
block of rows once. What a meeting returns is bounded by its anchors: the best
few candidates of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import stored

#: The largest primes below 256. Their product exceeds 2^62.
PRIMES = [251, 241, 239, 233, 229, 227, 223, 211]
#: Components multiplied at once: 1,024 products of residues up to 125 stay below 2^24, exact in a 32-bit float.
WIDTH = 1024
#: Anchors and rows of a block, and scores held at once.
ANCHORS, ROWS, SCORES = 16_384, 4_096, 1 << 20


def enough_primes(largest: float) -> list[int]:
    """As many primes as tell apart all scores from -largest to largest."""
    product = 1
    for n, prime in enumerate(PRIMES, 1):
        product *= prime
        if product > 2.001 * largest + 2:
            return PRIMES[:n]
    raise ValueError("scores can exceed 61 bits: scale the vectors down")


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """The residue of each value that lies nearest to 0."""
    return x - prime * np.rint(x / prime)


def residues(x: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [centred(x.astype(np.float64), p).astype(np.float32) for p in primes]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """The inner product of each row of `a` with each of `b`, both given by their residues."""
    digits = []
    for x, y, prime in zip(a, b, primes):
        product = np.zeros((len(x), len(y)))
        for k in range(0, x.shape[1], WIDTH):
            product = centred(product + x[:, k : k + WIDTH] @ y[:, k : k + WIDTH].T, prime)
        # The score is d0 + p0 (d1 + p1 (d2 + ...)) with digits nearest to 0, so its sign comes out by itself.
        for digit, earlier in zip(digits, primes):
            product = centred((product - digit) * pow(earlier, -1, prime), prime)
        digits.append(product)
    score = np.zeros((len(a[0]), len(b[0])), np.int64)
    for digit, prime in zip(digits[::-1], primes[len(digits) - 1 :: -1]):
        score = score * prime + digit.astype(np.int64)
    return score


def vectors_of(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def first_of_each(group: np.ndarray, count: int) -> np.ndarray:
    """The places of the first `count` entries of each group, for sorted groups."""
    begin = np.searchsorted(group, group)
    return np.flatnonzero(np.arange(len(group)) - begin < count)


def meeting(primes: list[int], choose: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores a block of anchors against a block of rows, and keeps what `choose` picks."""

    def meet(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            # In order of their numbers, so that of equal scores the smaller number comes first; repeats count once.
            _, once = np.unique(rows.column("id").to_numpy(), return_index=True)
            rows = rows.take(pa.array(once))
            _, once = np.unique(anchors.column("id").to_numpy(), return_index=True)
            anchors = anchors.take(pa.array(once))
            columns = residues(vectors_of(rows.column("v")), primes)
            step = max(1, SCORES // len(rows))
            for start in range(0, len(anchors), step):
                part = anchors.slice(start, step)
                scores = exact_products(residues(vectors_of(part.column("v")), primes), columns, primes)
                found += choose(part, rows, scores)
        empty = np.zeros(0, np.int64)
        names = ["anchor", "positive", "positive_score", "other", "score"]
        return pa.table([np.concatenate([empty, *x]) for x in zip(*found)] if found else [empty] * 5, names=names)

    return meet


def same_label(count: int) -> Callable:
    """The `count` best other rows of each anchor's own label. They meet by label, so all rows here have it."""

    def choose(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> Iterator[tuple]:
        anchor, row = anchors.column("id").to_numpy(), rows.column("id").to_numpy()
        low = np.iinfo(np.int64).min
        scores[anchor[:, None] == row] = low
        if scores.shape[1] > count:
            # Only scores that reach an anchor's count-th best can be among its first.
            least = np.partition(scores, -count, axis=1)[:, -count, None]
            a, r = np.nonzero((scores >= least) & (scores > low))
        else:
            a, r = np.nonzero(scores > low)
        order = np.lexsort((r, -scores[a, r], a))
        a, r = a[order], r[order]
        best = first_of_each(a, count)
        a, r = a[best], r[best]
        yield anchor[a], row[r], scores[a, r], row[r], scores[a, r]

    return choose


def near_positives(count: int, low: int, high: int) -> Callable:
    """For each anchor and positive, the `count` best rows of other labels within the window below its score."""

    def choose(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> Iterator[tuple]:
        anchor, row = anchors.column("id").to_numpy(), rows.column("id").to_numpy()
        labels = pa.chunked_array([*anchors.column("label").chunks, *rows.column("label").chunks]).combine_chunks()
        code = labels.dictionary_encode().indices.to_numpy()
        other = code[: len(anchor), None] != code[len(anchor) :]
        positives = anchors.column("positives").combine_chunks()
        owner = np.repeat(np.arange(len(anchor)), np.diff(positives.offsets.to_numpy()))
        entries = positives.flatten()
        name, bound = entries.field("positive").to_numpy(), entries.field("positive_score").to_numpy()
        # Whole-number bounds: low * bound <= 100 * score <= high * bound.
        least, most = -(-low * bound // 100), high * bound // 100
        for k in range(len(owner) and int(np.bincount(owner).max())):
            at = first_of_each(owner, k + 1)
            at = at[np.searchsorted(owner, owner[at]) + k == at]  # the k-th positive of each anchor that has one
            own = owner[at]
            a, r = np.nonzero(other[own] & (scores[own] >= least[at, None]) & (scores[own] <= most[at, None]))
            order = np.lexsort((r, -scores[own[a], r], a))
            a, r = a[order], r[order]
            best = first_of_each(a, count)
            a, r = a[best], r[best]
            yield anchor[own[a]], name[at[a]], bound[at[a]], row[r], scores[own[a], r]

    return choose


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Each component x counts as floor(scale * x), and a row's score is its inner
    product with the anchor. Higher scores come first, and of equal ones the smaller
    key. The positives of an anchor, a row for which `is_anchor` holds, are its first
    `positives` other rows of equal label. For each of them come the first `negatives`
    rows of other labels whose score lies within `window`, in percent of the
    positive's. Anchors or positives without any have no row.

    Rows with a null key, label or vector, or a component that is null or not finite,
    take no part. Keys are whole numbers; a row that is there twice counts once.
    Vectors are of one length; others raise an error, as do scores beyond 61 bits.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(fine & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), scaled.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    rows = stored(rows, "whole-vectors")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size = rows.agg(
        F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(square).alias("square"),
        F.min(F.size("v")).alias("shortest"), F.max(F.size("v")).alias("longest"),
    ).first()
    if size["shortest"] != size["longest"]:
        raise ValueError("the vectors differ in length")
    primes = enough_primes(size["square"] or 0.0)
    parts = -(-size["anchors"] // ANCHORS) or 1, -(-size["rows"] // ROWS) or 1

    def meet(anchors: DataFrame, by: list[str], choose: Callable) -> DataFrame:
        """Every block of anchors with every block of rows, of equal label if `by` names it."""
        own = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in parts]
        every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in parts]
        left = anchors.withColumn("i", own[0]).withColumn("j", every[1])
        right = rows.select("id", "label", "v", own[1].alias("j"), every[0].alias("i"))
        return left.groupBy(*by, "i", "j").cogroup(right.groupBy(*by, "i", "j")).applyInArrow(
            meeting(primes, choose), "anchor long, positive long, positive_score long, other long, score long"
        )

    def ranked(found: DataFrame, by: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "other")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = rows.where("is_anchor").drop("is_anchor")
    best = ranked(meet(anchors, ["label"], same_label(positives)), ["anchor"], positives)
    best = best.groupBy("anchor").agg(F.collect_list(F.struct("positive", "positive_score")).alias("positives"))
    paired = stored(anchors.dropDuplicates(["id"]).join(best, F.col("id") == F.col("anchor")).drop("anchor"), "anchors")
    found = ranked(meet(paired, [], near_positives(negatives, *window)), ["anchor", "positive"], negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
