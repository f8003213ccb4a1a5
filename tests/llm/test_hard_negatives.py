"""Hard negatives against brute force. All vectors are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives
from tarmac.llm.hard_negatives import PRIMES, enough_primes, exact_products, meeting, mine_hard_negatives, residues, same_label

ROWS = "vec_id long, embedding array<double>, label string, rank int"  # `rank` clashes with a name in the result


def brute(rows, every, count=5):
    """The rows that the definition gives, by sorting all scores of each anchor."""
    rows = {r[0]: r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])}
    ids, labels = sorted(rows), {i: r[2] for i, r in rows.items()}
    whole = {i: [int(np.floor(256 * x)) for x in rows[i][1]] for i in ids}
    found = set()
    for a in (i for i in ids if i % every == 0):
        score = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in ids}
        order = sorted(ids, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:count]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(near[:count])}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 5))
    # Components in quarters give many equal scores. A third of the rows are copies of one vector.
    rows = [(i, [float(x) for x in np.round(4 * centres[i % 6] + random.normal(size=5)) / 4], "abc"[i % 3], 0) for i in range(200)]
    rows += [(i, rows[0][1], "ab"[i % 2], 0) for i in range(200, 300)]
    odd = [(None, rows[1][1], "a", 0), (302, None, "a", 0), (303, rows[1][1], None, 0), (304, [1.0, None, 1.0, 1.0, 1.0], "a", 0),
           (305, [float("nan")] * 5, "b", 0), (306, [float("inf")] * 5, "b", 0), (310, [0.0] * 5, "d", 0), (307, [0.0] * 5, "b", 0), rows[7], rows[10]]
    table = spark.createDataFrame(rows + odd, ROWS)
    expected = brute(rows + odd, 10)
    for blocks in ((16_384, 4_096), (7, 40)):
        monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[0])
        monkeypatch.setattr(hard_negatives, "ROWS", blocks[1])
        got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_tables_without_anchors_or_rows_give_nothing(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "a", 0), (2, [1.0, 2.0], "a", 0)], ROWS)
    assert mine_hard_negatives(table, F.col("vec_id") > 5).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0  # one label only
    with pytest.raises(ValueError, match="length"):
        mine_hard_negatives(spark.createDataFrame([(1, [1.0], "a", 0), (2, [1.0, 2.0], "a", 0)], ROWS), F.lit(True))
    with pytest.raises(ValueError, match="61 bits"):
        mine_hard_negatives(spark.createDataFrame([(1, [1e12], "a", 0)], ROWS), F.lit(True))


@pytest.mark.parametrize("width, size", [(3, 2**29), (1500, 2**24), (2100, 100)])
def test_products_are_exact(width, size):
    random = np.random.default_rng(width)
    a, b = random.integers(-size, size, (9, width)), random.integers(-size, size, (11, width))
    a[0], b[0], b[1] = size, size, -size  # the largest score of either sign
    primes = enough_primes(float(width) * size**2)
    assert (exact_products(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()
    assert primes == PRIMES[: len(primes)]


def test_anchors_are_scored_in_parts(monkeypatch):
    monkeypatch.setattr(hard_negatives, "SCORES", 1)
    vectors = pa.array([[i, 1] for i in range(6)], pa.list_(pa.int64()))
    rows = pa.table({"id": np.arange(6), "v": vectors})
    got = meeting(PRIMES[:2], same_label(2))(rows, rows)
    assert got.column("anchor").to_pylist() == [i for i in range(6) for _ in range(2)]
    assert got.column("positive").to_pylist() == [1, 2, 5, 4, 5, 4, 5, 4, 5, 3, 4, 3]
