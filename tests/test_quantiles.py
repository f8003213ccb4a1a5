import math

import numpy as np
import pytest

from tarmac.operators import quantiles
from tarmac.operators.outliers import fit_fence
from tarmac.operators.quantiles import approx_quantiles, exact_quantiles


def brute(values, p):
    s = sorted(values)
    return float(s[math.ceil(p * len(s)) - 1])


def test_order_statistic_not_interpolated(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    q = exact_quantiles(df, ["x"], [0.25, 0.75])["x"]
    assert (q[0.25], q[0.75], q["n"]) == (1.0, 3.0, 4)


@pytest.mark.parametrize("limit", [50_000, 0])
def test_exact_quantiles_match_brute_force(spark, monkeypatch, limit):
    # A tiny gather limit forces the refining rounds that large inputs take.
    monkeypatch.setattr(quantiles, "GATHER_LIMIT", limit)
    monkeypatch.setattr(quantiles, "SUMMARY_ACCURACY", 20)
    rng = np.random.default_rng(3)
    ties = rng.integers(0, 7, size=997).astype(float)
    spread = rng.normal(size=997) * 50
    skew = np.where(rng.random(997) < 0.4, 5.0, rng.exponential(size=997))
    rows = [tuple(map(float, r)) for r in zip(ties, spread, skew)]
    df = spark.createDataFrame(rows, "ties double, spread double, skew double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = exact_quantiles(df, ["ties", "spread", "skew"], probs)
    for name, col in zip(["ties", "spread", "skew"], [ties, spread, skew]):
        for p in probs:
            assert got[name][p] == brute(col, p), (name, p)


def test_fence_keeps_strictly_below(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 12, 100]], "score double")
    f = fit_fence(df)
    assert (f.q1, f.q3, f.upper) == (2.0, 6.0, 12.0)
    equal = spark.createDataFrame([(5.0,)] * 4, "score double")
    assert fit_fence(equal).upper == 5.0


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    e = 0.01
    q = approx_quantiles(df, ["x"], [0.25, 0.75], e)["x"]
    s = np.sort(x)
    for p in (0.25, 0.75):
        k = math.ceil(p * len(x))
        v = q[p]
        assert (s <= v).sum() >= k - e * len(x)
        assert (s >= v).sum() >= len(x) - k + 1 - e * len(x)


def test_columns_without_values_and_of_one_value(spark):
    df = spark.createDataFrame([(None, 7, i) for i in range(10)], "a double, b int, c long")
    got = exact_quantiles(df, ["a", "b", "c"], [0.25, 1.0])
    assert got == {"a": {"n": 0, 0.25: None, 1.0: None}, "b": {"n": 10, 0.25: 7.0, 1.0: 7.0}, "c": {"n": 10, 0.25: 2.0, 1.0: 9.0}}
    assert exact_quantiles(df.limit(0), ["c"], [0.5]) == {"c": {"n": 0, 0.5: None}}


def test_few_values_are_left_around_a_rank_after_one_round(spark, monkeypatch):
    select, rounds = quantiles._select, []
    monkeypatch.setattr(quantiles, "_select", lambda df, wanted: rounds.append(len(wanted)) or select(df, wanted))
    monkeypatch.setattr(quantiles, "GATHER_LIMIT", 5)
    df = spark.range(4000).selectExpr("cast(id as double) x")
    assert exact_quantiles(df, ["x"], [0.25, 0.75]) == {"x": {"n": 4000, 0.25: 999.0, 0.75: 2999.0}}
    assert rounds == [1]
