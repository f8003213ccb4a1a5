"""Ranges, chances and category effects against the same steps in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.categories import apply_dictionaries, fit_dictionaries
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.effects import category_effects
from tarmac.operators.logistic import chance_quality, fit_logistic
from tarmac.operators.moments import column_moments
from tarmac.operators.quantiles import order_statistic
from tarmac.operators.running import running_sums
from tarmac.operators.split import SIDE
from tarmac.plans import experiments, reliability
from tarmac.schema import CATEGORY_COLUMNS, CORE, LABEL
from tarmac.sources.records import read_table


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return clean_flights(read_table(spark, sf001, "ontime")).cache()


@pytest.fixture(scope="module")
def later(spark, sf001):
    return clean_flights(read_table(spark, sf001, "ontime_eval")).cache()


def test_running_sums_of_a_key_with_most_rows(spark):
    rows = [("a", float(v), v % 5) for v in range(900)] + [("A", 2.0, 7), ("b", -1.0, 1), ("b", 3.0, 0)]
    df = spark.createDataFrame(rows, "k string, v double, n long").repartition(7)
    got = {(r["k"], r["v"]): (r["n_upto"], r["n_all"]) for r in running_sums(df, "k", "v", ["n"]).collect()}
    assert got == {(k, v): (sum(n for j, u, n in rows if j == k and u <= v), sum(n for j, _, n in rows if j == k)) for k, v, _ in rows}


def width(errors):
    rank = -(-9 * (len(errors) + 1) // 10)
    return sorted(errors)[rank - 1] if rank <= len(errors) else None


def test_widths_are_order_statistics(spark):
    groups = {"a": [float(i * 7 % 101) for i in range(300)], "A": [1.0] * 8, "b": [2.0] * 5 + [9.0, 8.0, 7.0, 11.0], "c": [5.0]}
    df = spark.createDataFrame([(k, e) for k, es in groups.items() for e in es], "carrier string, error double")
    widths, overall = reliability.error_widths(df, "carrier", "error")
    assert {r["carrier"]: r["width"] for r in widths.collect()} == {k: width(es) for k, es in groups.items() if width(es) is not None}
    assert overall == width([e for es in groups.values() for e in es])
    with pytest.raises(ValueError, match="nine errors"):
        reliability.error_widths(df.where("carrier = 'A'"), "carrier", "error")
    assert order_statistic(df.where("carrier = 'none'"), "error", lambda n: 1) is None


def test_ranges_follow_the_test_side(clean, later):
    ranged = reliability.predicted_ranges(clean, later).toPandas()
    assert len(ranged) == later.count()
    sides = experiments.with_side(clean, 0.3, keyed=True).where(F.col(SIDE) == "test").drop(SIDE)
    tested = reliability.predicted_ranges(clean, sides).toPandas()
    errors = (tested[LABEL] - tested["prediction"]).abs()
    own = {c: width(list(e)) for c, e in errors.groupby(tested["UniqueCarrier"])}
    expected = [own.get(c) or width(list(errors)) for c in ranged["UniqueCarrier"]]
    assert np.allclose(ranged["high"] - ranged["prediction"], expected) and np.allclose(ranged["prediction"] - ranged["low"], expected)
    changed = reliability.predicted_ranges(clean, later.withColumn(LABEL, F.lit(0.0))).toPandas()
    assert np.allclose(sorted(changed["high"]), sorted(ranged["high"]))


def test_logistic_fit_has_the_least_loss(spark):
    # One feature all but separates the outcomes, one is constant, and one row is far out.
    rng = np.random.default_rng(3)
    x = np.c_[rng.normal(size=400), rng.normal(size=400) * 5, np.zeros(400)]
    x[0, 1] = 400.0
    y = x[:, 1] + 0.2 * rng.normal(size=400) > 1
    df = spark.createDataFrame([(*map(float, r), bool(late)) for r, late in zip(x, y)] + [(None, 0.0, 0.0, True)], "a double, b double, c double, late boolean")
    model = fit_logistic(df, ["a", "b", "c"], "late")
    expected = 1 / (1 + np.exp(-np.clip(x @ model.coefficients + model.intercept, -700, 700)))
    gradient = np.r_[(expected - y).sum(), x.T @ (expected - y) + model.coefficients]
    assert np.abs(gradient).max() < 1e-6 and model.coefficients[2] == 0
    with pytest.raises(ValueError, match="both outcomes"):
        fit_logistic(df.where("late"), ["a", "b", "c"], "late")


def test_chance_quality_counts_pairs(spark):
    odds, late = [0.5, 0.5, -2.0, 0.5, 60.0, 50.0, -2.0, 3.0], [True, False, False, True, True, False, True, False]
    df = spark.createDataFrame(list(zip(odds, late)), "odds double, late boolean")
    got = chance_quality(df, "odds", "late")
    pairs = [(a > b) + (a == b) / 2 for a, i in zip(odds, late) for b, j in zip(odds, late) if i and not j]
    chances = 1 / (1 + np.exp(-np.array(odds)))
    assert (got["n"], got["events"]) == (8, 4) and np.isclose(got["auc"], np.mean(pairs))
    assert np.allclose([got["mean_chance"], got["brier"]], [chances.mean(), ((chances - late) ** 2).mean()])
    assert chance_quality(df.where("late"), "odds", "late")["auc"] is None
    assert chance_quality(df.where("odds > 99"), "odds", "late") == {"n": 0, "events": 0, "mean_chance": None, "brier": None, "auc": None}


def test_every_later_record_has_a_chance(clean, later):
    chances, summary = reliability.late_chances(clean, later)
    rows, row = chances.toPandas(), summary.first()
    late = rows[LABEL] >= reliability.LATE
    assert (row["n_test"], row["n_late"]) == (later.count(), late.sum())
    assert np.isclose(row["brier"], ((rows["chance"] - late) ** 2).mean()) and row["auc"] > 0.8


def test_effects_equal_a_dense_solution(clean):
    dictionaries = fit_dictionaries(clean)
    indexed = apply_dictionaries(clean, dictionaries)
    moments = column_moments(indexed, CORE + [LABEL])
    got = {(r["column"], r["value"]): r for r in category_effects(indexed, dictionaries, moments).collect()}
    rows = clean.toPandas()
    x = rows[CORE].to_numpy(float)
    x = np.c_[np.ones(len(x)), (x - x.mean(0)) / x.std(0)]
    values = [(c, v) for c in CATEGORY_COLUMNS for v in sorted(set(rows[c]))]
    z = np.stack([(rows[c] == v).to_numpy(float) for c, v in values], 1)
    whole = np.c_[x, z]
    ridge = np.diag(np.r_[np.zeros(x.shape[1]), np.full(len(values), 10.0)])
    expected = np.linalg.solve(whole.T @ whole + ridge, whole.T @ rows[LABEL].to_numpy(float))[x.shape[1] :]
    assert got.keys() == set(values)
    assert np.allclose([got[v]["effect"] for v in values], expected, atol=1e-7)
    assert [got[v]["n"] for v in values] == z.sum(0).tolist()
