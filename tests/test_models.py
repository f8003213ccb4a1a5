import numpy as np
import pytest

from tarmac.operators.evaluation import adjusted_r2, error_sums, metrics_from_sums
from tarmac.operators.linear import fit_linear, fit_linear_by, fit_quality_by
from tarmac.operators.moments import column_moments, grouped_moments
from tarmac.operators.outliers import centered_scorer, correlation_scorer, fit_principal_axes
from tarmac.operators.tree import fit_tree, predict_tree


def test_outlier_score_uses_correlation_inverse(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0)], "z1 double, z2 double")
    scorer = correlation_scorer(column_moments(df, ["z1", "z2"]))
    got = [round(r[0], 6) for r in df.select(scorer.score()).collect()]
    assert got == [4.0625, 4.0625, 16.5625, 16.5625]


def test_singular_score_matrix_fails(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "z1 double, z2 double")
    with pytest.raises(ValueError):
        correlation_scorer(column_moments(df, ["z1", "z2"]))


def test_axes_and_centred_distance_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) + [5.0, 0.0, -2.0, 1.0]
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    axes = fit_principal_axes(df, ["a", "b", "c", "d"])
    values, vectors = np.linalg.eigh(np.cov(x.T))
    assert np.allclose(axes.eigenvalues, values[::-1][:3])
    assert np.allclose(np.abs(np.sum(axes.axes * vectors.T[::-1][:3], axis=1)), 1.0)
    projected = axes.project(df)
    got = np.array(projected.select("z1", "z2", "z3", centered_scorer(axes.score_moments()).score()).collect())
    z = x @ axes.axes.T
    centred = z - z.mean(axis=0)
    expected = np.sqrt(np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(z.T)), centred))
    assert np.allclose(np.sort(got[:, 3]), np.sort(expected))


def test_least_squares_matches_numpy_and_zeroes_constants(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    y = 3.0 + 2.0 * x[:, 0] - 1.5 * x[:, 1] + rng.normal(scale=0.1, size=400)
    rows = [(float(a), float(b), 7.0, float(t)) for (a, b), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    m = fit_linear(df, ["a", "b", "c"], "y")
    ref, *_ = np.linalg.lstsq(np.c_[np.ones(400), x], y, rcond=None)
    assert np.allclose([m.intercept, *m.coefficients[:2]], ref)
    assert m.coefficients[2] == 0.0


def test_grouped_fits_equal_separate_fits(spark):
    rng = np.random.default_rng(9)
    rows = []
    for g, slope in (("A", 2.0), ("B", -1.0)):
        for _ in range(200):
            x = float(rng.normal())
            rows.append((g, x, slope * x + 1.0 + float(rng.normal(scale=0.2))))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    fits = fit_linear_by(df, ["g"], ["x"], "y")
    got = {(r["g"], r["term"]): r["coefficient"] for r in fits.collect()}
    for g in ("A", "B"):
        single = fit_linear(df.where(df.g == g), ["x"], "y")
        assert got[(g, "intercept")] == pytest.approx(single.intercept)
        assert got[(g, "x")] == pytest.approx(single.coefficients[0])
    quality = {r["g"]: r for r in fit_quality_by(fits, ["g"]).collect()}
    for g in ("A", "B"):
        part = np.array([(x, y) for gg, x, y in rows if gg == g])
        b = np.polyfit(part[:, 0], part[:, 1], 1)
        resid = part[:, 1] - np.polyval(b, part[:, 0])
        assert quality[g]["rmse"] == pytest.approx(np.sqrt(np.mean(resid**2)))


def test_grouped_moments_match_numpy_on_odd_groups(spark):
    rng = np.random.default_rng(11)
    rows = []
    # One hot group with most rows and a large offset, where raw sums of squares would cancel.
    for _ in range(3000):
        a = float(rng.normal(1e6, 1.0))
        rows.append(("hot", a, 0.1, 2.0 * a + float(rng.normal())))
    # A null key is a group of its own.
    for _ in range(50):
        a = float(rng.normal())
        rows.append((None, a, float(rng.normal()), -a))
    # A one-row group, and a row with a null value that is left out.
    rows.append(("single", 1.0, 2.0, 3.0))
    rows.append(("hot", None, 0.1, 1.0))
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    got = {r["g"]: r for r in grouped_moments(df, ["a", "b", "y"], ["g"]).collect()}
    assert set(got) == {"hot", None, "single"}
    for g in ("hot", None):
        x = np.array([r[1:] for r in rows if r[0] == g and r[1] is not None])
        cov = np.cov(x, rowvar=False)
        r = got[g]
        assert r["n"] == len(x)
        assert np.allclose([r["m0"], r["m1"], r["m2"]], x.mean(axis=0))
        for i in range(3):
            for j in range(i, 3):
                assert r[f"c{i}_{j}"] == pytest.approx(cov[i, j], rel=1e-9, abs=1e-12)
    # The constant column of the hot group has exactly zero spread.
    assert got["hot"]["c1_1"] == 0.0 and got["hot"]["c1_2"] == 0.0
    assert got["single"]["n"] == 1 and got["single"]["c0_0"] is None


def test_tree_single_split_and_leaf_means(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (3.0, 10.0), (4.0, 10.0)], "x double, y double")
    model = fit_tree(df, ["x"], "y", depth=1)
    assert model.numNodes == 3
    got = [r["p"] for r in predict_tree(model, df, ["x"], "p").collect()]
    assert got == [0.0, 0.0, 10.0, 10.0]


def test_metrics(spark):
    df = spark.createDataFrame([(3.0, 2.5), (-0.5, 0.0), (2.0, 2.0), (7.0, 8.0)], "ArrDelay double, p double")
    s = error_sums(df, ["p"])
    rmse, r2 = metrics_from_sums(s["m"], s["sst"], s["sse"]["p"])
    assert rmse == pytest.approx(0.612372, abs=1e-6)
    assert r2 == pytest.approx(0.948608, abs=1e-6)
    assert adjusted_r2(0.9, 100, 7) == pytest.approx(0.892391, abs=1e-6)
    assert adjusted_r2(0.9, 100, 5) == pytest.approx(0.894681, abs=1e-6)
