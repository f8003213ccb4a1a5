"""The run modes' linear model against the same steps in NumPy, and runs that stop half-way."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import quantiles
from tarmac.operators.cleaning import clean_flights, require_rows
from tarmac.operators.moments import column_moments
from tarmac.operators.selection import forward_selection
from tarmac.operators.split import KEY_COLUMNS, SIDE, SPLIT_SEED, content_hash_unit
from tarmac.plans import catalog, experiments, scoring
from tarmac.schema import ALL, CATEGORY_COLUMNS, CORE, LABEL, RECORD_NAMES
from tarmac.sources import sink
from tarmac.sources.records import read_table


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return clean_flights(read_table(spark, sf001, "ontime")).cache()


def features(rows):
    """All 15 features, scaled over all rows, and the label."""
    for c in CATEGORY_COLUMNS:
        counts = rows[c].value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        rows[f"{c}_cat"] = rows[c].map({v: i for i, v in enumerate(order)})
    x = rows[ALL].to_numpy(float)
    return (x - x.mean(0)) / x.std(0, ddof=1), rows[LABEL].to_numpy(float)


def below_the_fence(x):
    """Which training rows are no outliers."""
    _, axes = np.linalg.eigh(np.cov(x.T))
    z = x @ axes[:, -3:]
    score = np.einsum("ij,jk,ik->i", z, np.linalg.inv(np.corrcoef(z.T)), z)
    ordered, n = np.sort(score), len(score)
    q1, q3 = ordered[-(-n // 4) - 1], ordered[-(-3 * n // 4) - 1]
    return score < q3 + 1.5 * (q3 - q1)


def squares(x, y, test_x, test_y):
    """The sum of squared errors on test rows of least squares on the others."""
    fitted = np.linalg.lstsq(np.c_[np.ones(len(x)), x], y, rcond=None)[0]
    return float(((test_y - np.c_[np.ones(len(test_x)), test_x] @ fitted) ** 2).sum())


def linear_run(x, y, test):
    """Training rows left, test rows, RMSE and R-squared of the linear model."""
    core, kept = len(CORE), below_the_fence(x[~test])
    sse = squares(x[~test][kept][:, :core], y[~test][kept], x[test][:, :core], y[test])
    return kept.sum(), test.sum(), np.sqrt(sse / test.sum()), 1 - sse / ((y[test] - y[test].mean()) ** 2).sum()


def test_keyed_holdout_equals_numpy(clean):
    rows = experiments.with_side(clean, 0.3, keyed=True).toPandas()
    x, y = features(rows)
    result = experiments.holdout(clean, 0.3, keyed=True, correlation_report=True)
    linear, tree = sorted(result.metrics.collect(), key=lambda r: r["model"])
    assert np.allclose([linear[c] for c in ("n_train", "n_test", "rmse", "r2")], linear_run(x, y, (rows[SIDE] == "test").to_numpy()))
    assert (tree["n_train"], tree["n_test"]) == (linear["n_train"], linear["n_test"])
    train = (rows[SIDE] == "train").to_numpy()
    kept = np.c_[x[train][:, : len(CORE)], y[train]][below_the_fence(x[train])]
    got = [r["corr"] for r in result.extra["correlations"].collect()]
    assert np.allclose(got, np.corrcoef(kept.T).ravel(), atol=0.0051)
    samples = result.samples.collect()
    tested = set(rows[LABEL][~train])
    assert len(samples) == 40 and all(r[LABEL] in tested for r in samples)


def test_each_fold_equals_a_numpy_run(clean):
    rows = clean.withColumn("fold", F.floor(content_hash_unit(KEY_COLUMNS, SPLIT_SEED) * 5)).toPandas()
    x, y = features(rows)
    got = experiments.cross_validated(clean).orderBy("fold").collect()
    assert [r["fold"] for r in got] == list(range(5)) and sum(r["n_test"] for r in got) == len(rows)
    for r in got:
        expected = linear_run(x, y, (rows["fold"] == r["fold"]).to_numpy())
        assert np.allclose([r["n_train"], r["n_test"], r["linear_rmse"], r["linear_r2"]], expected)
        assert r["tree_rmse"] > 0 and r["tree_r2"] <= 1


def test_fractions_share_their_passes_and_equal_single_runs(clean, monkeypatch):
    searches, kept_rows, select, stored = [], [], quantiles._select, experiments.stored
    monkeypatch.setattr(quantiles, "_select", lambda *args: searches.append(1) or select(*args))
    monkeypatch.setattr(experiments, "stored", lambda *args: kept_rows.append(stored(*args)) or kept_rows[-1])
    got = experiments.fraction_sweep(clean, [0.2, 0.4]).collect()
    assert len(searches) == 1
    for i, t in enumerate([0.2, 0.4]):
        expected = experiments.evaluate(kept_rows[0].withColumn(SIDE, F.col(f"side{i}"))).metrics.collect()
        for r, e in zip(got[2 * i : 2 * i + 2], expected):
            assert (r["t"], *r[1:4]) == (t, *e[:3]) and np.allclose(r[4:], e[3:])


def greedy(x, y, names, left):
    """Features in the order in which refitting with each one left finds the best, with the errors after each."""
    chosen, steps = [], []
    while left:
        errors = [squares(x[:, [*chosen, i]], y, x[:, [*chosen, i]], y) for i in left]
        chosen.append(left.pop(int(np.argmin(errors))))
        steps.append((names[chosen[-1]], min(errors)))
    return chosen, steps


def test_feature_selection_equals_refitting(clean):
    rows = experiments.with_side(clean, 0.3, keyed=True).toPandas()
    x, y = features(rows)
    test = (rows[SIDE] == "test").to_numpy()
    kept = below_the_fence(x[~test])
    train_x, train_y = x[~test][kept], y[~test][kept]
    chosen, steps = greedy(train_x, train_y, ALL, list(range(len(ALL))))
    got = experiments.feature_selection(clean).orderBy("step").collect()
    assert [r["feature"] for r in got] == [name for name, _ in steps]
    assert np.allclose([r["train_rmse"] for r in got], [np.sqrt(e / len(train_y)) for _, e in steps])
    errors = [squares(train_x[:, chosen[:k]], train_y, x[test][:, chosen[:k]], y[test]) for k in range(1, len(chosen) + 1)]
    assert np.allclose([r["test_rmse"] for r in got], np.sqrt(np.array(errors) / test.sum()))


def test_selection_leaves_out_constant_and_repeated_features(spark):
    x = np.random.default_rng(2).normal(size=(300, 3))
    y = x @ [1.0, 5.0, 0.0] + 2
    rows = [(float(a), 7.0, float(b), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    names = ["a", "constant", "b", "b2", "c"]
    moments = column_moments(spark.createDataFrame(rows, [*names, "y"]), [*names, "y"])
    steps = forward_selection(moments, moments, names)
    assert [s[1] for s in steps] == ["b", "a"] and steps[-1][2] == pytest.approx(0, abs=1e-6)
    constant = column_moments(spark.createDataFrame([(1.0, 3.0), (2.0, 3.0)], ["a", "y"]), ["a", "y"])
    assert forward_selection(constant, constant, ["a"]) == []


def test_outliers_removed_are_those_above_the_fence(spark, sf001, clean):
    rows = clean.toPandas()
    kept = below_the_fence(features(rows)[0])
    got = catalog.outlier_removal(spark, sf001).toPandas()
    assert sorted(got[LABEL]) == sorted(rows[LABEL][kept]) and 0 < kept.sum() < len(rows)


def test_runs_need_rows(clean):
    for run in (lambda rows: require_rows(rows, "the input"), experiments.holdout, experiments.cross_validated, experiments.feature_selection):
        with pytest.raises(ValueError, match="no rows"):
            run(clean.limit(0))


def stopped(*_):
    raise InterruptedError


@pytest.mark.parametrize("earlier", [False, True])
def test_a_write_stopped_at_its_commit_can_be_repeated(spark, tmp_path, monkeypatch, earlier):
    target = str(tmp_path / "results")
    if earlier:
        sink.write_results(spark.range(3), target)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sink, "commit", stopped)
        sink.write_results(spark.range(9), target)
    if earlier:
        assert sink.read_results(spark, target).count() == 3
    else:
        with pytest.raises(ValueError):
            sink.read_results(spark, target)
    sink.write_results(spark.range(5), target)
    assert sink.read_results(spark, target).count() == 5


def test_a_model_whose_saving_was_stopped_is_saved_again(clean, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sink, "commit", stopped)
        scoring.saved_model(clean, path)
    assert scoring.saved_model(clean, path).n_train == scoring.fit_frozen_model(clean).n_train


def test_refitted_and_saved_models_are_those_of_their_years(clean, spark, sf001, tmp_path):
    test = clean_flights(read_table(spark, sf001, "ontime_eval")).cache()
    got = {r["model"]: r for r in scoring.compare_refit(clean, test, str(tmp_path / "model")).collect()}
    for name, rows in {"saved": clean.where("Year < 2007"), "refit": clean}.items():
        model = scoring.fit_frozen_model(rows)
        scored = model.predict(test).toPandas()
        error = scored["prediction"] - scored[LABEL]
        expected = [model.n_train, len(scored), error.mean(), np.sqrt((error**2).mean()), 1 - (error**2).sum() / ((scored[LABEL] - scored[LABEL].mean()) ** 2).sum()]
        assert np.allclose(got[name][1:], expected)
    assert got["saved"]["n_train"] < got["refit"]["n_train"]
    for training, tested in ((clean.where("Year = 2007"), test), (clean, test.limit(0))):
        with pytest.raises(ValueError, match="no rows"):
            scoring.compare_refit(training, tested, str(tmp_path / "other"))


def test_csv_report_holds_the_whole_run(spark, tmp_path, sf001, clean):
    records = read_table(spark, sf001, "ontime").select(*RECORD_NAMES)
    records.coalesce(1).write.csv(str(tmp_path / "csv"), header=True, nullValue="", ignoreTrailingWhiteSpace=False, ignoreLeadingWhiteSpace=False)
    report = catalog.csv_all_features_report(spark, str(tmp_path / "csv"), 0.2)
    same = experiments.holdout(clean, 0.2, keyed=True, model_features=ALL, correlation_report=True)
    got, linear = report.first(), same.metrics.where("model = 'linear'").first()
    assert np.allclose([got["n_train"], got["n_test"], got["linear_rmse"], got["linear_r2"], got["linear_adj_r2"]], linear[1:])
    assert len(got["linear_samples"]) == len(got["tree_samples"]) == 20 and got["correlations"] == same.extra["correlations"].collect()
    with pytest.raises(ValueError):
        catalog.csv_all_features_report(spark, str(tmp_path / "csv"), 1.0)
