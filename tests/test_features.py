import numpy as np
import pytest

from tarmac.operators.categories import apply_dictionaries, fit_dictionaries
from tarmac.operators.moments import column_moments, correlation_table
from tarmac.operators.scaling import fit_scaler, label_in


def test_dictionaries_are_per_column_frequency_then_code_point(spark):
    df = spark.createDataFrame(
        [("ORD", "LAX"), ("ORD", "LAX"), ("LAX", "ATL"), ("ATL", "ORD")], "Origin string, Dest string"
    )
    d = fit_dictionaries(df, ["Origin", "Dest"])
    table = {(r["column"], r["value"]): r["cat_index"] for r in d.table.collect()}
    assert table == {
        ("Origin", "ORD"): 0.0, ("Origin", "ATL"): 1.0, ("Origin", "LAX"): 2.0,
        ("Dest", "LAX"): 0.0, ("Dest", "ATL"): 1.0, ("Dest", "ORD"): 2.0,
    }
    unseen = spark.createDataFrame([("SFO", "ORD")], "Origin string, Dest string")
    row = apply_dictionaries(unseen, d, ["Origin", "Dest"]).collect()[0]
    assert (row["Origin_cat"], row["Dest_cat"]) == (3.0, 2.0)


def test_case_and_blanks_make_distinct_values(spark):
    df = spark.createDataFrame([("ABC",), ("abc",), ("ABC ",), ("ABC",)], "Origin string")
    d = fit_dictionaries(df, ["Origin"])
    assert d.sizes == {"Origin": 3}


def test_standardize_uses_sample_deviation_and_zero_for_constants(spark):
    df = spark.createDataFrame([(1.0, 2008), (2.0, 2008), (3.0, 2008)], "Month double, Year int")
    scaler = fit_scaler(df, ["Month", "Year"])
    rows = scaler.transform(df).select("scaled_Month", "scaled_Year").collect()
    assert [tuple(r) for r in rows] == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_constant_column_correlation_is_null_off_diagonal(spark):
    df = spark.createDataFrame([(1.0, 2008.0), (2.0, 2008.0), (3.0, 2008.0)], "a double, b double")
    corr = {(r[0], r[1]): r[2] for r in correlation_table(df, ["a", "b"]).collect()}
    assert corr[("a", "a")] == 1.0 and corr[("b", "b")] == 1.0
    assert corr[("a", "b")] is None and corr[("b", "a")] is None


def test_moments_match_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 3)) * [1.0, 10.0, 100.0] + [5.0, -3.0, 2000.0]
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    m = column_moments(df, ["a", "b", "c"])
    assert np.allclose(m.mean, x.mean(axis=0))
    assert np.allclose(m.cov, np.cov(x, rowvar=False))


def test_label_is_never_a_feature():
    with pytest.raises(ValueError):
        label_in(["DepDelay", "ArrDelay"])


def test_a_constant_training_feature_scales_to_zero(spark):
    train = spark.range(0, 5000, 1, 16).selectExpr("2007 + 0.1 AS Year", "id AS Distance")
    scaler = fit_scaler(train, ["Year", "Distance"])
    assert scaler.stds[0] == 0
    row = scaler.transform(spark.createDataFrame([(2008.1, 7.0)], "Year double, Distance double")).first()
    assert row["scaled_Year"] == 0
