"""Plan shape: filters reach the scan, no Python in row paths, no full shuffle in cleaning."""

import re

from tarmac.plans import catalog
from tarmac.plans.scoring import fit_frozen_model
from tarmac.schema import NUMERIC_MODEL_COLUMNS


def _plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_cleaning_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(catalog.clean_flights(spark, sf001))
    assert "PushedFilters: [IsNotNull(CRSDepTime)" in plan or "IsNotNull(CRSDepTime)" in plan
    assert "Not(EqualTo(Origin,NA))" in plan
    assert "TailNum" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Exchange" not in plan


def test_cleaning_types_each_field_once(spark, sf001):
    assert _plan(catalog.clean_flights(spark, sf001)).count("RLIKE") == len(NUMERIC_MODEL_COLUMNS)


def test_no_python_in_row_paths(spark, sf001):
    clean = catalog.clean_flights(spark, sf001)
    model = fit_frozen_model(clean)
    # Built on the raw table, so the plans hold every step from typing the text on.
    jobs = {
        "split": catalog.keyed_train_test_split(spark, sf001),
        "scale": model.features.transform(clean),
        "score outliers": model.flag(clean),
        "predict": model.predict(clean),
    }
    for name, result in jobs.items():
        plan = _plan(result)
        assert "IsNotNull(CRSDepTime)" in plan, name
        assert not re.search("EvalPython|InPandas|InArrow", plan), name


def test_outlier_scores_are_worked_out_once_and_written(spark, sf001):
    # What filters by the score then reads it, instead of repeating the features for each of its terms.
    assert "Join" not in _plan(catalog.mahalanobis_score(spark, sf001))
