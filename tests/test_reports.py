import math

from tarmac.operators.cleaning import clean_flights
from tarmac.operators.evaluation import delay_by_route
from tarmac.plans import catalog
from tarmac.plans.scoring import saved_model
from tarmac.sources.records import read_table


def test_route_quartiles_match_sorted_delays(spark):
    routes = {("A", "B"): [5.0] * 70 + [-3.0, 0.0, 12.0, 90.0] * 9, ("B", "A"): [7.0], ("a", "B"): [4.0, 1.0, 3.0, 2.0], ("A ", "B"): [2.0, 1.0]}
    rows = [(o, d, y, y + 2.0 * (i % 2)) for (o, d), ys in routes.items() for i, y in enumerate(ys)]
    df = spark.createDataFrame(rows, "Origin string, Dest string, ArrDelay double, prediction double")
    got = {(r["Origin"], r["Dest"]): r for r in delay_by_route(df).collect()}
    assert got.keys() == routes.keys()
    for route, ys in routes.items():
        n, ordered, r = len(ys), sorted(ys), got[route]
        assert [r["q1"], r["median"], r["q3"]] == [ordered[math.ceil(n * s) - 1] for s in (0.25, 0.5, 0.75)]
        assert r["flights"] == n and math.isclose(r["mean_arr_delay"], sum(ys) / n)
        assert math.isclose(r["rmse"], math.sqrt(4.0 * (n // 2) / n))


def test_importances_sum_to_one(spark, sf001):
    rows = catalog.tree_feature_importance(spark, sf001).collect()
    assert len(rows) == 5 and min(r["importance"] for r in rows) >= 0
    assert math.isclose(sum(r["importance"] for r in rows), 1.0)
    linear = {r["term"]: r["coefficient"] for r in catalog.linear_regression(spark, sf001).collect()}
    assert all(math.isclose(r["coefficient"], linear[r["feature"]], rel_tol=1e-9) for r in rows)


def test_a_saved_model_outlives_its_training_records(spark, sf001, tmp_path):
    clean = clean_flights(read_table(spark, sf001, "ontime"))
    first = saved_model(clean, str(tmp_path / "model"))
    again = saved_model(clean.where("Distance > 1000"), str(tmp_path / "model"))
    assert again.n_train == first.n_train

    def flags(model):
        return sorted(tuple(r) for r in model.flag(model.predict(clean)).select("prediction", "score", "is_outlier").collect())

    assert flags(first) == flags(again)
