"""Forecasts from schedule and history against the same steps in NumPy."""

import datetime as dt

import numpy as np

from tarmac.operators.cleaning import clean_flights
from tarmac.plans.forecast import MEANS, SCHEDULE, forecast_delays
from tarmac.schema import LABEL
from tarmac.sources.records import read_table


def day(r):
    try:
        return dt.date(r["Year"], r["Month"], r["DayofMonth"]).toordinal()
    except ValueError:
        return None


def test_forecasts_equal_brute_force(spark, sf001):
    wanted = ("landed_at",)
    clean, later = (clean_flights(read_table(spark, sf001, t), keep=wanted) for t in ("ontime", "ontime_eval"))
    # One date that doesn't exist, made up for the test.
    extra = later.limit(1).selectExpr("* except (Month, DayofMonth)", "2 as Month", "30 as DayofMonth").select(*later.columns)
    later = later.unionByName(extra).cache()
    old, new = clean.toPandas(), later.toPandas()
    sides = []
    days = [np.array([day(r) or -1 for r in t.to_dict("records")]) for t in (old, new)]
    landed = [np.array([t.toordinal() for t in table["landed_at"]]) for table in (old, new)]
    all_days, all_landed = np.concatenate(days), np.concatenate(landed)
    delays = np.concatenate([old[LABEL], new[LABEL]])
    texts = {c: np.concatenate([old[c], new[c]]) for c in MEANS}
    for table, own in zip((old, new), days):
        x, y = [], []
        for r, d in zip(table.to_dict("records"), own):
            history = (all_days >= d - 90) & (all_days < d) & (all_landed < d) & (all_days > 0)
            if d < 0 or not history.any():
                continue
            means = []
            for c in MEANS:
                same = history & (texts[c] == r[c])
                means.append(delays[same if same.any() else history].mean())
            x.append([r[f] for f in SCHEDULE] + means)
            y.append(r[LABEL])
        sides.append((np.array(x, float), np.array(y)))
    (x, y), (test_x, _) = sides
    fitted = np.linalg.lstsq(np.c_[np.ones(len(x)), x], y, rcond=None)[0]
    expected = np.c_[test_x, np.c_[np.ones(len(test_x)), test_x] @ fitted]
    got = forecast_delays(clean, later).toPandas()[[*SCHEDULE, *MEANS.values(), "forecast"]].to_numpy(float)
    order = lambda a: a[np.lexsort(np.round(a, 6).T)]
    assert len(got) == len(expected) > 0 and np.allclose(order(got), order(expected), atol=1e-6)
