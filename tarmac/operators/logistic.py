"""The chance of an event by logistic regression, and how far such chances can be trusted.

The fit takes Newton steps. Each is one pass: tasks sum up the loss with its first
and second derivatives, and only these totals reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.running import running_sums

#: The fit ends with a step this small, next to the coefficients, or fails after so many passes.
LAST_STEP, MOST_PASSES = 1e-8, 100


@dataclass
class LogisticModel:
    features: list[str]
    intercept: float
    coefficients: np.ndarray

    def log_odds(self) -> Column:
        return sum((F.col(f) * F.lit(float(b)) for f, b in zip(self.features, self.coefficients)), F.lit(self.intercept))


def chance(log_odds: str) -> Column:
    return 1 / (1 + F.exp(-F.col(log_odds)))


def _derivatives(df: DataFrame, features: list[str], event: str, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature over all rows for these coefficients, the intercept being the first."""
    size = len(at)

    def run(batches):
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            x = np.c_[np.ones(len(batch)), batch[features].to_numpy(float)]
            happened = batch[event].to_numpy(bool)
            odds = x @ at
            expected = (1 + np.tanh(odds / 2)) / 2
            loss = np.logaddexp(0, np.where(happened, -odds, odds)).sum()
            curvature = (x.T * (expected * (1 - expected))) @ x
            total += np.concatenate([[loss], x.T @ (expected - happened), curvature.ravel()])
        yield pd.DataFrame({"place": np.arange(len(total)), "total": total})

    sums = df.mapInPandas(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.array([r["total"] for r in sorted(sums.collect(), key=lambda r: r["place"])])
    return total[0], total[1 : 1 + size], total[1 + size :].reshape(size, size)


def fit_logistic(df: DataFrame, features: list[str], event: str, penalty: float = 1.0) -> LogisticModel:
    """The model of the boolean column `event` with the least loss over all rows, repeats counted.

    The loss is the sum of -ln(chance of what happened), plus half of `penalty` times
    the sum of the squared coefficients, the intercept left out. Rows with a null take
    no part. Fails when the event happened in all rows or in none. `df` is read
    several times, so it should be stored or cached.
    """
    rows = df.select(*features, event).dropna()
    seen = {r[event] for r in rows.select(event).distinct().collect()}
    if len(seen) < 2:
        raise ValueError(f"the training rows need both outcomes of {event}, and have {sorted(seen) or 'no rows'}")
    weights = np.r_[0.0, np.full(len(features), penalty)]
    at, step, best = np.zeros(len(weights)), np.zeros(len(weights)), None
    for _ in range(MOST_PASSES):
        loss, gradient, curvature = _derivatives(rows, features, event, at)
        loss += weights @ at**2 / 2
        if best and loss > best[0] * (1 + 1e-12):  # too far: go half the way
            step = step / 2
            at = best[1] + step
            continue
        best = loss, at
        step = -np.linalg.solve(curvature + np.diag(weights), gradient + weights * at)
        at = at + step
        if np.abs(step).max() <= LAST_STEP * (1 + np.abs(at).max()):
            return LogisticModel(list(features), float(at[0]), at[1:])
    raise ValueError(f"no least loss found in {MOST_PASSES} passes")


def chance_quality(scored: DataFrame, log_odds: str, event: str) -> dict:
    """n, events, mean_chance, brier (mean squared error of the chance) and auc of scored rows.

    auc is the share of pairs of a row with the event and one without in which the
    first has the higher chance; ties count half. It comes from running counts in the
    order of the log odds, which still differ where chances round to 1. What is
    undefined is None.
    """
    happened = F.col(event).cast("int")
    totals = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(event).alias("events"),
        F.avg(chance(log_odds)).alias("mean_chance"), F.avg((chance(log_odds) - happened) ** 2).alias("brier"),
    ).first()
    counts = scored.groupBy(F.lit(0).alias("all"), F.col(log_odds).alias("odds")).agg(
        F.sum(happened).alias("with"), F.sum(1 - happened).alias("without")
    )
    upto = running_sums(counts, "all", "odds", ["with", "without"])
    higher = F.sum(F.col("with") * (F.col("without_upto") - F.col("without") / 2))
    pairs = F.first("with_all").cast("double") * F.first("without_all")
    return totals.asDict() | {"auc": upto.agg(F.try_divide(higher, pairs)).first()[0]}
