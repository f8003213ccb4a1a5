"""Ordinary least squares with an intercept, from the moments of the rows.

The fit needs only the means and the sample covariance of the features and
the label, which one pass finds; the (p x p) system is solved on the driver, as
MLlib's normal-equation solver does. Grouped fits aggregate every group in the same
two passes and solve each group's small system in a
grouped pandas function, so many groups never meet in one place.

A feature that is constant over the fitted rows cannot be estimated; it is
left out of the solve and reported with coefficient 0, and the fit succeeds.
Collinear features get the minimum-norm least-squares solution.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.moments import Moments, column_moments, grouped_moments, moments_from_row

INTERCEPT = "intercept"


def solve_least_squares(mean: np.ndarray, cov: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and coefficients from the moments of [features..., label].

    Constant features (zero variance) get coefficient 0. The system is solved
    in correlation form for conditioning, with an SVD least-squares solver.
    """
    p = len(mean) - 1
    var = np.diag(cov)[:p]
    scale = np.sqrt(np.clip(var, 0.0, None))
    live = scale > 1e-12 * max(1.0, float(np.max(np.abs(mean[:p]))) if p else 1.0)
    beta = np.zeros(p)
    if live.any():
        idx = np.flatnonzero(live)
        d = scale[idx]
        sxx = cov[np.ix_(idx, idx)] / np.outer(d, d)
        sxy = cov[idx, p] / d
        gamma, *_ = np.linalg.lstsq(sxx, sxy, rcond=1e-12)
        beta[idx] = gamma / d
    intercept = float(mean[p] - beta @ mean[:p])
    return intercept, beta


@dataclass
class LinearModel:
    features: list[str]
    intercept: float
    coefficients: np.ndarray
    n: int

    def predict(self) -> Column:
        out = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            if b != 0.0:
                out = out + F.col(f) * F.lit(float(b))
        return out

    def terms(self, names: list[str] | None = None) -> list[tuple[str, float]]:
        names = names or self.features
        return [(INTERCEPT, self.intercept)] + [(n, float(b)) for n, b in zip(names, self.coefficients)]

    def table(self, spark, names: list[str] | None = None) -> DataFrame:
        return spark.createDataFrame(self.terms(names), "term string, coefficient double")


def fit_linear(df: DataFrame, features: list[str], label: str) -> LinearModel:
    """Least squares of `label` on `features` over all rows of `df`, repeats counted."""
    if label in features:
        raise ValueError(f"the label {label} cannot be a feature")
    return linear_from(column_moments(df, features + [label]))


def linear_from(moments: Moments) -> LinearModel:
    """Least squares of the last column on all others, for rows with these moments."""
    if moments.n == 0:
        raise ValueError("no rows to fit")
    intercept, beta = solve_least_squares(moments.mean, moments.cov)
    return LinearModel(features=moments.columns[:-1], intercept=intercept, coefficients=beta, n=moments.n)


def _group_solver(by: list[str], columns: list[str], names: list[str], standardized: bool):
    p = len(columns) - 1

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for rec in pdf.to_dict("records"):
            m = moments_from_row({k: (None if pd.isna(v) else v) for k, v in rec.items()}, columns)
            intercept, beta = solve_least_squares(m.mean, m.cov)
            # Residual and total sums of squares from the moments: for any
            # least-squares solution, SSE = (n - 1)(s_yy - s_xy . beta).
            syy = m.cov[p, p]
            sse = max(0.0, (m.n - 1) * (syy - float(m.cov[:p, p] @ beta)))
            sst = (m.n - 1) * syy
            if standardized:
                # The same fit on z-scored features: slopes times the feature's
                # standard deviation, and the intercept is the mean label.
                beta = beta * m.std[:p]
                intercept = float(m.mean[p])
            keys = {k: rec[k] for k in by}
            base = {**keys, "n": m.n, "sse": sse, "sst": sst}
            rows.append({**base, "term": INTERCEPT, "coefficient": intercept})
            rows += [{**base, "term": t, "coefficient": float(b)} for t, b in zip(names, beta)]
        return pd.DataFrame(rows, columns=[*by, "term", "coefficient", "n", "sse", "sst"])

    return solve


def fit_linear_by(df: DataFrame, by: list[str], features: list[str], label: str, names: list[str] | None = None, standardized: bool = False) -> DataFrame:
    """One least-squares fit per group, as rows (keys..., term, coefficient, n, sse, sst).

    The groups' moments come from one aggregation pass; each group's small
    system is solved by a grouped pandas function over those one-row
    summaries, so no group's rows are ever gathered. With `standardized`,
    coefficients are those of the features z-scored within their group (a
    feature constant in the group gets 0).
    """
    if label in features:
        raise ValueError(f"the label {label} cannot be a feature")
    names = names or features
    columns = features + [label]
    summary = grouped_moments(df, columns, by)
    key_ddl = ", ".join(f"`{k}` {summary.schema[k].dataType.simpleString()}" for k in by)
    out_ddl = f"{key_ddl}, term string, coefficient double, n bigint, sse double, sst double"
    return summary.groupBy(*by).applyInPandas(_group_solver(by, columns, names, standardized), out_ddl)


def fit_quality_by(fits: DataFrame, by: list[str]) -> DataFrame:
    """Per group: n, rmse (root mean squared residual) and r2 (null for a constant label)."""
    one = fits.where(F.col("term") == INTERCEPT)
    return one.select(
        *by,
        "n",
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        F.when(F.col("sst") > 0, 1.0 - F.col("sse") / F.col("sst")).alias("r2"),
    )
