"""Principal axes, the principal-component outlier score and the IQR fence.

The covariance of the scaled features is one aggregation pass; its
eigen-decomposition (p x p, p = 15) runs on the driver, as in MLlib's PCA.
Projections and scores are column arithmetic with the fitted axes and the
inverted 3 x 3 matrix inlined as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.moments import Moments, column_moments
from tarmac.operators.quantiles import approx_quantiles, exact_quantiles

SCORE_COLUMNS = ["z1", "z2", "z3"]


@dataclass
class PrincipalAxes:
    """Top-k eigenvectors (rows of `axes`) of the inputs' sample covariance, with eigenvalues."""

    inputs: list[str]
    names: list[str]
    axes: np.ndarray
    eigenvalues: np.ndarray
    moments: Moments

    def score_moments(self, columns: list[str] = SCORE_COLUMNS) -> Moments:
        """Moments of the projected rows, which follow from those of the inputs without another pass."""
        m = self.moments
        return Moments(columns=list(columns), n=m.n, mean=self.axes @ m.mean, cov=self.axes @ m.cov @ self.axes.T)

    def project(self, df: DataFrame, outputs: list[str] = SCORE_COLUMNS) -> DataFrame:
        """Add one score per axis: the dot product with the inputs, not re-centred."""
        return df.withColumns({out: _dot(self.inputs, axis) for out, axis in zip(outputs, self.axes)})

    def table(self, spark) -> DataFrame:
        rows = [
            (k + 1, name, float(self.axes[k, j]), float(self.eigenvalues[k]))
            for k in range(self.axes.shape[0])
            for j, name in enumerate(self.names)
        ]
        return spark.createDataFrame(rows, "component int, feature string, loading double, eigenvalue double")


def _dot(columns: list[str], weights) -> Column:
    terms = [F.col(c) * F.lit(float(w)) for c, w in zip(columns, weights) if w != 0.0]
    if not terms:
        return F.lit(0.0)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def fit_principal_axes(df: DataFrame, inputs: list[str], k: int = 3, names: list[str] | None = None) -> PrincipalAxes:
    """The k leading axes of the sample covariance of `inputs` over the rows of `df`.

    Each axis is unit length, with its largest-magnitude loading positive.
    """
    return principal_axes(column_moments(df, inputs), k, names)


def principal_axes(moments: Moments, k: int = 3, names: list[str] | None = None) -> PrincipalAxes:
    """The k leading axes of rows with these moments."""
    inputs = moments.columns
    values, vectors = np.linalg.eigh(moments.cov)
    order = np.argsort(values)[::-1][:k]
    axes = vectors[:, order].T.copy()
    for row in axes:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1.0
    return PrincipalAxes(inputs=list(inputs), names=list(names or inputs), axes=axes, eigenvalues=values[order], moments=moments)


@dataclass
class OutlierScorer:
    """z^T M^-1 z over score columns, M a correlation (or, centred, covariance) matrix."""

    columns: list[str]
    inverse: np.ndarray
    center: np.ndarray | None = None
    root: bool = False

    def score(self) -> Column:
        zs = [F.col(c) if self.center is None else F.col(c) - F.lit(float(m)) for c, m in zip(self.columns, self.center if self.center is not None else [0.0] * len(self.columns))]
        total = None
        p = len(zs)
        for i in range(p):
            for j in range(p):
                w = float(self.inverse[i, j])
                if w == 0.0:
                    continue
                term = zs[i] * zs[j] * F.lit(w)
                total = term if total is None else total + term
        total = total if total is not None else F.lit(0.0)
        return F.sqrt(total) if self.root else total


def _checked_inverse(matrix: np.ndarray, what: str) -> np.ndarray:
    if not np.all(np.isfinite(matrix)):
        raise ValueError(f"{what} is undefined (a score column is constant or empty)")
    if np.linalg.cond(matrix) > 1e12:
        raise ValueError(f"{what} is singular")
    return np.linalg.inv(matrix)


def correlation_scorer(m: Moments) -> OutlierScorer:
    """The outlier score z^T R^-1 z with R the Pearson correlation of the score columns.

    No mean is subtracted and no root taken. Fails if R is singular.
    """
    return OutlierScorer(columns=m.columns, inverse=_checked_inverse(m.correlation(), "the score correlation matrix"))


def centered_scorer(m: Moments) -> OutlierScorer:
    """Textbook Mahalanobis distance sqrt((z - mu)^T S^-1 (z - mu)), S the sample covariance."""
    return OutlierScorer(
        columns=m.columns, inverse=_checked_inverse(m.cov, "the score covariance matrix"), center=m.mean, root=True
    )


@dataclass
class Fence:
    n: int
    q1: float
    q3: float

    @property
    def upper(self) -> float:
        return self.q3 + 1.5 * (self.q3 - self.q1)


def fit_fence(df: DataFrame, column: str = "score", relative_error: float | None = None) -> Fence:
    """Upper IQR fence from exact quartiles, or approximate ones within `relative_error`."""
    if relative_error is None:
        q = exact_quantiles(df, [column], [0.25, 0.75])[column]
    else:
        q = approx_quantiles(df, [column], [0.25, 0.75], relative_error)[column]
    if q["n"] == 0:
        raise ValueError("no scores to fence")
    return Fence(n=q["n"], q1=q[0.25], q3=q[0.75])


@dataclass
class OutlierModel:
    """Everything fitted to judge outliers: axes, score matrix and fence."""

    axes: PrincipalAxes
    scorer: OutlierScorer
    fence: Fence

    def score(self, df: DataFrame) -> DataFrame:
        return self.axes.project(df).withColumn("score", self.scorer.score())


def fit_outlier_model(df: DataFrame, inputs: list[str], names: list[str] | None = None, relative_error: float | None = None) -> OutlierModel:
    """Fit axes and the score matrix on the moments of `df`, and the fence on its scores."""
    axes = fit_principal_axes(df, inputs, 3, names)
    scorer = correlation_scorer(axes.score_moments())
    scored = axes.project(df).withColumn("score", scorer.score())
    fence = fit_fence(scored, "score", relative_error)
    return OutlierModel(axes=axes, scorer=scorer, fence=fence)
