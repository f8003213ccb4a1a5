"""What every run mode fits on its training rows, in as few passes as it takes.

All begin with one stored table of cleaned rows that says which part each row
belongs to, such as training or test. The moments of all parts come from one pass.
Scaler, principal axes and outlier score follow from them without another look at
the rows, for scaling is linear. One more table, small and cached, then has the
models' inputs, the label and the scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.categories import apply_dictionaries, fit_dictionaries
from tarmac.operators.linear import LinearModel, linear_from
from tarmac.operators.moments import Moments, combine, moments_by
from tarmac.operators.outliers import OutlierModel, PrincipalAxes, correlation_scorer, fit_fence, principal_axes
from tarmac.operators.scaling import FeatureModel, label_in, scaled_moments, scaler_from
from tarmac.operators.split import SIDE
from tarmac.schema import ALL, CORE, LABEL, scaled_column
from tarmac.session import keep

SCORE = "outlier_score"


def scaled(features: list[str]) -> list[str]:
    return [scaled_column(f) for f in features]


def require_moments(moments: Moments | None, what: str) -> Moments:
    """Fail when there are no rows behind `moments`."""
    if moments is None or not moments.n:
        raise ValueError(f"{what} has no rows")
    return moments


def fit_stages(rows: DataFrame, part: str | None = None, fit_on: str | None = None) -> tuple[FeatureModel, dict[object, Moments]]:
    """Feature stages fitted on one part of the rows, or on all, and every part's moments after scaling.

    Without a column `part`, all rows are one part with the key None.
    """
    dictionaries = fit_dictionaries(rows if fit_on is None else rows.where(F.col(part) == fit_on))
    raw = moments_by(apply_dictionaries(rows, dictionaries), ALL + [LABEL], part)
    fitted = combine(list(raw.values())) if fit_on is None and raw else raw.get(fit_on)
    scaler = scaler_from(require_moments(fitted, "the cleaned input"), ALL)
    return FeatureModel(dictionaries, scaler), {k: scaled_moments(m, scaler) for k, m in raw.items()}


def outlier_stages(moments: Moments) -> tuple[PrincipalAxes, Callable[[DataFrame], Column]]:
    """Principal axes of rows with these scaled moments, and the outlier score as an expression."""
    axes = principal_axes(moments.of(scaled(ALL)), 3, ALL)
    return axes, correlation_scorer(axes.score_moments())


@dataclass
class Fit:
    """Stages and linear model of the training rows, with the cached table of inputs, label, part and score."""

    features: FeatureModel
    outliers: OutlierModel
    linear: LinearModel
    kept: Moments
    test: Moments | None
    table: DataFrame

    def is_kept(self) -> Column:
        return (F.col(SIDE) == "train") & (F.col(SCORE) < F.lit(self.outliers.fence.upper))


def fit_training_side(rows: DataFrame, model_features: list[str] = CORE, fit_on: str | None = None) -> Fit:
    """Remove the outliers among the rows of side 'train' and fit least squares on the others.

    `rows` are stored cleaned rows with their side. Outliers are judged on all 15
    scaled features; the model reads `model_features`, scaled. Stages are fitted on
    the side `fit_on`, or on all rows. The caller unpersists the table.
    """
    label_in(model_features)
    features, moments = fit_stages(rows, SIDE, fit_on)
    axes, scorer = outlier_stages(require_moments(moments.get("train"), "the training side"))
    scored = axes.project(features.transform(rows)).withColumn(SCORE, scorer.score())
    inputs = scaled(model_features)
    table = keep(scored.select(*inputs, LABEL, SIDE, SCORE))
    outliers = OutlierModel(axes, scorer, fit_fence(table.where(F.col(SIDE) == "train"), SCORE))
    fit = Fit(features, outliers, None, None, moments.get("test"), table)
    kept = moments_by(table.where(fit.is_kept()), inputs + [LABEL]).get(None)
    fit.kept = require_moments(kept, "the training side after outlier removal")
    fit.linear = linear_from(fit.kept)
    return fit
