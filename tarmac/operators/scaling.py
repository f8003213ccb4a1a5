"""Feature assembly and z-score standardization as plain column arithmetic.

Fitted moments are inlined as literals, so applying a scaler is a projection
inside the scan stage: no vector type, no user function, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.categories import Dictionaries, apply_dictionaries, fit_dictionaries
from tarmac.operators.moments import Moments, mean_and_stddev
from tarmac.schema import ALL, CATEGORY_COLUMNS, LABEL, scaled_column


def assemble(columns: list[str]) -> Column:
    """The listed columns, in order, as one array of doubles."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def zscore(column: str, mean: float, std: float) -> Column:
    """(x - mean) / std with the fitted values as literals; 0 for a constant feature."""
    if std == 0.0:
        return F.lit(0.0)
    return (F.col(column).cast("double") - F.lit(mean)) / F.lit(std)


@dataclass
class Scaler:
    features: list[str]
    means: list[float]
    stds: list[float]
    n: int

    def of(self, features: list[str]) -> Scaler:
        """The scaler of some of the features."""
        at = [self.features.index(f) for f in features]
        return Scaler(list(features), [self.means[i] for i in at], [self.stds[i] for i in at], self.n)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add scaled_<feature> for every feature."""
        return df.withColumns(
            {scaled_column(f): zscore(f, m, s) for f, m, s in zip(self.features, self.means, self.stds)}
        )

    def moments_table(self, spark) -> DataFrame:
        rows = [(i, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.stds))]
        return spark.createDataFrame(rows, "position int, feature string, mean double, stddev double")


def scaler_from(moments: Moments, features: list[str]) -> Scaler:
    """The scaler of rows with these moments."""
    at = [moments.columns.index(f) for f in features]
    return Scaler(list(features), [float(moments.mean[i]) for i in at], [float(moments.std[i]) for i in at], moments.n)


def scaled_moments(moments: Moments, scaler: Scaler) -> Moments:
    """The moments of the same rows after scaling; a column that isn't a feature stays as it is."""
    fitted = {f: (m, s) for f, m, s in zip(scaler.features, scaler.means, scaler.stds)}
    shift, scale = np.array([fitted.get(c, (0.0, 1.0)) for c in moments.columns]).T
    factor = np.divide(1.0, scale, out=np.zeros(len(scale)), where=scale != 0)
    columns = [scaled_column(c) if c in fitted else c for c in moments.columns]
    return Moments(columns, moments.n, (moments.mean - shift) * factor, moments.cov * np.outer(factor, factor))


def fit_scaler(df: DataFrame, features: list[str]) -> Scaler:
    means, stds, n = mean_and_stddev(df, features)
    return Scaler(features=list(features), means=means, stds=stds, n=n)


def label_in(features: list[str], label: str = LABEL) -> None:
    if label in features:
        raise ValueError(f"the label {label} cannot be a feature")


@dataclass
class FeatureModel:
    """Frozen feature stages: category dictionaries, then a scaler over the features."""

    dictionaries: Dictionaries
    scaler: Scaler

    @property
    def features(self) -> list[str]:
        return self.scaler.features

    def index(self, df: DataFrame) -> DataFrame:
        return apply_dictionaries(df, self.dictionaries)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the three category indices and scaled_<feature> for every feature."""
        return self.scaler.transform(self.index(df))


def fit_features(clean: DataFrame, features: list[str] = ALL, categories: list[str] = CATEGORY_COLUMNS) -> FeatureModel:
    """Fit dictionaries on `clean`, then the scaler moments on the indexed rows."""
    label_in(features)
    dictionaries = fit_dictionaries(clean, categories)
    indexed = apply_dictionaries(clean, dictionaries, categories)
    return FeatureModel(dictionaries=dictionaries, scaler=fit_scaler(indexed, features))
