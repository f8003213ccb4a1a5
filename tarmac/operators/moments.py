"""Means, standard deviations, covariance and correlation of numeric columns.

Only the totals reach the driver, whatever the row count. For whole tables and for
a few large parts of one, each partition forms cross-products centred on its own
means with NumPy, and these are merged, all in one pass. Many groups take two
passes: their means are joined to the rows, and Spark sums the centred products.
Neither sums raw squares, which would cancel.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored


@dataclass
class Moments:
    """Row count, means and sample covariance matrix of p columns."""

    columns: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    def of(self, columns: list[str]) -> Moments:
        """The moments of some of the columns."""
        at = [self.columns.index(c) for c in columns]
        return Moments(list(columns), self.n, self.mean[at], self.cov[np.ix_(at, at)])

    def none(self) -> Moments:
        """The moments of no rows."""
        p = len(self.columns)
        return Moments(self.columns, 0, np.full(p, np.nan), np.zeros((p, p)))

    def correlation(self) -> np.ndarray:
        """Pearson correlation; entries of a constant column are NaN off the diagonal."""
        s = self.std
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.cov / np.outer(s, s)
        r[np.outer(s, s) == 0] = np.nan
        np.fill_diagonal(r, 1.0)
        return np.clip(r, -1.0, 1.0)


def moments_from_row(row: dict, columns: list[str]) -> Moments:
    p = len(columns)
    n = int(row["n"])
    mean = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else np.nan for i in range(p)], dtype=float)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"c{i}_{j}"]
            # A single row has no sample covariance; it is taken as zero spread.
            cov[i, j] = cov[j, i] = 0.0 if v is None else float(v)
    return Moments(columns=list(columns), n=n, mean=mean, cov=cov)


def combine(parts: list[Moments]) -> Moments:
    """The moments of the rows of all parts together."""
    columns = parts[0].columns
    p = len(columns)
    n, mean, products = 0, np.zeros(p), np.zeros((p, p))
    for part in parts:
        if part.n:
            n, mean, products = _merged((n, mean, products), (part.n, part.mean, part.cov * (part.n - 1)))
    if not n:
        return Moments(columns=list(columns), n=0, mean=np.full(p, np.nan), cov=np.zeros((p, p)))
    # A single row has no sample covariance; it is taken as zero spread.
    return Moments(columns=list(columns), n=n, mean=mean, cov=products / max(n - 1, 1))


def _merged(a: tuple, b: tuple) -> tuple:
    """Count, means and centred cross-products of two sets of rows together."""
    if not a[0]:
        return b
    n, apart = a[0] + b[0], b[1] - a[1]
    # Equal means stay as they are, so a constant column keeps a spread of exactly 0.
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def _batch_moments(x: np.ndarray) -> tuple:
    # A constant column is centred on its one value, which a rounded mean can miss.
    mean = np.where(x.min(axis=0) == x.max(axis=0), x[0], x.mean(axis=0))
    centred = x - mean
    # What rounding left in the means is taken out of the products and put back into the means.
    rest = centred.mean(axis=0)
    return len(x), mean + rest, centred.T @ centred - len(x) * np.outer(rest, rest)


def moments_by(df: DataFrame, columns: list[str], by: str | None = None) -> dict[object, Moments]:
    """Means and sample covariance of `columns` for each value of `by`, in one pass.

    Rows with a null among `columns` are left out; without `by` the one key is None.
    Each partition finds its rows' means and cross-products centred on them, one
    small row for each value of `by`, which are few. These rows are merged one by one
    in a single task, and only the totals reach the driver.
    """
    names = [f"x{i}" for i in range(len(columns))]
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])).select(
        (F.col(by) if by else F.lit(None).cast("string")).alias("key"), *[F.col(c).cast("double").alias(x) for c, x in zip(columns, names)]
    )
    ddl = f"key {complete.schema['key'].dataType.simpleString()}, n long, mean array<double>, products array<double>"

    def rows(found: dict) -> pd.DataFrame:
        made = [(key, n, mean, products.ravel()) for key, (n, mean, products) in found.items()]
        return pd.DataFrame(made, columns=["key", "n", "mean", "products"])

    def within(batches):
        found = {}
        for batch in batches:
            for key, part in batch.groupby("key", dropna=False):
                key = None if pd.isna(key) else key
                found[key] = _merged(found.get(key, (0,)), _batch_moments(part[names].to_numpy(float)))
        yield rows(found)

    def across(batches):
        found = {}
        for batch in batches:
            for key, n, mean, products in batch.itertuples(index=False):
                key = None if pd.isna(key) else key
                found[key] = _merged(found.get(key, (0,)), (n, mean, products.reshape(len(mean), -1)))
        yield rows(found)

    merged = complete.mapInPandas(within, ddl).repartition(1).mapInPandas(across, ddl).collect()
    return {
        r["key"]: Moments(list(columns), r["n"], np.array(r["mean"]), np.array(r["products"]).reshape(len(columns), -1) / max(r["n"] - 1, 1))
        for r in merged
    }


def column_moments(df: DataFrame, columns: list[str]) -> Moments:
    """Means and sample covariance of `columns` over the rows of `df` with no null among them."""
    return moments_by(df, columns).get(None) or combine([Moments(list(columns), 0, np.zeros(len(columns)), np.zeros((len(columns),) * 2))])


# Groups up to this many have their centring values broadcast to every task;
# more are joined to the rows by a shuffle.
BROADCAST_GROUP_LIMIT = 1_000_000


def grouped_moments(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """One row per group: the keys, n, means m<i> and covariances c<i>_<j> (i <= j).

    Rows with a null among `columns` are left out; a null key is a group.
    Two passes, both partial-aggregated per group before any shuffle, so a
    group holding most rows costs no more than others. The first finds each
    group's count, means and ranges. The second sums cross-products of rows
    centred on their group's means (a constant column on its one value, so
    its variance is exactly 0, which merged `covar_samp` states do not
    guarantee). A covariance is null for a one-row group.
    """
    p = len(columns)
    names = [f"x{i}" for i in range(p)]
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])).select(
        *by, *[F.col(c).cast("double").alias(x) for c, x in zip(columns, names)]
    )
    # One row per group, written once: it is counted, joined to the rows and
    # joined to the sums, and must not be recomputed for each.
    stats = complete.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(names)],
        *[
            F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x)).alias(f"h{i}")
            for i, x in enumerate(names)
        ],
    )
    stats = stored(stats)
    shifts = stats.select(*[F.col(k).alias(f"_key{j}") for j, k in enumerate(by)], *[f"h{i}" for i in range(p)])
    if stats.count() <= BROADCAST_GROUP_LIMIT:
        shifts = F.broadcast(shifts)
    on = reduce(lambda a, b: a & b, [complete[k].eqNullSafe(shifts[f"_key{j}"]) for j, k in enumerate(by)])
    centred = complete.join(shifts, on=on, how="inner").select(
        *[complete[k] for k in by], *[(F.col(x) - F.col(f"h{i}")).alias(f"d{i}") for i, x in enumerate(names)]
    )
    sums = centred.groupBy(*[F.col(k).alias(f"_key{j}") for j, k in enumerate(by)]).agg(
        *[F.sum(f"d{i}").alias(f"s{i}") for i in range(p)],
        *[F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"s{i}_{j}") for i in range(p) for j in range(i, p)],
    )
    key_match = reduce(lambda a, b: a & b, [stats[k].eqNullSafe(sums[f"_key{j}"]) for j, k in enumerate(by)])
    joined = stats.join(sums, on=key_match, how="inner")
    n = F.col("n")
    covariances = [
        F.when(n > 1, (F.col(f"s{i}_{j}") - F.col(f"s{i}") * F.col(f"s{j}") / n) / (n - 1)).alias(f"c{i}_{j}")
        for i in range(p)
        for j in range(i, p)
    ]
    return joined.select(*[stats[k] for k in by], n, *[F.col(f"m{i}") for i in range(p)], *covariances)


def mean_and_stddev(df: DataFrame, columns: list[str]) -> tuple[list[float], list[float], int]:
    """Mean and sample standard deviation of each column; 0 for a constant column."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(c)).alias(f"m{i}") for i, c in enumerate(columns)]
    # Merged partial states give a constant column a tiny deviation instead of 0.
    aggs += [
        F.when(F.min(c) == F.max(c), F.lit(0.0)).otherwise(F.stddev_samp(c)).alias(f"s{i}") for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs).collect()[0]
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else float("nan") for i in range(len(columns))]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(columns))]
    return means, stds, int(row["n"])


def correlation_table(df: DataFrame, columns: list[str], names: list[str] | None = None, decimals: int | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair, as rows (feature_a, feature_b, corr).

    The diagonal is 1; a pair with a constant column off the diagonal is null.
    """
    rows = correlation_rows(column_moments(df, columns), names or columns, decimals)
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def correlation_rows(moments: Moments, names: list[str], decimals: int | None = None) -> list[tuple[str, str, float | None]]:
    r = moments.correlation()
    r = r if decimals is None else np.round(r, decimals) + 0.0
    return [(a, b, None if np.isnan(r[i, j]) else float(r[i, j])) for i, a in enumerate(names) for j, b in enumerate(names)]
