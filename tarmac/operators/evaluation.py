"""Test metrics of scored rows: RMSE, R-squared and adjusted R-squared.

All models scored on the same rows are evaluated in one aggregation pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schema import LABEL


def adjusted_r2(r2: float | None, n: int, k: int) -> float | None:
    """1 - (1 - r2)(n - 1)/(n - k - 1); None when undefined."""
    if r2 is None or n - k - 1 == 0:
        return None
    return 1.0 - (1.0 - r2) * (n - 1) / (n - k - 1)


def error_sums(df: DataFrame, predictions: list[str], label: str = LABEL) -> dict:
    """Row count and label variance sum, with the mean error and squared-error sum per prediction column."""
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("m"), (F.var_pop(y) * F.count(F.lit(1))).alias("sst")]
    aggs += [F.sum((y - F.col(p)) ** 2).alias(f"sse{i}") for i, p in enumerate(predictions)]
    aggs += [F.avg(F.col(p) - y).alias(f"bias{i}") for i, p in enumerate(predictions)]
    row = df.agg(*aggs).collect()[0]
    return {
        "m": int(row["m"]),
        "sst": row["sst"],
        "sse": {p: row[f"sse{i}"] for i, p in enumerate(predictions)},
        "bias": {p: row[f"bias{i}"] for i, p in enumerate(predictions)},
    }


def metrics_from_sums(m: int, sst: float | None, sse: float | None) -> tuple[float | None, float | None]:
    """(rmse, r2); r2 is None when every label is equal."""
    if m == 0 or sse is None:
        return None, None
    rmse = math.sqrt(sse / m)
    r2 = None if not sst else 1.0 - sse / sst
    return rmse, r2


def regression_metrics(df: DataFrame, prediction: str, n_train: int, k_reference: int = 7, k_used: int = 5, label: str = LABEL) -> DataFrame:
    """One row: n_train, n_test, rmse, r2, adj_r2 (training n, k = 7) and adj_r2_test (test n, true k)."""
    sums = error_sums(df, [prediction], label)
    rmse, r2 = metrics_from_sums(sums["m"], sums["sst"], sums["sse"][prediction])
    row = (n_train, sums["m"], rmse, r2, adjusted_r2(r2, n_train, k_reference), adjusted_r2(r2, sums["m"], k_used))
    return df.sparkSession.createDataFrame(
        [row], "n_train bigint, n_test bigint, rmse double, r2 double, adj_r2 double, adj_r2_test double"
    )


def error_by(df: DataFrame, by: str, prediction: str = "prediction", label: str = LABEL) -> DataFrame:
    """Per group: n, mean_error (mean of prediction - label) and rmse."""
    err = F.col(prediction) - F.col(label)
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mean_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def prediction_sample(df: DataFrame, n: int = 20, order: list[str] | None = None, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """n (label, prediction) pairs, chosen by a fixed order of the rows so reruns agree.

    A top-n by a total order is planned as a per-partition top-n and one merge,
    never a full sort.
    """
    order = order or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n).select(label, prediction)


def delay_by_route(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Per (Origin, Dest): flights, mean and exact quartiles of the delay, and the prediction's RMSE.

    Delays are whole minutes, so each route's rows are first counted by delay.
    Ranks are then found among these counts: a route that holds most flights
    takes no more memory than any other.
    """
    route = ["Origin", "Dest"]
    error = F.col(prediction) - F.col(LABEL)
    counts = scored.groupBy(*route, LABEL).agg(F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("sse"))
    whole = Window.partitionBy(*route)
    ranked = counts.withColumn("upto", F.sum("n").over(whole.orderBy(LABEL))).withColumn("flights", F.sum("n").over(whole))
    quartiles = [
        F.min(F.when(F.col("upto") >= F.ceil(F.col("flights") * share), F.col(LABEL))).alias(name)
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    ]
    return ranked.groupBy(*route).agg(
        F.sum("n").alias("flights"), (F.sum(F.col(LABEL) * F.col("n")) / F.sum("n")).alias("mean_arr_delay"),
        *quartiles, F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"),
    )
