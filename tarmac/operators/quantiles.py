"""Exact and approximate quantiles that never hold a whole column in one place.

Exact quantiles are order statistics: the value at 1-based rank ceil(p * n), not
interpolated. They are found by distributed selection. A summary of each column,
of bounded size, gives two values around each wanted rank. These cut the column
into ranges. Rows are counted by column and range, and the few values between the
two are gathered in the same pass. In very large tables there are more than a few;
then the selection goes on within that range. All columns share the passes, and an
aggregate is no wider for many columns than for one.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank accuracy of each approximate summary (relative error 1 / accuracy).
SUMMARY_ACCURACY = 20_000
# Equal steps at which a summary is read.
STEPS = 10_000
# Most values gathered from one range.
GATHER_LIMIT = 50_000


def target_rank(p: float, n: int) -> int:
    """1-based rank ceil(p * n), computed exactly for decimal p."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def exact_quantiles(df: DataFrame, columns: list[str], probabilities: list[float]) -> dict[str, dict]:
    """For each column: n (non-null values) and the exact order statistic per probability.

    Returns {column: {"n": n, p: value, ...}}; a column with no values gives None.
    """
    ranks = lambda n: [target_rank(p, n) for p in probabilities]
    found = _select(df, [(c, None, ranks) for c in columns])
    return {c: {"n": n, **dict(zip(probabilities, values or [None] * len(probabilities)))} for c, (n, values) in zip(columns, found)}


def order_statistic(df: DataFrame, column: str, rank: Callable[[int], int]) -> float | None:
    """The value at the 1-based rank that `rank` names for the number of non-null values; None beyond the last."""
    (_, found), = _select(df, [(column, None, lambda n: [rank(n)] if rank(n) <= n else [])])
    return found[0] if found else None


def _select(df: DataFrame, wanted: list[tuple[str, tuple[float, float] | None, Callable[[int], list[int]]]]) -> list[tuple[int, list[float]]]:
    """How many values each column has within its bounds, and those at the ranks that its function names for that number."""
    xs = [_bounded(F.col(column).cast("double"), bounds) for column, bounds, _ in wanted]
    values = _stacked(df, [(x, F.lit(0)) for x in xs])
    steps = [k / STEPS for k in range(STEPS + 1)]
    summary = {
        r["column"]: r for r in values.groupBy("column").agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("x", steps, SUMMARY_ACCURACY).alias("steps")
        ).collect()
    }
    result: list[tuple[int, list]] = [(0, [])] * len(wanted)
    cuts, near = [[] for _ in wanted], []
    for i, r in summary.items():
        ranks = wanted[i][2](r["n"])
        result[i] = (r["n"], [None] * len(ranks))
        around = []
        for rank in ranks:
            place = rank * STEPS // r["n"]
            around.append((r["steps"][max(0, place - 1)], r["steps"][min(STEPS, place + 2)]))
        cuts[i] = sorted({v for pair in around for v in pair})
        if 4 * r["n"] <= GATHER_LIMIT * STEPS:
            near += [(i, k) for low, high in around for k in range(2 * cuts[i].index(low) + 2, 2 * cuts[i].index(high) + 1, 2)]
    placed = _stacked(df, [(x, _range(x, points)) for x, points in zip(xs, cuts)])
    inside = F.when(F.struct("column", "range").isin(*[F.struct(F.lit(i), F.lit(k)) for i, k in near]), F.col("x")) if near else F.lit(None).cast("double")
    counted = placed.groupBy("column", "range").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high"), F.sort_array(F.collect_list(inside)).alias("inside")
    )
    ranges = sorted(counted.collect(), key=lambda r: (r["column"], r["range"])) if summary else []
    narrower = []
    for i, (n, found) in enumerate(result):
        for k, rank in enumerate(wanted[i][2](n) if n else []):
            below = 0
            for r in (r for r in ranges if r["column"] == i):
                if rank <= below + r["n"]:
                    break
                below += r["n"]
            if r["low"] == r["high"]:
                found[k] = r["low"]
            elif r["inside"]:
                found[k] = r["inside"][rank - below - 1]
            else:
                narrower.append((i, k, (wanted[i][0], (r["low"], r["high"]), lambda n, rank=rank - below: [rank])))
    if narrower:
        for (i, k, _), (_, values) in zip(narrower, _select(df, [within for _, _, within in narrower])):
            result[i][1][k] = values[0]
    return result


def _bounded(x: Column, bounds: tuple[float, float] | None) -> Column:
    return x if bounds is None else F.when((x >= bounds[0]) & (x <= bounds[1]), x)


def _stacked(df: DataFrame, columns: list[tuple[Column, Column]]) -> DataFrame:
    """(column, x, range) for every value of every column, columns being numbered."""
    entries = [F.struct(F.lit(i).alias("column"), x.alias("x"), place.alias("range")) for i, (x, place) in enumerate(columns)]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("x").isNotNull())


def _range(x: Column, cuts: list[float]) -> Column:
    """The number of a value's range: odd for a cut itself, even for what lies between two."""
    place = F.when(x.isNull(), F.lit(None).cast("int"))
    for k, cut in enumerate(cuts):
        place = place.when(x < cut, F.lit(2 * k)).when(x == cut, F.lit(2 * k + 1))
    return place.otherwise(F.lit(2 * len(cuts)))


def approx_quantiles(df: DataFrame, columns: list[str], probabilities: list[float], relative_error: float) -> dict[str, dict]:
    """Quantiles within `relative_error` of the target rank, in one bounded-memory pass.

    The summary is built four times finer than asked, to leave a margin.
    """
    accuracy = int(math.ceil(4.0 / relative_error))
    aggs = [F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)]
    aggs += [F.percentile_approx(F.col(c), probabilities, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        values = row[f"q{i}"]
        out[c] = {"n": int(row[f"n{i}"])}
        for p_i, p in enumerate(probabilities):
            out[c][p] = None if values is None else float(values[p_i])
    return out


def quartile_table(spark, quantiles: dict[str, dict]) -> DataFrame:
    rows = [(c, q["n"], q.get(0.25), q.get(0.75)) for c, q in quantiles.items()]
    return spark.createDataFrame(rows, "column string, n bigint, q1 double, q3 double")
