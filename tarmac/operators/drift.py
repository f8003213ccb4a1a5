"""How far the values of a table have moved from those of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.running import running_sums

COUNTS = ["old", "new"]


def distribution_distances(before: DataFrame, after: DataFrame, numbers: list[str], categories: list[str]) -> DataFrame:
    """(column, n_train, n_eval, distance), distance being 0 for equal distributions and at most 1.

    For numbers it is the largest difference, over all values, between the shares of
    rows up to a value. For categories it is half the sum of differences between the
    shares of each value, text being compared exactly. Nulls are left out, and a
    column without values on either side has no distance.

    Rows are counted by value first, and no column's values are ranked in one task.
    """
    upto = running_sums(_value_counts(before, after, numbers, "double"), "column", "value", COUNTS)
    share = lambda c: F.try_divide(F.col(f"{c}_upto"), F.col(f"{c}_all"))
    moved = _summary(upto, F.max(F.abs(share("old") - share("new"))))

    counts = _value_counts(before, after, categories, "string")
    sizes = counts.groupBy("column").agg(*[F.sum(c).alias(f"{c}_all") for c in COUNTS])
    counts = counts.join(F.broadcast(sizes), "column")  # one row for each column
    share = lambda c: F.try_divide(F.col(c), F.col(f"{c}_all"))
    return moved.unionByName(_summary(counts, F.sum(F.abs(share("old") - share("new"))) / 2))


def _summary(counts: DataFrame, distance: Column) -> DataFrame:
    return counts.groupBy("column").agg(F.first("old_all").alias("n_train"), F.first("new_all").alias("n_eval"), distance.alias("distance"))


def _value_counts(before: DataFrame, after: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """(column, value, old, new): how many rows of either table have each value."""
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(kind).alias("value")) for c in columns]))
    both = before.select(entries.alias("e"), F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(entries.alias("e"), F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    return both.where(F.col("e.value").isNotNull()).groupBy("e.column", "e.value").agg(*[F.sum(c).alias(c) for c in COUNTS])
