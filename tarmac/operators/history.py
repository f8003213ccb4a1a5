"""Means of what was known about the days before a record's own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import stored


def trailing_means(rows: DataFrame, value: str, groups: dict[str, str], day: str, known: str, days: int = 90) -> DataFrame:
    """`rows` with the mean of `value` over their day's history, for each group.

    `groups` names the new column for each text column. `day` and `known` are day
    numbers: a row is in the history of each of the `days` days after its own that
    also comes after the day it became known. The mean covers the history rows with the same text or,
    where there are none, the whole history. Rows whose day has no history are left out.

    A row enters the sums of its groups on one day and leaves them on another. These
    changes are added up by group and day, so running sums have no more rows for a
    group than there are days, however many records it has.
    """
    keys = [F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in groups] + [F.struct(F.lit("").alias("column"), F.lit("").alias("text"))]
    enters, leaves = F.greatest(F.col(day), F.col(known)) + 1, F.col(day) + days + 1
    change = lambda at, sign: F.named_struct(F.lit("at"), at, F.lit("n"), F.lit(sign), F.lit("total"), F.col(value) * sign)
    counts = F.when(enters < leaves, F.array(change(enters, 1), change(leaves, -1), change(F.col(day), 0))).otherwise(F.array(change(F.col(day), 0)))
    changes = rows.select(F.explode(F.array(*keys)).alias("key"), counts.alias("changes")).select("key.*", F.inline("changes"))
    summed = changes.groupBy("column", "text", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    upto = Window.partitionBy("column", "text").orderBy("at")
    history = summed.select("column", "text", "at", F.sum("n").over(upto).alias("n"), F.sum("total").over(upto).alias("total"))
    means = stored(history.where("n > 0").select("column", "text", "at", (F.col("total") / F.col("n")).alias("mean")), "history")

    def add(found: DataFrame, c: str) -> DataFrame:
        own = means.where(F.col("column") == c).select(F.col("text").alias("_text"), F.col("at").alias("_at"), F.col("mean").alias(groups[c]))
        joined = found.join(own, (F.col(c) == F.col("_text")) & (F.col(day) == F.col("_at")), "left").drop("_text", "_at")
        return joined.withColumn(groups[c], F.coalesce(groups[c], "_whole"))

    whole = means.where("column = ''").select(F.col("at").alias("_at"), F.col("mean").alias("_whole"))
    return reduce(add, groups, rows.join(whole, F.col(day) == F.col("_at")).drop("_at")).drop("_whole")
