"""Running sums in the order of a value, also where one key holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import stored


def running_sums(df: DataFrame, key: str, value: str, columns: list[str]) -> DataFrame:
    """`key`, `value` and `columns` of `df`, with two sums for each column c over the rows of the same key.

    c_upto covers the rows up to and with the row's value, and c_all covers all. No
    key is null, and each has a value once, as after counting by both. The rows are dealt out in
    order, over all keys together, so a key with very many values is summed in
    several tasks; each starts from the totals of the tasks before.
    """
    dealt = df.select(key, value, *columns).repartitionByRange(key, value)
    ordered = stored(dealt.withColumn("_part", F.spark_partition_id()), "values")
    totals = ordered.groupBy(key, "_part").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    totals = totals.select(
        key, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_earlier") for c in columns],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in columns],
    )
    running = Window.partitionBy(key, "_part").orderBy(value)
    within = ordered.withColumns({f"_{c}_within": F.sum(c).over(running) for c in columns})
    return within.join(totals, [key, "_part"]).select(
        key, value, *columns, *[(F.col(f"_{c}_within") + F.col(f"_{c}_earlier")).alias(f"{c}_upto") for c in columns], *[f"{c}_all" for c in columns]
    )
