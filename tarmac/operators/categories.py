"""Frequency-ordered category dictionaries and their application.

A dictionary is a small table (column, value, n, cat_index). It is built by a
partial-then-final aggregation, so a value holding a third of all rows is
counted map-side like any other. It is applied by a hash join that is
broadcast only when the column's own dictionary is below a checked size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tarmac.schema import CATEGORY_COLUMNS, category_index_column
from tarmac.session import stored

# Dictionaries up to this many entries are broadcast to every task; larger
# ones are joined by a shuffle instead.
BROADCAST_ENTRY_LIMIT = 2_000_000


def _stacked(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.column", "p.value")


def category_dictionary(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """One row per (column, value): its row count n and its cat_index.

    cat_index is the value's position, from 0, when the column's values are
    ordered by n descending and then by code point; each column has its own
    dictionary. Nulls form no entry.
    """
    counts = (
        _stacked(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("cat_index", (F.row_number().over(order) - 1).cast("double"))


@dataclass
class Dictionaries:
    """Fitted dictionaries: the table and each column's size (the unseen index)."""

    table: DataFrame
    sizes: dict[str, int]


def fit_dictionaries(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> Dictionaries:
    """The dictionaries of `df`, written once; their sizes are counted as they are written."""
    sizes = Observation()
    counts = [F.count_if(F.col("column") == c).alias(f"size{i}") for i, c in enumerate(columns)]
    table = stored(category_dictionary(df, columns).observe(sizes, *counts))
    found = sizes.get
    return Dictionaries(table=table, sizes={c: int(found.get(f"size{i}") or 0) for i, c in enumerate(columns)})


def apply_dictionaries(df: DataFrame, dictionaries: Dictionaries, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add `<column>_cat` for each column; a value absent from the dictionary takes its size."""
    out = df
    original = df.columns
    # While all are small, the joins have the same table and key, and so share one broadcast.
    shared = sum(dictionaries.sizes.values()) <= BROADCAST_ENTRY_LIMIT
    entry = lambda column, value: F.concat(column, F.lit("="), value)
    for c in columns:
        target, key = category_index_column(c), f"_{c}_entry"
        lookup = dictionaries.table if shared else dictionaries.table.where(F.col("column") == F.lit(c))
        lookup = lookup.select(entry(F.col("column"), F.col("value")).alias(key), F.col("cat_index").alias(target))
        if shared or dictionaries.sizes[c] <= BROADCAST_ENTRY_LIMIT:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, entry(F.lit(c), out[c]) == lookup[key], "left").withColumn(
            target, F.coalesce(F.col(target), F.lit(float(dictionaries.sizes[c])))
        )
    return out.select(*original, *[category_index_column(c) for c in columns])


def unseen_categories(fit: DataFrame, apply: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Values of `apply` missing from the dictionaries of `fit`, per column.

    Columns: column, value, n (rows of `apply`) and assigned_index, the
    dictionary size the value is given.
    """
    seen = _stacked(fit, columns).where(F.col("value").isNotNull()).distinct()
    sizes = seen.groupBy("column").agg(F.count(F.lit(1)).cast("double").alias("assigned_index"))
    counts = (
        _stacked(apply, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    missing = counts.join(seen, on=["column", "value"], how="left_anti")
    # A column whose fit side has no value at all has an empty dictionary.
    all_sizes = (
        apply.sparkSession.createDataFrame([(c,) for c in columns], "column string")
        .join(sizes, on="column", how="left")
        .select("column", F.coalesce("assigned_index", F.lit(0.0)).alias("assigned_index"))
    )
    return missing.join(F.broadcast(all_sizes), on="column", how="inner").select(
        "column", "value", "n", "assigned_index"
    )
