"""Cleaning chain for landed flight records, and the checks around it.

Every step is a projection or a row predicate, so the chain compiles into a
single scan stage; predicates on raw text reach the Parquet reader.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import hhmm_to_minutes, parse_field
from tarmac.schema import (
    CATEGORY_COLUMNS,
    CLOCK_COLUMNS,
    DOUBLE_FIELDS,
    INT_FIELDS,
    LABEL,
    MODEL_COLUMNS,
    RECORD_FIELDS,
    SENTINEL,
)
from tarmac.sources.records import type_records


def _all(predicates: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, predicates)


def project_columns(typed: DataFrame, columns: list[str] = MODEL_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the label and the predictors, in model order, plus pass-through columns."""
    return typed.select(*keep, *columns)


def convert_clocks(df: DataFrame, columns: list[str] = CLOCK_COLUMNS) -> DataFrame:
    """Replace hhmm clocks by minutes after midnight, in place."""
    return df.withColumns({c: hhmm_to_minutes(F.col(c)) for c in columns})


def drop_incomplete(df: DataFrame, columns: list[str] = MODEL_COLUMNS, nan_columns: tuple[str, ...] = (LABEL,)) -> DataFrame:
    """Drop rows where any listed column is null, or a double column is NaN.

    Text is not inspected: a sentinel such as 'NA' is not missing here.
    """
    checks = [F.col(c).isNotNull() for c in columns] + [~F.isnan(F.col(c)) for c in nan_columns if c in columns]
    return df.where(_all(checks))


def drop_sentinel(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS, sentinel: str = SENTINEL) -> DataFrame:
    """Keep rows whose listed text columns are non-null and differ from the sentinel exactly."""
    return df.where(_all([F.col(c).isNotNull() & (F.col(c) != F.lit(sentinel)) for c in columns]))


def clean_typed(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaning chain on typed records: keep 16 columns, convert clocks, drop gaps and sentinels.

    Records are unpacked through a one-row generator, so that each field is typed once
    and not again for every predicate that reads it.
    """
    projected = project_columns(typed, keep=keep)
    projected = projected.select(F.inline(F.array(F.struct(*projected.columns))))
    return drop_sentinel(drop_incomplete(convert_clocks(projected)))


def _raw_prefilter(raw: DataFrame) -> DataFrame:
    # Implied by the typed filters (a typed value is null when its text is),
    # but stated on the raw text so the Parquet reader can apply them.
    present = [F.col(c).isNotNull() for c in MODEL_COLUMNS]
    named = [F.col(c) != F.lit(SENTINEL) for c in CATEGORY_COLUMNS]
    return raw.where(_all(present + named))


def clean_flights(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type landed text records and clean them for modelling.

    Output: the 16 model columns (clocks in minutes) of every row with no
    missing value, no NaN label and no 'NA' category, repeats kept, after any
    pass-through columns named in `keep`.
    """
    return clean_typed(type_records(_raw_prefilter(raw)), keep=keep)


def require_rows(df: DataFrame, what: str) -> int:
    """Fail when `df` has no rows; otherwise return its row count."""
    n = df.count()
    if n == 0:
        raise ValueError(f"{what} has no rows")
    return n


def require_fraction(t: float) -> float:
    if not (0.0 < float(t) < 1.0):
        raise ValueError(f"test fraction must lie strictly between 0 and 1, got {t}")
    return float(t)


def cleaning_funnel(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows left after each cleaning stage of one table, counted in one pass.

    Stages: 'read' (all rows), 'complete' (no missing model value, no NaN
    label) and 'no_sentinel' (also no 'NA' category; the cleaned count).
    """
    typed = convert_clocks(project_columns(type_records(raw)))
    complete = _all(
        [F.col(c).isNotNull() for c in MODEL_COLUMNS] + [~F.isnan(F.col(LABEL))]
    )
    named = _all([F.col(c) != F.lit(SENTINEL) for c in CATEGORY_COLUMNS])
    counts = typed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(complete).alias("complete"),
        F.count_if(complete & named).alias("no_sentinel"),
    )
    return counts.select(
        F.lit(table_name).alias("source_table"),
        F.expr("stack(3, 'read', `read`, 'complete', complete, 'no_sentinel', no_sentinel) AS (stage, rows)"),
    ).select("source_table", "stage", F.col("rows").cast("bigint"))


def clock_minutes_table(typed: DataFrame, columns: list[str] = CLOCK_COLUMNS) -> DataFrame:
    """Each distinct non-null clock value of the listed columns with its minutes."""
    values = typed.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("hhmm"))
    distinct = values.where(F.col("hhmm").isNotNull()).distinct()
    return distinct.select("hhmm", hhmm_to_minutes(F.col("hhmm")).alias("minutes"))


def malformed_field_counts(raw: DataFrame, by: str = "source_file") -> DataFrame:
    """Per group and numeric field, the fields that hold text yet do not type.

    A field is malformed when its text is neither null nor 'NA' and typing
    still gives null ('NaN' types as a double). Columns: the group, field,
    n_malformed, n_rows (all rows of the group) and example, the smallest
    malformed text in code-point order. Both counts are partial-aggregated
    before any shuffle, so a group holding most rows costs no more than others.
    """
    kinds = dict(RECORD_FIELDS)
    numeric = INT_FIELDS + DOUBLE_FIELDS
    fields = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(c).alias("text"),
                (
                    F.col(c).isNotNull()
                    & (F.col(c) != F.lit(SENTINEL))
                    & parse_field(F.col(c), kinds[c]).isNull()
                ).alias("bad"),
            )
            for c in numeric
        ]
    )
    pairs = raw.select(F.col(by), F.explode(F.filter(fields, lambda f: f["bad"])).alias("f"))
    bad = pairs.groupBy(by, F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("n_malformed"), F.min("f.text").alias("example")
    )
    per_group = raw.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"))
    return bad.join(per_group, on=by, how="inner").select(by, "field", "n_malformed", "n_rows", "example")
