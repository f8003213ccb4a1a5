"""Landed CSV lines bound by their own file's header, with damaged lines set aside.

Reading by position misreads a file whose columns have moved, and loses the first
record of a file without a header. Here each file's first line decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import parse_field
from tarmac.schema import RECORD_FIELDS, RECORD_NAMES
from tarmac.session import stored
from tarmac.sources.csv import field_count, parse_records


def bind_by_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records, and the lines set aside, of landed lines (source_file, line_no, line).

    Line 1 is a header if its fields are exactly the 29 names, in any order; the
    file's fields are then bound by these. Any other first line is data, and its file's
    fields are bound in standard order. Each data line of 29 fields gives one record, in
    which a field that is empty or does not parse is null. All others are set aside
    unchanged, with the reason: empty, short or long.

    Only files with moved columns have an entry to join, one for each. These are written
    down first, so Spark knows their size and sends them to the lines while they are few.
    """
    width = len(RECORD_NAMES)
    counted = lines.select("source_file", "line_no", "line", field_count(F.col("line")).alias("fields"))
    reason = F.when(F.col("fields") == 0, "empty").when(F.col("fields") < width, "short").otherwise("long")
    aside = counted.where(F.col("fields") != width).select("source_file", "line_no", "line", reason.alias("reason"))

    def split(rows: DataFrame) -> DataFrame:
        full = parse_records(rows.where(F.col("fields") == width), keep=("source_file", "line_no"))
        return full.select("source_file", "line_no", F.array(*RECORD_NAMES).alias("values"))

    names = F.array(*[F.lit(n) for n in sorted(RECORD_NAMES)])
    is_header = (F.col("line_no") == 1) & (F.array_sort("values") == names)
    standard = F.array(*[F.lit(n) for n in RECORD_NAMES])
    moved = split(counted.where("line_no = 1")).where(is_header & (F.col("values") != standard)).select(
        "source_file", F.array(*[F.array_position("values", n).cast("int") for n in RECORD_NAMES]).alias("places")
    ).distinct()
    bound = split(counted).where(~is_header).join(stored(moved, "headers"), "source_file", "left").select(
        "source_file", "line_no",
        *[F.element_at("values", F.coalesce(F.col("places")[i], F.lit(i + 1))).alias(n) for i, n in enumerate(RECORD_NAMES)],
    )
    return bound.select("source_file", "line_no", *[parse_field(F.col(n), kind).alias(n) for n, kind in RECORD_FIELDS]), aside
