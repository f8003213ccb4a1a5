"""Landed CSV files: reading them under the fixed schema, and checking their lines.

Files are read as text lines and each line is parsed with Spark's CSV
expression (`from_csv`) under the 29-field text schema, fields bound by
position. The stock CSV reader is not used directly because it also drops
lines made only of blanks or control characters, while a landed file's
every non-empty line after the first is a record, however damaged.

The first line of each file is skipped whatever it holds. A task reads a file's
blocks in order and one after another, so it knows the first line of a file when it
comes by; the text is read once and nothing is moved or joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import RECORD_NAMES, STANDARD_HEADER, text_record_schema
from tarmac.sources.records import type_records

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_body_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(line, source_file) of every line but each file's first, whatever that holds."""
    lines = spark.read.text([paths] if isinstance(paths, str) else list(paths)).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("start")
    )
    return lines.mapInArrow(without_first_lines, "line string, source_file string")


def without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops the row that begins a file: its block starts at 0, and the row before it is of another block."""
    before = None
    for batch in batches:
        if not len(batch):
            continue
        file, start = batch.column("source_file").dictionary_encode(), batch.column("start").to_numpy()
        code = file.indices.to_numpy()
        begins = np.ones(len(batch), bool)
        begins[1:] = (code[1:] != code[:-1]) | (start[1:] != start[:-1])
        begins[0] = before != (batch.column("source_file")[0].as_py(), start[0])
        before = (batch.column("source_file")[-1].as_py(), start[-1])
        yield batch.select(["line", "source_file"]).filter(pa.array(~(begins & (start == 0))))


def parse_records(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each line into the 29 text fields by position; short lines are padded with nulls.

    The parsed record is unpacked through a one-row generator, so the line is
    parsed once: predicates and projections on the fields cannot be inlined
    back into the parse, which would repeat it for every field referenced.
    """
    parsed = F.from_csv(F.col(line), text_record_schema().simpleString(), CSV_OPTIONS)
    return lines.select(*keep, F.inline(F.array(parsed)))


def csv_scan(spark: SparkSession, paths: list[str] | str, keep_path: bool = False) -> DataFrame:
    """Read landed headed CSV files as one typed table under the fixed schema.

    The first line of every file is skipped, empty lines give no row, and
    every other line gives one row: fields split at commas outside double
    quotes, bound to the 29 names by position, then typed field by field
    (an unparsable field is null and its row stays).
    """
    body = read_body_lines(spark, paths).where(F.col("line") != "")
    records = parse_records(body, keep=("source_file",) if keep_path else ())
    return type_records(records)


def field_count(line: Column) -> Column:
    """Fields in a CSV line, split at commas outside double quotes; 0 for an empty line.

    A field that starts with a quote runs to its closing quote (a doubled
    quote inside is one quote), so its commas do not split. The pattern never
    backtracks, so a field can be of any length.
    """
    collapsed = F.regexp_replace(line, r'(^|,)"[^"]*+(?:""[^"]*+)*+("|$)', "$1q")
    return F.when(line == "", F.lit(0)).otherwise(F.size(F.split(collapsed, ",", -1)))


def header_check(lines: DataFrame) -> DataFrame:
    """Files whose line 1 is not the standard header: source_file, first_line, kind.

    kind is 'reordered' when line 1 holds exactly the 29 names in another
    order, else 'missing'.
    """
    names = F.array_sort(F.array(*[F.lit(n) for n in RECORD_NAMES]))
    first = lines.where((F.col("line_no") == 1) & (F.col("line") != F.lit(STANDARD_HEADER)))
    kind = F.when(F.array_sort(F.split(F.col("line"), ",", -1)) == names, F.lit("reordered")).otherwise(F.lit("missing"))
    return first.select("source_file", F.col("line").alias("first_line"), kind.alias("kind"))


def line_shape_counts(lines: DataFrame, width: int = len(RECORD_NAMES)) -> DataFrame:
    """Per file: lines, header_lines, empty_lines, full_lines, short_lines, long_lines."""
    n = field_count(F.col("line"))
    body = F.col("line_no") != 1
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~body).alias("header_lines"),
        F.count_if(body & (F.col("line") == "")).alias("empty_lines"),
        F.count_if(body & (F.col("line") != "") & (n == width)).alias("full_lines"),
        F.count_if(body & (F.col("line") != "") & (n < width)).alias("short_lines"),
        F.count_if(body & (F.col("line") != "") & (n > width)).alias("long_lines"),
    )
