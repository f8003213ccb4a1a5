"""Scalar column expressions for typing landed text and converting clocks.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII decimal digits, nothing else (no blanks).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# A plain decimal number with an optional exponent.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_TEXT = "NaN"


def parse_int(text: Column) -> Column:
    """Text to a 32-bit integer; null unless it is a sign and digits within range.

    `try_cast` alone would accept surrounding blanks, so the text is checked
    against a strict pattern first; out-of-range values become null.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Text to a double: a decimal number, or NaN for the text 'NaN'; else null."""
    return F.when(text == F.lit(NAN_TEXT), F.lit(float("nan"))).when(
        text.rlike(DECIMAL_TEXT), text.try_cast("double")
    )


def parse_field(text: Column, kind: str) -> Column:
    if kind == "int":
        return parse_int(text)
    if kind == "double":
        return parse_double(text)
    return text


def hhmm_to_minutes(hhmm: Column) -> Column:
    """Clock written as hhmm to minutes after midnight, with no range check or wrap.

    The quotient by 100 truncates toward zero, so -130 gives -90 and 2400
    gives 1440. Null stays null.
    """
    rest = hhmm % 100
    hours = (hhmm - rest) / 100
    return (rest + hours * 60).cast("int")
