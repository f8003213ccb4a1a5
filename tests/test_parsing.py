import re

from pyspark.sql import functions as F

from tarmac.functions.parsing import hhmm_to_minutes, parse_double, parse_int


def test_clock_minutes_truncate_toward_zero(spark):
    values = [0, 5, 100, 1345, 2359, 2400, 2530, 1275, -130, None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = [r[0] for r in df.select(hhmm_to_minutes(F.col("x"))).collect()]
    assert got == [0, 5, 60, 825, 1439, 1440, 1530, 795, -90, None]


def test_integer_text_is_strict(spark):
    texts = ["0545", "+5", "-7", " 5", "5 ", "12.0", "NA", "N123AB", "99999999999", "2147483647", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int(F.col("t"))).collect()]
    assert got == [545, 5, -7, None, None, None, None, None, None, 2147483647, None, None]


def test_integer_text_has_nothing_around_its_digits(spark):
    around = ["", "+", "-", " ", "\t", "\x00", "\x7f", "\n", ".", ",", "/", ":", "\u00a0", "\u0665", "e"]
    texts = [a + digits + b for a in around for digits in ("", "7", "1.5", "007", "2147483648") for b in around]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", parse_int(F.col("t"))).collect()
    assert found == [(t, int(t) if re.fullmatch("[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31 else None) for t in texts]


def test_double_text(spark):
    texts = ["12", "-3.5", "NaN", "NA", "1e3", " 4", "Infinity", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_double(F.col("t"))).collect()]
    assert got[:2] == [12.0, -3.5]
    assert got[2] != got[2]
    assert got[3:] == [None, 1000.0, None, None, None]
