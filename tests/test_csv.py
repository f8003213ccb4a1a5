import os

from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_typed
from tarmac.schema import STANDARD_HEADER
from tarmac.sources.csv import csv_scan, field_count, header_check, line_shape_counts

# Made-up landed file: each record exercises one cleaning rule, keyed by FlightNum.
RECORDS = """2008,1,3,4,1345,1340,1510,1505,C0,1,N100XX,85,85,70,5,5,A0,A1,450,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,3,4,2400,2355,0105,0100,C0,2,200,65,65,50,5,5,A0,A2,300,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,4,5,NA,900,NA,1030,C1,3,N101XX,NA,90,NA,NA,NA,A1,A0,450,NA,NA,1,B,0,NA,NA,NA,NA,NA
2008,1,4,5,905,900,NA,1030,C1,4,N102XX,NA,90,NA,NA,5,A1,A0,450,NA,12,0,,1,NA,NA,NA,NA,NA
2008,1,4,5,905,900,1035,1030,C1,5,N103XX,90,90,73,5,5,NA,A0,450,5,12,0,,0,NA,NA,NA,NA,NA
2008,1,4,5,905,900,1035,1030,C1,6,N104XX,90,90,73,5,5,A1,,450,5,12,0,,0,NA,NA,NA,NA,NA
2008,1,4,5,905,900,1035,1030,C1,7,N105XX,90,90,73,5,5,A1,A0,NA,5,12,0,,0,NA,NA,NA,NA,NA
2008,1,4,5,905,900,1035,1030,C1,8,N106XX,90,90,73,NaN,5,A1,A0,450,5,12,0,,0,NA,NA,NA,NA,NA
2008,1,4,5,905,900,1035,1030,C1,9,N107XX,90,90,73,5,5,A1,A0,450,5,12,1,A,0,NA,NA,NA,NA,NA
2008,1,4,5,905,900,1035,1030,na,10,N108XX,90,90,73,5,5,A1,A0,450,5,12,0,,0,NA,NA,NA,NA,NA
2008,1,4,5,905,900,1035,1030,C1,11"""


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_malformed_file_cleans_as_specified(spark, tmp_path):
    _write(str(tmp_path), "a.csv", STANDARD_HEADER + "\n" + RECORDS)
    typed = csv_scan(spark, str(tmp_path))
    assert typed.count() == 11
    clean = {r["FlightNum"]: r for r in clean_typed(typed).collect()}
    assert sorted(clean) == [1, 2, 9, 10]
    assert (clean[1]["DepTime"], clean[1]["CRSDepTime"], clean[1]["CRSArrTime"]) == (825, 820, 905)
    assert (clean[2]["DepTime"], clean[2]["CRSDepTime"], clean[2]["CRSArrTime"]) == (1440, 1435, 60)


def test_first_line_skipped_whatever_it_holds(spark, tmp_path):
    # A file without a header loses its first record; control-only lines still give rows.
    _write(str(tmp_path), "a.csv", RECORDS.splitlines()[0] + "\n" + RECORDS.splitlines()[1] + "\n\n\x1a\n" + '2008,1,3,4,1,1,1,1,"C,9",12')
    rows = csv_scan(spark, str(tmp_path)).collect()
    assert len(rows) == 3
    assert rows[0]["FlightNum"] == 2
    assert rows[1]["Year"] is None and rows[1]["UniqueCarrier"] is None
    assert rows[2]["UniqueCarrier"] == "C,9" and rows[2]["FlightNum"] == 12


def test_header_only_file_gives_no_rows(spark, tmp_path):
    _write(str(tmp_path), "h.csv", STANDARD_HEADER)
    assert csv_scan(spark, str(tmp_path)).count() == 0


def test_field_count_respects_quotes(spark):
    lines = ["", "a", "a,b", '"a,b",c', 'x,"N89,6ZZ",y', '"a""b",c', "a,,"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(field_count(F.col("line"))).collect()] == [0, 1, 2, 2, 3, 2, 3]


def test_header_kinds_and_shapes(spark):
    names = STANDARD_HEADER.split(",")
    swapped = ",".join(names[:16] + [names[17], names[16]] + names[18:])
    rows = [
        ("f1", 1, STANDARD_HEADER), ("f1", 2, RECORDS.splitlines()[0]), ("f1", 3, ""),
        ("f2", 1, swapped), ("f2", 2, "a,b"),
        ("f3", 1, RECORDS.splitlines()[0]), ("f3", 2, RECORDS.splitlines()[0] + ",x"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    kinds = {r["source_file"]: r["kind"] for r in header_check(lines).collect()}
    assert kinds == {"f2": "reordered", "f3": "missing"}
    shapes = {r["source_file"]: tuple(r)[1:] for r in line_shape_counts(lines).collect()}
    assert shapes["f1"] == (3, 1, 1, 1, 0, 0)
    assert shapes["f2"] == (2, 1, 0, 0, 1, 0)
    assert shapes["f3"] == (2, 1, 0, 0, 0, 1)


def test_a_very_long_quoted_field_is_one_field(spark):
    line = 'a,"' + 'x,""' * 25_000 + '",b'
    assert spark.createDataFrame([(line,)], "line string").select(field_count(F.col("line"))).first()[0] == 3
