"""Lines bound by their headers, against Python's CSV reader."""

import csv
import random

from pyspark.sql import functions as F

from tarmac.plans import catalog
from tarmac.schema import RECORD_NAMES
from tarmac.sources.records import read_table
from tarmac.sources.repair import bind_by_headers

# Made-up records: a quoted comma, a doubled quote, an empty field, a number that isn't one.
FIELDS = [
    ["2008", "1", "3", "4", "1345", "1340", "1510", "1505", "C,0", "1", "N1", "85", "85", "70", "5", "5", "A0", "A1", "450", "5", "10", "0", "", "0", "NA", "NA", "NA", "NA", "NA"],
    ["2008", "x", "3", "4", "1345", "1340", "1510", "1505", 'C"1', "2", "7", "85", "", "70", "-5.5", "5", "A0", "A1", "450", "5", "10", "0", "", "0", "NA", "NA", "NA", "NA", "NA"],
]


def text(fields):
    return ",".join('"' + f.replace('"', '""') + '"' if "," in f or '"' in f else f for f in fields)


def landed(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_reordered_columns_change_no_record(spark):
    order = random.Random(5).sample(range(29), 29)
    moved = [text([f[i] for i in order]) for f in [RECORD_NAMES, *FIELDS]]
    quoted = [",".join(f'"{n}"' for n in RECORD_NAMES), *map(text, FIELDS)]
    lower = [text(RECORD_NAMES).lower(), *map(text, FIELDS)]
    files = {"moved": moved, "quoted": quoted, "bare": [text(f) for f in FIELDS], "lower": lower, "header": [text(RECORD_NAMES)]}
    records, aside = bind_by_headers(landed(spark, files))
    got = {(r["source_file"], r["line_no"]): tuple(r)[2:] for r in records.collect()}
    assert aside.count() == 0
    assert sorted(got) == [("bare", 1), ("bare", 2), ("lower", 1), ("lower", 2), ("lower", 3), ("moved", 2), ("moved", 3), ("quoted", 2), ("quoted", 3)]
    for k in (0, 1):
        assert got["moved", k + 2] == got["quoted", k + 2] == got["bare", k + 1] == got["lower", k + 2]
    first, second = (dict(zip(RECORD_NAMES, got["bare", k])) for k in (1, 2))
    assert (first["UniqueCarrier"], first["ArrDelay"], first["TailNum"], first["CancellationCode"]) == ("C,0", 5.0, None, None)
    assert (second["UniqueCarrier"], second["Month"], second["ArrDelay"], second["TailNum"], second["CRSElapsedTime"]) == ('C"1', None, -5.5, 7, None)


def test_damaged_lines_are_set_aside_unchanged(spark):
    files = {"a": [text(RECORD_NAMES[:-1]), "", text(FIELDS[0]), text(FIELDS[0]) + ",", " "], "b": [""], "c": [text([*RECORD_NAMES, "Year"])]}
    records, aside = bind_by_headers(landed(spark, files))
    assert [(r["source_file"], r["line_no"]) for r in records.collect()] == [("a", 3)]
    got = {(r["source_file"], r["line_no"]): (r["line"], r["reason"]) for r in aside.collect()}
    assert {k: reason for k, (_, reason) in got.items()} == {
        ("a", 1): "short", ("a", 2): "empty", ("a", 4): "long", ("a", 5): "short", ("b", 1): "empty", ("c", 1): "long"
    }
    assert all(line == files[name][i - 1] for (name, i), (line, _) in got.items())


def test_all_landed_lines_are_accounted_for(spark, sf001):
    lines = read_table(spark, sf001, "ontime_lines")
    records = catalog.csv_repair_ingest(spark, sf001)
    carrier = {}
    headers, order = 0, {}
    for r in sorted(lines.collect(), key=lambda r: (r["source_file"], r["line_no"])):
        fields = next(csv.reader([r["line"]]), [])
        if r["line_no"] == 1 and sorted(fields) == sorted(RECORD_NAMES):
            order[r["source_file"]] = fields
            headers += 1
        elif len(fields) == 29:
            named = dict(zip(order.get(r["source_file"], RECORD_NAMES), fields))
            carrier[r["source_file"], r["line_no"]] = (named["Origin"] or None, named["Dest"] or None)
    got = {(r["source_file"], r["line_no"]): (r["Origin"], r["Dest"]) for r in records.select("source_file", "line_no", "Origin", "Dest").collect()}
    assert got == carrier
    assert headers + len(got) + bind_by_headers(lines)[1].count() == lines.count()
    assert records.where(F.col("Year").isNotNull()).count() > 0
