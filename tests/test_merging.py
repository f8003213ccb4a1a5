"""The merged table of landed files, against counting by hand. All records are made up."""

import datetime
import random

import pytest

from tarmac.schema import RECORD_NAMES
from tarmac.sources import sink
from tarmac.sources.merging import merge_files, merged_records


@pytest.fixture(scope="module")
def landed(spark):
    pick = random.Random(3)
    records = [("2005", "1", x, y) for x in ("A", "a", "A ", None, "") for y in ("12", "12.0", None)]
    rows = []
    for day in range(300):
        # One record makes up a third of all rows.
        record = records[0] if day % 3 == 0 else pick.choice(records)
        rows.append((f"f{pick.randrange(8)}", datetime.datetime(2006, 1, 1) + datetime.timedelta(days=day), *record))
    schema = "source_file string, landed_at timestamp, Year string, Month string, Origin string, Distance string"
    rest = [f"cast(null as string) {c}" for c in RECORD_NAMES if c not in ("Year", "Month", "Origin", "Distance")]
    return spark.createDataFrame(rows, schema).selectExpr("*", *rest)


def found(spark, target):
    return {(r.Year, r.Month, r.Origin, r.Distance): (r.first_landed_at, r.last_landed_at, r.files, r.copies) for r in merged_records(spark, target).collect()}


def expected(rows):
    groups = {}
    for r in rows.collect():
        groups.setdefault((r.Year, r.Month, r.Origin, r.Distance), []).append((r.landed_at, r.source_file))
    return {k: (min(v)[0], max(v)[0], len({f for _, f in v}), len(v)) for k, v in groups.items()}


def test_merges_in_any_order_and_repeated_give_the_same_table(spark, landed, tmp_path):
    early, late = landed.where("source_file < 'f4'"), landed.where("source_file >= 'f4'")
    for name, parts in {"whole": [landed], "parts": [early, late], "again": [late, early, late, landed]}.items():
        for part in parts:
            merge_files(part, str(tmp_path / name))
        assert found(spark, str(tmp_path / name)) == expected(landed)


def test_a_stopped_merge_changes_nothing(spark, landed, tmp_path, monkeypatch):
    target, early = str(tmp_path / "flights"), landed.where("source_file < 'f4'")
    with pytest.raises(ValueError):
        merged_records(spark, target)
    merge_files(early, target)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sink, "commit", lambda *_: (_ for _ in ()).throw(InterruptedError))
        merge_files(landed, target)
    assert found(spark, target) == expected(early)
    merge_files(landed, target)
    assert found(spark, target) == expected(landed)


def test_a_file_landed_anew_replaces_its_records(spark, landed, tmp_path):
    target = str(tmp_path / "flights")
    merge_files(landed, target)
    corrected = landed.where("source_file = 'f1' and Origin = 'A'")
    merge_files(corrected, target)
    assert found(spark, target) == expected(landed.where("source_file != 'f1'").unionAll(corrected))
