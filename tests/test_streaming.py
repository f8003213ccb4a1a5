import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tarmac.operators.cleaning import clean_flights
from tarmac.schema import RECORD_NAMES
from tarmac.sources.sink import read_results
from tarmac.streaming import jobs


def _record(carrier, origin, delay):
    values = dict.fromkeys(RECORD_NAMES, "NA")
    values.update(
        Year="2008", Month="1", DayofMonth="3", DayOfWeek="4", DepTime="905", CRSDepTime="900", CRSArrTime="1030",
        UniqueCarrier=carrier, FlightNum="12", CRSElapsedTime="90", ArrDelay=str(delay), DepDelay="5",
        Origin=origin, Dest="A0", Distance="450", TaxiOut="12",
    )
    return values


def _land(folder, i, records, when):
    # Made-up landed file; its modification time is when it landed.
    pdf = pd.DataFrame(records)
    pdf.insert(0, "landed_at", pd.Timestamp(when, tz="UTC"))
    pdf.insert(0, "source_file", f"landing/f{i}.csv")
    path = os.path.join(folder, f"f{i}.parquet")
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us")
    stamp = pd.Timestamp(when, tz="UTC").timestamp()
    os.utime(path, (stamp, stamp))


def test_ingest_survives_restart_without_loss_or_repeat(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(landing, 0, [_record("C1", "A1", 5), _record("C1", "A1", 5), _record("NA", "A1", 5)], "2008-02-01")
    _land(landing, 1, [_record("C2", "A2", 7)], "2008-03-01")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_to_end(jobs.clean_ingest(spark, landing, out, ckpt, files_per_batch=1))
    _land(landing, 2, [_record("C3", "A3", 9)], "2008-04-01")
    jobs.run_to_end(jobs.clean_ingest(spark, landing, out, ckpt, files_per_batch=1))
    got = sorted((r.source_file, r.UniqueCarrier) for r in spark.read.parquet(out).collect())
    assert got == [("landing/f0.csv", "C1"), ("landing/f0.csv", "C1"), ("landing/f1.csv", "C2"), ("landing/f2.csv", "C3")]


def test_category_counts_stream_matches_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(landing, 0, [_record("C1", "A1", 5), _record("C2", "A1", 5)], "2008-02-01")
    _land(landing, 1, [_record("C2", "A2", 7), _record("C2", "A2", 7)], "2008-03-01")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = jobs.category_frequencies(spark, landing, out, ckpt, files_per_batch=1)
    while not first.recentProgress and first.isActive:
        time.sleep(0.1)
    first.stop()
    jobs.run_to_end(jobs.category_frequencies(spark, landing, out, ckpt, files_per_batch=1))
    got = {(r["column"], r["value"]): (r["n"], r["cat_index"]) for r in read_results(spark, out).collect()}
    assert got[("UniqueCarrier", "C2")] == (3, 0.0)
    assert got[("UniqueCarrier", "C1")] == (1, 1.0)
    assert got[("Origin", "A1")] == (2, 0.0) and got[("Origin", "A2")] == (2, 1.0)
    batch = clean_flights(spark.read.parquet(landing)).count()
    assert sum(n for (c, _), (n, _) in got.items() if c == "Dest") == batch


def test_files_dated_long_before_others_are_ingested(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, when in enumerate(("2008-04-01", "2008-02-01", "2008-03-28")):
        _land(landing, i, [_record(f"C{i}", "A1", 5)], when)
        jobs.run_to_end(jobs.clean_ingest(spark, landing, out, ckpt))
    assert sorted(r.UniqueCarrier for r in spark.read.parquet(out).collect()) == ["C0", "C1", "C2"]


def test_many_small_files_share_a_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for i in range(20):
        _land(landing, i, [_record("C1", "A1", i)], "2008-02-01")
    query = jobs.category_frequencies(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    jobs.run_to_end(query)
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [20]
    assert {r["n"] for r in read_results(spark, str(tmp_path / "out")).collect()} == {20}
