"""One table of flight records, kept up to date as files land.

A merge writes only the records of the files that it is given, each once for a file,
and commits them as a whole. So its cost follows from what has landed and not from what
is stored. Of a file merged several times, readers take the newest version, which makes
a repeated merge harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import RECORD_NAMES
from tarmac.session import compile_wide_rows
from tarmac.sources.sink import RUNS, committed_versions, write_results


def merge_files(records: DataFrame, target: str) -> None:
    """Merge whole landed files, told apart by `source_file`, into the table at `target`.

    A merge that was stopped leaves the table as it was, and can be repeated.
    """
    compile_wide_rows(records.sparkSession)
    in_file = records.groupBy(*RECORD_NAMES, "source_file").agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"), F.count(F.lit(1)).alias("copies")
    )
    write_results(in_file, target)


def merged_records(spark: SparkSession, target: str) -> DataFrame:
    """Each record of the table at `target` once, with when it landed first and last, in how many files and how often.

    Records are the same when all 29 fields are equal as text, null only to null.
    """
    compile_wide_rows(spark)
    merges = [f"{target.rstrip('/')}/{RUNS}/{version}" for version, _ in committed_versions(spark, target)]
    if not merges:
        raise ValueError(f"no files have been merged at {target}")
    merge = F.regexp_extract("_metadata.file_path", f"/{RUNS}/([^/]+)/[^/]*$", 1)
    rows = spark.read.parquet(*merges).withColumn("merge", merge)
    if len(merges) > 1:
        newest = rows.groupBy("source_file").agg(F.max("merge").alias("merge"))
        rows = rows.join(newest, ["source_file", "merge"], "left_semi")
    return rows.groupBy(*RECORD_NAMES).agg(
        F.min("first_landed_at").alias("first_landed_at"), F.max("last_landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("files"), F.sum("copies").alias("copies"),
    )
