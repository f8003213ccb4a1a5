"""Landed on-time records: reading the raw tables and typing their text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import parse_field
from tarmac.schema import LANDING_COLUMNS, RECORD_FIELDS, RECORD_NAMES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, e.g. `ontime` or `ontime_eval`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def type_records(raw: DataFrame) -> DataFrame:
    """Type the 29 text fields by the fixed schema, field by field.

    An integer field takes the value of a sign-and-digits text within the
    32-bit range; ArrDelay takes a decimal number or NaN; text fields are
    kept exactly. Anything else becomes null and the row stays. Landing
    columns present in the input are carried in front.
    """
    carried = [c for c in LANDING_COLUMNS if c in raw.columns]
    typed = [parse_field(F.col(name), kind).alias(name) for name, kind in RECORD_FIELDS]
    return raw.select(*carried, *typed)


def resent_files(records: DataFrame) -> DataFrame:
    """Per landed file, how many of its records another file had sent before.

    Two records are the same when all 29 fields are equal as text, null only to
    null. They are compared by a 128-bit digest, so only short keys are shuffled.
    A repeat inside one file doesn't count as resent, nor does the first sending, and
    a file's records can have landed at several times.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*RECORD_NAMES))))
    copies = records.groupBy("source_file", digest.alias("record"), "landed_at").agg(F.count(F.lit(1)).alias("n"))
    # The earliest sending is compared with the other files' sendings, which the first of another file decides.
    whole = Window.partitionBy("record")
    copies = copies.withColumn("first", F.min(F.struct("landed_at", "source_file")).over(whole))
    elsewhere = F.col("first.source_file") != F.col("source_file")
    others = F.when(elsewhere, F.col("first.landed_at")).otherwise(F.min(F.when(elsewhere, F.col("landed_at"))).over(whole))
    per_record = copies.withColumn("resent", F.when(others < F.col("landed_at"), F.col("n")).otherwise(0)).groupBy("source_file", "record").agg(
        F.sum("n").alias("n"), F.sum("resent").alias("resent")
    )
    per_file = per_record.groupBy("source_file").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_records"), F.sum("resent").alias("resent_records")
    )
    return per_file.withColumn("resent_share", F.col("resent_records") / F.col("records"))
