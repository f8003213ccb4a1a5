"""Incremental jobs over landed record files, as Structured Streaming queries.

Landed files are read as a file stream in modification-time order (the time
a file landed). Every job keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off and no file is lost or read twice:

- row-by-row jobs (cleaning, scoring, outlier flags) append to a Parquet
  file sink, whose own commit log makes every micro-batch appear exactly once;
- aggregating jobs (per-date error, category frequencies) keep their counts in
  Spark's state store and write the complete, small result of each
  micro-batch as a new committed version of a result table.

Models are fitted once, before a stream starts, and applied as frozen
literals and broadcast dictionaries. `plans.scoring.saved_model` keeps one on
storage, so a restarted stream goes on with the model it began with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.cleaning import clean_flights
from tarmac.plans.scoring import FrozenModel
from tarmac.schema import CATEGORY_COLUMNS, LABEL, RECORD_NAMES
from tarmac.session import compile_wide_rows, list_in_few_tasks
from tarmac.sources.sink import write_results

LANDING = ("source_file", "landed_at")


def landed_schema() -> T.StructType:
    """Landing metadata and the 29 record fields as text, as files land."""
    fields = [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    fields += [T.StructField(n, T.StringType()) for n in RECORD_NAMES]
    return T.StructType(fields)


# Most bytes of landed files in one micro-batch, unless it is bounded by a number of files.
BATCH_BYTES = 1 << 30


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed Parquet record files as a stream, oldest first.

    A micro-batch takes files up to a total size, since each one has a fixed cost:
    thousands of small files are then read in a few batches. `files_per_batch` bounds
    their number instead. It may differ from one restart to the next.
    A file counts however old its date is: copies keep the date of the original.
    """
    compile_wide_rows(spark)
    list_in_few_tasks(spark)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(landed_schema())
        .option(*limit)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def _append(df: DataFrame, output_dir: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(output_dir)


def clean_ingest(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append every landed record, cleaned, with its source_file and landed_at.

    Late rows and resent files are ordinary rows: nothing is dropped for lateness.
    """
    cleaned = clean_flights(landed_stream(spark, landing_dir, files_per_batch), keep=LANDING)
    return _append(cleaned, output_dir, checkpoint, once)


SCORED_COLUMNS = ["source_file", "landed_at", "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", LABEL]


def batch_scoring(spark: SparkSession, model: FrozenModel, landing_dir: str, output_dir: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append each landed record, cleaned and scored by the frozen linear model."""
    cleaned = clean_flights(landed_stream(spark, landing_dir, files_per_batch), keep=LANDING)
    scored = model.predict(cleaned).select(*SCORED_COLUMNS, "prediction")
    return _append(scored, output_dir, checkpoint, once)


FLAG_COLUMNS = ["source_file", "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "score", "is_outlier"]


def outlier_flags(spark: SparkSession, model: FrozenModel, landing_dir: str, output_dir: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append each landed record, cleaned, with its frozen outlier score and flag."""
    cleaned = clean_flights(landed_stream(spark, landing_dir, files_per_batch), keep=LANDING)
    return _append(model.flag(cleaned).select(*FLAG_COLUMNS), output_dir, checkpoint, once)


def flight_date() -> F.Column:
    return F.try_to_date(F.concat_ws("-", F.col("Year"), F.col("Month"), F.col("DayofMonth")), "y-M-d")


def _complete_versions(df: DataFrame, output_dir: str, checkpoint: str, once: bool, finish) -> StreamingQuery:
    """Run an aggregation in complete mode, committing each batch's result as a new version."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_results(finish(batch), output_dir)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(commit)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def prediction_error_by_date(spark: SparkSession, model: FrozenModel, landing_dir: str, output_dir: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Per flight date: rows and squared-error sum of the frozen model, updated as files land.

    No watermark: a row updates its own date however late it lands; the
    state holds one small row per date.
    """
    cleaned = clean_flights(landed_stream(spark, landing_dir, files_per_batch), keep=LANDING)
    err = F.col(LABEL) - F.col("prediction")
    per_date = model.predict(cleaned).groupBy(flight_date().alias("flight_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("flight_date", "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))

    return _complete_versions(per_date, output_dir, checkpoint, once, finish)


def category_frequencies(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Per category column and value: cleaned rows so far and the value's dictionary position."""
    cleaned = clean_flights(landed_stream(spark, landing_dir, files_per_batch))
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])
    counts = (
        cleaned.select(F.explode(pairs).alias("p"))
        .select("p.column", "p.value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
        return batch.withColumn("cat_index", (F.row_number().over(order) - 1).cast("double"))

    return _complete_versions(counts, output_dir, checkpoint, once, finish)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

