"""Result tables that are replaced whole, never seen half-written.

Each write goes to a fresh run folder under the target. Once every file is in
place, an empty file is created whose name is the run's. Creating a file happens
or does not, so a run stopped at any point, this one included, leaves no trace in
what is read, and can be repeated. A reader takes the newest committed run.
Earlier runs stay on storage (nothing the caller points at is deleted) and are
simply no longer read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RUNS = "runs"
COMMITS = "commits"


def write_results(df: DataFrame, target: str, fmt: str = "parquet") -> str:
    """Write `df` as the new result at `target`; returns the committed version."""
    spark = df.sparkSession
    target = target.rstrip("/")
    last = latest_version(spark, target)
    # Runs are numbered on from the last committed one, so no machine's clock decides which is newest.
    number = int(last[0].split("-")[0]) + 1 if last else 0
    version = f"{number:020d}-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).mode("errorifexists").save(f"{target}/{RUNS}/{version}")
    commit(spark, target, version, fmt)
    return version


def commit(spark: SparkSession, target: str, version: str, fmt: str) -> None:
    path, files = _storage(spark, f"{target}/{COMMITS}/{version}.{fmt}")
    if not files.createNewFile(path):
        raise ValueError(f"{path} exists already")


def committed_versions(spark: SparkSession, target: str) -> list[tuple[str, str]]:
    """All committed runs at `target` with their formats, oldest first."""
    path, files = _storage(spark, f"{target.rstrip('/')}/{COMMITS}")
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return sorted(tuple(n.split(".", 1)) for n in names if not n.startswith((".", "_")))


def latest_version(spark: SparkSession, target: str) -> tuple[str, str] | None:
    """The newest committed run at `target` and its format; None where nothing has been committed."""
    return max(committed_versions(spark, target), default=None)


def _storage(spark: SparkSession, path: str):
    """A path and the file system that holds it, as Spark itself reaches them."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(context._jsc.hadoopConfiguration())


def read_results(spark: SparkSession, target: str) -> DataFrame:
    """The newest committed result at `target`."""
    found = latest_version(spark, target)
    if found is None:
        raise ValueError(f"no committed result at {target}")
    version, fmt = found
    return spark.read.format(fmt).load(f"{target.rstrip('/')}/{RUNS}/{version}")
