"""Session-level helpers: the shared checkpoint folder and reliable materialization."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
RESULTS_CONF = "tarmac.results.dir"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
# The JVM interprets methods of more bytes than this instead of compiling them.
COMPILED_METHOD_BYTES = 8000
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Most tasks that look up the files of one read; Spark would start one for each of up to 10,000 files.
LISTING_TASKS = 64


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder). A
    private folder is made only when the session runs in local mode and names
    none, since on a cluster a machine-local folder would not be shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        # The setting cannot change on a running session; the context's
        # checkpoint folder carries the private choice instead.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-checkpoints-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/tarmac/{purpose}/{uuid.uuid4().hex}"


def results_root(spark: SparkSession) -> str:
    """Where jobs persist their result tables unless told otherwise."""
    root = spark.conf.get(RESULTS_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/tarmac/results"


def temporary_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name as from `scratch_path`; what is written there is removed when the Python process ends."""
    path = scratch_path(spark, purpose)
    atexit.register(_remove, spark, path)
    return path


def compile_wide_rows(spark: SparkSession) -> None:
    """Have Spark split up generated code that the JVM would not compile, as its documentation advises.

    Typing, scaling or grouping by all fields of a record makes methods of that size, and
    interpreted they take several times as long. A limit that the session sets is kept.
    """
    if spark.conf.get(METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(METHOD_LIMIT_CONF, COMPILED_METHOD_BYTES)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Have Spark look up thousands of files in a few tasks. A number that the session sets is kept."""
    if spark.conf.get(LISTING_CONF, None) is None:
        spark.conf.set(LISTING_CONF, LISTING_TASKS)


def stored(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write `df` once as Parquet in the shared checkpoint folder and read it back.

    Used where several passes read one table, or where it holds a random draw:
    a lost executor then re-reads the written rows instead of recomputing them,
    and each pass reads only the columns it needs. The folder is removed when
    the Python process ends.
    """
    compile_wide_rows(df.sparkSession)
    path = temporary_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process made, unless Spark has already stopped."""
    context = spark.sparkContext
    if context._jsc is None:
        return
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def keep(df: DataFrame) -> DataFrame:
    """Cache a table that several actions read; lost blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
