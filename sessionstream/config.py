"""Spark session settings and the shared folder that jobs write their work into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock (window ids and days are UTC),
# adaptive execution for runtime coalescing, skew splitting and broadcast choice.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "sessionstream",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # The session tables hold one folder per shard and day. Listing them with one
    # task per folder (up to 10,000) costs more than reading small partitions;
    # a few tasks per core list them in a fraction of the time.
    listing = min(10_000, 2 * spark.sparkContext.defaultParallelism)
    if not (extra and "spark.sql.sources.parallelPartitionDiscovery.parallelism" in extra):
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(listing))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local-mode session
    without the setting gets a fresh private folder, which is then also used as
    the checkpoint folder so ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sessionstream-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables read more than once, and for results
    that are written over the files they were computed from.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder unless it is there, so that a stream can start to read it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(at)


def path_exists(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is missing."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(at)] if files.exists(at) else []


def place(rows: DataFrame, folder: str, name: str) -> None:
    """Write ``folder/name`` so that readers see all of it or nothing; one that is there stays as it is."""
    spark = rows.sparkSession
    if path_exists(spark, f"{folder}/{name}"):
        return
    written = f"{folder}/_new/{uuid.uuid4().hex}"
    rows.write.parquet(written)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.rename(path(written), path(f"{folder}/{name}")):
        raise OSError(f"cannot move {written} to {folder}/{name}")
