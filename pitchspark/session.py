"""Spark session settings for the jobs, and the shared work folder.

On a cluster the session comes from ``spark-submit``; ``build_session`` only
fills in what is unset.  Jobs that write (stores, stream checkpoints) put
their files under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on; applied only where the session leaves them unset.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Whole pitches that one task sorts at a time, and the part of a file that one task reads
# where it sorts what it reads: a few hundred MB in memory.
ROWS_PER_TASK = 250_000
SORTED_READ_BYTES = 4 << 20


def build_session(app_name: str = "pitchspark", master: str | None = None, **conf) -> SparkSession:
    """A session with the job settings; explicit ``conf`` wins over them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  A local-mode session without one (a
    single machine, so its temporary area is shared by all its tasks) gets a
    new temporary folder, which is then recorded in the session; on a cluster
    the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="pitchspark-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once to a new folder under the shared folder and read it back.

    Cuts the lineage of a small table that several branches of a plan read,
    so the input behind it is scanned once rather than once per branch.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def deal(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Rows dealt out by ``keys`` to as many tasks as their number asks for.

    A task's share, and so the memory it needs, stays the same however long the table is.
    ``rows``, if given, is taken for their number.
    """
    tasks = max((df.count() if rows is None else rows) // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


@contextmanager
def short_reads(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks read small parts of files, for writes that sort each part as it is."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(SORTED_READ_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)
