"""Session settings shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for timestamp rendering,
# adaptive execution for runtime re-planning (coalescing, skew splits,
# broadcast conversion from measured sizes), and ANSI-strict casts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trafficlens",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    This is the folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``). Only a local-mode session without one gets a fresh
    folder of its own; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trafficlens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the checkpoint root for one job's durable state."""
    return os.path.join(checkpoint_root(spark), *parts)


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job``, unique to that run."""
    return job_folder(spark, job, uuid.uuid4().hex)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run, on whatever store it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and continue from it.

    Used where one intermediate result feeds several branches or further
    arrival-order scans: the next steps read the stored columns instead of
    recomputing the lineage, and a lost executor costs a re-read, not a
    recomputation. (A reliable RDD checkpoint would compute the input twice;
    a written table computes it once.)
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
