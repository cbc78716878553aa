"""Session helpers shared by the jobs.

All wall-clock timestamps in the inputs are naive.  The jobs pin the session
time zone to UTC so that casting them to Spark's ``timestamp`` type keeps the
wall-clock value unchanged, whatever zone the cluster runs in.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> SparkSession:
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str = "local[*]", app: str = "tidemark",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs and tests.

    On a cluster, use the session the platform provides; the jobs only need
    AQE and a UTC session zone, which they set themselves where missing.
    The encoder's NumPy kernels run in every Python worker at once, so BLAS
    is held to one thread per worker (set the same two executor variables on
    a cluster).
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only a
    local run may leave it unset: it gets a fresh folder under the system temp
    dir, registered with the context so that ``checkpoint()`` works.  On a
    cluster executors couldn't share such a folder, so there it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        path = os.path.join("/tmp", f"tidemark-ckpt-{uuid.uuid4().hex[:12]}")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to a new folder under the checkpoint root and read back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for intermediate tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tidemark/{name}-{uuid.uuid4().hex[:12]}"
