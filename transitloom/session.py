"""Session helpers: a tuned session for local runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "transitloom") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session with the cluster's own settings instead;
    every job here reads only ``spark.checkpoint.dir`` from the session.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TRANSITLOOM_DRIVER_MEMORY", "8g"))
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the session names in ``spark.checkpoint.dir``. Only when
    that setting is unset and the session runs in local mode is a private
    folder created and registered; on a cluster an unset setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="transitloom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the work folder for one job run."""
    return f"{work_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write df as Parquet to a new folder in the shared work folder, and read it back.

    Later reads neither repeat the work nor depend on an executor's disk. Unlike
    a checkpoint, the table has a known size, so that a join with a small one
    broadcasts it and leaves the other side where it lies.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
