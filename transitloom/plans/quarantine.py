"""Split stop times into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators.quality import quarantine_stop_times


def write_stop_times_split(stop_times: DataFrame, trips: DataFrame, stops: DataFrame, target: str) -> None:
    """Write every stop time row to one of the two partitions of ``target``.

    ``table=clean`` holds the rows breaking no rule, ``table=quarantine`` the
    others with their ``reason``. One write makes both, so the feed is checked
    once and nothing is cached; writing again replaces them.
    """
    checked = quarantine_stop_times(stop_times, trips, stops)
    table = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(target)


def read_split(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The ``clean`` or the ``quarantine`` table of a split."""
    rows = spark.read.parquet(target).where(F.col("table") == table).drop("table")
    return rows.drop("reason") if table == "clean" else rows
