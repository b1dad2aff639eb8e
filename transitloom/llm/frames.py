"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from transitloom.session import work_dir


def numbered(df: DataFrame, *columns: str) -> tuple[DataFrame, list[str]]:
    """df with its columns named c0, c1 and so on, and the new names of the given ones.

    An operator can then add columns of its own, whatever names df has.
    """
    names = [f"c{k}" for k in range(len(df.columns))]
    return df.toDF(*names), [names[df.columns.index(c)] for c in columns]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write df as Parquet to a new folder in the shared work folder, and read it back.

    Later reads neither repeat the work nor depend on an executor's disk.
    """
    spark: SparkSession = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: The archive sent for each application; executors that start later fetch it too, so it stays until Python ends.
_SENT: dict[str, tempfile.TemporaryDirectory] = {}


def send_package(spark: SparkSession) -> None:
    """Send this library to the executors' Python workers, once for each Spark application.

    Jobs call it, so that they also run where the library is installed on the driver alone.
    """
    context = spark.sparkContext
    if context.applicationId not in _SENT:
        package = Path(__file__).resolve().parents[1]
        folder = tempfile.TemporaryDirectory(prefix="package-")
        context.addPyFile(shutil.make_archive(f"{folder.name}/{package.name}", "zip", package.parent, package.name))
        _SENT[context.applicationId] = folder
