"""Timetables as a viewer loads them: one file for each group, holding a single JSON array of its entries.

Entries become JSON text in parallel. The lines of a group then go to the one
task that writes its file, as a file has one writer: it sorts them, on disk if
they are many, and passes them on one by one, so no group is ever held in
memory. Every entry has its own line, so the files can also be read back in
parallel.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from transitloom.sources.documents import CALL_TYPE, TIMETABLE_ENTRY_SCHEMA

# Files are named for their group, with signs escaped as in a web address.
PREFIX, SUFFIX = "timetable-", ".json"


def write_array_files(entries: DataFrame, folder: str, group_column: str) -> None:
    """Write ``timetable-<group>.json`` to ``folder`` for each group, replacing what the folder held.

    ``entries`` needs the group, ``trip_id`` and ``stops``. Entries without a
    group or a trip id are not written; a null ``stops`` list is written as an
    empty one, null stops and times as null. An existing folder is emptied
    first, so readers that must never find it half written need a new folder
    each time.
    """
    spark = entries.sparkSession
    stops = F.coalesce(F.col("stops"), F.array().cast(T.ArrayType(CALL_TYPE))).alias("stops")
    text = F.to_json(F.struct("trip_id", stops), {"ignoreNullFields": "false"})
    lines = entries.where(F.col(group_column).isNotNull() & F.col("trip_id").isNotNull()).select(
        F.concat(F.lit(PREFIX), F.url_encode(F.col(group_column))).alias("file"), text.alias("text")
    )
    by_file = Window.partitionBy("file").orderBy("text")
    placed = lines.withColumn("place", F.row_number().over(by_file)).withColumn("last", F.lead("text").over(by_file).isNull())
    opened = F.when(F.col("place") == 1, "[").otherwise(",")
    value = F.concat(opened, "text", F.when(F.col("last"), "]").otherwise(""))
    (
        placed.select("file", "place", value.alias("value"))
        .sortWithinPartitions("file", "place")
        .select("file", "value")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .partitionBy("file")
        .text(folder)
    )
    _name_files(spark, folder)


def _name_files(spark: SparkSession, folder: str) -> None:
    """Move each group's file out of the folder that Spark wrote it to, under the group's name."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    top = path(folder)
    files = top.getFileSystem(spark._jsc.hadoopConfiguration())
    for group in files.listStatus(top):
        if not group.isDirectory():
            continue
        made = group.getPath()
        parts = [f.getPath() for f in files.listStatus(made)]
        name = unquote(made.getName().removeprefix("file="))  # Spark escapes the value once more
        if len(parts) != 1 or not files.rename(parts[0], path(top, name + SUFFIX)):
            raise RuntimeError(f"{made} should hold one file that can be renamed")
        files.delete(made, False)


def read_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of files that ``write_array_files`` wrote: ``grp, trip_id, stops``."""
    lines = spark.read.text(folder, pathGlobFilter=f"{PREFIX}*{SUFFIX}").select("value", F.col("_metadata.file_name").alias("file"))
    name = F.substring(F.col("file"), len(PREFIX) + 1, F.length("file") - len(PREFIX + SUFFIX))
    entry = F.from_json(F.regexp_replace("value", r"^[\[,]|\]$", ""), TIMETABLE_ENTRY_SCHEMA)
    # Spark gives file names as in a web address, so the group is escaped twice
    return lines.select(F.url_decode(F.url_decode(name)).alias("grp"), entry.alias("e")).select("grp", "e.trip_id", "e.stops")
