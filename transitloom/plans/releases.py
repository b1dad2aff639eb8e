"""Releases of published timetables: readers always see one complete day, whatever happens to a write.

A place holds two things. ``releases/<id>/`` are the documents of one release,
in a folder of its own that is never written again. ``log/`` is a small table
with one row for each finished release. A release is written in full first; its
row, a single file that appears at once, then makes it the current one with all
its groups. A write that fails leaves no row, so nothing reads what it left
behind. Earlier releases stay, so whoever reads one can finish; remove their
folders when no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from transitloom.sources.documents import read_timetable_documents, write_timetable_documents

LOG_SCHEMA = "version long, release string, day string, groups array<string>"


def _log(spark: SparkSession, place: str) -> DataFrame | None:
    """The finished releases of a place, or None if it has none."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{place.rstrip('/')}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_release(spark: SparkSession, place: str):
    """The log's row of the release that readers see, or None. Of two that were finished at once, one wins for all."""
    log = _log(spark, place)
    return None if log is None else log.orderBy(F.desc("version"), F.desc("release")).first()


def publish(entries: DataFrame, place: str, day: str, group_column: str = "group") -> str:
    """Write ``entries`` (group, ``trip_id, stops``) as the new release of a place, and return its id."""
    spark, release = entries.sparkSession, uuid.uuid4().hex
    folder = f"{place.rstrip('/')}/releases/{release}"
    write_timetable_documents(entries, folder, group_column)
    groups = [r[0] for r in _documents(spark, folder, group_column).select(group_column).distinct().collect()]
    before = current_release(spark, place)
    row = (before.version + 1 if before else 1, release, day, sorted(groups, key=str))
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{place.rstrip('/')}/log")
    return release


def _documents(spark: SparkSession, folder: str, group_column: str) -> DataFrame:
    return read_timetable_documents(spark, folder, group_column=group_column)


def read_release(spark: SparkSession, place: str, group_column: str = "group") -> DataFrame:
    """The current release's entries: ``day``, the group, ``trip_id, stops``.

    The release is chosen now; the rows stay the same if another one is
    published before they are read. A place without a release has no rows.
    """
    now = current_release(spark, place)
    if now is None or not now.groups:
        return spark.createDataFrame([], f"day string, {group_column} string, trip_id string, stops array<struct<stop:string,time:string>>")
    documents = _documents(spark, f"{place.rstrip('/')}/releases/{now.release}", group_column)
    return documents.select(F.lit(now.day).alias("day"), group_column, "trip_id", "stops")
