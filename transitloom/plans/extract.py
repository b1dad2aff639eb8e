"""The daily extraction job, from the raw feed to timetable documents.

Reads the feed files by header name (all text), builds the day's route and
station timetables in one plan, and writes one document per group under
``<out>/day=<day>/``. Rerunning a day replaces that day's documents and
leaves other days alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.plans.timetables import daily_extract
from transitloom.sources.documents import read_timetable_documents, write_timetable_documents
from transitloom.sources.feed import read_feed

TRAINS_GROUP = "trains"


def day_folder(out_dir: str, day: str) -> str:
    return f"{out_dir.rstrip('/')}/day={day}"


def run_daily_extract(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    day: str,
    route_ids: Sequence[str],
    station_ids: Sequence[str],
    bus_network: str = "bus",
    train_network: str = "train",
) -> str:
    """Write the day's timetable documents; returns the day's folder."""
    feed = read_feed(spark, feed_dir)
    extract = daily_extract(feed, day, route_ids, station_ids, bus_network, train_network, TRAINS_GROUP)
    target = day_folder(out_dir, day)
    write_timetable_documents(extract, target, "group")
    return target


def load_daily_extract(spark: SparkSession, folder: str, bus_network: str = "bus", train_network: str = "train") -> DataFrame:
    """Read a day's documents back: ``group, network, trip_id, stops``."""
    docs = read_timetable_documents(spark, folder, group_column="group")
    network = F.when(F.col("group") == TRAINS_GROUP, F.lit(train_network)).otherwise(F.lit(bus_network))
    return docs.select("group", network.alias("network"), "trip_id", "stops")
