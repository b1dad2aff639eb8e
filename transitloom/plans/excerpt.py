"""A small feed cut out of a whole one, complete in itself: every row that a kept row refers to is kept too."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.functions import bitfilter
from transitloom.operators.selection import trips_calling_at
from transitloom.session import work_dir
from transitloom.sources.feed import Feed, read_table

# The id by which each table's rows are counted.
IDS = {"trips": "trip_id", "stop_times": "trip_id", "stops": "stop_id", "routes": "route_id", "calendar_dates": "service_id"}


def _with_parents(stops: DataFrame, ids: DataFrame) -> DataFrame:
    """The stop ids and the stations above them: one round for each level of stations."""
    work_dir(stops.sparkSession)
    found = new = ids.distinct().checkpoint()
    while not new.isEmpty():
        above = stops.join(new, "stop_id", "left_semi").select(F.col("parent_station").alias("stop_id")).where(F.col("stop_id").isNotNull())
        new = above.distinct().join(found, "stop_id", "left_anti").checkpoint()
        found = found.unionByName(new)
    return found


def calls_of(stop_times: DataFrame, trip_ids: DataFrame) -> DataFrame:
    """The stop times of the given trips, each id once.

    In a large feed the trips are too many to be broadcast. A filter of their
    ids then keeps most other stop times from being shuffled and sorted.
    """
    likely = bitfilter.rows_with(stop_times, "trip_id", trip_ids, bitfilter.bits_for(trip_ids.count()))
    return likely.join(trip_ids, "trip_id", "left_semi")


def write_excerpt(spark: SparkSession, feed: Feed, target: str, routes: Iterable[str], station_ids: Iterable[str]) -> None:
    """Write the trips of the routes and those that call at the station, with all they refer to, as feed files.

    Rows stay as they are and repeated ones stay repeated. The files replace
    those of an earlier excerpt.
    """
    calling = trips_calling_at(feed.stop_times, station_ids)
    chosen = feed.trips.where(F.col("route_id").isin(list(routes))).select("trip_id").unionByName(calling).distinct()

    def write(name: str, rows: DataFrame) -> DataFrame:
        # fields keep their white space; quotes within are doubled, as the reader expects them
        options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        rows.write.mode("overwrite").options(**options).csv(f"{target.rstrip('/')}/{name}.txt")
        return read_table(spark, target, name)

    named = lambda rows, column: rows.select(column).where(F.col(column).isNotNull()).distinct()
    trips = write("trips", feed.trips.join(chosen, "trip_id", "left_semi"))
    stop_times = write("stop_times", calls_of(feed.stop_times, named(trips, "trip_id")))
    write("routes", feed.routes.join(named(trips, "route_id"), "route_id", "left_semi"))
    write("calendar_dates", feed.calendar_dates.join(named(trips, "service_id"), "service_id", "left_semi"))
    write("stops", feed.stops.join(_with_parents(feed.stops, named(stop_times, "stop_id")), "stop_id", "left_semi"))


def row_counts(spark: SparkSession, target: str) -> DataFrame:
    """The rows of an excerpt for each table and id: ``tbl, id, n_rows``."""
    counts = [
        read_table(spark, target, name).groupBy(F.col(key).alias("id")).agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("tbl"), "id", "n_rows")
        for name, key in IDS.items()
    ]
    return reduce(DataFrame.unionByName, counts)
