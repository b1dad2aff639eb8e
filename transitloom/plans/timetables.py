"""Timetable extraction: a service day's ordered, named timetables.

One lazy plan per extraction and one action at the sink: the day's services
and trips are semi joins, the calls of all chosen trips are fetched with one
join, and the per-trip lists are built by one aggregation keyed on the trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions import sequence_number
from transitloom.operators.selection import (
    active_services,
    active_trips,
    active_trips_calling_at,
    route_trips,
    trips_calling_at,
)
from transitloom.operators.timetable import by_trip, nest_timetables, resolve_stops, stop_names
from transitloom.sources.feed import Feed

CALL_COLUMNS = ("trip_id", "stop_sequence", "stop_id", "departure_time")


def _named_calls(feed: Feed, chosen: DataFrame, network: str) -> DataFrame:
    """Calls of the chosen trips, named through ``network``'s aliases."""
    return _named(feed, by_trip(feed.stop_times.select(*CALL_COLUMNS)).join(chosen, "trip_id"), network)


def _named(feed: Feed, calls: DataFrame, network: str) -> DataFrame:
    named = resolve_stops(calls, stop_names(feed.stop_aliases, network))
    return named.withColumn("seq", sequence_number("stop_sequence"))


def trip_timetables(feed: Feed, trip_ids: Iterable[str], network: str = "bus") -> DataFrame:
    """Timetables of the given trips, on whatever day or route they run: ``trip_id, stops``.

    Only the stop times are asked, so a trip that the trips table lacks is
    found too. The ids reach the scan as a pushed filter.
    """
    calls = feed.stop_times.select(*CALL_COLUMNS).where(F.col("trip_id").isin(list(trip_ids)))
    return nest_timetables(_named(feed, calls, network), ["trip_id"]).select("trip_id", "stops")


def route_timetables(feed: Feed, day: str, route_ids: Iterable[str], network: str = "bus") -> DataFrame:
    """Timetables of the day for every trip of the given routes.

    Columns: ``route_id, trip_id, stops`` where ``stops`` lists the trip's
    named calls in order as ``(stop, time)``, the departure text unchanged.
    Trips without a named call are absent.
    """
    chosen = route_trips(active_trips(feed.trips, active_services(feed.calendar_dates, day)), route_ids)
    nested = nest_timetables(_named_calls(feed, chosen, network), ["route_id", "trip_id"])
    return nested.select("route_id", "trip_id", "stops")


def station_timetables(feed: Feed, day: str, station_ids: Iterable[str], network: str = "train") -> DataFrame:
    """Timetables of the day for every trip calling at a station's ids.

    A trip qualifies when any of its calls, on any day, is at one of
    ``station_ids`` and its service runs that day; no route or mode is
    checked. All of the trip's named calls are returned, not only the
    station. Columns: ``trip_id, stops``.
    """
    active = active_trips(feed.trips, active_services(feed.calendar_dates, day))
    chosen = active_trips_calling_at(trips_calling_at(feed.stop_times, station_ids), active)
    nested = nest_timetables(_named_calls(feed, chosen, network), ["trip_id"])
    return nested.select("trip_id", "stops")


def all_trip_timetables(feed: Feed, day: str, network: str = "bus") -> DataFrame:
    """Timetables of every trip running on ``day``, named in ``network``.

    Columns: ``route_id, trip_id, n_calls, stops``; trips with a null route
    are included.
    """
    chosen = active_trips(feed.trips, active_services(feed.calendar_dates, day)).select("trip_id", "route_id")
    nested = nest_timetables(_named_calls(feed, chosen, network), ["route_id", "trip_id"])
    return nested.select("route_id", "trip_id", F.col("n_calls").cast("int"), "stops")


def daily_extract(
    feed: Feed,
    day: str,
    route_ids: Iterable[str],
    station_ids: Iterable[str],
    bus_network: str = "bus",
    train_network: str = "train",
    trains_group: str = "trains",
) -> DataFrame:
    """The day's bus route timetables and station timetables, as groups.

    Columns: ``group, network, trip_id, stops``. Each route forms a group
    named by its route id; the station's trips form ``trains_group``. A trip
    picked by both rules appears in both groups.
    """
    buses = route_timetables(feed, day, route_ids, bus_network).select(
        F.col("route_id").alias("group"), F.lit(bus_network).alias("network"), "trip_id", "stops"
    )
    trains = station_timetables(feed, day, station_ids, train_network).select(
        F.lit(trains_group).alias("group"), F.lit(train_network).alias("network"), "trip_id", "stops"
    )
    return buses.unionByName(trains)
