"""Which services and trips run, and which trips to extract.

Semi joins and distinct id sets replace collected id lists: nothing is
brought to the driver, and Catalyst plans every set as a join. Sides whose
size depends on the feed are left to adaptive execution, which broadcasts
them only after measuring them at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions import is_valid_day

# First and last day of the service period covered by the feed's calendar.
DEFAULT_PERIOD = ("20261201", "20270228")


def active_services(calendar_dates: DataFrame, day: str) -> DataFrame:
    """Service ids with any calendar row for ``day`` (``yyyyMMdd`` text).

    The exception type is not read: a removal row also activates its service. Malformed
    dates never equal the day, and repeated rows count once.
    """
    return (
        calendar_dates.where((F.col("date") == F.lit(day)) & F.col("service_id").isNotNull())
        .select("service_id")
        .distinct()
    )


def active_trips(trips: DataFrame, services: DataFrame) -> DataFrame:
    """One row per trip whose service is in ``services``: trip, route, service.

    Repeated trips rows are copies of one another, so a distinct over the
    three columns leaves one row per trip. A null service id matches nothing.
    """
    return (
        trips.select("trip_id", "route_id", "service_id")
        .where(F.col("trip_id").isNotNull())
        .join(services, "service_id", "left_semi")
        .distinct()
    )


def route_trips(active: DataFrame, route_ids: Iterable[str]) -> DataFrame:
    """The active trips of the given routes: ``route_id, trip_id``."""
    return active.where(F.col("route_id").isin(list(route_ids))).select("route_id", "trip_id")


def trips_calling_at(stop_times: DataFrame, stop_ids: Iterable[str]) -> DataFrame:
    """Distinct trip ids with a call at any of ``stop_ids``, on any day.

    Ids compare as exact text, so a padded id does not match. The filter is
    a literal ``IN`` list and reaches the Parquet scan as a pushed filter.
    """
    return (
        stop_times.where(F.col("stop_id").isin(list(stop_ids)) & F.col("trip_id").isNotNull())
        .select("trip_id")
        .distinct()
    )


def active_trips_calling_at(calling: DataFrame, active: DataFrame) -> DataFrame:
    """Trips both calling at the station and running that day, each once."""
    return calling.select("trip_id").intersect(active.select("trip_id"))


def service_days(calendar_dates: DataFrame, period: tuple[str, str] = DEFAULT_PERIOD) -> DataFrame:
    """Distinct ``(service_id, date)`` pairs for valid days inside ``period``.

    Any calendar row activates its service on that date, as for one day.
    """
    first, last = period
    return (
        calendar_dates.where(
            F.col("service_id").isNotNull()
            & is_valid_day("date")
            & (F.col("date") >= F.lit(first))
            & (F.col("date") <= F.lit(last))
        )
        .select("service_id", "date")
        .distinct()
    )


def service_day_trips(calendar_dates: DataFrame, trips: DataFrame, period: tuple[str, str] = DEFAULT_PERIOD) -> DataFrame:
    """Every ``(date, trip_id)`` that runs in the period, with the trip's route.

    Repeated trips rows are copies, so the trips are made distinct before
    the join; with distinct ``(service_id, date)`` days the output is then
    unique by construction and the much larger joined rows need no
    de-duplication shuffle. The calendar side (services times days) is
    small next to the trips, so adaptive execution broadcasts it after
    measuring it; hot services then cost nothing extra.
    """
    days = service_days(calendar_dates, period)
    trip_rows = trips.select("trip_id", "route_id", "service_id").where(F.col("trip_id").isNotNull()).distinct()
    return trip_rows.join(days, "service_id").select("date", "trip_id", "route_id")
