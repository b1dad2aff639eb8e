"""Journeys with one change at a shared stop, from profiles of the departures that are worth taking.

A journey's first leg ends at the hub and its second begins there. All that a
leg's passengers need to know of the other side is, for each destination, the
earliest arrival when they are ready at some second. Of the departures to a
destination, only those that no later one reaches earlier matter: they form a
staircase, with at most one step for each second of a day, however many
vehicles run. No first leg is joined with all second legs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitloom.functions import service_seconds

# Seconds of the time ranges through which legs find their step.
RANGE_S = 60


def timed_calls(timetables: DataFrame) -> DataFrame:
    """``trip_id, calls``: each entry's calls with a readable time, in order, as ``(stop, t)``."""
    calls = F.transform("stops", lambda c: F.struct(c["stop"].alias("stop"), service_seconds(c["time"]).alias("t")))
    return timetables.select("trip_id", F.filter(calls, lambda c: c["t"].isNotNull()).alias("calls"))


def _at(hub: str, calls: Column, first: Column, n: Column) -> Column:
    """The times at the hub among n calls from the first one on."""
    return F.transform(F.filter(F.slice(calls, first, n), lambda c: c["stop"] == F.lit(hub)), lambda c: c["t"])


def legs_to(timetables: DataFrame, hub: str) -> DataFrame:
    """``trip_id, stop, left, reached``: from each call, the earliest time at which its trip is at the hub later on."""

    def leg(call: Column, place: Column) -> Column:
        later = _at(hub, F.col("calls"), place + 2, F.size("calls"))
        return F.struct(call["stop"].alias("stop"), call["t"].alias("left"), F.array_min(F.filter(later, lambda t: t >= call["t"])).alias("reached"))

    legs = timed_calls(timetables).select("trip_id", F.explode(F.transform("calls", leg)).alias("l")).select("trip_id", "l.*")
    return legs.where((F.col("stop") != F.lit(hub)) & F.col("reached").isNotNull())


def legs_from(timetables: DataFrame, hub: str) -> DataFrame:
    """``trip_id, stop, left, reached``: to each call, the latest time at which its trip was at the hub before."""

    def leg(call: Column, place: Column) -> Column:
        earlier = _at(hub, F.col("calls"), F.lit(1), place)
        return F.struct(call["stop"].alias("stop"), F.array_max(F.filter(earlier, lambda t: t <= call["t"])).alias("left"), call["t"].alias("reached"))

    legs = timed_calls(timetables).select("trip_id", F.explode(F.transform("calls", leg)).alias("l")).select("trip_id", "l.*")
    return legs.where((F.col("stop") != F.lit(hub)) & F.col("left").isNotNull())


def arrival_profile(legs: DataFrame) -> DataFrame:
    """For each stop, the departures that no later one beats: ``to_stop, after, left, reached``.

    Who is ready after ``after`` and by ``left`` arrives at ``reached`` at the
    earliest. ``after`` is null for a stop's first departure.
    """
    best = legs.groupBy(F.col("stop").alias("to_stop"), "left").agg(F.min("reached").alias("reached"))
    by_stop = Window.partitionBy("to_stop")
    later = by_stop.orderBy(F.col("left").desc()).rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.min("reached").over(later) <= F.col("reached"), F.lit(False))
    steps = best.withColumn("beaten", beaten).where("not beaten").drop("beaten")
    return steps.withColumn("after", F.lag("left").over(by_stop.orderBy("left")))


def linked_travel_times(first: DataFrame, second: DataFrame, hub: str, change_s: int = 120) -> DataFrame:
    """Travel times from each stop of the first timetables to each stop of the second, with a change at ``hub``.

    Both hold ``trip_id, stops``, and each row of ``first`` is a vehicle of its
    own. A change takes ``change_s`` seconds at least and may wait for any
    time. For each vehicle of the first timetables only its shortest journey
    between two stops counts. Columns: ``from_stop, to_stop, n_trains, min_s,
    mean_s``.

    Vehicles that leave and arrive alike count as one, with their number.
    """
    legs = legs_to(first, hub).groupBy("trip_id", F.col("stop").alias("from_stop")).agg(F.array_sort(F.collect_set(F.struct("left", "reached"))).alias("ways"))
    alike = legs.groupBy("from_stop", "ways").agg(F.count("*").alias("n"))
    ready = alike.select("from_stop", "ways", "n", F.explode("ways").alias("w")).select(
        "from_stop", "ways", "n", F.col("w.left").alias("start"), (F.col("w.reached") + change_s).alias("ready")
    )
    profile = arrival_profile(legs_from(second, hub))
    # a step serves whoever is ready within its range of seconds; ranges of one stop don't overlap
    since = F.coalesce(F.col("after") + 1, F.lit(0))
    steps = profile.withColumn("since", since).withColumn(
        "range", F.explode(F.sequence(F.floor(F.col("since") / RANGE_S), F.floor(F.col("left") / RANGE_S)))
    )
    met = ready.withColumn("range", F.floor(F.col("ready") / RANGE_S)).join(steps, "range").where(F.col("ready").between(F.col("since"), F.col("left")))
    shortest = met.groupBy("from_stop", "ways", "n", "to_stop").agg(F.min(F.col("reached") - F.col("start")).alias("s"))
    return shortest.groupBy("from_stop", "to_stop").agg(
        F.sum("n").alias("n_trains"),
        F.min("s").alias("min_s"),
        (F.sum(F.col("s") * F.col("n")) / F.sum("n")).cast("double").alias("mean_s"),
    )
