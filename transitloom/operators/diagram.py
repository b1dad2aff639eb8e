"""Tables behind the time-distance (Marey) diagram.

Columns of the diagram are the slots of ``diagram_slots``: a left side
``A``, one centre stop (null side) and a right side ``B``. Train calls land
on each side that lists their station; bus calls are drawn on both sides,
and the centre stop keeps its single shared slot. A ``side`` column replaces
name suffixes. The slot table is a fixed-size dimension and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SIDES = ("A", "B")


def side_slots(diagram_slots: DataFrame) -> DataFrame:
    """``stop, side, slot, x`` for the two sides, with x = slot / (n - 1)."""
    slots = diagram_slots.select("stop", "side", "slot").distinct()
    n = F.count("*").over(Window.partitionBy())
    return slots.withColumn("x", (F.col("slot") / (n - 1)).cast("double"))


def train_side_points(calls: DataFrame, diagram_slots: DataFrame) -> DataFrame:
    """One row per call and slot row with a side listing the call's stop.

    A station on both sides gives two rows; an unlisted one none; the centre
    row is never used. Adds ``side, slot, x``.
    """
    slots = side_slots(diagram_slots).where(F.col("side").isNotNull())
    return calls.join(F.broadcast(slots), "stop")


def bus_slot_lookup(diagram_slots: DataFrame) -> DataFrame:
    """``stop, side, slot, x`` for both sides: the side's own slot, else the centre's."""
    slots = side_slots(diagram_slots)
    own = slots.where(F.col("side").isNotNull()).withColumn("rank", F.lit(0))
    centre = slots.where(F.col("side").isNull()).drop("side").withColumn(
        "side", F.explode(F.array(*[F.lit(s) for s in SIDES]))
    ).withColumn("rank", F.lit(1))
    both = own.unionByName(centre)
    best = F.min(F.struct("rank", "slot", "x")).alias("b")
    return both.groupBy("stop", "side").agg(best).select("stop", "side", "b.slot", "b.x")


def bus_side_points(calls: DataFrame, diagram_slots: DataFrame) -> DataFrame:
    """Every call twice, on sides A and B, never de-duplicated.

    The slot is the side's own slot for the stop, else the centre slot, else
    null. Adds ``side, slot, x``.
    """
    doubled = calls.withColumn("side", F.explode(F.array(*[F.lit(s) for s in SIDES])))
    return doubled.join(F.broadcast(bus_slot_lookup(diagram_slots)), ["stop", "side"], "left")


def diagram_points(
    calls: DataFrame,
    diagram_slots: DataFrame,
    t0: int,
    t1: int,
    train_network: str = "train",
    bus_network: str = "bus",
) -> DataFrame:
    """Points of both networks with ``y = (time_s - t0) / (t1 - t0)``, unfiltered.

    ``calls`` are the usable calls (a readable ``time_s``).
    """
    trains = train_side_points(calls.where(F.col("network") == F.lit(train_network)), diagram_slots)
    buses = bus_side_points(calls.where(F.col("network") == F.lit(bus_network)), diagram_slots)
    points = trains.unionByName(buses)
    y = ((F.col("time_s") - F.lit(t0)) / F.lit(t1 - t0)).cast("double")
    return points.select(
        "network", "trip_id", "side", "call_idx", "stop", F.col("slot").cast("int"), "time_s", "x", y.alias("y")
    )


def in_time_window(points: DataFrame, t0: int, t1: int) -> DataFrame:
    """Rows with ``t0 <= time_s <= t1``, both ends included."""
    return points.where(F.col("time_s").between(t0, t1))


def trip_paths(points: DataFrame) -> DataFrame:
    """The ``(x, y)`` polyline of each trip on each side, in call order."""
    element = F.struct(F.col("call_idx"), F.col("x"), F.col("y"))
    grouped = points.groupBy("network", "trip_id", "side").agg(F.sort_array(F.collect_list(element)).alias("pts"))
    return grouped.select(
        "network",
        "trip_id",
        "side",
        F.size("pts").cast("int").alias("n_points"),
        F.transform("pts", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("path"),
    )


def route_axes(calls: DataFrame) -> DataFrame:
    """Each route's line of stops, worked out from its own trips: ``route_id, stop, position`` from 0.

    ``calls`` hold ``route_id, trip_id, call_idx, stop``. A trip's pattern
    lists its stops, each at its first place only. The route takes the pattern
    that most of its trips have, on a tie the longest, then the smallest.
    """
    ordered = F.sort_array(F.collect_list(F.struct("call_idx", "stop")))
    patterns = calls.groupBy("route_id", "trip_id").agg(F.array_distinct(F.transform(ordered, lambda c: c["stop"])).alias("pattern"))
    counted = patterns.groupBy("route_id", "pattern").agg(F.count("*").alias("n"))
    best = counted.groupBy("route_id").agg(F.min(F.struct((-F.col("n")).alias("n"), (-F.size("pattern")).alias("length"), "pattern")).alias("best"))
    return best.select("route_id", F.posexplode("best.pattern").alias("position", "stop")).select("route_id", "stop", "position")


def route_points(calls: DataFrame, axes: DataFrame, t0: int, t1: int) -> DataFrame:
    """Every call from ``t0`` to ``t1`` as a point of its route's time-distance diagram.

    ``x`` runs from 0 to 1 along the route's line of stops and is null for
    stops off it; ``y`` runs from 0 to 1 through the time window.
    """
    last = F.max("position").over(Window.partitionBy("route_id"))
    places = axes.select("route_id", "stop", F.when(last == 0, 0.5).otherwise(F.try_divide("position", last)).cast("double").alias("x"))
    shown = calls.where(F.col("time_s").between(t0, t1))
    y = ((F.col("time_s") - t0) / F.lit(t1 - t0)).cast("double")
    return shown.join(places, ["route_id", "stop"], "left").select("route_id", "trip_id", "call_idx", "stop", "time_s", "x", y.alias("y"))
