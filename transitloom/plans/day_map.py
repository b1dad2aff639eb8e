"""From the feed to the moving map: a service day's timetables, positions and diagram points.

The day's timetables are written once; positions and diagram points are both
computed from them, and each row keeps the line of its bus.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators import diagram, trajectory
from transitloom.plans.timetables import daily_extract
from transitloom.sources.feed import Feed


def write_day_map(
    spark: SparkSession,
    feed: Feed,
    stop_axes: DataFrame,
    diagram_slots: DataFrame,
    target: str,
    day: str,
    route_ids: Iterable[str],
    station_ids: Iterable[str],
    grid: tuple[int, int, int],
    rules: trajectory.DirectionRules,
    bus_network: str = "bus",
    train_network: str = "train",
) -> None:
    """Write ``timetables``, ``positions`` and ``diagram_points`` under ``target``, replacing those of an earlier run.

    ``grid`` is the first and last instant and the step, in service-day
    seconds. ``type`` is the route of a bus and null for a train.
    """
    tables = daily_extract(feed, day, route_ids, station_ids, bus_network, train_network)
    line = F.when(F.col("network") == F.lit(bus_network), F.col("group"))
    tables.select("network", "trip_id", line.alias("type"), "stops").write.mode("overwrite").parquet(f"{target}/timetables")

    entries = spark.read.parquet(f"{target}/timetables")
    lines = entries.select("network", "trip_id", "type")
    calls = trajectory.entry_calls(entries)
    under_way = trajectory.on_grid(trajectory.segment_windows(calls), *grid)
    positions = trajectory.interpolate_positions(under_way, stop_axes, rules)
    _tagged(positions, lines).write.mode("overwrite").parquet(f"{target}/positions")

    start, end, _ = grid
    points = diagram.diagram_points(trajectory.usable_calls(calls), diagram_slots, start, end, train_network, bus_network)
    _tagged(diagram.in_time_window(points, start, end), lines).write.mode("overwrite").parquet(f"{target}/diagram_points")


def _tagged(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of trips with their line, after the trip's key."""
    rest = [c for c in rows.columns if c not in trajectory.TRIP_KEY]
    return rows.join(lines, trajectory.TRIP_KEY).select(*trajectory.TRIP_KEY, "type", *rest)
