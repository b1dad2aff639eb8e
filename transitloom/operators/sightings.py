"""Match time-stamped sightings along a line with the scheduled vehicles that are nearest at that very moment.

A vehicle between two stops is a straight line in time and place. Vehicles with
the same line count as one, with their number. Sightings and lines meet by the
minute; minutes with many of either are split into blocks, so a task holds a
bounded number of both. Within a second the lines hardly move: sorted by where
they are halfway through it, only those close to a sighting are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.operators.trajectory import axis_coords, entry_calls, segment_windows

#: Seconds of the ranges in which sightings and lines meet.
RANGE_S = 60
#: Sightings and lines that a block holds, about.
SIGHTINGS, LINES = 100_000, 50_000
#: Comparisons held in memory at once, about.
COMPARED = 1_000_000
#: Smaller distances are rounding errors.
SAME_PLACE = 1e-9
_LINE = ["from_s", "to_s", "since", "until", "start_s", "c_from", "c_to"]


def clock_seconds(ts: str, day_start_h: int = 5) -> Column:
    """Seconds of the service day, with their fraction, at a timestamp; hours before ``day_start_h`` belong to the day before."""
    hour = F.hour(ts) + F.when(F.hour(ts) < day_start_h, 24).otherwise(0)
    return (hour * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)).cast("double")


def vehicle_lines(entries: DataFrame, stop_axes: DataFrame) -> DataFrame:
    """The lines of all vehicles along their axis, with the vehicles that share each: ``n`` and the smallest ``trip_id``.

    ``entries`` are those of one network. Exact repeats are one vehicle; other
    entries are one each, also where they share a trip id. A vehicle is on its
    line from ``since`` on, but after ``start_s``, and before ``until``.
    """
    own = F.when(F.col("trip_id").isNotNull(), F.struct("trip_id", F.xxhash64("type", "stops").alias("entry")))
    segments = segment_windows(entry_calls(entries.withColumn("trip_id", own)))
    coords = F.broadcast(axis_coords(stop_axes))
    located = segments.join(coords.toDF("network", "from_stop", "c_from"), ["network", "from_stop"]).join(
        coords.toDF("network", "to_stop", "c_to"), ["network", "to_stop"]
    )
    lines = located.withColumn("since", F.col("valid_from_s")).withColumn("until", F.least("to_s", "end_s")).where("since < until")
    return lines.groupBy(*_LINE).agg(F.count("*").alias("n"), F.min("trip_id.trip_id").alias("trip_id"))


def _compare(t: np.ndarray, seen: np.ndarray, line: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vehicles, smallest distance and its line for sightings within one second; -1 without a line.

    All are at the full second, or all after it, so the same lines are under way for each.
    """
    second = np.floor(t[0])
    on = np.flatnonzero((line["since"] <= second) & (second < line["until"]) & (line["start_s"] < t[0]))
    if not len(on):
        return np.zeros(len(t), np.int64), np.full(len(t), np.nan), np.full(len(t), -1)
    start, length, a, b = (line[k][on] for k in ("from_s", "length", "c_from", "c_to"))
    middle = a + (second + 0.5 - start) / length * (b - a)
    order = np.argsort(middle, kind="stable")
    on, start, length, a, b, middle = (x[order] for x in (on, start, length, a, b, middle))
    moved = float(np.abs((b - a) / length).max()) / 2 + SAME_PLACE
    near = np.searchsorted(middle, seen)
    gap = np.minimum(np.abs(middle[np.minimum(near, len(on) - 1)] - seen), np.abs(middle[np.maximum(near - 1, 0)] - seen))
    # the line closest halfway is at most gap + moved away; no other line moves by more than moved
    first = np.searchsorted(middle, seen - gap - 2 * moved)
    counts = np.searchsorted(middle, seen + gap + 2 * moved, "right") - first
    least, which = np.empty(len(t)), np.empty(len(t), np.int64)
    parts = np.searchsorted(np.cumsum(counts), np.arange(COMPARED, counts.sum(), COMPARED), "right")
    for at in filter(len, np.split(np.arange(len(t)), parts)):
        sighting = np.repeat(at, counts[at])
        starts = np.cumsum(counts[at]) - counts[at]
        k = np.arange(len(sighting)) - np.repeat(starts - first[at], counts[at])
        distance = np.abs(a[k] + (t[sighting] - start[k]) / length[k] * (b[k] - a[k]) - seen[sighting])
        distance[distance < SAME_PLACE] = 0
        ranked = np.lexsort((line["rank"][on[k]], distance, sighting))
        least[at], which[at] = distance[ranked[starts]], on[k[ranked[starts]]]
    return np.full(len(t), line["n"][on].sum()), least, which


def _match(sightings: pa.Table, lines: pa.Table) -> pa.Table:
    t, seen = sightings["t_s"].to_numpy(), sightings["seen_pos"].to_numpy()
    n, least, which = np.zeros(len(t), np.int64), np.full(len(t), np.nan), np.full(len(t), -1)
    if len(lines):
        line = {k: lines[k].to_numpy() for k in (*_LINE, "n")}
        line["length"] = line["to_s"] - line["from_s"]
        names = np.array(lines["trip_id"].to_pylist(), object)
        line["rank"] = np.argsort(np.argsort(names, kind="stable"), kind="stable")
        moments = 2 * np.floor(t) + (t > np.floor(t))
        order = np.argsort(moments, kind="stable")
        for at in filter(len, np.split(order, np.flatnonzero(np.diff(moments[order])) + 1)):
            n[at], least[at], which[at] = _compare(t[at], seen[at], line)
    found = pa.array(which, mask=which < 0)
    return pa.table(
        {
            **{k: sightings[k] for k in ("event_id", "t_s", "seen_pos", "times")},
            "n_vehicles": pa.array(n),
            "dist": pa.array(least, mask=which < 0),
            "trip_id": lines["trip_id"].combine_chunks().take(found) if len(lines) else pa.nulls(len(t), pa.string()),
        }
    )


def nearest_vehicles(sightings: DataFrame, lines: DataFrame) -> DataFrame:
    """For each sighting (``event_id, t_s, seen_pos``) the vehicles under way and the nearest of them.

    Returns a row for each input row, repeats included: ``event_id, t_s,
    seen_pos, n_vehicles, dist, trip_id``; the last two are null where no
    vehicle is under way. Of equally near vehicles the smallest trip id counts.
    """
    keys = ["event_id", "t_s", "seen_pos", "times"]
    minute = F.floor(F.col("t_s") / RANGE_S).alias("minute")
    seen = sightings.groupBy("event_id", "t_s", "seen_pos").agg(F.count("*").alias("times")).select(minute, *keys)
    minutes = F.explode(F.sequence(F.floor(F.col("since") / RANGE_S), F.floor((F.col("until") - 1) / RANGE_S))).alias("minute")
    spread = lines.select(minutes, *_LINE, "n", "trip_id")
    # one row for each minute of a day
    blocks = seen.groupBy("minute").agg(F.ceil(F.count("*") / SIGHTINGS).alias("n_x")).join(
        spread.groupBy("minute").agg(F.ceil(F.count("*") / LINES).alias("n_y")), "minute", "left"
    ).fillna(1)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    one = lambda n, *by: F.pmod(F.xxhash64(*by), F.col(n))
    left = seen.join(blocks, "minute").withColumn("x", one("n_x", "event_id", "t_s", "seen_pos")).withColumn("y", every("n_y"))
    right = spread.join(blocks, "minute").withColumn("x", every("n_x")).withColumn("y", one("n_y", *_LINE))
    group = ["minute", "x", "y"]
    found = left.select(*group, *keys).groupBy(*group).cogroup(right.select(*group, *_LINE, "n", "trip_id").groupBy(*group)).applyInArrow(
        _match, "event_id long, t_s double, seen_pos double, times long, n_vehicles long, dist double, trip_id string"
    )
    nearest = F.min(F.when(F.col("dist").isNotNull(), F.struct("dist", "trip_id")))
    merged = found.groupBy(*keys).agg(F.sum("n_vehicles").alias("n_vehicles"), nearest.alias("nearest"))
    return merged.withColumn("_", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times")))).select(
        "event_id", "t_s", "seen_pos", "n_vehicles", F.col("nearest.dist").alias("dist"), F.col("nearest.trip_id").alias("trip_id")
    )
