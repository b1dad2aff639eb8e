"""A hand-made feed small enough to check every result by hand.

The feed is written as header CSV text with its columns in an unusual order,
so the reader must bind columns by name. Ids, stops and times are made up
for the test.
"""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from transitloom.operators import diagram, trajectory
from transitloom.plans import day_map
from transitloom.plans import timetables as tt
from transitloom.sources.feed import read_feed

DAY = "20161201"

CALENDAR = [("WK", DAY, "1"), ("WK", DAY, "1"), ("WE", "20161203", "1"), ("RM", DAY, "2")]
TRIPS = {  # trip: (route, service, calls as (sequence, stop id, departure))
    "t1": ("R1", "WK", [("10", "5", "08:10:00"), ("2", "3", "08:04:00"), ("1", "1", "08:00:00"), ("3", "99", "08:06:00")]),
    "t2": ("R1", "WK", [("1", "5", "08:04:00"), ("2", "4", "08:08:00"), ("3", "2", "08:12:00")]),
    "t3": ("R1", "WE", [("1", "1", "08:00:00"), ("2", "5", "08:10:00")]),
    "t4": ("R1", "WK", [("1", "99", "08:00:00")]),
    "t5": ("R2", "RM", [("1", "3", "08:05:00")]),
    "t6": ("R2", "WK", [("1", "1", "23:58:00"), ("2", "3", "24:02:00"), ("3", "4", "24:02:00"), ("4", "5", "24:06:00")]),
    "t7": ("R9", "WK", [("1", "14", "07:55:00"), ("2", "12", "08:03:00"), ("3", "13", "08:05:00"), ("4", "11", "08:15:00")]),
    "t8": ("R9", "WE", [("1", "12", "09:00:00")]),
    "t9": ("R2", "WK", [("1", "1", "10:00:00"), ("2", "3", "10:10:00"), ("3", "4", "10:05:00"), ("4", "5", "10:20:00")]),
}
ALIASES = [
    ("bus", "Hub", "1"), ("bus", "Hub", "2"), ("bus", "Mid", "3"), ("bus", "Mid", "4"), ("bus", "End", "5"),
    ("train", "North", "11"), ("train", "Hub", "12"), ("train", "Hub", "13"), ("train", "South", "14"),
]
AXES = [("bus", "Hub", 0), ("bus", "Mid", 1), ("bus", "End", 2), ("train", "North", 0), ("train", "Hub", 1), ("train", "South", 2)]
SLOTS = [("North", "A", 0), ("Hub", "A", 1), ("Mid", "A", 2), ("End", None, 3), ("Mid", "B", 4), ("Hub", "B", 5), ("South", "B", 6)]
RULES = {"bus": ("Hub", "E", "W"), "train": ("South", "S", "N")}


def _write(path, header, rows):
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


@pytest.fixture(scope="module")
def feed(spark):
    folder = tempfile.mkdtemp(prefix="hand-made-feed-")
    _write(f"{folder}/calendar_dates.txt", ["date", "exception_type", "service_id"],
           [(d, e, s) for s, d, e in CALENDAR])
    _write(f"{folder}/trips.txt", ["service_id", "trip_id", "route_id"],
           [(svc, trip, route) for trip, (route, svc, _) in TRIPS.items()])
    _write(f"{folder}/stop_times.txt", ["departure_time", "stop_id", "trip_id", "stop_sequence"],
           [(dep, stop, trip, seq) for trip, (_, _, calls) in TRIPS.items() for seq, stop, dep in calls])
    _write(f"{folder}/stop_aliases.txt", ["stop_id", "network", "stop"], [(i, n, s) for n, s, i in ALIASES])
    return read_feed(spark, folder)


def _lists(df):
    return {r.trip_id: [(c.stop, c.time) for c in r.stops] for r in df.collect()}


def _entries(feed):
    buses = tt.route_timetables(feed, DAY, ["R1", "R2"], "bus").select("trip_id", F.lit("bus").alias("network"), "stops")
    trains = tt.station_timetables(feed, DAY, ["12", "13"], "train").select("trip_id", F.lit("train").alias("network"), "stops")
    return buses.unionByName(trains).withColumn("type", F.lit(None).cast("string"))


def test_route_and_station_timetables(feed):
    assert _lists(tt.route_timetables(feed, DAY, ["R1", "R2"], "bus")) == {
        "t1": [("Hub", "08:00:00"), ("Mid", "08:04:00"), ("End", "08:10:00")],
        "t2": [("End", "08:04:00"), ("Mid", "08:08:00"), ("Hub", "08:12:00")],
        "t5": [("Mid", "08:05:00")],
        "t6": [("Hub", "23:58:00"), ("Mid", "24:02:00"), ("Mid", "24:02:00"), ("End", "24:06:00")],
        "t9": [("Hub", "10:00:00"), ("Mid", "10:10:00"), ("Mid", "10:05:00"), ("End", "10:20:00")],
    }
    assert _lists(tt.station_timetables(feed, DAY, ["12", "13"], "train")) == {
        "t7": [("South", "07:55:00"), ("Hub", "08:03:00"), ("Hub", "08:05:00"), ("North", "08:15:00")],
    }


POSITIONS = {
    (28800, "t7", 0, "South", "Hub", 0.625, 0.6875, "S"),
    (29040, "t1", 1, "Mid", "End", 0.0, 0.5, "E"),
    (29040, "t7", 1, "Hub", "Hub", 0.5, 0.5, "S"),
    (29220, "t1", 1, "Mid", "End", 0.5, 0.75, "E"),
    (29220, "t2", 0, "End", "Mid", 0.75, 0.625, "W"),
    (29220, "t7", 2, "Hub", "North", 0.2, 0.4, "S"),
    (29400, "t2", 1, "Mid", "Hub", 0.5, 0.25, "W"),
    (29400, "t7", 2, "Hub", "North", 0.5, 0.25, "S"),
    (36420, "t9", 0, "Hub", "Mid", 0.7, 0.35, "E"),
    (36720, "t9", 2, "Mid", "End", 0.466667, 0.733333, "E"),
    (86520, "t6", 2, "Mid", "End", 0.0, 0.5, "E"),
}


def test_positions_at_instants(spark, feed):
    instants = [28800, 29040, 29220, 29400, 36420, 36720, 86520]
    segments = trajectory.segment_windows(trajectory.entry_calls(_entries(feed)))
    matched = trajectory.at_instants(segments, trajectory.instants_table(spark, instants))
    axes = spark.createDataFrame(AXES, "network string, stop string, position int")
    got = {
        (r.t_s, r.trip_id, r.call_idx, r.from_stop, r.to_stop, round(r.ratio, 6), round(r.pos, 6), r.direction)
        for r in trajectory.interpolate_positions(matched, axes, RULES).collect()
    }
    assert got == POSITIONS
    grid = trajectory.on_grid(segments, 28800, 29400, 60)
    at = trajectory.at_instants(segments, trajectory.instants_table(spark, range(28800, 29401, 60)))
    cols = ["network", "trip_id", "t_s", "call_idx"]
    assert sorted(grid.select(*cols).collect()) == sorted(at.select(*cols).collect())


def test_instants_between_seconds(spark, feed):
    """Made-up instants with fractions, against the plain condition of a trip being under way."""
    calls = trajectory.entry_calls(_entries(feed))
    segments = trajectory.segment_windows(calls)
    instants = [28800 + k * 7.25 for k in range(1200)] + [28800.0, 28800.001, 29039.999, 29040.0, 86279.5, 86759.99]
    got = trajectory.at_instants(segments, trajectory.instants_table(spark, instants)).collect()
    spans = trajectory.trip_spans(calls).collect()
    want = {(r.trip_id, t) for r in spans for t in instants if r.start_s < t < r.end_s}
    assert {(r.trip_id, r.t_s) for r in got} == want and len(got) == len(want)
    assert all(r.valid_from_s <= r.t_s < r.to_s for r in got)


def test_day_map_from_the_feed(spark, feed, tmp_path):
    axes = spark.createDataFrame(AXES, "network string, stop string, position int")
    slots = spark.createDataFrame(SLOTS, "stop string, side string, slot int")
    for _ in range(2):  # a second run replaces the first
        day_map.write_day_map(spark, feed, axes, slots, str(tmp_path), DAY, ["R1", "R2"], ["12", "13"], (28800, 86520, 60), RULES)
    rows = spark.read.parquet(f"{tmp_path}/positions").collect()
    instants = {p[0] for p in POSITIONS}
    assert {
        (r.t_s, r.trip_id, r.call_idx, r.from_stop, r.to_stop, round(r.ratio, 6), round(r.pos, 6), r.direction)
        for r in rows if r.t_s in instants
    } == POSITIONS
    assert len(rows) == len({(r.network, r.trip_id, r.t_s) for r in rows})
    lines = {"t1": "R1", "t2": "R1", "t6": "R2", "t7": None, "t9": "R2"}
    assert {(r.trip_id, r.type) for r in rows} == set(lines.items())
    points = spark.read.parquet(f"{tmp_path}/diagram_points").collect()
    assert {(r.trip_id, r.type) for r in points} == set((lines | {"t5": "R2"}).items())


def test_trips_are_found_by_id_alone(feed):
    assert _lists(tt.trip_timetables(feed, ["t3", "t3", "t4", "none"])) == {"t3": [("Hub", "08:00:00"), ("End", "08:10:00")]}


def test_diagram_points_and_paths(spark, feed):
    slots = spark.createDataFrame(SLOTS, "stop string, side string, slot int")
    calls = trajectory.usable_calls(trajectory.entry_calls(_entries(feed)))
    points = diagram.in_time_window(diagram.diagram_points(calls, slots, 18000, 92700), 18000, 92700)
    rows = points.collect()
    assert len(rows) == 36
    assert sum(r.network == "bus" for r in rows) == 30
    t7 = sorted((r.side, r.call_idx, r.slot) for r in rows if r.trip_id == "t7")
    assert [s for side, _, s in t7 if side == "A"] == [1, 1, 0]
    assert [s for side, _, s in t7 if side == "B"] == [6, 5, 5]
    t1 = sorted((r.side, r.call_idx, r.slot) for r in rows if r.trip_id == "t1")
    assert [s for _, _, s in t1] == [1, 2, 3, 5, 4, 3]
    assert diagram.trip_paths(points).count() == 12


def test_entries_are_loaded_with_their_declared_schema(spark, tmp_path):
    from transitloom.plans import jobs

    entries = spark.sql("SELECT 't1' AS trip_id, 'bus' AS network, 7 AS extra, array(struct('Hub' AS stop, '08:00:00' AS time)) AS stops")
    entries.write.parquet(f"{tmp_path}/timetable_entries.parquet")  # without the lines
    assert [tuple(r) for r in jobs.timetable_documents_load_job(spark, str(tmp_path)).collect()] == [("bus", "t1", None, 0, "Hub", "08:00:00")]


def test_missing_optional_tables_do_not_break_the_feed(feed):
    assert feed.stops is None and feed.routes is None


def test_grid_generation_equals_interval_join_on_a_feed(spark):
    from tests.helpers import data_root
    from transitloom.plans import jobs

    folder = os.path.join(data_root(), "sf0.01")
    start, end, step = jobs.GRID
    joined = jobs.vehicle_positions_job(spark, folder, instants=list(range(start, end + 1, step)))
    generated = jobs.position_grid_job(spark, folder)
    assert joined.count() == generated.count()
    assert joined.exceptAll(generated).count() == 0
