"""Ready-to-run jobs: each takes ``(spark, feed_dir)`` and returns a DataFrame.

Every job reads the feed tables of ``feed_dir`` by name (Parquet or header
CSV) and runs one analysis over the whole feed. Keyword arguments carry the
analysis parameters; their defaults are the service day, routes, station and
stops of the corridor that the bundled timetable viewer draws.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.functions import clock_label
from transitloom.operators import crossings, diagram, places, quality, selection, sightings, stats, timetable, trajectory, transfers
from transitloom.operators import network as network_ops
from transitloom.plans import archive, day_map, excerpt, extract
from transitloom.plans import timetables as tt
from transitloom.sources import array_files, documents
from transitloom.session import run_dir, work_dir
from transitloom.streaming import jobs as stream_jobs
from transitloom.sources.feed import FEED_COLUMNS, read_feed, read_table

# Default parameters: the service day, the three bus routes, the station's two
# platform ids, and the networks whose alias tables name the stops.
DAY = "20261216"
ROUTES = ("7301", "7302", "7303")
STATION_IDS = ("600220", "600221")
BUS = "bus"
TRAIN = "train"


def result_sql(name: str) -> str:
    """The DuckDB SQL that states the result of job ``name``, used in tests."""
    return resources.files("transitloom.plans").joinpath(f"sql/{name}.sql").read_text()


# --- services and trips -----------------------------------------------------


def active_services_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Service ids with any calendar row for the day."""
    return selection.active_services(read_feed(spark, feed_dir).calendar_dates, day)


def active_trips_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Trips whose service runs on the day: ``trip_id, route_id, service_id``."""
    feed = read_feed(spark, feed_dir)
    active = selection.active_trips(feed.trips, selection.active_services(feed.calendar_dates, day))
    return active.select("trip_id", "route_id", "service_id")


def route_trips_job(spark: SparkSession, feed_dir: str, day: str = DAY, routes: Sequence[str] = ROUTES) -> DataFrame:
    """The day's trips on the given routes: ``route_id, trip_id``."""
    feed = read_feed(spark, feed_dir)
    active = selection.active_trips(feed.trips, selection.active_services(feed.calendar_dates, day))
    return selection.route_trips(active, routes)


def trips_calling_at_job(spark: SparkSession, feed_dir: str, station_ids: Sequence[str] = STATION_IDS) -> DataFrame:
    """Trips with a call at any of the station's ids, on any day."""
    return selection.trips_calling_at(read_feed(spark, feed_dir).stop_times, station_ids)


def active_trips_calling_at_job(
    spark: SparkSession, feed_dir: str, day: str = DAY, station_ids: Sequence[str] = STATION_IDS
) -> DataFrame:
    """Trips that call at the station and run on the day."""
    feed = read_feed(spark, feed_dir)
    active = selection.active_trips(feed.trips, selection.active_services(feed.calendar_dates, day))
    return selection.active_trips_calling_at(selection.trips_calling_at(feed.stop_times, station_ids), active)


def service_day_trips_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every ``(date, trip_id)`` that runs in the service period, with its route."""
    feed = read_feed(spark, feed_dir)
    return selection.service_day_trips(feed.calendar_dates, feed.trips)


def route_daily_trip_counts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Number of distinct trips per route and service day of the period.

    The ``(date, trip)`` pairs are unique, so a plain count is the number of
    distinct trips and aggregates map side.
    """
    feed = read_feed(spark, feed_dir)
    pairs = selection.service_day_trips(feed.calendar_dates, feed.trips)
    return pairs.groupBy("date", "route_id").agg(F.count("*").alias("n_trips"))


# --- calls and timetables ---------------------------------------------------


def typed_stop_times_job(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Write every stop time row typed, with integer sequence and service-day seconds, and read the table.

    It replaces what lies under ``target``, by default a new folder of the session's work folder.
    """
    target = target or run_dir(spark, "typed-stop-times")
    timetable.typed_stop_times(read_feed(spark, feed_dir).stop_times).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def resolved_calls_job(spark: SparkSession, feed_dir: str, network: str = BUS) -> DataFrame:
    """Every call of the feed named through the network's alias table."""
    feed = read_feed(spark, feed_dir)
    calls = feed.stop_times.select("trip_id", "stop_sequence", "stop_id", "departure_time")
    named = timetable.resolve_stops(calls, timetable.stop_names(feed.stop_aliases, network))
    return named.select("trip_id", "stop_sequence", "stop_id", "departure_time", "stop")


def ordered_stop_times_job(
    spark: SparkSession, feed_dir: str, day: str = DAY, routes: Sequence[str] = ROUTES
) -> DataFrame:
    """Calls of the day's route trips in call order, numbered from 1."""
    feed = read_feed(spark, feed_dir)
    active = selection.active_trips(feed.trips, selection.active_services(feed.calendar_dates, day))
    chosen = selection.route_trips(active, routes)
    calls = timetable.day_calls(feed.stop_times, chosen, distinct_rows=False)
    ordered = timetable.ordered_stop_times(calls)
    return ordered.select("trip_id", F.col("pos").cast("int"), "seq", "stop_id", "departure_time")


def route_timetables_job(
    spark: SparkSession, feed_dir: str, day: str = DAY, routes: Sequence[str] = ROUTES, network: str = BUS
) -> DataFrame:
    """The day's named timetables of every trip on the given routes."""
    return tt.route_timetables(read_feed(spark, feed_dir), day, routes, network)


def station_timetables_job(
    spark: SparkSession, feed_dir: str, day: str = DAY, station_ids: Sequence[str] = STATION_IDS, network: str = TRAIN
) -> DataFrame:
    """The day's named timetables of every trip through the station."""
    return tt.station_timetables(read_feed(spark, feed_dir), day, station_ids, network)


def all_trip_timetables_job(spark: SparkSession, feed_dir: str, day: str = DAY, network: str = BUS) -> DataFrame:
    """Named timetables of every trip running on the day, for one network."""
    return tt.all_trip_timetables(read_feed(spark, feed_dir), day, network)


# --- timetable entries: calls, spans, segments, positions ---------------------

# The time axis of the diagram and the moving map: 05:00:00 to 25:45:00 in
# ten-minute steps (125 instants).
GRID = (18000, 92700, 600)
# Instants at which vehicle positions are reported by default.
INSTANTS = (27000, 28800, 62100, 88200)
# Two snapshots compared for vehicles that appear or disappear.
SNAPSHOTS = (28800, 29400)
# Direction labels: (stop the trip starts at, label if it does, label otherwise).
DIRECTION_RULES = {BUS: ("Velmor", "E", "W"), TRAIN: ("Hadrenk Centraal", "S", "N")}
# Bus lines that publish their own timetable documents.
BUS_LINES = ("line40", "line60", "line80")


def _entries(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_table(spark, feed_dir, "timetable_entries")


def _calls(spark: SparkSession, feed_dir: str) -> DataFrame:
    return trajectory.entry_calls(_entries(spark, feed_dir))


def entry_calls_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Timetable entries unnested into typed calls."""
    return _calls(spark, feed_dir)


def call_time_labels_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every timetable call with its seconds and wall-clock labels."""
    calls = _calls(spark, feed_dir)
    return calls.select(
        "network",
        "trip_id",
        "call_idx",
        "time_s",
        clock_label("time_s").alias("label_hm"),
        clock_label("time_s", with_seconds=True).alias("label_hms"),
    )


def trip_spans_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First and last usable time, origin and usable calls of each entry trip."""
    return trajectory.trip_spans(_calls(spark, feed_dir))


def trip_segments_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Consecutive usable calls of each entry trip."""
    return trajectory.trip_segments(_calls(spark, feed_dir))


def _grid_matches(spark: SparkSession, feed_dir: str, grid=GRID) -> DataFrame:
    return trajectory.on_grid(trajectory.segment_windows(_calls(spark, feed_dir)), *grid)


def trips_under_way_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips strictly under way at each instant of the ten-minute grid."""
    return trajectory.trips_under_way(_grid_matches(spark, feed_dir))


def current_segment_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The segment each under-way trip is on at each grid instant."""
    return trajectory.current_segment(_grid_matches(spark, feed_dir))


def call_axis_coords_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each timetable call placed on its network's evenly spaced stop axis."""
    coords = F.broadcast(trajectory.axis_coords(read_table(spark, feed_dir, "stop_axes")))
    calls = _calls(spark, feed_dir)
    return calls.join(coords, ["network", "stop"], "left").select("network", "trip_id", "call_idx", "stop", "coord")


def vehicle_positions_job(spark: SparkSession, feed_dir: str, instants: Sequence[float] = INSTANTS) -> DataFrame:
    """Position and direction of every vehicle under way at the instants."""
    segments = trajectory.segment_windows(_calls(spark, feed_dir))
    matched = trajectory.at_instants(segments, trajectory.instants_table(spark, instants))
    return trajectory.interpolate_positions(matched, read_table(spark, feed_dir, "stop_axes"), DIRECTION_RULES)


def position_grid_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Vehicle positions on the ten-minute grid of the whole day."""
    matched = _grid_matches(spark, feed_dir)
    return trajectory.interpolate_positions(matched, read_table(spark, feed_dir, "stop_axes"), DIRECTION_RULES)


def position_changes_job(spark: SparkSession, feed_dir: str, snapshots: tuple[int, int] = SNAPSHOTS) -> DataFrame:
    """Vehicles that appear or disappear between two position snapshots."""
    positions = vehicle_positions_job(spark, feed_dir, snapshots)
    before = positions.where(F.col("t_s") == snapshots[0])
    after = positions.where(F.col("t_s") == snapshots[1])
    return trajectory.position_changes(before, after)


def fleet_in_service_profile_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Vehicles under way per network at each grid instant, zero-filled."""
    networks = _entries(spark, feed_dir).select("network")
    return trajectory.fleet_profile(_grid_matches(spark, feed_dir), networks, *GRID)


def peak_vehicles_in_service_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per network, the largest number of vehicles under way and when it first occurs."""
    return trajectory.peak_in_service(fleet_in_service_profile_job(spark, feed_dir))


# --- time-distance diagram ------------------------------------------------------


def train_side_points_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Train calls on the diagram side or sides listing their station."""
    calls = _calls(spark, feed_dir).where(F.col("network") == TRAIN)
    points = diagram.train_side_points(calls, read_table(spark, feed_dir, "diagram_slots"))
    return points.select("trip_id", "call_idx", "stop", "side", F.col("slot").cast("int"))


def bus_side_points_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bus calls copied to both diagram sides."""
    calls = _calls(spark, feed_dir).where(F.col("network") == BUS)
    points = diagram.bus_side_points(calls, read_table(spark, feed_dir, "diagram_slots"))
    return points.select("trip_id", "call_idx", "stop", "side", F.col("slot").cast("int"))


def _diagram_points(spark: SparkSession, feed_dir: str) -> DataFrame:
    calls = trajectory.usable_calls(_calls(spark, feed_dir))
    return diagram.diagram_points(calls, read_table(spark, feed_dir, "diagram_slots"), GRID[0], GRID[1], TRAIN, BUS)


def time_distance_points_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Points of the time-distance diagram inside the day's time axis."""
    return diagram.in_time_window(_diagram_points(spark, feed_dir), GRID[0], GRID[1])


def trip_paths_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Polyline of each trip on each diagram side, unclipped."""
    return diagram.trip_paths(_diagram_points(spark, feed_dir))


def calls_in_window_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Timetable calls inside the diagram's time axis, with their y coordinate."""
    t0, t1, _ = GRID
    calls = diagram.in_time_window(trajectory.usable_calls(_calls(spark, feed_dir)), t0, t1)
    y = ((F.col("time_s") - F.lit(t0)) / F.lit(t1 - t0)).cast("double")
    return calls.select("network", "trip_id", "call_idx", "stop", "time_s", y.alias("y"))


def tagged_bus_timetables_job(spark: SparkSession, feed_dir: str, lines: Sequence[str] = BUS_LINES) -> DataFrame:
    """Bus timetables of the given lines stacked into one table, repeats kept."""
    entries = _entries(spark, feed_dir).where((F.col("network") == BUS) & F.col("type").isin(list(lines)))
    per_line = {line: entries.where(F.col("type") == line).drop("type") for line in lines}
    stacked = timetable.tag_and_union(per_line, "type")
    n_calls = F.when(F.col("stops").isNull(), F.lit(0)).otherwise(F.size("stops")).cast("int")
    return stacked.select("trip_id", "type", n_calls.alias("n_calls"))


def timetable_documents_load_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loaded timetable entries unnested into one row per call, repeats kept."""
    return documents.explode_entries(documents.read_timetable_entries(spark, feed_dir))


# --- feed quality ---------------------------------------------------------------


def _stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_table(spark, feed_dir, "stops", FEED_COLUMNS["stops"])


def stop_times_quarantine_job(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Stop time rows that break a rule, each with the first rule it breaks.

    Runs the whole split: the clean rows and the quarantined rows are written
    as two tables under ``target``, by default a new folder of the session's work folder, and the
    quarantine table is read back.
    """
    from transitloom.plans.quarantine import read_split, write_stop_times_split

    feed = read_feed(spark, feed_dir)
    target = target or run_dir(spark, "stop-times-split")
    write_stop_times_split(feed.stop_times, feed.trips, feed.stops, target)
    return read_split(spark, target, "quarantine")


def feed_validation_report_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows breaking each basic rule of the feed, per table and rule."""
    feed = read_feed(spark, feed_dir)
    return quality.feed_validation_report(
        feed.stop_times, feed.trips, feed.stops, feed.calendar_dates, feed.stop_aliases
    )


def trips_without_calls_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips listed in the trips table with no stop time at all."""
    feed = read_feed(spark, feed_dir)
    return quality.trips_without_calls(feed.trips, feed.stop_times)


def unknown_stop_references_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stop ids used by stop times that no stop row defines."""
    feed = read_feed(spark, feed_dir)
    return quality.unknown_stop_references(feed.stop_times, feed.stops)


def alias_conflicts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stop ids named more than one way within a network."""
    return quality.alias_conflicts(read_feed(spark, feed_dir).stop_aliases)


def stop_name_variants_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Alias names differing only in case or white space."""
    return quality.stop_name_variants(read_feed(spark, feed_dir).stop_aliases)


def time_regressions_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calls departing earlier than the previous timed call of their trip."""
    return quality.time_regressions(read_feed(spark, feed_dir).stop_times)


def sequence_conflicts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trip and sequence pairs with differing stops or times."""
    return quality.sequence_conflicts(read_feed(spark, feed_dir).stop_times)


def calendar_anomalies_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calendar rows with a bad date or type, outside the period, or repeated."""
    return quality.calendar_anomalies(read_feed(spark, feed_dir).calendar_dates)


def timetable_entry_issues_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Problems found in each published timetable entry."""
    return quality.timetable_entry_issues(_entries(spark, feed_dir), read_table(spark, feed_dir, "stop_axes"))


def _day(spark: SparkSession, feed_dir: str, day: str, distinct_rows: bool = True):
    """The feed, the day's active trips and their calls."""
    feed = read_feed(spark, feed_dir)
    active = selection.active_trips(feed.trips, selection.active_services(feed.calendar_dates, day))
    return feed, active, timetable.day_calls(feed.stop_times, active, distinct_rows=distinct_rows)


def unaliased_stop_ids_job(spark: SparkSession, feed_dir: str, day: str = DAY, network: str = BUS) -> DataFrame:
    """Stop ids called on the day that the network's aliases do not name."""
    feed, _, calls = _day(spark, feed_dir, day, distinct_rows=False)
    return quality.unaliased_stop_ids(calls, feed.stop_aliases, network)


# --- service statistics ------------------------------------------------------------


def stop_daily_activity_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Calls, trips, first and last departure per stop id on the day."""
    return stats.stop_daily_activity(_day(spark, feed_dir, day)[2])


def stop_hourly_departures_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Departures per stop id and service-day hour on the day."""
    return stats.stop_hourly_departures(_day(spark, feed_dir, day)[2])


def trip_durations_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Start, end and duration of each trip running on the day."""
    _, active, calls = _day(spark, feed_dir, day)
    return stats.trip_durations(calls, active)


def route_service_span_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Per route, the day's first and last departure and its trips."""
    _, active, calls = _day(spark, feed_dir, day)
    return stats.route_service_span(stats.trip_durations(calls, active))


def stop_headways_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Gaps between consecutive departures of a route at a stop on the day."""
    _, active, calls = _day(spark, feed_dir, day)
    return stats.stop_headways(calls, active)


def segment_run_times_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Run time statistics between consecutive stops over the day's trips."""
    return stats.segment_run_times(stats.consecutive_segments(_day(spark, feed_dir, day)[2]))


def approx_run_time_quantiles_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Approximate median and 90th percentile of run times per stop pair."""
    return stats.approx_run_time_quantiles(stats.consecutive_segments(_day(spark, feed_dir, day)[2]))


def approx_distinct_trips_per_stop_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct trips per stop id over the whole feed."""
    return stats.approx_distinct_trips_per_stop(read_feed(spark, feed_dir).stop_times)


def frequent_stops_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stop ids carrying at least one percent of all stop time rows."""
    return stats.frequent_stops(read_feed(spark, feed_dir).stop_times)


def named_stop_locations_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean location of the ids behind each named stop."""
    feed = read_feed(spark, feed_dir)
    return stats.named_stop_locations(feed.stop_aliases, feed.stops)


def route_stop_patterns_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct stop sequences per route with the trips using each."""
    feed = read_feed(spark, feed_dir)
    return stats.route_stop_patterns(feed.stop_times, feed.trips)


def duplicate_trip_schedules_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Groups of the day's trips with identical call lists."""
    return stats.duplicate_trip_schedules(_day(spark, feed_dir, day)[2])


# --- the network of the day -----------------------------------------------------

# Origin stop and start time for reachability, and the hub for transfers.
ORIGIN = "600101"
START_S = 28800
HUB_STOP = "Velmor"
TRANSFER_WINDOW = (120, 600)


def named_stop_links_job(spark: SparkSession, feed_dir: str, day: str = DAY, network: str = BUS) -> DataFrame:
    """Links between consecutive named stops with the trips using each."""
    return network_ops.named_stop_links(tt.all_trip_timetables(read_feed(spark, feed_dir), day, network))


def direct_connections_job(spark: SparkSession, feed_dir: str, day: str = DAY, network: str = BUS) -> DataFrame:
    """Trips serving each ordered pair of named stops, and the shortest ride."""
    return network_ops.direct_connections(tt.all_trip_timetables(read_feed(spark, feed_dir), day, network))


def earliest_arrival_job(
    spark: SparkSession, feed_dir: str, day: str = DAY, origin: str = ORIGIN, start_s: int = START_S
) -> DataFrame:
    """Earliest arrival at every stop reachable from the origin on the day."""
    _, _, calls = _day(spark, feed_dir, day)
    return network_ops.earliest_arrival(spark, network_ops.day_connections(calls), origin, start_s)


def trip_hops_from_stop_job(spark: SparkSession, feed_dir: str, day: str = DAY, origin: str = ORIGIN) -> DataFrame:
    """Fewest vehicles needed from the origin to every reachable stop."""
    _, _, calls = _day(spark, feed_dir, day)
    return network_ops.trip_hops(spark, calls, origin)


def _hub_calls(spark: SparkSession, feed_dir: str, day: str, network: str, stop: str):
    feed, active, calls = _day(spark, feed_dir, day)
    hub_ids = feed.stop_aliases.where((F.col("network") == network) & (F.col("stop") == stop)).select("stop_id").distinct()
    positioned = network_ops.ordered_positions(calls)
    hub = positioned.join(hub_ids, "stop_id", "left_semi").select(
        "trip_id", "stop_id", "departure_time", "dep_s", "arr_s", "pos", "n"
    )
    # The hub's calls feed several lookups; materialize them once in the shared work folder.
    work_dir(spark)
    return active, hub.checkpoint(eager=True)


def hub_transfer_options_job(
    spark: SparkSession,
    feed_dir: str,
    day: str = DAY,
    network: str = BUS,
    stop: str = HUB_STOP,
    window: tuple[int, int] = TRANSFER_WINDOW,
) -> DataFrame:
    """For each arrival at the hub, departures of other trips within the window."""
    _, hub = _hub_calls(spark, feed_dir, day, network, stop)
    arrivals = hub.where(F.col("pos") > 1).select("trip_id", F.coalesce("arr_s", "dep_s").alias("a")).where(
        F.col("a").isNotNull()
    )
    departures = hub.where((F.col("pos") < F.col("n")) & F.col("dep_s").isNotNull()).select("trip_id", "dep_s")
    return network_ops.transfer_options(arrivals, departures, *window)


def stop_departure_board_job(
    spark: SparkSession, feed_dir: str, day: str = DAY, network: str = BUS, stop: str = HUB_STOP
) -> DataFrame:
    """The day's departures from one named stop, in board order."""
    active, hub = _hub_calls(spark, feed_dir, day, network, stop)
    feed = read_feed(spark, feed_dir)
    headsigns = feed.trips.select("trip_id", "trip_headsign").distinct()
    deps = hub.where((F.col("pos") < F.col("n")) & F.col("dep_s").isNotNull()).select(
        "trip_id", "stop_id", "dep_s", "departure_time"
    )
    ranked = network_ops.positional_rank(deps, "dep_s", ["trip_id", "stop_id"])
    board = ranked.join(active.select("trip_id", "route_id"), "trip_id").join(headsigns, "trip_id", "left")
    return board.select(
        F.col("rank_pos").alias("board_pos"), "trip_id", "route_id", "trip_headsign", "stop_id", "dep_s", "departure_time"
    )


# --- jobs that write documents and tables ------------------------------------------


def daily_timetable_extract_job(
    spark: SparkSession,
    feed_dir: str,
    day: str = DAY,
    routes: Sequence[str] = ROUTES,
    station_ids: Sequence[str] = STATION_IDS,
    target: str | None = None,
) -> DataFrame:
    """The whole daily job: route and station timetables written as documents.

    Writes under ``target``, by default a new folder of the session's work folder and returns the
    documents read back: ``group, network, trip_id, stops``.
    """
    target = target or run_dir(spark, "daily-extract")
    folder = extract.run_daily_extract(spark, feed_dir, target, day, routes, station_ids, BUS, TRAIN)
    return extract.load_daily_extract(spark, folder, BUS, TRAIN)


def timetable_documents_write_job(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Write the timetable entries as one document per group and report what was written.

    The group is the entry's line tag, else its network. The report is read
    from the written documents: ``grp, n_entries, n_calls``.
    """
    entries = _entries(spark, feed_dir).withColumn("grp", F.coalesce("type", "network"))
    target = target or run_dir(spark, "timetable-documents")
    documents.write_timetable_documents(entries, target, "grp")
    return documents.count_entries(documents.read_timetable_documents(spark, target, group_column="grp"), "grp")


def timetable_json_export_job(
    spark: SparkSession,
    feed_dir: str,
    day: str = DAY,
    routes: Sequence[str] = ROUTES,
    station_ids: Sequence[str] = STATION_IDS,
) -> DataFrame:
    """The day's route and station timetables as compact JSON array documents.

    One row per document part: ``group, part, n_parts, n_entries, document``.
    """
    day_tables = tt.daily_extract(read_feed(spark, feed_dir), day, routes, station_ids, BUS, TRAIN, extract.TRAINS_GROUP)
    # sizes, numbers and texts each read the extraction, which is made once
    made = run_dir(spark, "json-export")
    day_tables.write.parquet(made)
    return documents.json_documents(spark.read.schema(day_tables.schema).parquet(made), "group")


def timetable_archive_job(
    spark: SparkSession, feed_dir: str, network: str = BUS, target: str | None = None, dates: Sequence[str] = ()
) -> DataFrame:
    """Every trip's named timetable for every service day, as a date-partitioned table.

    Writes the archive under ``target``, by default a new folder of the session's work folder and
    returns it read back. Only missing dates are written, or just the given ``dates``, which replace their partitions.
    """
    target = target or run_dir(spark, "timetable-archive")
    archive.write_archive(spark, read_feed(spark, feed_dir), target, network, dates=list(dates) or None)
    return archive.read_archive(spark, target)


# --- streaming jobs, run until the present files are processed ----------------------


def _stream_folders(spark: SparkSession, purpose: str, target: str | None) -> tuple[str, str]:
    """The output and checkpoint folders under target, where a stream goes on from its last batch, or under a new folder."""
    base = target or run_dir(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def streamed_stop_times_ingest_job(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Stream the stop times into the typed calls table and read the table."""
    out, cp = _stream_folders(spark, "stream-ingest", target)
    stream_jobs.ingest_typed_stop_times(spark, feed_dir, out, cp)
    return spark.read.parquet(out)


def streamed_stop_times_dedup_job(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Stream the stop times, dropping repeated rows, and read the result."""
    out, cp = _stream_folders(spark, "stream-dedup", target)
    stream_jobs.dedup_stop_times(spark, feed_dir, out, cp)
    return spark.read.parquet(out)


def streamed_stop_call_counts_job(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Running row counts per stop id over a stream of the stop times."""
    out, cp = _stream_folders(spark, "stream-counts", target)
    stream_jobs.count_stop_calls(spark, feed_dir, out, cp)
    return spark.read.parquet(out)


def streamed_entry_quarantine_job(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Validate streamed timetable entries; clean and quarantined rows with their reason."""
    out, cp = _stream_folders(spark, "stream-quarantine", target)
    stream_jobs.quarantine_entries(spark, feed_dir, read_table(spark, feed_dir, "stop_axes"), out, cp)
    clean = spark.read.parquet(f"{out}/clean").select("trip_id", "network", F.lit(None).cast("string").alias("reason"))
    held = spark.read.parquet(f"{out}/quarantine").select("trip_id", "network", "reason")
    return clean.unionByName(held)


def streamed_position_grid_job(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Keep the ten-minute position grid up to date from streamed entries."""
    out, cp = _stream_folders(spark, "stream-grid", target)
    axes = read_table(spark, feed_dir, "stop_axes")
    stream_jobs.position_grid_updates(spark, feed_dir, axes, out, cp, GRID, DIRECTION_RULES)
    return spark.read.parquet(out).drop("batch")


def stop_dwell_times_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """Dwell time statistics per stop id over the day's calls."""
    return stats.stop_dwell_times(_day(spark, feed_dir, day)[2])


def block_vehicle_duties_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """The day's trips of each vehicle block in order, with layovers between them."""
    feed, active, calls = _day(spark, feed_dir, day)
    return stats.block_vehicle_duties(stats.trip_durations(calls, active), feed.trips)


def route_hourly_frequency_job(spark: SparkSession, feed_dir: str, day: str = DAY) -> DataFrame:
    """The day's trips per route and hour at the route's busiest stop, for frequency bands."""
    _, active, calls = _day(spark, feed_dir, day, distinct_rows=False)
    return stats.route_hourly_frequency(calls, active)


def trip_speed_profile_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Scheduled speed of every trip from stop to stop, with impossible speeds marked."""
    return stats.trip_speed_profile(read_feed(spark, feed_dir).stop_times)


def service_day_changes_job(spark: SparkSession, feed_dir: str, before: str = DAY, after: str = "20261219") -> DataFrame:
    """Departures that one of two service days has more often than the other."""
    feed = read_feed(spark, feed_dir)
    return stats.service_day_changes(feed.stop_times, feed.trips, feed.calendar_dates, before, after)


# Trips looked up by default.
TRIP_IDS = ("200000001", "200000010", "200000200", "200000400", "200000800", "200001000")


def filled_stop_times_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every call of the feed with its own time, or one estimated from the calls around it."""
    return timetable.filled_stop_times(read_feed(spark, feed_dir).stop_times)


def walking_transfers_job(spark: SparkSession, feed_dir: str, limit_m: float = 500.0) -> DataFrame:
    """All pairs of stops close enough to change between on foot."""
    return places.walking_transfers(_stops(spark, feed_dir), limit_m)


def stop_alias_proposals_job(spark: SparkSession, feed_dir: str, network: str = BUS) -> DataFrame:
    """Names proposed for the stop ids that a network's aliases lack."""
    return places.stop_alias_proposals(_stops(spark, feed_dir), read_feed(spark, feed_dir).stop_aliases, network)


def stop_places_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The place of every stop id, across agencies, platforms and sides of the road."""
    return places.stop_places(_stops(spark, feed_dir))


def service_day_types_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which service days of a route have the same timetable."""
    feed = read_feed(spark, feed_dir)
    return stats.service_day_types(feed.stop_times, feed.trips, selection.service_days(feed.calendar_dates))


def route_diagrams_job(spark: SparkSession, feed_dir: str, day: str = DAY, target: str | None = None) -> DataFrame:
    """The day's time-distance diagram of every route, along a line of stops worked out from the route's own trips.

    Writes ``axes`` and ``points`` under ``target``, by default a new folder of the session's work folder, and
    returns the points read back.
    """
    target = target or run_dir(spark, "route-diagrams")
    feed, active, calls = _day(spark, feed_dir, day)
    names = feed.stops.select("stop_id", quality.normalized_name("stop_name").alias("stop"))
    routed = active.where(F.col("route_id").isNotNull()).select("trip_id", "route_id")
    named = timetable.ordered_stop_times(calls.join(names, "stop_id").join(routed, "trip_id"))
    # lines and points both need the named calls, which are made once
    work_dir(spark)
    placed = named.select("route_id", "trip_id", (F.col("pos") - 1).alias("call_idx"), "stop", F.col("dep_s").alias("time_s")).checkpoint()
    diagram.route_axes(placed).write.mode("overwrite").parquet(f"{target}/axes")
    axes = spark.read.parquet(f"{target}/axes")
    diagram.route_points(placed, axes, GRID[0], GRID[1]).write.mode("overwrite").parquet(f"{target}/points")
    return spark.read.parquet(f"{target}/points")


def feed_excerpt_job(
    spark: SparkSession,
    feed_dir: str,
    routes: Sequence[str] = ROUTES,
    station_ids: Sequence[str] = STATION_IDS,
    target: str | None = None,
) -> DataFrame:
    """Cut a small but complete feed out of the whole one: the chosen routes and the trains calling at the station.

    Writes feed files under ``target``, by default a new folder of the session's work folder, replacing an
    earlier excerpt, and counts their rows: ``tbl, id, n_rows``.
    """
    target = target or run_dir(spark, "feed-excerpt")
    excerpt.write_excerpt(spark, read_feed(spark, feed_dir), target, routes, station_ids)
    return excerpt.row_counts(spark, target)


def train_bus_travel_times_job(
    spark: SparkSession,
    feed_dir: str,
    day: str = DAY,
    routes: Sequence[str] = ROUTES,
    station_ids: Sequence[str] = STATION_IDS,
    hub: str = HUB_STOP,
) -> DataFrame:
    """Travel times from each train station to each stop of the bus routes, with a change at the shared station."""
    feed = read_feed(spark, feed_dir)
    trains, buses = tt.station_timetables(feed, day, station_ids, TRAIN), tt.route_timetables(feed, day, routes, BUS)
    return transfers.linked_travel_times(trains, buses, hub)


def timetable_array_files_job(
    spark: SparkSession, feed_dir: str, day: str = DAY, station_ids: Sequence[str] = STATION_IDS, target: str | None = None
) -> DataFrame:
    """Publish a day's timetables as a viewer loads them: a JSON array file for each route and one for the station's trains.

    Writes to ``day=<day>`` under ``target``, by default a new folder of the session's work folder, and
    counts what the files hold: ``grp, n_entries, n_calls``.
    """
    folder = extract.day_folder(target or run_dir(spark, "timetable-arrays"), day)
    feed = read_feed(spark, feed_dir)
    buses = tt.all_trip_timetables(feed, day, BUS).select(F.col("route_id").alias("grp"), "trip_id", "stops")
    trains = tt.station_timetables(feed, day, station_ids, TRAIN).select(F.lit(extract.TRAINS_GROUP).alias("grp"), "trip_id", "stops")
    array_files.write_array_files(buses.unionByName(trains), folder, "grp")
    return documents.count_entries(array_files.read_array_files(spark, folder), "grp")


def trip_timetables_job(
    spark: SparkSession, feed_dir: str, trip_ids: Sequence[str] = TRIP_IDS, network: str = BUS
) -> DataFrame:
    """Named timetables of chosen trips, by trip id."""
    return tt.trip_timetables(read_feed(spark, feed_dir), trip_ids, network)


def service_day_map_job(
    spark: SparkSession,
    feed_dir: str,
    day: str = DAY,
    routes: Sequence[str] = ROUTES,
    station_ids: Sequence[str] = STATION_IDS,
    target: str | None = None,
) -> DataFrame:
    """From the feed to the map: every vehicle's position and line through a service day.

    Writes timetables, positions and diagram points under ``target``, by default a new folder of the
    session's work folder, and returns the positions read back.
    """
    target = target or run_dir(spark, "day-map")
    axes, slots = read_table(spark, feed_dir, "stop_axes"), read_table(spark, feed_dir, "diagram_slots")
    day_map.write_day_map(spark, read_feed(spark, feed_dir), axes, slots, target, day, routes, station_ids, GRID, DIRECTION_RULES, BUS, TRAIN)
    return spark.read.parquet(f"{target}/positions")


def line_crossings_job(spark: SparkSession, feed_dir: str, day: str = DAY, networks: Sequence[str] = (BUS, TRAIN)) -> DataFrame:
    """How often the day's vehicles meet or overtake each other between two stops, in each network."""
    feed = read_feed(spark, feed_dir)
    named = [tt.all_trip_timetables(feed, day, n).select(F.lit(n).alias("network"), "trip_id", "stops") for n in networks]
    return crossings.line_crossings(reduce(DataFrame.unionByName, named))


def sighting_matches_job(spark: SparkSession, feed_dir: str, network: str = BUS) -> DataFrame:
    """The scheduled vehicle nearest to each sighting of a log, at the moment of the sighting.

    Sightings are ``events`` with a time and a finite value; the value's last two whole digits and its fraction tell
    how far along the network's axis a vehicle was seen, in hundredths.
    """
    value = F.abs("value")
    log = read_table(spark, feed_dir, "events").where(F.col("ts").isNotNull() & (value < float("inf")))
    seen = log.select("event_id", sightings.clock_seconds("ts").alias("t_s"), (value % 100 / 100).alias("seen_pos"))
    lines = sightings.vehicle_lines(_entries(spark, feed_dir).where(F.col("network") == network), read_table(spark, feed_dir, "stop_axes"))
    return sightings.nearest_vehicles(seen, lines)
