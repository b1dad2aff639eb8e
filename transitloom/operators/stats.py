"""Service statistics over one day's calls or over the whole feed.

Aggregations are algebraic or sketch-based so that Spark combines them map
side: a hot stop or a busy route adds rows to a partial aggregate, not to
one task. Where an order within a group is needed (headways), only the rows of
one second are ordered together; the order of the seconds comes from a table
with one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitloom.functions import decimal_number, sequence_number, service_seconds
from transitloom.operators.timetable import STOP_TIME_COLUMNS, by_trip, call_order, call_order_key


def stop_daily_activity(calls: DataFrame) -> DataFrame:
    """Per stop id: calls, distinct trips, first and last departure seconds."""
    return (
        calls.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(
            F.count("*").alias("n_calls"),
            F.countDistinct("trip_id").alias("n_trips"),
            F.min("dep_s").alias("first_dep_s"),
            F.max("dep_s").alias("last_dep_s"),
        )
    )


def stop_hourly_departures(calls: DataFrame) -> DataFrame:
    """Departures per stop id and service-day hour; hour 25 stays 25."""
    timed = calls.where(F.col("stop_id").isNotNull() & F.col("dep_s").isNotNull())
    return timed.groupBy("stop_id", F.floor(F.col("dep_s") / 3600).cast("int").alias("hour")).agg(
        F.count("*").alias("n_departures")
    )


def trip_durations(calls: DataFrame, trips: DataFrame) -> DataFrame:
    """Start, end and duration of each trip from its first and last timed call.

    First and last follow the call order, not the smallest and largest time,
    so a trip whose times go backwards can have a negative duration. A plain
    aggregation with ``min_by``/``max_by`` on the order key replaces a
    window sort.
    """
    timed = calls.where(F.col("dep_s").isNotNull()).withColumn("k", call_order_key())
    spans = timed.groupBy("trip_id").agg(
        F.min_by("dep_s", "k").alias("start_s"),
        F.max_by("dep_s", "k").alias("end_s"),
        F.count("*").cast("int").alias("n_calls"),
    )
    return spans.join(trips.select("trip_id", "route_id"), "trip_id").select(
        "trip_id", "route_id", "start_s", "end_s", (F.col("end_s") - F.col("start_s")).alias("duration_s"), "n_calls"
    )


def route_service_span(durations: DataFrame) -> DataFrame:
    """Per route: trips, first and last start, and last end of the day."""
    return (
        durations.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count("*").alias("n_trips"),
            F.min("start_s").alias("first_s"),
            F.max("start_s").alias("last_s"),
            F.max("end_s").alias("end_s"),
        )
    )


def gaps_to_previous(df: DataFrame, group: list[str]) -> DataFrame:
    """``gap_s``: each row's ``dep_s`` minus the previous row's in its group.

    Rows are ordered by ``dep_s`` then ``trip_id``; the first row of a group
    has no gap and is dropped. Of the rows of one second only the first can
    have a gap, so no task orders more than one second of a group, however
    hot it is. The second before comes from a table with one row for each
    second that the group uses. Both sides read the same exchange, so the
    rows are made once.
    """
    rows = df.select(*group, "trip_id", "dep_s").repartition(*group, "dep_s")
    seconds = rows.groupBy(*group, "dep_s").agg(F.min("trip_id").alias("first_trip"))
    before = F.lag("dep_s").over(Window.partitionBy(*group).orderBy("dep_s"))
    seconds = seconds.select(*group, "dep_s", "first_trip", before.alias("prev_dep_s"))
    rank = F.row_number().over(Window.partitionBy(*group, "dep_s").orderBy(F.col("trip_id").asc_nulls_last()))
    # first_trip takes part, so that both sides need the same columns of the exchange
    first = (F.col("rank") == 1) & F.col("first_trip").eqNullSafe(F.col("trip_id"))
    gap = F.when(first, F.col("dep_s") - F.col("prev_dep_s")).otherwise(F.lit(0)).cast("bigint")
    gaps = rows.withColumn("rank", rank).join(seconds, [*group, "dep_s"]).withColumn("gap_s", gap)
    return gaps.where(F.col("gap_s").isNotNull()).select(*group, "trip_id", "dep_s", "gap_s")


def stop_headways(calls: DataFrame, trips: DataFrame) -> DataFrame:
    """Gaps between consecutive departures of one route at one stop."""
    routed = calls.join(trips.select("trip_id", "route_id"), "trip_id").where(
        F.col("dep_s").isNotNull() & F.col("stop_id").isNotNull() & F.col("route_id").isNotNull()
    )
    return gaps_to_previous(routed, ["route_id", "stop_id"])


def consecutive_segments(calls: DataFrame) -> DataFrame:
    """Each call with a stop and a readable time, paired with the next such call.

    Columns: ``trip_id, from_stop_id, to_stop_id, dep_s, next_dep_s, run_s``.
    """
    kept = calls.where(F.col("stop_id").isNotNull() & F.col("dep_s").isNotNull())
    w = Window.partitionBy("trip_id").orderBy(*call_order())
    segs = kept.select(
        "trip_id",
        F.col("stop_id").alias("from_stop_id"),
        F.lead("stop_id").over(w).alias("to_stop_id"),
        "dep_s",
        F.lead("dep_s").over(w).alias("next_dep_s"),
    ).where(F.col("next_dep_s").isNotNull())
    return segs.withColumn("run_s", F.col("next_dep_s") - F.col("dep_s"))


def segment_run_times(segments: DataFrame) -> DataFrame:
    """Run time statistics per ordered stop pair; the median is the lower middle."""
    return segments.groupBy("from_stop_id", "to_stop_id").agg(
        F.count("*").alias("n"),
        F.min("run_s").alias("min_s"),
        F.max("run_s").alias("max_s"),
        F.avg("run_s").cast("double").alias("mean_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY run_s)").cast("bigint").alias("median_s"),
    )


def approx_run_time_quantiles(segments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of run times per stop pair.

    ``percentile_approx`` keeps a bounded sketch per pair, merged map side;
    its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("run_s", [0.5, 0.9], accuracy)
    grouped = segments.groupBy("from_stop_id", "to_stop_id").agg(F.count("*").alias("n"), q.alias("q"))
    return grouped.select(
        "from_stop_id", "to_stop_id", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def approx_distinct_trips_per_stop(stop_times: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct trips per stop id, from sketches that count small sets almost exactly.

    With 2**14 buckets the relative error of large sets is about 0.8%.
    """
    return (
        stop_times.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", log_buckets)).cast("double").alias("trips_est"))
    )


def frequent_stops(stop_times: DataFrame, share: float = 0.01) -> DataFrame:
    """Stop ids carrying at least ``share`` of all rows with a stop id.

    Counts are exact (a partial aggregate per task, then per id); the total
    is a scalar subquery, so no table is joined to every row.
    """
    rows = stop_times.where(F.col("stop_id").isNotNull())
    total = rows.select(F.count("*")).scalar()
    counts = rows.groupBy("stop_id").agg(F.count("*").alias("n_est"))
    return counts.where(F.col("n_est") >= F.lit(share) * total)


def named_stop_locations(stop_aliases: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean coordinates of the ids behind each named stop of each network.

    Only plain decimal numbers count as coordinates.
    """
    located = stops.select(
        "stop_id",
        decimal_number("stop_lat").alias("lat"),
        decimal_number("stop_lon").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    ids = stop_aliases.select("network", "stop", "stop_id").distinct()
    joined = ids.join(located, "stop_id", "left")
    return joined.groupBy("network", "stop").agg(
        F.count("*").alias("n_ids"),
        F.count("lat").alias("n_located"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
    )


def ordered_lists(calls: DataFrame, value: Column, name: str) -> DataFrame:
    """Per trip, the list of ``value`` in call order, nulls kept as elements."""
    element = F.struct(call_order_key().alias("k"), value.alias("v"))
    grouped = calls.groupBy("trip_id").agg(F.sort_array(F.collect_list(element)).alias("l"))
    return grouped.select("trip_id", F.transform("l", lambda e: e["v"]).alias(name))


def distinct_rows(stop_times: DataFrame) -> DataFrame:
    """Stop time rows with a trip id, exact repeats once, typed for ordering.

    Partitioned on the trip first, which serves the de-duplication and the
    per-trip work after it with one exchange.
    """
    rows = stop_times.select(*STOP_TIME_COLUMNS).where(F.col("trip_id").isNotNull()).repartition("trip_id").distinct()
    return rows.withColumn("seq", sequence_number("stop_sequence"))


def route_stop_patterns(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct stop id sequences per route, with the trips running each."""
    patterns = ordered_lists(distinct_rows(stop_times), F.col("stop_id"), "pattern")
    routed = patterns.join(trips.select("trip_id", "route_id").distinct(), "trip_id")
    return routed.groupBy("route_id", "pattern").agg(
        F.countDistinct("trip_id").alias("n_trips"),
        F.min("trip_id").alias("example_trip"),
    ).select("route_id", "pattern", "n_trips", "example_trip", F.size("pattern").cast("int").alias("n_stops"))


def duplicate_trip_schedules(calls: DataFrame) -> DataFrame:
    """Groups of trips with identical ordered ``(stop_id, departure_time)`` lists."""
    schedules = ordered_lists(calls, F.struct("stop_id", "departure_time"), "schedule").where(F.size("schedule") > 0)
    grouped = schedules.groupBy("schedule").agg(
        F.min("trip_id").alias("first_trip"),
        F.array_sort(F.collect_list("trip_id")).alias("trip_ids"),
        F.count("*").alias("n_trips"),
    )
    return grouped.where(F.col("n_trips") >= 2).select(
        "first_trip", "trip_ids", "n_trips", F.size("schedule").cast("int").alias("n_calls")
    )


def stop_dwell_times(calls: DataFrame) -> DataFrame:
    """Dwell (departure minus arrival of the same call) per stop id.

    Only calls with a stop id and both times readable count. Columns:
    ``stop_id, n_calls, mean_dwell_s, median_dwell_s`` (lower middle),
    ``max_dwell_s`` and ``n_negative`` (calls departing before they arrive).
    """
    timed = calls.where(F.col("stop_id").isNotNull() & F.col("dep_s").isNotNull() & F.col("arr_s").isNotNull())
    dwell = timed.withColumn("dwell_s", F.col("dep_s") - F.col("arr_s"))
    return dwell.groupBy("stop_id").agg(
        F.count("*").alias("n_calls"),
        F.avg("dwell_s").cast("double").alias("mean_dwell_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY dwell_s)").cast("bigint").alias("median_dwell_s"),
        F.max("dwell_s").alias("max_dwell_s"),
        F.sum(F.when(F.col("dwell_s") < 0, 1).otherwise(0)).cast("bigint").alias("n_negative"),
    )


def block_vehicle_duties(durations: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips sharing a ``block_id`` (one vehicle's day) in start order, with layovers.

    ``durations`` are the day's trips with ``start_s, end_s``. Columns:
    ``block_id, trip_id, duty_pos`` (1-based), ``start_s, end_s`` and
    ``layover_s``, the start minus the previous trip's end (null for the
    first trip; negative when trips of one block overlap).
    """
    blocks = trips.select("trip_id", "block_id").where(F.col("block_id").isNotNull()).distinct()
    duties = durations.select("trip_id", "start_s", "end_s").join(blocks, "trip_id")
    w = Window.partitionBy("block_id").orderBy("start_s", "trip_id")
    return duties.select(
        "block_id",
        "trip_id",
        F.row_number().over(w).cast("int").alias("duty_pos"),
        "start_s",
        "end_s",
        (F.col("start_s") - F.lag("end_s").over(w)).alias("layover_s"),
    )


def route_hourly_frequency(calls: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips per route and service-day hour at the stop where most of the route's trips call.

    Ties go to the smallest stop id. A trip that calls there in two hours
    counts in both, but once for the choice of the stop. Each aggregate
    combines map side, so a busy route or stop is no hot key.
    """
    routed = calls.where(F.col("dep_s").isNotNull() & F.col("stop_id").isNotNull()).join(
        trips.where(F.col("route_id").isNotNull()).select("trip_id", "route_id"), "trip_id"
    )
    hour = F.floor(F.col("dep_s") / 3600).cast("int")
    visits = routed.groupBy("route_id", "stop_id", "trip_id").agg(F.collect_set(hour).alias("hours"))
    hourly = (
        visits.select("route_id", "stop_id", F.array_min("hours").alias("first"), F.explode("hours").alias("hour"))
        .groupBy("route_id", "stop_id", "hour")
        .agg(F.count("*").alias("n_trips"), F.count_if(F.col("hour") == F.col("first")).alias("n_first"))
    )
    # A service day has at most 100 hours, so a stop's list is short.
    stops = hourly.groupBy("route_id", "stop_id").agg(
        F.sum("n_first").alias("n"), F.collect_list(F.struct("hour", "n_trips")).alias("hours")
    )
    busiest = stops.groupBy("route_id").agg(
        F.min_by(F.struct("stop_id", "hours"), F.struct(-F.col("n"), F.col("stop_id"))).alias("top")
    )
    return busiest.select("route_id", F.col("top.stop_id").alias("stop_id"), F.explode("top.hours").alias("h")).select(
        "route_id", "h.hour", "stop_id", "h.n_trips"
    )


# Metres travelled: digits, with an optional decimal part.
DISTANCE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# No scheduled vehicle is faster, in metres per second.
TOP_SPEED = 50


def trip_speed_profile(stop_times: DataFrame, top_speed: float = TOP_SPEED) -> DataFrame:
    """Scheduled speed between neighbouring calls of every trip that have a distance and a departure.

    ``impossible`` marks segments that go back in distance or time, move in
    no time, or are faster than ``top_speed``. Rows are hashed on the trip
    once, for both the de-duplication and the window.
    """
    rows = stop_times.select(*STOP_TIME_COLUMNS).where(F.col("trip_id").isNotNull()).repartition("trip_id").distinct()
    calls = rows.select(
        "trip_id", sequence_number("stop_sequence").alias("seq"), "stop_id", "departure_time", "arrival_time", "shape_dist_traveled",
        service_seconds("departure_time").alias("dep_s"),
        F.coalesce(service_seconds("arrival_time"), service_seconds("departure_time")).alias("reached_s"),
        F.when(F.col("shape_dist_traveled").rlike(DISTANCE_PATTERN), F.col("shape_dist_traveled")).cast("double").alias("dist"),
    ).where(F.col("dep_s").isNotNull() & F.col("dist").isNotNull())
    w = Window.partitionBy("trip_id").orderBy(
        *call_order(), F.col("arrival_time").asc_nulls_first(), F.col("shape_dist_traveled").asc_nulls_first()
    )
    segments = calls.select(
        "trip_id",
        F.row_number().over(w).cast("int").alias("leg"),
        F.col("stop_id").alias("from_stop_id"),
        F.lead("stop_id").over(w).alias("to_stop_id"),
        (F.lead("dist").over(w) - F.col("dist")).alias("dist_m"),
        (F.lead("reached_s").over(w) - F.col("dep_s")).alias("run_s"),
    ).where(F.col("run_s").isNotNull())
    dist, run = F.col("dist_m"), F.col("run_s")
    timed = segments.withColumn("speed_ms", F.when(run > 0, dist / run))
    wrong = (dist < 0) | (run < 0) | ((run == 0) & (dist > 0)) | F.coalesce(F.col("speed_ms") > top_speed, F.lit(False))
    return timed.withColumn("impossible", wrong)


def service_day_changes(stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame, before: str, after: str) -> DataFrame:
    """Departures of a route at a stop and second that one of two service days has more often.

    Each trip carries a flag for either day, so the stop times are read once
    for both. Trip ids don't matter, only routes, stops and times.
    """
    on_before, on_after = (F.max((F.col("date") == F.lit(day)).cast("int")) for day in (before, after))
    services = calendar_dates.where(F.col("date").isin(before, after)).groupBy("service_id").agg(
        on_before.alias("on_before"), on_after.alias("on_after")
    )
    running = trips.where(F.col("trip_id").isNotNull()).join(services, "service_id").groupBy("trip_id", "route_id").agg(
        F.max("on_before").alias("on_before"), F.max("on_after").alias("on_after")
    )
    rows = by_trip(stop_times.select("trip_id", "stop_id", "departure_time")).where(F.col("stop_id").isNotNull())
    calls = rows.select("trip_id", "stop_id", service_seconds("departure_time").alias("dep_s"))
    made = calls.where(F.col("dep_s").isNotNull()).join(running, "trip_id").distinct()
    counts = made.groupBy("route_id", "stop_id", "dep_s").agg(
        F.sum("on_before").alias("n_before"), F.sum("on_after").alias("n_after")
    )
    return counts.where(F.col("n_before") != F.col("n_after"))


def service_day_types(stop_times: DataFrame, trips: DataFrame, days: DataFrame) -> DataFrame:
    """Which dates of a route have the same timetable: ``route_id, date, first_date, n_dates``.

    ``days`` has the dates of each service. A timetable says how many trips of
    the route depart at each stop and second; trip and service ids don't
    matter. ``first_date`` is the earliest date of the same type and
    ``n_dates`` the number of its dates.

    Timetables are compared by two 64-bit checksums that are sums over their
    departures. A date's sums are those of its services, so no departure is
    repeated for each date that it runs on.
    """
    rows = by_trip(stop_times.select("trip_id", "stop_id", "departure_time")).where(F.col("stop_id").isNotNull())
    calls = rows.select("trip_id", "stop_id", service_seconds("departure_time").alias("dep_s"))
    routed = trips.where(F.col("route_id").isNotNull() & F.col("service_id").isNotNull()).select("trip_id", "route_id", "service_id").distinct()
    made = calls.where(F.col("dep_s").isNotNull()).join(routed, "trip_id").distinct()
    checksums = [F.sum(F.xxhash64("stop_id", "dep_s", F.lit(k)).cast("decimal(20,0)")).alias(f"c{k}") for k in (1, 2)]
    services = made.groupBy("route_id", "service_id").agg(*checksums, F.count("*").alias("n"))
    dates = services.join(days, "service_id").groupBy("route_id", "date").agg(*[F.sum(c).alias(c) for c in ("c1", "c2", "n")])
    alike = Window.partitionBy("route_id", "c1", "c2", "n")
    return dates.select("route_id", "date", F.min("date").over(alike).alias("first_date"), F.count("*").over(alike).alias("n_dates"))
