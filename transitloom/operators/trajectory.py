"""Trajectories: where every vehicle is at any set of instants.

A timetable entry's usable calls (those with a readable time, in list order)
form a piecewise-linear time series. A trip is under way strictly between its
first and last usable call. At an instant ``t`` it is on the *first* segment
whose end time exceeds ``t``; with ``valid_from_s`` the running maximum of
the call times up to the segment's start, that segment is exactly the one
with ``valid_from_s <= t < to_s``, so no ranking step is needed.

Each segment therefore owns a half-open interval of instants, disjoint from
the other segments of its trip. Instants are matched to intervals either by
generating the grid points inside each interval (a regular grid needs no
join at all) or by an equi-join on nested time ranges followed by the exact
predicate (any table of instants); neither compares all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitloom.functions import service_seconds

TRIP_KEY = ["network", "trip_id"]

# Direction labels per network: (anchor stop, label when the trip starts there, label otherwise).
DirectionRules = dict[str, tuple[str, str, str]]


def entry_calls(entries: DataFrame) -> DataFrame:
    """One row per call of each timetable entry, with its service-day seconds.

    Entries with a null trip id are ignored and exactly repeated entries
    count once. Columns: ``network, trip_id, call_idx, stop, time, time_s``
    (``call_idx`` is the 0-based list position; ``time_s`` is null when the
    time text does not read).
    """
    unique = entries.where(F.col("trip_id").isNotNull()).select("network", "trip_id", "type", "stops").distinct()
    calls = unique.select("network", "trip_id", F.posexplode("stops").alias("call_idx", "call"))
    return calls.select(
        "network",
        "trip_id",
        F.col("call_idx").cast("int"),
        F.col("call.stop").alias("stop"),
        F.col("call.time").alias("time"),
        service_seconds("call.time").alias("time_s"),
    )


def usable_calls(calls: DataFrame) -> DataFrame:
    """The calls with a readable time."""
    return calls.where(F.col("time_s").isNotNull())


def trip_spans(calls: DataFrame) -> DataFrame:
    """First and last usable time of each trip, by list position, and its origin.

    Columns: ``network, trip_id, start_s, end_s, origin, n_calls``. The span
    uses the first and last usable call, not the smallest and largest time.
    """
    return (
        usable_calls(calls)
        .groupBy(*TRIP_KEY)
        .agg(
            F.min_by("time_s", "call_idx").alias("start_s"),
            F.max_by("time_s", "call_idx").alias("end_s"),
            F.min_by("stop", "call_idx").alias("origin"),
            F.count("*").cast("int").alias("n_calls"),
        )
    )


def segment_windows(calls: DataFrame) -> DataFrame:
    """Each usable call paired with the next one, with its trip's span.

    Columns: ``network, trip_id, call_idx, from_stop, to_stop, from_s, to_s,
    valid_from_s, start_s, end_s, origin``. One window over the trip gives
    the next call, the running maximum and the span in a single sort.
    """
    ordered = Window.partitionBy(*TRIP_KEY).orderBy("call_idx")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    segs = usable_calls(calls).select(
        *TRIP_KEY,
        "call_idx",
        F.col("stop").alias("from_stop"),
        F.lead("stop").over(ordered).alias("to_stop"),
        F.col("time_s").alias("from_s"),
        F.lead("time_s").over(ordered).alias("to_s"),
        F.max("time_s").over(running).alias("valid_from_s"),
        F.first("time_s").over(whole).alias("start_s"),
        F.last("time_s").over(whole).alias("end_s"),
        F.first("stop").over(whole).alias("origin"),
        F.lead("call_idx").over(ordered).alias("next_idx"),
    )
    return segs.where(F.col("next_idx").isNotNull()).drop("next_idx")


def trip_segments(calls: DataFrame) -> DataFrame:
    """Consecutive usable calls: ``network, trip_id, call_idx, from_stop,
    to_stop, from_s, to_s, valid_from_s``; zero-length and backward kept."""
    return segment_windows(calls).select(
        *TRIP_KEY, "call_idx", "from_stop", "to_stop", "from_s", "to_s", "valid_from_s"
    )


def _interval(segments: DataFrame) -> DataFrame:
    """Integer instants each segment owns: ``lo <= t <= hi``.

    ``t`` must satisfy ``valid_from_s <= t < to_s`` (the segment rule) and
    ``start_s < t < end_s`` (the trip is under way).
    """
    return segments.withColumn("lo", F.greatest(F.col("valid_from_s"), F.col("start_s") + 1)).withColumn(
        "hi", F.least(F.col("to_s") - 1, F.col("end_s") - 1)
    ).where(F.col("lo") <= F.col("hi"))


def on_grid(segments: DataFrame, grid_start: int, grid_end: int, step: int) -> DataFrame:
    """Match segments to the instants ``grid_start, grid_start + step, ... <= grid_end``.

    Each segment emits the grid points inside its interval; no join and no
    table of instants is needed. Adds ``t_s``.
    """
    iv = _interval(segments)
    first = F.greatest(F.col("lo"), F.lit(grid_start))
    last = F.least(F.col("hi"), F.lit(grid_end))
    k_lo = F.ceil((first - F.lit(grid_start)) / F.lit(step)).cast("bigint")
    k_hi = F.floor((last - F.lit(grid_start)) / F.lit(step)).cast("bigint")
    bounded = iv.withColumn("k_lo", k_lo).withColumn("k_hi", k_hi).where(F.col("k_lo") <= F.col("k_hi"))
    exploded = bounded.withColumn("k", F.explode(F.sequence("k_lo", "k_hi")))
    return exploded.withColumn("t_s", (F.lit(grid_start) + F.col("k") * F.lit(step)).cast("bigint")).drop(
        "k", "k_lo", "k_hi", "lo", "hi"
    )


# Lengths in seconds of the nested time ranges that match instants with segments: each twice the one before.
RANGES = tuple(1 << k for k in range(4, 13))


def at_instants(segments: DataFrame, instants: DataFrame) -> DataFrame:
    """Match segments to any table of instants (column ``t_s``, seconds, whole or fractional).

    An interval join on nested time ranges of 16 seconds to 68 minutes. A
    segment takes the shortest ranges that are as long as itself, so it lies
    in one or two of them (in a few more if it lasts for hours); an instant
    stands in one range of each length. The equi-join on the range is followed
    by the exact predicate: ``valid_from_s <= t < to_s`` and ``start_s < t <
    end_s``. There are thousands of keys and none holds a large share of
    either side, and a segment meets few instants that it doesn't match.
    """
    spans = segments.withColumn("lo", F.greatest("valid_from_s", "start_s")).withColumn("hi", F.least("to_s", "end_s"))
    fitting = F.lit(RANGES[-1])
    for length in reversed(RANGES[:-1]):
        fitting = F.when(F.col("hi") - F.col("lo") <= length, F.lit(length)).otherwise(fitting)
    ranges = F.sequence(F.floor(F.col("lo") / F.col("length")), F.floor((F.col("hi") - 1) / F.col("length")))
    spread = spans.where("lo < hi").withColumn("length", fitting).withColumn("range", F.explode(ranges))
    kind = "bigint" if instants.schema["t_s"].dataType.typeName() in ("byte", "short", "integer", "long") else "double"
    points = (
        instants.select(F.col("t_s").cast(kind))
        .where(F.col("t_s").isNotNull())
        .distinct()
        .withColumn("length", F.explode(F.array(*map(F.lit, RANGES))))
        .withColumn("range", F.floor(F.col("t_s") / F.col("length")))
    )
    t = F.col("t_s")
    inside = (F.col("valid_from_s") <= t) & (t < F.col("to_s")) & (F.col("start_s") < t) & (t < F.col("end_s"))
    return spread.join(points, ["length", "range"]).where(inside).drop("length", "range", "lo", "hi")


def instants_table(spark, instants) -> DataFrame:
    """A one-column ``t_s`` table from a list of instants in seconds; whole numbers unless one has a fraction."""
    whole = all(int(t) == t for t in instants)
    return spark.createDataFrame([(int(t) if whole else float(t),) for t in instants], f"t_s {'bigint' if whole else 'double'}")


def trips_under_way(matched: DataFrame) -> DataFrame:
    """``network, trip_id, t_s, start_s, end_s`` of matched segments."""
    return matched.select(*TRIP_KEY, "t_s", "start_s", "end_s")


def current_segment(matched: DataFrame) -> DataFrame:
    """The segment each under-way trip is on at each instant."""
    return matched.select(*TRIP_KEY, "t_s", "call_idx", "from_stop", "to_stop", "from_s", "to_s")


def axis_coords(stop_axes: DataFrame) -> DataFrame:
    """Evenly spaced coordinates 0..1 of each network's ordered stop list.

    ``coord = position / (n - 1)``, or 0.5 on a one-stop axis. The axes are
    fixed-size dimension tables, safe to broadcast.
    """
    axes = stop_axes.select("network", "stop", "position").distinct()
    n = F.count("*").over(Window.partitionBy("network"))
    coord = F.when(n == 1, F.lit(0.5)).otherwise(F.col("position") / (n - 1))
    return axes.select("network", "stop", coord.cast("double").alias("coord"))


def direction_label(rules: DirectionRules) -> Column:
    """Direction label from the trip's first usable stop, per network rule."""
    label = F.lit(None).cast("string")
    for network, (anchor, if_match, otherwise) in rules.items():
        label = F.when(
            F.col("network") == F.lit(network),
            F.when(F.col("origin") == F.lit(anchor), F.lit(if_match)).otherwise(F.lit(otherwise)),
        ).otherwise(label)
    return label


def interpolate_positions(matched: DataFrame, stop_axes: DataFrame, rules: DirectionRules) -> DataFrame:
    """Position along the network's axis and direction label at each instant.

    ``ratio = (t - from_s) / (to_s - from_s)`` lies in ``[0, 1)``;
    ``pos = c_from + ratio * (c_to - c_from)`` is null when either stop is
    not on the axis.
    """
    coords = F.broadcast(axis_coords(stop_axes))
    c_from = coords.select("network", F.col("stop").alias("from_stop"), F.col("coord").alias("c_from"))
    c_to = coords.select("network", F.col("stop").alias("to_stop"), F.col("coord").alias("c_to"))
    ratio = F.try_divide(F.col("t_s") - F.col("from_s"), F.col("to_s") - F.col("from_s")).cast("double")
    located = (
        matched.join(c_from, ["network", "from_stop"], "left")
        .join(c_to, ["network", "to_stop"], "left")
        .withColumn("ratio", ratio)
    )
    return located.select(
        *TRIP_KEY,
        "t_s",
        "call_idx",
        "from_stop",
        "to_stop",
        "ratio",
        (F.col("c_from") + F.col("ratio") * (F.col("c_to") - F.col("c_from"))).alias("pos"),
        direction_label(rules).alias("direction"),
    )


def position_changes(before: DataFrame, after: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys that enter or exit between two snapshots of positions.

    Keys compare null-safely; a key present on both sides is unchanged
    however often it repeats. Columns: ``change`` then the keys.
    """
    keys = keys or ["network", "pos", "direction"]
    a = before.select(*keys).distinct()
    b = after.select(*keys).distinct()

    def missing_from(left: DataFrame, right: DataFrame) -> DataFrame:
        cond = [left[k].eqNullSafe(right[k]) for k in keys]
        return left.join(right, cond, "left_anti")

    enter = missing_from(b, a).select(F.lit("enter").alias("change"), *keys)
    exit_ = missing_from(a, b).select(F.lit("exit").alias("change"), *keys)
    return enter.unionByName(exit_)


def fleet_profile(matched: DataFrame, networks: DataFrame, grid_start: int, grid_end: int, step: int) -> DataFrame:
    """Vehicles under way per network and grid instant, zero-filled.

    The dense frame is generated per network from the grid parameters (no
    join with a table of instants), then left-joined to the counts.
    """
    counts = matched.groupBy("network", "t_s").agg(F.countDistinct("trip_id").alias("n_vehicles"))
    frame = networks.select("network").distinct().select(
        "network", F.explode(F.sequence(F.lit(grid_start).cast("bigint"), F.lit(grid_end).cast("bigint"), F.lit(step).cast("bigint"))).alias("t_s")
    )
    return frame.join(counts, ["network", "t_s"], "left").select(
        "network", "t_s", F.coalesce("n_vehicles", F.lit(0)).cast("bigint").alias("n_vehicles")
    )


def peak_in_service(profile: DataFrame) -> DataFrame:
    """Largest vehicle count per network and the first instant it occurs."""
    best = F.max(F.struct(F.col("n_vehicles"), (-F.col("t_s")).alias("neg_t")))
    return profile.groupBy("network").agg(best.alias("b")).select(
        "network", F.col("b.n_vehicles").alias("peak"), (-F.col("b.neg_t")).alias("peak_t_s")
    )
