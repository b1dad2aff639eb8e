"""From raw stop times to ordered, named timetables.

The calls of a trip are ordered by their sequence number read as an integer
(malformed or null first), then by departure text, then by stop id, nulls
first. Stop ids are named through a network's alias table; calls without a
name are dropped, and an id with several names takes the smallest one so the
lookup can never multiply rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitloom.functions import sequence_number, service_seconds

STOP_TIME_COLUMNS = (
    "trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time",
    "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled",
)


#: Stop time rows that a task holds at once, about, where the calls of a trip must meet.
ROWS_PER_TASK = 500_000


def by_trip(stop_times: DataFrame) -> DataFrame:
    """Hash stop times on their trip, over so many tasks that a task's share stays the same as a feed grows.

    Joins, de-duplication and windows on the trip then need no other exchange.
    The rows are counted first, which for Parquet only reads the files' footers.
    """
    n = max(stop_times.sparkSession.sparkContext.defaultParallelism, ceil(stop_times.count() / ROWS_PER_TASK))
    return stop_times.repartition(n, "trip_id")


def typed_stop_times(stop_times: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed calls: ``trip_id, seq, stop_id, dep_s, arr_s, dep_valid``.

    ``seq`` is the trimmed sequence read as an int, ``dep_s`` and ``arr_s``
    the departure and arrival as service-day seconds; anything unreadable is
    null. With ``keep_text`` the original ``departure_time`` text is kept too.
    """
    cols = [
        F.col("trip_id"),
        sequence_number("stop_sequence").alias("seq"),
        F.col("stop_id"),
        service_seconds("departure_time").alias("dep_s"),
        service_seconds("arrival_time").alias("arr_s"),
    ]
    typed = stop_times.select(*cols, *([F.col("departure_time")] if keep_text else []))
    return typed.withColumn("dep_valid", F.col("dep_s").isNotNull())


def call_order() -> list[Column]:
    """Sort order of calls within a trip, for windows."""
    return [
        F.col("seq").asc_nulls_first(),
        F.col("departure_time").asc_nulls_first(),
        F.col("stop_id").asc_nulls_first(),
    ]


def call_order_key() -> Column:
    """The same order as one struct, for ``sort_array`` and ``min_by``.

    Null flags come first in each pair so that nulls sort first whatever the
    engine's default null ordering inside structs.
    """
    return F.struct(
        F.col("seq").isNotNull().alias("has_seq"),
        F.col("seq"),
        F.col("departure_time").isNotNull().alias("has_dep"),
        F.col("departure_time").alias("dep_text"),
        F.col("stop_id").isNotNull().alias("has_stop"),
        F.col("stop_id").alias("stop_key"),
    )


def stop_names(stop_aliases: DataFrame, network: str) -> DataFrame:
    """One name per stop id of ``network``: ``stop_id, stop``.

    An id listed under several names takes the smallest by code point;
    repeated alias rows change nothing.
    """
    return (
        stop_aliases.where(F.col("network") == F.lit(network))
        .groupBy("stop_id")
        .agg(F.min("stop").alias("stop"))
    )


def resolve_stops(calls: DataFrame, names: DataFrame) -> DataFrame:
    """Inner lookup of each call's stop id in ``names``; unnamed calls drop.

    ``names`` has one row per id, so every call gives at most one row.
    Repeated calls stay repeated. Names are broadcast: a network has few stops
    next to its calls, which stay where they lie.
    """
    return calls.join(F.broadcast(names), "stop_id")


def day_calls(stop_times: DataFrame, trips: DataFrame, distinct_rows: bool = True) -> DataFrame:
    """Stop time rows of the given trips, typed, with the text of the times.

    ``trips`` needs only ``trip_id``. With ``distinct_rows`` exact repeated
    rows (all feed columns equal) count once. They are then hash-partitioned
    on the trip first, a layout that already satisfies the join, the
    de-duplication (the trip is one of its keys) and every later per-trip
    window or aggregate, so the calls cross the network once.
    """
    rows, chosen = stop_times.select(*STOP_TIME_COLUMNS), trips.select("trip_id")
    if distinct_rows:  # a semi join would be moved before the partitioning, and the rows be shuffled for both
        rows = by_trip(rows).join(chosen, "trip_id").distinct()
    else:
        rows = rows.join(chosen, "trip_id", "left_semi")
    return rows.select(
        "trip_id",
        sequence_number("stop_sequence").alias("seq"),
        "stop_id",
        "departure_time",
        "arrival_time",
        service_seconds("departure_time").alias("dep_s"),
        service_seconds("arrival_time").alias("arr_s"),
    )


def ordered_stop_times(calls: DataFrame) -> DataFrame:
    """Number the calls of each trip in call order: ``pos`` from 1.

    ``calls`` needs ``trip_id, seq, stop_id, departure_time``.
    """
    w = Window.partitionBy("trip_id").orderBy(*call_order())
    return calls.withColumn("pos", F.row_number().over(w))


def filled_stop_times(stop_times: DataFrame) -> DataFrame:
    """Every call of the feed with a time: its own, or one estimated from the calls around it.

    ``stop_times`` are raw rows; exact repeats count once and rows without a
    trip id are left out. A call's own time is its departure, else its
    arrival. A call without one takes the nearest calls of its trip that have
    one, before and after it, and the share of the way between them that its
    position marks, rounded down to a second; without either neighbour it
    stays null. Times that run backwards are not mended. Columns: ``trip_id,
    pos, stop_id, time_s, estimated``.

    All lookups share one window, so the rows are hashed and sorted on the
    trip once.
    """
    rows = stop_times.select(*STOP_TIME_COLUMNS).where(F.col("trip_id").isNotNull()).repartition("trip_id").distinct()
    calls = rows.select(
        "trip_id", "stop_id", "departure_time", "arrival_time",
        sequence_number("stop_sequence").alias("seq"),
        F.coalesce(service_seconds("departure_time"), service_seconds("arrival_time")).alias("own"),
    )
    order = ", ".join(f"{c} NULLS FIRST" for c in ("seq", "departure_time", "stop_id", "arrival_time"))
    w = f"OVER (PARTITION BY trip_id ORDER BY {order})"
    placed = calls.withColumn("pos", F.expr(f"row_number() {w}"))
    known = placed.withColumn("known", F.when(F.col("own").isNotNull(), F.struct("pos", "own")))
    around = known.withColumns({"a": F.expr(f"lag(known) IGNORE NULLS {w}"), "b": F.expr(f"lead(known) IGNORE NULLS {w}")})
    step = (F.col("b.own") - F.col("a.own")) * (F.col("pos") - F.col("a.pos")) / (F.col("b.pos") - F.col("a.pos"))
    guess = (F.col("a.own") + F.floor(step)).cast("bigint")
    return around.select(
        "trip_id",
        "pos",
        "stop_id",
        F.coalesce("own", guess).alias("time_s"),
        (F.col("own").isNull() & guess.isNotNull()).alias("estimated"),
    )


def nest_timetables(named_calls: DataFrame, keys: list[str]) -> DataFrame:
    """One row per trip with its ordered ``stops`` list of ``(stop, time)``.

    ``named_calls`` needs the ordering columns (``seq, departure_time,
    stop_id``) and ``stop``. The list is sorted on an explicit key inside
    each element, since ``collect_list`` itself has no order; the key is
    then dropped. ``n_calls`` is the length of the list. Calls that are hashed
    on their trip stay where they are.
    """
    element = F.struct(call_order_key().alias("k"), F.col("stop"), F.col("departure_time").alias("time"))
    nested = named_calls.groupBy(*keys).agg(F.sort_array(F.collect_list(element)).alias("calls"))
    return nested.select(
        *keys,
        F.size("calls").alias("n_calls"),
        F.transform("calls", lambda c: F.struct(c["stop"].alias("stop"), c["time"].alias("time"))).alias("stops"),
    )


def tag_and_union(timetables: dict[str, DataFrame], tag_column: str = "type") -> DataFrame:
    """Add a constant tag to each timetable and stack them, keeping repeats."""
    tagged = [df.withColumn(tag_column, F.lit(tag)) for tag, df in timetables.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
