"""The network a day's trips form: links, connections and reachability.

Reachability jobs iterate joins to a fixpoint. The day's connections are
hash-partitioned by trip and kept once. Each round's state is written and read
back, which keeps the plan short and tells Spark how small it is: the round
then looks it up in place, without shuffling the connections. Rounds stop when nothing
improves, so no round limit caps the answer.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitloom.functions import service_seconds
from transitloom.operators.timetable import call_order
from transitloom.session import written

def named_stop_links(timetables: DataFrame) -> DataFrame:
    """Links between consecutive named calls with different names.

    ``timetables`` holds ``trip_id, stops``. Consecutive pairs come from
    zipping each list with itself shifted by one, inside the row.
    """
    n = F.size("stops")
    pairs = F.zip_with(
        F.slice("stops", 1, F.greatest(n - 1, F.lit(0))),
        F.slice("stops", 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.struct(a["stop"].alias("from_stop"), b["stop"].alias("to_stop")),
    )
    links = timetables.select("trip_id", F.explode(pairs).alias("l")).select("trip_id", "l.from_stop", "l.to_stop")
    links = links.where(~F.col("from_stop").eqNullSafe(F.col("to_stop")))
    return links.groupBy("from_stop", "to_stop").agg(
        F.countDistinct("trip_id").alias("n_trips"), F.count("*").alias("n_links")
    )


def direct_connections(timetables: DataFrame) -> DataFrame:
    """Per ordered pair of named stops: trips serving both in order, shortest ride.

    For each trip, every call ``i`` and later call ``j`` with different names,
    both times readable and ``time_j >= time_i`` serve ``(name_i, name_j)``.
    Pairs are formed inside each trip's row and reduced per trip before the
    shuffle, so a trip contributes each stop pair once.
    """
    n = F.size("stops")
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    def pairs_from(i: Column) -> Column:
        later = F.filter(idx, lambda j: (j > i) & (j <= n))
        return F.transform(
            later,
            lambda j: F.struct(
                F.element_at("stops", i)["stop"].alias("a"),
                F.element_at("stops", j)["stop"].alias("b"),
                service_seconds(F.element_at("stops", i)["time"]).alias("ta"),
                service_seconds(F.element_at("stops", j)["time"]).alias("tb"),
            ),
        )

    all_pairs = F.flatten(F.transform(F.filter(idx, lambda i: i <= n), pairs_from))
    rides = timetables.select("trip_id", F.explode(all_pairs).alias("p")).select(
        "trip_id", F.col("p.a").alias("from_stop"), F.col("p.b").alias("to_stop"), (F.col("p.tb") - F.col("p.ta")).alias("ride")
    )
    served = rides.where(~F.col("from_stop").eqNullSafe(F.col("to_stop")) & (F.col("ride") >= 0))
    per_trip = served.groupBy("trip_id", "from_stop", "to_stop").agg(F.min("ride").alias("ride"))
    return per_trip.groupBy("from_stop", "to_stop").agg(
        F.count("*").alias("n_trips"), F.min("ride").alias("min_ride_s")
    )


def _by_trip(df: DataFrame, *more: str) -> DataFrame:
    """Hash-partition on the trip, and on ``more`` columns, with a fixed count and keep it in storage.

    The fixed count keeps adaptive execution from coalescing partitions, and
    persisted data reports its layout, so every round's per-trip work runs
    without an exchange. Lost blocks are recomputed from the lineage.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "trip_id", *more).persist(StorageLevel.MEMORY_AND_DISK)


def day_connections(calls: DataFrame) -> DataFrame:
    """Consecutive usable calls of each trip as connections.

    ``calls`` are typed day calls (``trip_id, seq, stop_id, departure_time,
    dep_s, arr_s``). Calls need a stop id and a readable departure; the
    arrival is the next call's arrival time, else its departure. Columns:
    ``trip_id, idx, from_stop, to_stop, dep, arr, usable``.
    """
    kept = calls.where(F.col("stop_id").isNotNull() & F.col("dep_s").isNotNull())
    w = Window.partitionBy("trip_id").orderBy(*call_order())
    conns = kept.select(
        "trip_id",
        F.row_number().over(w).alias("idx"),
        F.col("stop_id").alias("from_stop"),
        F.lead("stop_id").over(w).alias("to_stop"),
        F.col("dep_s").alias("dep"),
        F.lead(F.coalesce("arr_s", "dep_s")).over(w).alias("arr"),
    ).where(F.col("to_stop").isNotNull())
    return conns.withColumn("usable", F.col("arr") >= F.col("dep"))


def earliest_arrival(spark: SparkSession, connections: DataFrame, origin: str, start_s: int) -> DataFrame:
    """Earliest arrival at every stop reachable from ``origin`` at ``start_s``.

    A connection can be taken when the traveller is at its stop at or before
    its departure, or stays on board from the previous connection of the
    same trip; an unusable connection (arrival before departure) breaks the
    ride. Changes take no time. Each round boards at the stops whose arrival
    the round before improved, and rides on until a break; rounds repeat
    until no arrival improves, which they must, as each one lowers an
    arrival. The origin keeps ``start_s``.

    Rides without a break are numbered once. A round then needs the first
    place where each ride is boarded, and only looks at those rides.
    """
    so_far = Window.partitionBy("trip_id").orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rides = connections.withColumn("ride", F.sum(F.when(F.col("usable"), 0).otherwise(1)).over(so_far)).where("usable").drop("usable")
    conns = _by_trip(rides, "ride")
    best = written(spark.createDataFrame([(origin, int(start_s))], "stop_id string, arrival_s bigint"), "arrivals")
    improved = best
    while not improved.isEmpty():
        at_stop = improved.select(F.col("stop_id").alias("from_stop"), F.col("arrival_s").alias("ready"))
        boarded = conns.join(at_stop, "from_stop").where("ready <= dep").groupBy("trip_id", "ride").agg(F.min("idx").alias("since"))
        taken = conns.join(boarded, ["trip_id", "ride"]).where("idx >= since")
        reached = taken.groupBy(F.col("to_stop").alias("stop_id")).agg(F.min("arr").alias("arrival_s"))
        merged = (
            best.unionByName(reached.where(F.col("stop_id") != F.lit(origin)))
            .groupBy("stop_id")
            .agg(F.min("arrival_s").alias("arrival_s"))
        )
        merged = written(merged, "arrivals")
        improved = written(merged.join(best, ["stop_id", "arrival_s"], "left_anti"), "improved")
        best = merged
    conns.unpersist()
    return best


def trip_hops(spark: SparkSession, calls: DataFrame, origin: str) -> DataFrame:
    """Fewest vehicles from ``origin`` to every reachable stop, ignoring clock times.

    ``calls`` are the day's calls with ``trip_id, stop_id`` and the ordering
    columns. A trip boarded at a stop reached with ``k`` vehicles brings
    every later stop of that trip within ``k + 1``. Rounds run breadth first
    until a round reaches no new stop.
    """
    w = Window.partitionBy("trip_id").orderBy(*call_order())
    positioned = calls.where(F.col("stop_id").isNotNull()).select("trip_id", "stop_id", F.row_number().over(w).alias("pos"))
    positioned = positioned.persist(StorageLevel.MEMORY_AND_DISK)
    reached = written(spark.createDataFrame([(origin, 0)], "stop_id string, hops int"), "reached")
    frontier, k = reached, 0
    while not frontier.isEmpty():
        boards = positioned.join(frontier.select("stop_id"), "stop_id").groupBy("trip_id").agg(
            F.min("pos").alias("board_pos")
        )
        later = positioned.join(boards, "trip_id").where(F.col("pos") > F.col("board_pos")).select("stop_id").distinct()
        frontier = written(later.join(reached, "stop_id", "left_anti").withColumn("hops", F.lit(k + 1)), "frontier")
        reached = written(reached.unionByName(frontier), "reached")
        k += 1
    positioned.unpersist()
    return reached


def ordered_positions(calls: DataFrame) -> DataFrame:
    """Day calls with ``pos`` (1-based, call order) and ``n`` (calls of the trip)."""
    w = Window.partitionBy("trip_id").orderBy(*call_order())
    return calls.withColumn("pos", F.row_number().over(w)).withColumn(
        "n", F.count("*").over(Window.partitionBy("trip_id"))
    )


def _second_table(departures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Departure seconds and a dense per-second lookup.

    ``seconds``: each distinct departure second ``s`` with ``cnt`` and rank
    ``rk``. ``dense``: every second ``x`` between the first and last
    departure with ``upto`` (departures at or before ``x``) and ``next_rk``
    (rank of the first departure second at or after ``x``). Both are bounded
    by the length of the service day in seconds, not by the data volume.
    """
    seconds = departures.groupBy(F.col("dep_s").alias("s")).agg(F.count("*").alias("cnt"))
    order = Window.orderBy("s")
    seconds = seconds.withColumn("rk", F.row_number().over(order)).withColumn(
        "cum", F.sum("cnt").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    bounds = seconds.agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    span = bounds.select(F.explode(F.sequence("lo", "hi")).alias("x"))
    dense = span.join(seconds, span.x == seconds.s, "left")
    # Both lookups are running frames (one ascending, one descending): an
    # unbounded-following frame would be re-aggregated for every row.
    up = Window.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.orderBy(F.col("x").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dense = dense.select(
        "x",
        F.coalesce(F.last("cum", ignorenulls=True).over(up), F.lit(0)).alias("upto"),
        F.last("rk", ignorenulls=True).over(down).alias("next_rk"),
    )
    return seconds.select("s", "cnt", "rk"), dense


def transfer_options(arrivals: DataFrame, departures: DataFrame, min_s: int, max_s: int) -> DataFrame:
    """For each arrival, departures of other trips within ``[a + min_s, a + max_s]``.

    ``arrivals``: ``trip_id, a``; ``departures``: ``trip_id, dep_s``. Returns
    ``trip_id, arr_s, n_out, first_out_s`` with one row per arrival row.

    Counts come from a cumulative count per second of the day (a bounded
    table), minus the arriving trip's own departures in the window, found by
    a join on the trip. The first other-trip departure is among the first
    ``m + 1`` departure seconds of the window, where ``m`` is the number of
    the trip's own departures there, so only those seconds are examined. No
    arrival is ever paired with all departures of the window.
    """
    seconds, dense = _second_table(departures)
    total = departures.select(F.count("*")).scalar()
    arr = arrivals.groupBy("trip_id", "a").agg(F.count("*").alias("mult"))

    def lookup(offset: int, name: str, col: str) -> DataFrame:
        return dense.select((F.col("x") - offset).alias("a"), F.col(col).alias(name))

    hi = F.col("a") + max_s
    lo = F.col("a") + min_s
    first_s = seconds.select(F.min("s")).scalar()
    last_s = seconds.select(F.max("s")).scalar()
    base = (
        arr.join(lookup(max_s, "upto_hi", "upto"), "a", "left")
        .join(lookup(min_s - 1, "upto_lo", "upto"), "a", "left")
        .join(lookup(min_s, "rk_lo", "next_rk"), "a", "left")
    )
    upto_hi = F.when(hi < first_s, 0).when(hi > last_s, total).otherwise(F.col("upto_hi"))
    upto_lo = F.when(lo - 1 < first_s, 0).when(lo - 1 > last_s, total).otherwise(F.col("upto_lo"))
    rk_lo = F.when(lo < first_s, 1).when(lo > last_s, None).otherwise(F.col("rk_lo"))
    base = base.select("trip_id", "a", "mult", F.coalesce(upto_hi - upto_lo, F.lit(0)).alias("n_all"), rk_lo.alias("rk_lo"))

    own = departures.groupBy("trip_id", "dep_s").agg(F.count("*").alias("own_cnt"))
    own_in_window = (
        arr.join(own, "trip_id")
        .where((F.col("dep_s") >= lo) & (F.col("dep_s") <= hi))
        .groupBy("trip_id", "a")
        .agg(F.sum("own_cnt").alias("m"))
    )
    counted = base.join(own_in_window, ["trip_id", "a"], "left").withColumn("m", F.coalesce("m", F.lit(0)))

    candidates = counted.where(F.col("rk_lo").isNotNull()).select(
        "trip_id", "a", F.explode(F.sequence("rk_lo", F.col("rk_lo") + F.col("m"))).alias("rk")
    )
    firsts = (
        candidates.join(seconds, "rk")
        .where(F.col("s") <= hi)
        .join(own.withColumnRenamed("dep_s", "s"), ["trip_id", "s"], "left")
        .where(F.col("cnt") - F.coalesce(F.col("own_cnt"), F.lit(0)) > 0)
        .groupBy("trip_id", "a")
        .agg(F.min("s").alias("first_out_s"))
    )
    result = counted.join(firsts, ["trip_id", "a"], "left")
    return result.select(
        "trip_id",
        F.col("a").alias("arr_s"),
        (F.col("n_all") - F.col("m")).cast("bigint").alias("n_out"),
        F.col("first_out_s").cast("bigint").alias("first_out_s"),
        F.explode(F.array_repeat(F.lit(1), F.col("mult").cast("int"))).alias("copy"),
    ).drop("copy")


def positional_rank(df: DataFrame, time_col: str, tie_cols: list[str]) -> DataFrame:
    """1-based rank of every row by ``time_col`` then ``tie_cols``, as ``rank_pos``.

    Rows are numbered within their second and offset by the running total of
    all earlier seconds, so no task orders more than one second. The totals
    have one row for each second of a service day.
    """
    sizes = df.groupBy(time_col).agg(F.count("*").alias("size"))
    running = F.sum("size").over(Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = sizes.select(time_col, (running - F.col("size")).alias("offset"))
    inner = Window.partitionBy(time_col).orderBy(*[F.col(c).asc_nulls_first() for c in tie_cols])
    numbered = df.withColumn("in_second", F.row_number().over(inner)).join(offsets, time_col)
    return numbered.withColumn("rank_pos", (F.col("offset") + F.col("in_second")).cast("bigint")).drop("in_second", "offset")
