"""How often vehicles meet and overtake each other between two stops, counted without pairing them.

Where a line of the time-distance diagram goes from one stop to the next, it may
cross others: of vehicles that come towards it, or that go the same way at
another speed. The busiest pairs of stops have very many runs, so crossings come
from running totals over the seconds of the day, never from pairs of runs.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitloom.operators.transfers import timed_calls
from transitloom.session import work_dir

PLACE = ["network", "stop_a", "stop_b"]
#: Binary digits of a time of day: hours have two digits, so 2**19 seconds are enough.
DIGITS = 19
#: Those of a range of the day: 2**13 seconds are over two hours.
RANGE_DIGITS = 13
#: Different runs that a task repeats for each digit, about.
RUNS_PER_TASK = 200_000


def runs_between_stops(timetables: DataFrame) -> DataFrame:
    """``network, stop_a, stop_b, ahead, s, e, n``: runs from a call to the trip's next one, with the number that are alike.

    ``stop_a`` is the smaller name; ``ahead`` tells whether the run starts there.
    Calls without a readable time are passed over; runs that go back in time or
    stay at one stop are left out.
    """
    calls = timed_calls(timetables.select("network", F.struct("network", "trip_id").alias("trip_id"), "stops")).where(F.size("calls") > 1)
    hops = F.arrays_zip(F.slice("calls", 1, F.size("calls") - 1).alias("a"), F.slice("calls", 2, F.size("calls") - 1).alias("b"))
    hop = calls.select(F.col("trip_id.network").alias("network"), F.explode(hops).alias("h")).select(
        "network", F.col("h.a.stop").alias("x"), F.col("h.b.stop").alias("y"), F.col("h.a.t").alias("s"), F.col("h.b.t").alias("e")
    )
    return (
        hop.where("x <> y and e >= s")
        .groupBy("network", F.least("x", "y").alias("stop_a"), F.greatest("x", "y").alias("stop_b"), (F.col("x") < F.col("y")).alias("ahead"), "s", "e")
        .agg(F.count("*").alias("n"))
    )


def meets(runs: DataFrame) -> DataFrame:
    """``network, stop_a, stop_b, n_meets``: pairs of opposite runs that are both under way at some moment.

    They are all opposite pairs but those where one run has ended when the
    other starts. A pair of runs that take no time and fall on one second is
    such a pair both ways round, and is subtracted once.
    """
    total = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    ahead, still = F.col("ahead"), F.col("s") == F.col("e")
    starts = runs.groupBy(*PLACE, F.col("s").alias("t")).agg(
        total(ahead).alias("start_ahead"), total(~ahead).alias("start_back"), total(ahead & still).alias("still_ahead"), total(~ahead & still).alias("still_back")
    )
    ends = runs.groupBy(*PLACE, F.col("e").alias("t")).agg(total(ahead).alias("end_ahead"), total(~ahead).alias("end_back"))
    seconds = starts.join(ends, [*PLACE, "t"], "full").fillna(0)
    so_far = Window.partitionBy(*PLACE).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = seconds.withColumn("gone_ahead", F.sum("end_ahead").over(so_far)).withColumn("gone_back", F.sum("end_back").over(so_far))
    apart = F.sum(F.col("start_ahead") * F.col("gone_back") + F.col("start_back") * F.col("gone_ahead") - F.col("still_ahead") * F.col("still_back"))
    return ended.groupBy(*PLACE).agg((F.sum("start_ahead") * F.sum("start_back") - apart).alias("n_meets"))


def _passed(runs: DataFrame, first: int, last: int, *dealt: str) -> DataFrame:
    """``network, stop_a, stop_b, passed``: runs overtaken by ones whose starts first differ in one of these binary digits.

    ``dealt`` are columns by which the runs lie apart already; runs that share the digits before must agree in them.
    """
    digits = runs.withColumn("digit", F.explode(F.sequence(F.lit(first), F.lit(last)))).withColumn("leading", F.expr("shiftright(s, digit)"))
    later = F.col("leading") % 2 == 1
    # the earlier run must still be under way when the later ones of its group may start
    told = digits.where(later | (F.col("e") > F.expr("shiftleft(leading + 1, digit)"))).select(
        *PLACE, "ahead", *dealt, "digit", F.expr("shiftright(leading, 1)").alias("half"), "e", later.alias("later"), "n"
    )
    before = Window.partitionBy(*PLACE, "ahead", *dealt, "digit", "half").orderBy("e").rangeBetween(Window.unboundedPreceding, -1)
    n_later = F.sum(F.when(F.col("later"), F.col("n")).otherwise(0)).over(before)
    return told.withColumn("n_later", n_later).where("not later").select(*PLACE, (F.coalesce("n_later", F.lit(0)) * F.col("n")).alias("passed"))


def overtakes(runs: DataFrame) -> DataFrame:
    """``network, stop_a, stop_b, n_overtakes``: pairs of runs one way where the later one to start is the first to end.

    Two different starts agree in their leading binary digits up to one where
    the earlier has 0 and the later 1. So each pair stands in just one group of
    runs with the same leading digits, and there only the ends need comparing:
    a running total along the ends counts them.

    Runs are dealt to tasks once, by their stops and a range of the day, and
    repeated for each of the lower digits only there. The few higher digits,
    for pairs that start in different ranges, are dealt on their own.
    """
    n = max(runs.sparkSession.sparkContext.defaultParallelism, ceil(runs.count() / RUNS_PER_TASK))
    dealt = runs.withColumn("range", F.expr(f"shiftright(s, {RANGE_DIGITS})")).repartition(n, *PLACE, "ahead", "range")
    passed = _passed(dealt, 0, RANGE_DIGITS - 1, "range").unionByName(_passed(runs, RANGE_DIGITS, DIGITS - 1))
    return passed.groupBy(*PLACE).agg(F.sum("passed").alias("n_overtakes"))


def line_crossings(timetables: DataFrame) -> DataFrame:
    """Runs, meetings and overtakings for each pair of stops: ``network, stop_a, stop_b, n_runs, n_meets, n_overtakes``.

    ``timetables`` holds ``network, trip_id, stops``. Vehicles that leave or
    arrive at the same second don't overtake each other.
    """
    work_dir(timetables.sparkSession)
    runs = runs_between_stops(timetables).checkpoint()
    counts = ("n_runs", "n_meets", "n_overtakes")
    parts = [runs.groupBy(*PLACE).agg(F.sum("n").alias("n_runs")), meets(runs), overtakes(runs)]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return every.groupBy(*PLACE).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts))
