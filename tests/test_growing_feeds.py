"""How jobs spread their work as a feed grows."""

from pyspark.sql import functions as F

from transitloom.operators import quality, timetable

# Made up for these tests.
COLUMNS = ", ".join(f"{c} string" for c in timetable.STOP_TIME_COLUMNS)


def _calls(spark, rows):
    return spark.createDataFrame([(*r, *[None] * (len(timetable.STOP_TIME_COLUMNS) - len(r))) for r in rows], COLUMNS)


def test_calls_are_spread_over_more_tasks_in_a_larger_feed(spark, monkeypatch):
    calls = _calls(spark, [(str(trip), "1", "a", None, "08:00:00") for trip in range(90)] * 2)
    monkeypatch.setattr(timetable, "ROWS_PER_TASK", 5)
    assert timetable.by_trip(calls).rdd.getNumPartitions() == 36


def test_rows_with_unknown_ids_are_found_where_they_lie(spark):
    calls = _calls(spark, [("t1", "1", "a"), ("t1", "1", "a"), ("t2", "1", "b"), (None, "1", None)])
    trips, stops = spark.createDataFrame([("t1",), ("t1",)], "trip_id string"), spark.createDataFrame([("a",)], "stop_id string")
    found = quality.stop_time_checks(calls, trips, stops)
    rows = found.select(F.coalesce("trip_id", F.lit("-")), "unknown_trip", "unknown_stop").collect()
    assert sorted(map(tuple, rows)) == [("-", True, True), ("t1", False, False), ("t1", False, False), ("t2", True, True)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_told_from_rows_with_nulls_elsewhere(spark):
    rows = spark.createDataFrame([("x", None), (None, "x"), ("x", None), (None, None), (None, None), (None, None)], "a string, b string")
    assert quality._repeats("t", rows).collect() == [("t", "repeated_row", 3)]
