"""Readers of published timetables see one complete release, whatever happens to a write."""

import pytest
from pyspark.sql import functions as F

from transitloom.plans import releases

SCHEMA = "group string, trip_id string, stops array<struct<stop:string,time:string>>"


def seen(df):
    return sorted((r.day, r.group, r.trip_id) for r in df.collect())


def test_a_failed_write_leaves_the_earlier_release(spark, tmp_path):
    place = str(tmp_path / "published")
    assert seen(releases.read_release(spark, place)) == []
    first = spark.createDataFrame([("a", "t1", [("Hub", "08:00:00")]), ("b", "t2", [])], SCHEMA)
    releases.publish(first, place, "mon")
    reading = releases.read_release(spark, place)  # goes on while others write
    fault = F.when(F.col("group") == "b", F.raise_error(F.lit("made to fail")).cast("string")).otherwise(F.col("trip_id"))
    with pytest.raises(Exception, match="made to fail"):
        releases.publish(first.withColumn("trip_id", fault), place, "tue")
    old = [("mon", "a", "t1"), ("mon", "b", "t2")]
    assert seen(releases.read_release(spark, place)) == old
    for _ in range(2):
        releases.publish(first.where("group = 'a'"), place, "tue")
        assert seen(releases.read_release(spark, place)) == [("tue", "a", "t1")]
    assert seen(reading) == old
    releases.publish(first.where("false"), place, "wed")
    assert seen(releases.read_release(spark, place)) == []
