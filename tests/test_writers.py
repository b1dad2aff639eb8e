"""Documents, the daily extraction and the archive: idempotent, resumable writes."""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import data_root
from transitloom.plans import extract
from transitloom.plans import timetables as tt
from transitloom.sources.documents import json_documents, read_timetable_documents, write_timetable_documents
from transitloom.sources.feed import read_feed

ENTRY_SCHEMA = "grp string, trip_id string, stops array<struct<stop:string,time:string>>"


def _groups(path):
    return sorted(os.path.basename(p).split("=", 1)[1] for p in glob.glob(f"{path}/grp=*"))


def test_documents_overwrite_leaves_only_this_run(spark):
    target = tempfile.mkdtemp(prefix="docs-")
    first = spark.createDataFrame(
        [("a", "t1", [("Hub", "08:00:00")]), ("b", "t2", None), ("b", None, [("Hub", "09:00:00")])], ENTRY_SCHEMA
    )
    write_timetable_documents(first, target, "grp")
    assert _groups(target) == ["a", "b"]
    back = read_timetable_documents(spark, target, group_column="grp").collect()
    assert sorted((r.grp, r.trip_id, len(r.stops)) for r in back) == [("a", "t1", 1), ("b", "t2", 0)]
    write_timetable_documents(first.where(F.col("grp") == "a"), target, "grp")
    assert _groups(target) == ["a"]


def test_array_documents_read_back(spark):
    folder = tempfile.mkdtemp(prefix="array-docs-")
    # A made-up document in the compact array form.
    with open(f"{folder}/line.json", "w") as f:
        json.dump([{"trip_id": "t1", "stops": [{"stop": "Hub", "time": "08:00:00"}]}, {"trip_id": "t2", "stops": []}], f)
    rows = read_timetable_documents(spark, folder, multiline=True).collect()
    assert sorted((r.trip_id, len(r.stops)) for r in rows) == [("t1", 1), ("t2", 0)]


def test_daily_extract_rerun_replaces_only_its_day(spark):
    feed_dir = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="extract-")
    args = (["7301", "7302", "7303"], ["600220", "600221"])
    day_one = extract.run_daily_extract(spark, feed_dir, out, "20261216", *args)
    day_two = extract.run_daily_extract(spark, feed_dir, out, "20261217", *args)
    before_two = sorted(glob.glob(f"{day_two}/**/*.json", recursive=True))
    count = extract.load_daily_extract(spark, day_one).count()
    extract.run_daily_extract(spark, feed_dir, out, "20261216", *args)
    assert extract.load_daily_extract(spark, day_one).count() == count
    assert sorted(glob.glob(f"{day_two}/**/*.json", recursive=True)) == before_two
    expected = tt.daily_extract(read_feed(spark, feed_dir), "20261216", *args)
    assert count == expected.count()


def test_json_export_round_trip(spark):
    feed = read_feed(spark, os.path.join(data_root(), "sf0.001"))
    day = tt.daily_extract(feed, "20261216", ["7301", "7302", "7303"], ["600220", "600221"])
    docs = json_documents(day, "group", entries_per_part=7)
    assert docs.where(F.col("n_entries") > 7).count() == 0
    parsed = docs.select(
        "group", F.explode(F.from_json("document", "array<struct<trip_id:string,stops:array<struct<stop:string,time:string>>>>")).alias("e")
    ).select("group", "e.trip_id", "e.stops")
    def key(r):
        return (r.group, r.trip_id, tuple((c.stop, c.time) for c in r.stops))

    assert sorted(map(key, parsed.collect())) == sorted(map(key, day.select("group", "trip_id", "stops").collect()))


def test_quarantine_split_keeps_every_row_once(spark):
    from transitloom.plans.quarantine import read_split, write_stop_times_split
    from transitloom.operators.timetable import STOP_TIME_COLUMNS

    feed = read_feed(spark, os.path.join(data_root(), "odd"))
    target = tempfile.mkdtemp(prefix="split-")
    write_stop_times_split(feed.stop_times, feed.trips, feed.stops, target)
    clean = read_split(spark, target, "clean")
    held = read_split(spark, target, "quarantine")
    assert held.where(F.col("reason").isNull()).count() == 0
    together = clean.unionByName(held.drop("reason"))
    source = feed.stop_times.select(*STOP_TIME_COLUMNS)
    assert together.count() == source.count()
    assert together.exceptAll(source).count() == 0 and source.exceptAll(together).count() == 0
