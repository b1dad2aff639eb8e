"""A day's timetables as JSON array files: read by any JSON reader, they hold exactly their group."""

import json
import os
from urllib.parse import unquote_plus

from tests.helpers import data_root
from transitloom.plans import jobs
from transitloom.plans import timetables as tt
from transitloom.sources import array_files
from transitloom.sources.feed import read_feed


def _load(folder):
    """Group and entries of every file, with Python's own reader."""
    found = {}
    for name in os.listdir(folder):
        if not name.startswith((".", "_")):
            assert name.startswith("timetable-") and name.endswith(".json"), name
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                found[unquote_plus(name[len("timetable-") : -len(".json")])] = json.load(f)
    return found


def _key(entry):
    return json.dumps(entry, sort_keys=True)


def test_each_file_holds_its_group(spark, tmp_path):
    """Made-up groups with signs that file names can't hold, one of many entries, and repeated and empty entries."""
    schema = "grp string, trip_id string, stops array<struct<stop:string,time:string>>"
    rows = [("a/b c%41=ü", "t1", [("Köln\nHbf \"x\"", None), (None, "08:00:00")]), ("", "t2", None), ("_x", "t3", []), ("_x", "t3", [])]
    rows += [("many", f"t{k % 700}", [("Hub", f"{k:05d}")]) for k in range(5000)]
    entries = spark.createDataFrame([*rows, (None, "t4", []), ("gone", None, [])], schema).repartition(7)
    for _ in range(2):
        array_files.write_array_files(entries, str(tmp_path), "grp")
    want = {}
    for grp, trip, stops in rows:
        want.setdefault(grp, []).append({"trip_id": trip, "stops": [{"stop": s, "time": t} for s, t in stops or []]})
    got = _load(tmp_path)
    assert {g: sorted(map(_key, e)) for g, e in got.items()} == {g: sorted(map(_key, e)) for g, e in want.items()}
    back = array_files.read_array_files(spark, str(tmp_path)).collect()
    assert sorted((r.grp, r.trip_id, len(r.stops)) for r in back) == sorted((g, t, len(s or [])) for g, t, s in rows)


def test_a_rerun_leaves_only_its_own_files(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    feed = read_feed(spark, folder)
    jobs.timetable_array_files_job(spark, folder, "20261217", target=str(tmp_path))
    jobs.timetable_array_files_job(spark, folder, target=str(tmp_path))
    counts = {r.grp: (r.n_entries, r.n_calls) for r in jobs.timetable_array_files_job(spark, folder, target=str(tmp_path)).collect()}
    got = _load(tmp_path / "day=20261216")
    assert counts == {g: (len(e), sum(len(x["stops"]) for x in e)) for g, e in got.items()}
    want = {}
    for r in tt.all_trip_timetables(feed, "20261216").where("route_id is not null").collect():
        want.setdefault(r.route_id, []).append(_key({"trip_id": r.trip_id, "stops": [s.asDict() for s in r.stops]}))
    for r in tt.station_timetables(feed, "20261216", jobs.STATION_IDS).collect():
        want.setdefault("trains", []).append(_key({"trip_id": r.trip_id, "stops": [s.asDict() for s in r.stops]}))
    assert {g: sorted(map(_key, e)) for g, e in got.items()} == {g: sorted(e) for g, e in want.items()}
    assert sorted(os.listdir(tmp_path)) == ["day=20261216", "day=20261217"]
