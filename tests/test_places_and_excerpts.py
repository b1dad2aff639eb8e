"""Places of stops against a plain search, and the laws of a feed excerpt."""

import os
import random
from collections import Counter

from tests.helpers import data_root, spark_rows
from transitloom.operators.places import stop_places
from transitloom.plans import excerpt, jobs
from transitloom.sources.feed import read_feed


def plain_places(rows):
    """Each stop's place, by walking along links: (smallest id, commonest name, size)."""
    norm = lambda name: " ".join(name.split()).lower()
    ties = {i: {("id", i), *([("id", parent)] if parent else []), *([("name", norm(name))] if norm(name) else [])} for i, name, parent in rows}
    names, found = {i: name for i, name, _ in rows}, {}
    members = {}
    for i, own in ties.items():
        for tie in own:
            members.setdefault(tie, []).append(i)
    for start in sorted(ties):
        if start in found:
            continue
        place, queue = {start}, [start]
        while queue:
            for tie in ties[queue.pop()]:
                new = set(members.pop(tie, ())) - place
                place |= new
                queue += new
        common = Counter(names[i] for i in place)
        best = min(common, key=lambda n: (-common[n], n.encode()))
        found |= {i: (start, best, len(place)) for i in place}
    return found


def test_places_match_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(f"s{k:03d}", rng.choice([f"Stop {rng.randrange(90)}", f" stop  {rng.randrange(90)}", " "]), rng.choice([None, "", f"s{rng.randrange(200):03d}", f"gone{rng.randrange(30)}"])) for k in range(150)]
    rows += [(f"t{k:03d}", f"Chain {k}", f"t{k + 1:03d}") for k in range(60)]  # a long chain of parents
    got = {r.stop_id: (r.place_id, r.stop, r.n_ids) for r in stop_places(spark.createDataFrame(rows, "stop_id string, stop_name string, parent_station string")).collect()}
    assert got == plain_places(rows)
    feed = read_feed(spark, os.path.join(data_root(), "sf0.001"))
    rows = [(r.stop_id, r.stop_name, r.parent_station) for r in feed.stops.collect()]
    assert {r.stop_id: (r.place_id, r.stop, r.n_ids) for r in stop_places(feed.stops).collect()} == plain_places(rows)


def test_an_excerpt_gives_the_same_timetables_and_itself(spark, tmp_path):
    folder, small, again = os.path.join(data_root(), "sf0.001"), str(tmp_path / "small"), str(tmp_path / "again")
    rows = lambda df: spark_rows(df)[1]
    counts = rows(jobs.feed_excerpt_job(spark, folder, target=small))
    assert rows(jobs.feed_excerpt_job(spark, folder, target=small)) == counts  # a rerun replaces the files
    assert rows(jobs.feed_excerpt_job(spark, small, target=again)) == counts
    for name in excerpt.IDS:
        whole, part = read_feed(spark, folder).table(name), read_feed(spark, small).table(name)
        assert not rows(part) - rows(whole) and part.columns == whole.columns
    read_feed(spark, folder).stop_aliases.write.parquet(f"{small}/stop_aliases.parquet")
    assert rows(jobs.daily_timetable_extract_job(spark, small)) == rows(jobs.daily_timetable_extract_job(spark, folder))


def test_other_trips_calls_are_left_out_before_the_shuffle(spark):
    calls = spark.createDataFrame([("t1", "a"), ("t1", "a"), ("t2", "b"), (None, "c")], "trip_id string, stop_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the trips were too many
        found = excerpt.calls_of(calls, spark.createDataFrame([("t1",), ("t3",)], "trip_id string"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == [("t1", "a"), ("t1", "a")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("Exchange hashpartitioning(trip_id") < plan.index("getbit")  # inputs stand below
