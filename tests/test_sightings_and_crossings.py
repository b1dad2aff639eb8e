"""Crossings and nearest vehicles equal plain loops over made-up rows, also where groups are split."""

import random

from transitloom.operators import sightings
from transitloom.operators.crossings import line_crossings, overtakes

TIMETABLES = "network string, trip_id string, stops array<struct<stop:string,time:string>>"


def clock(s):
    return f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"


def test_crossings_match_trying_all_pairs(spark):
    rng, rows, runs = random.Random(4), [], []
    for k in range(400):
        t, calls = rng.choice([0, 28800, 65530, 359000]) + rng.randrange(20), []
        for _ in range(rng.randint(1, 4)):
            calls.append((rng.choice("ABC"), t))
            t += rng.choice([0, 0, 3, 9, 40, 700, -2])
            t = min(max(t, 0), 359999)
        rows.append(("bus", f"t{k}", [(stop, clock(s)) for stop, s in calls] + [("A", "soon")]))
        runs += [(a, b, s, e) for (a, s), (b, e) in zip(calls, calls[1:]) if a != b and e >= s]
    want = {}
    for i, (a, b, s, e) in enumerate(runs):
        row = want.setdefault((min(a, b), max(a, b)), [0, 0, 0])
        row[0] += 1
        for c, d, s2, e2 in runs[:i]:
            row[1] += (a, b) == (d, c) and s < e2 and s2 < e
            row[2] += (a, b) == (c, d) and (s - s2) * (e - e2) < 0
    got = line_crossings(spark.createDataFrame(rows + [("train", "x", None), ("train", "y", [])], TIMETABLES)).collect()
    assert {(r.stop_a, r.stop_b): [r.n_runs, r.n_meets, r.n_overtakes] for r in got} == want
    assert len(want) == 3 and all(min(row) > 50 for row in want.values())


def test_runs_are_dealt_to_tasks_before_they_are_repeated_for_each_digit(spark):
    runs = spark.createDataFrame([("bus", "A", "B", True, 0, 90, 1), ("bus", "A", "B", True, 5, 80, 2)], "network string, stop_a string, stop_b string, ahead boolean, s long, e long, n long")
    found = overtakes(runs)
    dealt = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert sum("digit" in line for line in dealt) == 1 and sum("range" in line for line in dealt) == 1  # digit: only the few higher ones
    assert [r.n_overtakes for r in found.collect()] == [2]


def test_nearest_vehicles_match_trying_all(spark, monkeypatch):
    """Small blocks, so that each minute is split both ways; some vehicles cross the whole line within seconds."""
    monkeypatch.setattr(sightings, "SIGHTINGS", 20)
    monkeypatch.setattr(sightings, "LINES", 7)
    rng, lines = random.Random(5), []
    for k in range(60):
        start = 600 + rng.randrange(150)
        length, wait = rng.choice([1, 2, 30, 90]), rng.choice([0, 0, 1])
        lines.append((start, start + length, start + wait, start + length, start, rng.choice([0.0, 0.5]), rng.random(), rng.randint(1, 3), f"v{k}"))
    lines = [line for line in lines if line[2] < line[3]]
    seen = [(k, 590.0 + rng.choice([rng.randrange(300), rng.random() * 300]), rng.random()) for k in range(300)]
    seen += [seen[7]] * 40
    want = []
    for name, t, pos in seen:
        on = [(abs(a + (t - s) / (e - s) * (b - a) - pos), v, n) for s, e, since, until, first, a, b, n, v in lines if since <= t < until and t > first]
        want.append((name, sum(x[2] for x in on), *(min(on)[:2] if on else (None, None))))
    df = spark.createDataFrame(lines, "from_s long, to_s long, since long, until long, start_s long, c_from double, c_to double, n long, trip_id string")
    found = sightings.nearest_vehicles(spark.createDataFrame(seen, "event_id long, t_s double, seen_pos double"), df)
    got = [(r.event_id, r.n_vehicles, r.dist, r.trip_id) for r in found.collect()]
    key = lambda r: (r[0], r[1])
    assert sorted(got, key=key) == sorted(want, key=key)
    assert any(r[1] == 0 for r in want)


def test_no_vehicles_and_no_sightings(spark):
    lines = spark.createDataFrame([], "from_s long, to_s long, since long, until long, start_s long, c_from double, c_to double, n long, trip_id string")
    seen = spark.createDataFrame([(1, 40000.5, 0.25)], "event_id long, t_s double, seen_pos double")
    assert [tuple(r) for r in sightings.nearest_vehicles(seen, lines).collect()] == [(1, 40000.5, 0.25, 0, None, None)]
    assert sightings.nearest_vehicles(seen.where("false"), lines).count() == 0
