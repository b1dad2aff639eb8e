"""Estimated times, walking pairs and linked journeys equal plain loops over made-up rows."""

import math
import random

from transitloom.operators.places import walking_transfers
from transitloom.operators.timetable import STOP_TIME_COLUMNS, filled_stop_times
from transitloom.operators.transfers import linked_travel_times

ENTRIES = "trip_id string, stops array<struct<stop:string,time:string>>"


def clock(s):
    return f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"


def test_times_between_known_calls(spark):
    rng, rows, want = random.Random(1), [], set()
    for trip in range(60):
        times = [rng.choice([None, None, rng.randrange(30000, 31000)]) for _ in range(rng.randint(1, 12))]
        for pos, t in enumerate(times, 1):
            arrives = t is not None and rng.random() < 0.3  # only an arrival is given
            rows.append((f"t{trip}", str(pos), "s", clock(t) if arrives else None, "soon" if t is None or arrives else clock(t)))
            before = [p for p in range(1, pos) if times[p - 1] is not None]
            after = [p for p in range(pos + 1, len(times) + 1) if times[p - 1] is not None]
            if t is None and before and after:
                a, b = before[-1], after[0]
                want.add((f"t{trip}", pos, times[a - 1] + (times[b - 1] - times[a - 1]) * (pos - a) // (b - a), True))
            else:
                want.add((f"t{trip}", pos, t, False))
    rows += rows[:5] + [(None, "1", "s", None, "08:00:00")]
    rows = [dict(zip(("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time"), r)) for r in rows]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STOP_TIME_COLUMNS))
    got = [(r.trip_id, r.pos, r.time_s, r.estimated) for r in filled_stop_times(df).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def ground_m(a, b):
    x, y = [(math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)) for p, q in ((math.radians(s[1]), math.radians(s[2])) for s in (a, b))]
    return 6371000 * 2 * math.asin(math.dist(x, y) / 2)


def test_pairs_within_walking_distance(spark):
    """Also near the north pole, where degrees of longitude are short, across the date line and at one place."""
    rng = random.Random(2)
    stops = []
    for k, (lat, lon, spread) in enumerate([(52, 4, 0.01), (89.995, 10, 0.004), (0, 180, 0.01), (-45, -179.999, 0.008)] * 60):
        far = 90 if lat > 80 else spread
        stops.append((f"s{k}", lat + rng.uniform(-spread, spread), (lon + rng.uniform(-far, far) + 180) % 360 - 180))
    stops += [("same", *stops[0][1:]), ("same2", *stops[0][1:])]
    rows = [(i, f"{a:.9f}", f"{b:.9f}", None) for i, a, b in stops]
    rows += [("station", rows[0][1], rows[0][2], "1"), ("nowhere", "1e1", "x", "0"), (None, rows[0][1], rows[0][2], None)]
    df = spark.createDataFrame(rows, "stop_id string, stop_lat string, stop_lon string, location_type string")
    got = {(r.from_stop_id, r.to_stop_id): r.dist_m for r in walking_transfers(df, 500).collect()}
    want = {(a[0], b[0]): ground_m(a, b) for a in stops for b in stops if a[0] < b[0]}
    near = {pair: m for pair, m in want.items() if m <= 500}
    assert got.keys() == near.keys() and len(near) > 500
    assert all(abs(got[pair] - m) < 0.01 for pair, m in near.items())
    assert walking_transfers(df, 500).count() == len(near)


def test_linked_journeys_match_trying_all(spark):
    rng = random.Random(3)

    def timetable(count, names):
        out = []
        for k in range(count):
            t, stops = rng.randrange(20000, 60000), []
            for _ in range(rng.randint(1, 7)):
                t += rng.choice([0, 60, 300, 900, -120])
                stops.append((rng.choice(names), t))
            out.append((f"t{k}", stops))
        return out

    trains, buses = timetable(70, ["Hub", "North", "South", "Hub"]), timetable(70, ["Hub", "Mid", "End"])
    shortest = {}
    for trip, calls in trains:
        for i, (a, left) in enumerate(calls):
            for hub, v in calls[i + 1 :]:
                if a != "Hub" and hub == "Hub" and v >= left:
                    for _, others in buses:
                        for j, (hub2, b) in enumerate(others):
                            for stop, c in others[j + 1 :]:
                                if hub2 == "Hub" and stop != "Hub" and c >= b >= v + 120:
                                    key = (a, stop, trip)
                                    shortest[key] = min(shortest.get(key, c - left), c - left)
    want = {}
    for (a, b, _), s in shortest.items():
        want.setdefault((a, b), []).append(s)
    frame = lambda table: spark.createDataFrame([(t, [(s, clock(x)) for s, x in calls] + [("End", "late")]) for t, calls in table], ENTRIES)
    got = {(r.from_stop, r.to_stop): (r.n_trains, r.min_s, round(r.mean_s, 6)) for r in linked_travel_times(frame(trains), frame(buses), "Hub").collect()}
    assert got == {k: (len(v), min(v), round(sum(v) / len(v), 6)) for k, v in want.items()} and len(got) == 4
