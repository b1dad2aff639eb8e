"""Ordered work split into seconds equals the unsplit order.

Rows are made up: one hot group and a few small ones, with tied times and
long breaks between departures.
"""

import random

from transitloom.operators.network import positional_rank
from transitloom.operators.stats import gaps_to_previous


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 10 else f"g{i % 3}"
        dep = rng.choice([3600, 7199, 7200, 7200, 36000]) if i % 7 == 0 else rng.randrange(0, 100000)
        rows.append(("r1", group, f"t{rng.randrange(500):03d}", dep))
    return rows


def test_gaps_match_plain_ordering(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "route_id string, stop_id string, trip_id string, dep_s bigint")
    got = sorted(
        (r.stop_id, r.trip_id, r.dep_s, r.gap_s)
        for r in gaps_to_previous(df, ["route_id", "stop_id"]).collect()
    )
    want = []
    for stop in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == stop), key=lambda r: (r[3], r[2]))
        want += [(b[1], b[2], b[3], b[3] - a[3]) for a, b in zip(ordered, ordered[1:])]
    assert got == sorted(want)


def test_positional_rank_matches_plain_ordering(spark):
    rows = [r for r in _rows() if r[1] == "hot"]
    df = spark.createDataFrame(rows, "route_id string, stop_id string, trip_id string, dep_s bigint")
    got = sorted((r.rank_pos, r.dep_s, r.trip_id) for r in positional_rank(df, "dep_s", ["trip_id", "stop_id"]).collect())
    ordered = sorted(rows, key=lambda r: (r[3], r[2], r[1]))
    assert [(d, t) for _, d, t in got] == [(r[3], r[2]) for r in ordered]
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))


def test_a_hot_stop_is_ordered_by_seconds(spark):
    """All departures of a route at one stop: only the rows of a second are sorted together."""
    rows = spark.range(200_000).selectExpr(
        "'r' AS route_id", "'hub' AS stop_id", "concat('t', id) AS trip_id", "id % 80000 + 10000 AS dep_s"
    )
    gaps = gaps_to_previous(rows, ["route_id", "stop_id"])
    assert gaps.groupBy("gap_s").count().orderBy("gap_s").collect() == [(0, 120_000), (1, 79_999)]
