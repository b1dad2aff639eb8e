"""Reachability jobs against plain Python searches over the same calls."""

import os

import pytest

from tests.helpers import data_root, duck_for
from transitloom.plans import jobs

DAY_CALLS = r"""
WITH active AS (
  SELECT DISTINCT trip_id FROM trips
  WHERE service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
), rows AS (SELECT DISTINCT * FROM stop_times WHERE trip_id IN (SELECT trip_id FROM active)),
calls AS (
  SELECT trip_id, stop_id, departure_time,
         TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
         CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60
                 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS dep_s,
         CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              THEN CAST(split_part(arrival_time, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(arrival_time, ':', 2) AS BIGINT) * 60
                 + CAST(split_part(arrival_time, ':', 3) AS BIGINT) END AS arr_s
  FROM rows WHERE stop_id IS NOT NULL
)
SELECT trip_id, stop_id, dep_s, arr_s FROM calls
ORDER BY trip_id, seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST
"""


def _trips(folder):
    trips = {}
    for trip, stop, dep, arr in duck_for(folder).sql(DAY_CALLS).fetchall():
        trips.setdefault(trip, []).append((stop, dep, arr))
    return trips


def brute_earliest_arrival(trips, origin, start):
    best = {origin: start}
    changed = True
    while changed:
        changed = False
        for calls in trips.values():
            timed = [c for c in calls if c[1] is not None]
            on_board = False
            for (a, dep, _), (b, dep_b, arr_b) in zip(timed, timed[1:]):
                arr = arr_b if arr_b is not None else dep_b
                if arr < dep:
                    on_board = False
                    continue
                if best.get(a, float("inf")) <= dep:
                    on_board = True
                if on_board and b != origin and arr < best.get(b, float("inf")):
                    best[b] = arr
                    changed = True
    return best


def brute_hops(trips, origin):
    hops, frontier, k = {origin: 0}, {origin}, 0
    while frontier:
        new = set()
        for calls in trips.values():
            stops = [c[0] for c in calls]
            first = next((i for i, s in enumerate(stops) if s in frontier), None)
            if first is not None:
                new.update(s for s in stops[first + 1:] if s not in hops)
        k += 1
        for s in new:
            hops[s] = k
        frontier = new
    return hops


@pytest.mark.parametrize("feed", ["sf0.01", "odd"])
def test_earliest_arrival_matches_search(spark, feed):
    folder = os.path.join(data_root(), feed)
    want = brute_earliest_arrival(_trips(folder), jobs.ORIGIN, jobs.START_S)
    got = {r.stop_id: r.arrival_s for r in jobs.earliest_arrival_job(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("feed", ["sf0.01", "odd"])
def test_trip_hops_match_search(spark, feed):
    folder = os.path.join(data_root(), feed)
    want = brute_hops(_trips(folder), jobs.ORIGIN)
    got = {r.stop_id: r.hops for r in jobs.trip_hops_from_stop_job(spark, folder).collect()}
    assert got == want
