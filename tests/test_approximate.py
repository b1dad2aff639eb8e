"""Approximate jobs stay within their stated error of the exact answer."""

import math
import os

from tests.helpers import data_root, duck_for
from transitloom.plans import jobs


def test_distinct_trips_per_stop_within_five_percent(spark):
    folder = os.path.join(data_root(), "odd")
    exact = dict(
        duck_for(folder).sql(
            "SELECT stop_id, count(DISTINCT trip_id) FROM stop_times WHERE stop_id IS NOT NULL GROUP BY stop_id"
        ).fetchall()
    )
    got = {r.stop_id: r.trips_est for r in jobs.approx_distinct_trips_per_stop_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for stop, n in exact.items():
        assert abs(got[stop] - n) <= 0.05 * n, (stop, got[stop], n)


def test_run_time_quantiles_within_one_percent_of_rank(spark):
    folder = os.path.join(data_root(), "sf0.01")
    con = duck_for(folder)
    segs_sql = jobs.result_sql("segment_run_times").split(", ranked AS")[0]
    runs = {}
    for a, b, r in con.sql(segs_sql + " SELECT from_stop_id, to_stop_id, run_s FROM segs").fetchall():
        runs.setdefault((a, b), []).append(r)
    got = jobs.approx_run_time_quantiles_job(spark, folder).collect()
    assert {(r.from_stop_id, r.to_stop_id) for r in got} == set(runs)
    for row in got:
        values = sorted(runs[(row.from_stop_id, row.to_stop_id)])
        n = len(values)
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (row, q, target, ranks)
