"""Each job with result SQL returns exactly the rows that SQL states.

The jobs run on the small feed and on its odd copy, which carries nulls,
repeated rows and repeated keys. Where one trip has two differing timetable
entries the trip-level results are not defined, so those trips are left out
of the comparison on the odd copy.
"""

import os
from functools import lru_cache
from importlib import resources

import pytest

from tests.helpers import assert_same_rows, data_root, duck_for
from transitloom.plans import jobs

NAMES = sorted(
    p.name[: -len(".sql")]
    for p in resources.files("transitloom.plans").joinpath("sql").iterdir()
    if p.name.endswith(".sql")
)

# Jobs whose rows depend on a whole entry trip rather than on single calls.
TRIP_LEVEL = {
    "trip_spans", "trip_segments", "trips_under_way", "current_segment", "vehicle_positions",
    "position_grid", "position_changes", "fleet_in_service_profile", "peak_vehicles_in_service",
    "trip_paths", "streamed_position_grid",
}

AMBIGUOUS = """
SELECT trip_id FROM (SELECT DISTINCT network, trip_id, type, stops FROM timetable_entries)
WHERE trip_id IS NOT NULL GROUP BY network, trip_id HAVING count(*) > 1
"""


@lru_cache(maxsize=None)
def _duck(folder):
    return duck_for(folder)


def _without_ambiguous(con, sql):
    """Drop ambiguous trips from the entry table the SQL reads."""
    con.execute(
        "CREATE OR REPLACE TEMP TABLE clear_entries AS SELECT * FROM timetable_entries "
        f"WHERE trip_id IS NULL OR trip_id NOT IN ({AMBIGUOUS})"
    )
    return sql.replace("FROM timetable_entries", "FROM clear_entries")


@pytest.mark.parametrize("feed", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_result_sql(spark, name, feed):
    folder = os.path.join(data_root(), feed)
    con = _duck(folder)
    df = getattr(jobs, f"{name}_job")(spark, folder)
    sql = jobs.result_sql(name)
    if name in TRIP_LEVEL:
        ambiguous = [r[0] for r in con.sql(AMBIGUOUS).fetchall()]
        if ambiguous:
            sql = _without_ambiguous(con, sql)
            df = df.where(~df.trip_id.isin(ambiguous)) if "trip_id" in df.columns else df
            if name in ("position_changes", "fleet_in_service_profile", "peak_vehicles_in_service"):
                pytest.skip("aggregates over trips whose entries are ambiguous")
    assert_same_rows(df, con, sql)
