"""Physical plans stay on the JVM and never compare all pairs of two inputs."""

import inspect

import pytest

from transitloom.plans import jobs

# Jobs that write files or run streams when called; their plans are checked
# through the operators they share with the other jobs.
WRITING = {
    "stop_times_quarantine", "daily_timetable_extract", "timetable_documents_write", "timetable_archive",
    "earliest_arrival", "trip_hops_from_stop",
}
NAMES = sorted(
    name[: -len("_job")]
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if name.endswith("_job") and not name.startswith("streamed_") and name[: -len("_job")] not in WRITING
)
FORBIDDEN = (
    "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
    "FlatMapGroupsInPandas", "MapInPandas",
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_pairwise_join_or_python(spark, sf_dir, name):
    plan = getattr(jobs, f"{name}_job")(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"


def test_scan_reads_only_used_columns(spark, sf_dir):
    plan = jobs.trips_calling_at_job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<trip_id:string,stop_id:string>" in plan
    assert "PushedFilters: [In(stop_id" in plan or "In(stop_id, [600220,600221])" in plan
