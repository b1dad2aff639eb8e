"""Jobs run from the command line with their parameters."""

import os

import pytest

from tests.helpers import data_root
from transitloom.__main__ import main, parameters, parsed
from transitloom.plans import jobs


def test_values_are_of_the_kind_of_their_defaults():
    assert parsed("20261220", "20261216") == "20261220"
    assert parsed("7301,7305", ("7301",)) == ["7301", "7305"]
    assert parsed("28800,28830.5", jobs.INSTANTS) == [28800, 28830.5]
    assert parsed("20261220", ()) == ["20261220"] and parsed("/data", None) == "/data"
    assert list(parameters(jobs.route_timetables_job)) == ["day", "routes", "network"]


def test_a_job_takes_a_day_and_routes(spark, tmp_path):
    feed = os.path.join(data_root(), "sf0.001")
    main(["route_timetables", feed, str(tmp_path / "out"), "--set", "day=20261219", "--set", "routes=7302"])
    got = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(got.collect()) == sorted(jobs.route_timetables_job(spark, feed, "20261219", ["7302"]).collect()) != []
    with pytest.raises(SystemExit):
        main(["route_timetables", feed, "-", "--set", "route=7302"])
