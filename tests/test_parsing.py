"""Parsing of feed text, including the odd values real feeds carry."""

import pytest

from transitloom.functions import clock_label, is_valid_day, sequence_number, service_seconds

TIMES = [
    ("08:00:00", 28800), ("5:07:00", 18420), ("25:45:00", 92700), ("00:00:00", 0), ("99:59:59", 359999),
    ("", None), ("abc", None), (" 07:15:00", None), ("07:15:00 ", None), ("25:61:00", None),
    ("7.15", None), ("24:00", None), ("07:15:00\n", None), ("123:00:00", None), (None, None),
]
SEQUENCES = [
    ("1", 1), ("10", 10), (" 4", 4), ("4 ", 4), ("+5", 5), ("-3", -3), ("007", 7), ("x", None), ("3b", None),
    ("1.0", None), ("", None), (None, None), ("2147483647", 2147483647), ("2147483648", None),
]
DAYS = [
    ("20261216", True), ("20270228", True), ("20261232", False), ("20270229", False), ("2026-12-05", False),
    ("1612", False), ("", False), (None, False), ("2026121a", False),
]


def _eval(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr("v")).collect()]


@pytest.mark.parametrize("text,seconds", TIMES)
def test_service_seconds(spark, text, seconds):
    assert _eval(spark, [text], service_seconds) == [seconds]


@pytest.mark.parametrize("text,number", SEQUENCES)
def test_sequence_number(spark, text, number):
    assert _eval(spark, [text], sequence_number) == [number]


@pytest.mark.parametrize("text,valid", DAYS)
def test_is_valid_day(spark, text, valid):
    assert _eval(spark, [text], is_valid_day) == [valid]


def test_clock_labels_wrap_past_midnight(spark):
    assert _eval(spark, [92700, 18420, None], clock_label, "bigint") == ["01:45", "05:07", None]
    assert _eval(spark, [92700], lambda c: clock_label(c, with_seconds=True), "bigint") == ["01:45:00"]
