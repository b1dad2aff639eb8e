"""Intake of delivered files, with records that cross blocks; all records are made up."""

import csv
import io
import random

import pytest

from transitloom.sources import intake

COLUMNS = ("trip_id", "stop_id", "note", "absent")
HEADER = ["note", "trip_id", "stop_id"]


def deliver(path, seed):
    """Write a file and return its records as text, with their fields."""
    rng, records = random.Random(seed), []
    for k in range(300):
        fields = [rng.choice(["", "a,b", 'say "hi"', "line\nbreak\r\n,", 'x"y', "Zürich", "\n" * 30, " "]), f"t{k}", "s"]
        fields = fields[: rng.choice([2, 3, 3, 3])] + ["more"] * (rng.random() < 0.1)
        text = io.StringIO()
        csv.writer(text, lineterminator="").writerow(fields)
        records.append((text.getvalue(), fields))
    path.write_text("\n".join([",".join(HEADER), *(t for t, _ in records)]) + "\n", encoding="utf-8", newline="")
    return records


@pytest.mark.parametrize("block", ["64", "1000", "128m"])
def test_every_record_is_loaded_or_set_aside(spark, tmp_path, block):
    (tmp_path / "in").mkdir()
    records = deliver(tmp_path / "in" / "a.txt", 1) + deliver(tmp_path / "in" / "b.txt", 2)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        for _ in range(2):  # a second run replaces the first
            intake.take_in(spark, str(tmp_path / "in"), str(tmp_path / "out"), COLUMNS)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    good = [dict(zip(HEADER, fields)) for _, fields in records if len(fields) == 3]
    want = [tuple(r.get(c) or None for c in COLUMNS) for r in good]
    key = lambda row: tuple(x or "" for x in row)
    assert sorted(map(tuple, intake.fitting_rows(spark, str(tmp_path / "out"), COLUMNS).collect()), key=key) == sorted(want, key=key)
    aside = sorted(map(tuple, intake.set_aside(spark, str(tmp_path / "out")).collect()))
    assert aside == sorted((t, len(f)) for t, f in records if len(f) != 3) and aside


def test_quotes_count_only_where_a_field_begins():
    assert intake.ends_quoted('a,"b', False) and not intake.ends_quoted('a,b"c', False)
    assert not intake.ends_quoted('end",x', True) and intake.ends_quoted('""still', True)
    assert intake.ends_quoted('end","again', True) and not intake.ends_quoted('"a""b"', False)


def test_lines_without_quotes_are_split_as_their_fields_say(spark, tmp_path):
    lines = [f"t{k},,{k}" + ",more" * (k % 7 == 0) for k in range(500)] + ["", "t,s\r"]
    (tmp_path / "feed.txt").write_text("\n".join(["trip_id,note,stop_id", *lines]) + "\n", newline="")
    records = intake.read_records(spark, str(tmp_path / "feed.txt"), COLUMNS)
    rows = sorted(((r.trip_id, r.stop_id, r.note, r.absent, r.record, r.n_fields) for r in records.collect()), key=str)
    whole = [(f"t{k}", str(k), None, None, None, 3) for k in range(500) if k % 7]
    other = [(None, None, None, None, f"t{k},,{k},more", 4) for k in range(0, 500, 7)] + [(None, None, None, None, "", 1), (None, None, None, None, "t,s", 2)]
    assert rows == sorted(whole + other, key=str)


def test_other_line_ends_and_byte_order_marks(spark, tmp_path):
    (tmp_path / "feed.txt").write_bytes("﻿trip_id,stop_id\r\nt1,s1\r\nt2\r\n".encode())
    rows = intake.read_records(spark, str(tmp_path / "feed.txt"), ("trip_id", "stop_id")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("t1", "s1", None, 2), (None, None, "t2", 1)], key=str)


def test_a_delivery_without_records(spark, tmp_path):
    (tmp_path / "feed.txt").write_text("trip_id,stop_id\n")
    intake.take_in(spark, str(tmp_path / "feed.txt"), str(tmp_path / "out"), COLUMNS)
    assert intake.fitting_rows(spark, str(tmp_path / "out"), COLUMNS).count() == intake.set_aside(spark, str(tmp_path / "out")).count() == 0
