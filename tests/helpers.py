"""Shared helpers for the tests: DuckDB views and result normalisation."""

from __future__ import annotations

import math
import os
from collections import Counter
from glob import glob

import duckdb
from pyspark.sql import Row


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 feed folders."""
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, digits: int = 6):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, Row):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if hasattr(value, "item"):
        return canon(value.item(), digits)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(canon(tuple(r)) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"the SQL result lacks columns {missing}; has {names}"
    idx = [names.index(c) for c in columns]
    return Counter(canon(tuple(row[i] for i in idx)) for row in rel.fetchall())


def _close(a, b) -> bool:
    """Equal, or floats equal within a relative 1e-6, at any nesting."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_close(extra: Counter, lost: Counter) -> tuple[Counter, Counter]:
    """Cancel rows that differ only in the last digits of floats."""
    extra, lost = Counter(extra), Counter(lost)
    for row in list(extra):
        for other in list(lost):
            while extra[row] and lost[other] and _close(row, other):
                extra[row] -= 1
                lost[other] -= 1
    return +extra, +lost


def assert_same_rows(df, con, sql: str, expected_columns: list[str] | None = None) -> None:
    """The Spark result and the SQL result hold the same multiset of rows."""
    columns, got = spark_rows(df)
    if expected_columns is not None:
        assert columns == expected_columns, (columns, expected_columns)
    want = duck_rows(con, sql, columns)
    extra, lost = got - want, want - got
    if extra and lost and sum(extra.values()) < 2000:
        extra, lost = _pair_close(extra, lost)
    assert not extra and not lost, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(lost.values())} missing rows, e.g. {list(lost)[:3]}"
    )
