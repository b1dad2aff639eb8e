"""Intake of a feed file as it is delivered: good records become a table, the others are set aside with their text.

A reader that fills missing fields with nulls hides that a record was cut
short. Here a record fits if it has as many fields as the header.

Files are read by blocks, in parallel. As a quoted field may hold line breaks,
whether a line begins a record depends on all lines before it. So the first
pass finds out for each block where it would end, inside or outside of quotes,
for either way it could begin; chaining these tells how each block does begin.
In the second pass each block joins its lines to records; lines without quotes
are split many at a time. Only records that cross from one block to the next are
put together afterwards.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_CLOSING = re.compile(r'[^"]*(?:""[^"]*)*"(?!")')


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a line ends inside of quotes, given how it begins. Quotes count only where a field begins."""
    if '"' not in line:
        return quoted
    at = 0
    while True:
        if quoted or line[at : at + 1] == '"':
            closed = _CLOSING.match(line, at if quoted else at + 1)
            if not closed:
                return True
            at, quoted = closed.end(), False
        at = line.find(",", at) + 1
        if not at:
            return False


def fields_of(record: str) -> list[str]:
    """The fields of a record, without their quotes."""
    if '"' not in record:
        return record.split(",")
    return next(csv.reader([record]))


def _steady(spark: SparkSession) -> SparkSession:
    """A session like this one whose scans cut files into the same blocks each time, whatever executors come and go."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.files.minPartitionNum", "1")
    return own


def _lines(spark: SparkSession, path: str) -> DataFrame:
    # files are split at line feeds only, so that other line breaks within quotes stay as they are
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The lines of each block, in order."""
    rows = (row for b in batches for row in zip(*(b.column(k).to_pylist() for k in (1, 2, 0))))
    for key, lines in groupby(rows, key=lambda row: row[:2]):
        yield key, (line for *_, line in lines)


def _begins(batch: pa.RecordBatch) -> np.ndarray:
    """Which lines of a batch are in another block than the line before; the first one always is."""
    file, block = (pc.dictionary_encode(batch.column(k)).indices.to_numpy() for k in (1, 2))
    return np.append(True, (np.diff(file) != 0) | (np.diff(block) != 0))


def _telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that can change whether text is quoted, and the first of each block; most lines hold no quotes."""
    for batch in batches:
        if len(batch):
            yield batch.filter(pc.or_(pc.match_substring(batch.column(0), '"'), pa.array(_begins(batch))))


def _blocks(lines: DataFrame) -> tuple[dict[tuple[str, int], bool], dict[str, list[str]]]:
    """How each block begins, inside of quotes or not, and the header of each file.

    There is one entry for each block of a file, 128 MB by default.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, block), own in _by_block(_telling(batches)):
            first, outside, inside = None, False, True
            for line in own:
                first = line if first is None else first
                outside, inside = ends_quoted(line, outside), ends_quoted(line, inside)
            yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "first": None if block else first, "outside": outside, "inside": inside}])

    begins, headers, quoted = {}, {}, False
    rows = lines.mapInArrow(run, "file string, block long, first string, outside boolean, inside boolean").collect()
    for r in sorted(rows, key=lambda r: (r.file, r.block)):
        if r.block == 0:
            quoted, headers[r.file] = False, fields_of(r.first.removeprefix("\ufeff").removesuffix("\r"))
        begins[r.file, r.block] = quoted
        quoted = r.inside if quoted else r.outside
    return begins, headers


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Every record of a delivered file, or of a folder of such files, but for the headers.

    Returns the given columns, bound by the header's names, then ``record`` and
    ``n_fields``. Records that fit have a null ``record``, and fields as they
    are in the file, empty ones as null; a column that the header lacks is null.
    Of the others, ``record`` is the full text without the line end, and the
    columns are null.
    """
    lines = _lines(_steady(spark), path)
    begins, headers = _blocks(lines)
    kinds = pa.schema([*((c, pa.string()) for c in columns), ("record", pa.string()), ("n_fields", pa.int32()), ("file", pa.string()), ("block", pa.int64())])
    places = {file: [header.index(c) if c in header else None for c in columns] for file, header in headers.items()}

    def row(file: str, record: str) -> tuple:
        record = record.removesuffix("\r")
        fields = fields_of(record)
        if len(fields) != len(headers[file]):
            return (*[None] * len(columns), record, len(fields), file, None)
        return (*[None if k is None else fields[k] or None for k in places[file]], None, len(fields), file, None)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        each = zip(*rows) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(values, kind.type) for values, kind in zip(each, kinds)], schema=kinds)

    def plain(file: str, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        """The records of lines without quotes, all at once."""
        if pc.any(pc.ends_with(lines, "\r")).as_py():
            lines = pc.replace_substring_regex(lines, r"\r\z", "")
        fields, n = pc.split_pattern(lines, ","), len(headers[file])
        fits = pc.equal(pc.list_value_length(fields), n)
        values = fields.filter(fits).flatten()
        values = pc.if_else(pc.equal(values, ""), None, values)
        others, sizes = lines.filter(pc.invert(fits)), pc.list_value_length(fields).filter(pc.invert(fits))
        nulls, size = lambda kind, count: pa.nulls(count, kind), len(values) // n
        good = [nulls(pa.string(), size) if k is None else values.take(pa.array(np.arange(k, len(values), n))) for k in places[file]]
        for each, record, counts in (
            (good, nulls(pa.string(), size), pa.array(np.full(size, n, np.int32))),
            ([nulls(pa.string(), len(others))] * len(columns), others, sizes),
        ):
            yield pa.RecordBatch.from_arrays([*each, record, counts, pa.array([file] * len(record), pa.string()), nulls(pa.int64(), len(record))], schema=kinds)

    def split(batches: Iterator[pa.RecordBatch], crossing: bool) -> Iterator[pa.RecordBatch]:
        """The records within a block, or with their block the parts of those that cross its ends.

        Of parts, 0 fields begin a record, -1 end one, -2 do neither.
        """
        place, text, quoted, open_before = None, [], False, False
        part = lambda kind: batch([(*[None] * len(columns), "\n".join(text), kind, *place)])
        for b in batches:
            starts = [*np.flatnonzero(_begins(b)).tolist(), len(b)] if len(b) else []
            for first, last in zip(starts, starts[1:]):
                lines, own = b.column(0).slice(first, last - first), (b.column(1)[first].as_py(), b.column(2)[first].as_py())
                if own != place:
                    if text and crossing:
                        yield part(-2 if open_before else 0)
                    place, text = own, []
                    quoted = open_before = begins[own]
                    if own[1] == 0:
                        lines = lines.slice(1)  # without the header
                marked = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False))
                alone, out, at = np.zeros(len(lines), bool), [], 0
                for k, line in zip([*marked.tolist(), len(lines)], [*lines.take(pa.array(marked)).to_pylist(), None]):
                    if quoted:
                        text += lines.slice(at, k - at).to_pylist()
                    else:
                        alone[at:k] = True
                    at = k + 1
                    if line is not None:
                        text.append(line)
                        quoted = ends_quoted(line, quoted)
                        if not quoted:
                            if open_before and crossing:
                                yield part(-1)
                            elif not open_before and not crossing:
                                out.append(row(place[0], "\n".join(text)))
                            text, open_before = [], False
                if not crossing:
                    yield batch(out)
                    yield from plain(place[0], lines.filter(pa.array(alone)))
        if text and crossing:
            yield part(-2 if open_before else 0)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield batch([row(*pair) for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist())])

    schema = ", ".join([*(f"`{c}` string" for c in columns), "record string, n_fields int, file string, block long"])
    within, parts = (lines.mapInArrow(partial(split, crossing=crossing), schema) for crossing in (False, True))
    # at most two parts for each block; a record goes from the part that begins it to the one that ends it
    order = Window.partitionBy("file").orderBy("block", F.col("n_fields"))
    begun = F.last(F.when(F.col("n_fields") == 0, F.col("block")), ignorenulls=True).over(order)
    parts = parts.select("file", "block", "record", "n_fields", begun.alias("begun"))
    texts = parts.groupBy("file", "begun").agg(F.array_sort(F.collect_list(F.struct("block", "record"))).alias("p"))
    crossing = texts.select("file", F.array_join("p.record", "\n").alias("record")).mapInArrow(join, schema)
    return within.unionByName(crossing).drop("file", "block")


def take_in(spark: SparkSession, path: str, target: str, columns: Sequence[str]) -> None:
    """Split a delivery into the tables ``fits=true`` and ``fits=false`` under ``target``, replacing what was there."""
    taken = read_records(spark, path, columns).withColumn("fits", F.col("record").isNull())
    taken.write.mode("overwrite").partitionBy("fits").parquet(target)


def fitting_rows(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """The table of the records that fit their header, with the columns of the intake."""
    schema = ", ".join([*(f"`{c}` string" for c in columns), "fits string"])
    return spark.read.schema(schema).parquet(target).where("fits = 'true'").drop("fits")


def set_aside(spark: SparkSession, target: str) -> DataFrame:
    """The other records: ``record, n_fields``, one row for each time that it occurs."""
    return spark.read.schema("record string, n_fields int, fits string").parquet(target).where("fits = 'false'").drop("fits")
