"""Packing: cut documents into power-of-two pieces that fill training sequences without padding.

A document of n tokens is cut into pieces of ``max_length`` and then one piece
for each binary digit of what is left: 2,500 tokens give 2048 + 256 + 128 + 64
+ 4. Each piece is a sequence of its own and joins the bucket of its length, so
no sequence crosses documents, none needs padding, and batches drawn from a
bucket are rectangular.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm.bpe import Encoder, KnownWords

#: The id that closes every document.
END_ID = 1
MAX_LENGTH = 2048


def piece_lengths(n: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Cut n tokens into pieces whose lengths are powers of two, longest first."""
    whole, rest = divmod(n, max_length)
    return [max_length] * whole + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def _as_bytes(_: Encoder, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Of each word the ids as little-endian unsigned 32-bit numbers."""
    data, ends = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def pack_documents(
    docs: DataFrame, tokenizer: str, max_length: int = MAX_LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise every text, close it with ``END_ID`` and cut it into sequences.

    Returns a row for each piece: the id column, ``start`` (its document's ids
    before it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset``, which is 0 as each piece
    fills its sequence. An empty or null text is one piece, the closing id.
    ``sequence_id`` is unique in a run; write the result before using it twice.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = KnownWords(tokenizer, _as_bytes), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                row, start, length, ids, total = [], [], [], [], []
                for k, words in enumerate(known.split(part.column(1).to_pylist())):
                    coded = b"".join(map(known.__getitem__, words)) + end
                    done = 0
                    for n in piece_lengths(len(coded) // 4, max_length):
                        row.append(k)
                        start.append(done)
                        length.append(n)
                        ids.append(coded[4 * done : 4 * (done + n)])
                        total.append(len(coded) // 4)
                        done += n
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length)), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                    names=[id_col, "start", "length", "ids", "doc_tokens"],
                )

    rows = docs.select(id_col, text_col)
    kind = rows.schema[0].dataType.simpleString()
    pieces = rows.mapInArrow(run, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces with one folder for each length, from which equal-length batches are read. The path must be new."""
    pieces.write.partitionBy("length").parquet(path)
