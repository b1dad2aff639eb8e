"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Each hash table cuts space by a few random projections into cells of one width.
Vectors are first given one more component, which makes them equally long, so
the nearest one is the one with the largest inner product. A query visits the
cells of a table in the order of the chance that a neighbour lies there, judged
by where the query lies in its own cell and how far its neighbours are,
until these chances add up to ``SUCCESS``. Every vector of a visited cell gets
its exact inner product, and the best of all tables are merged.

How far a query's neighbours are is told by its own distances to a bounded
sample, so that copies, which are near each other, don't narrow the search of
others. Every vector is indexed. Cells
that hold very many vectors, such as copies of one, are split into blocks that
a query visits one by one, in other tasks. A query whose cells hold too few
vectors is compared with all.

More projections make smaller cells. That pays where neighbours are near each
other; where they are not, a query visits about as many vectors in many more
cells. The sample tells how many projections cost least.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, comb, erf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm.frames import written
from transitloom.llm.words import mix

#: Hash tables, and the chance at which a query has visited enough of one.
TABLES, SUCCESS = 2, 0.78
#: Vectors that a block holds, about. A visit costs about as much as the products with so many.
BLOCK = 8192
#: Blocks that a table is split into, about, before they get larger, and how many times larger they get at most.
BLOCKS, LARGER = 64, 8
#: Vectors of the sample that try out how many projections cost least.
TRIED = 30
#: Vectors of the sample that distances are taken from, about.
SAMPLE = 10_000
#: The chance that a query's neighbours are no farther than the sample tells.
COVERED = 0.95


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, v): vectors without those that are null or zero or have null or non-finite components."""
    v = F.col("v")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return rows.where(F.col("id").isNotNull() & v.isNotNull()).where(sound)


@dataclass
class Grid:
    """The projections of all tables: a row of factors for each, offsets and the cells' width.

    Of the sample it has the ids and vectors, and the rank of the one that is as far as a query's last neighbour.
    """

    factors: np.ndarray
    offsets: np.ndarray
    width: float
    longest: float
    total: int
    names: np.ndarray
    some: np.ndarray
    rank: int

    def places(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Where vectors lie on each table's projections, in widths: (vectors, tables, projections)."""
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        if queries:  # only their direction matters
            vectors = vectors * (self.longest / np.sqrt((vectors**2).sum(1)))[:, None]
        return np.einsum("nd,tkd->ntk", np.column_stack((vectors, rest)), self.factors) / self.width + self.offsets

    def first(self, size: int) -> Grid:
        """The grid with only the first projections of each table."""
        return replace(self, factors=self.factors[:, :size], offsets=self.offsets[:, :size])

    def cost(self) -> float:
        """Blocks' worth of work for a query, judged by some of the sample: its visits, and the vectors it is compared with."""
        asked = self.some[:TRIED]
        cells = np.floor(self.places(self.some, False)).astype(np.int64)
        held, work = [cell_ids(t, cells[:, t]) for t in range(TABLES)], 0.0
        for places, reach in zip(self.places(asked, True), self.reaches(self.names[:TRIED], asked).tolist()):
            for t in range(TABLES):
                visited = cell_ids(t, np.array(self.probes(places[t], reach)))
                work += len(visited) + np.isin(held[t], visited).mean() * self.total / BLOCK
        return work / len(asked)

    def reaches(self, names: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """How far the last wanted neighbour of each query is, at most."""
        out = np.full(len(vectors), 2 * self.longest)
        queries = vectors * (self.longest / np.sqrt((vectors**2).sum(1)))[:, None]
        for at in range(0, len(vectors) if self.rank <= len(self.some) else 0, 256):
            products = queries[at : at + 256] @ self.some.T
            products[names[at : at + 256, None] == self.names] = -np.inf
            last = np.partition(products, -self.rank, axis=1)[:, -self.rank]
            out[at : at + 256] = np.sqrt(np.clip(2 * self.longest**2 - 2 * last, 1e-6 * self.longest**2, 4 * self.longest**2))
        return out

    def probes(self, place: np.ndarray, reach: float) -> list[list[int]]:
        """The cells of one table to visit, likeliest first, for a query at this place with neighbours up to this far."""
        spread = reach / self.width
        axes = []
        for at in place.tolist():
            cells = range(int(at - 4 * spread) - 1, int(at + 4 * spread) + 2)
            below = [erf((c - at) / spread / sqrt(2)) / 2 for c in [*cells, cells.stop]]
            axes.append(sorted(((b - a, c) for a, b, c in zip(below, below[1:], cells)), reverse=True))
        chance = lambda ranks: float(np.prod([axis[r][0] for axis, r in zip(axes, ranks)]))
        first, found, total = (0,) * len(axes), [], 0.0
        queue, seen = [(-chance(first), first)], {first}
        while queue and total < SUCCESS:
            p, ranks = heapq.heappop(queue)
            total -= p
            found.append([axis[r][1] for axis, r in zip(axes, ranks)])
            for k, r in enumerate(ranks):
                following = (*ranks[:k], r + 1, *ranks[k + 1 :])
                if r + 1 < len(axes[k]) and following not in seen:
                    seen.add(following)
                    heapq.heappush(queue, (-chance(following), following))
        return found


def cell_ids(table: int, cells: np.ndarray) -> np.ndarray:
    """One number for each row of cell coordinates."""
    out = np.full(len(cells), table + 1, np.uint64)
    for column in np.asarray(cells, np.int64).reshape(len(cells), -1).T:
        out = mix(out * np.uint64(31) + column.astype(np.uint64))
    return out.view(np.int64)


def fit_grid(rows: DataFrame, neighbours: int, seed: int = 5) -> Grid | None:
    """The grid for usable vectors, or None if there are none."""
    total, longest = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()
    if not total:
        return None
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / total) * (1 << 30))).limit(2 * SAMPLE)
    found = sample.select("id", "v").collect() or [rows.select("id", "v").first()]
    names, some = np.array([r["id"] for r in found]), np.array([r["v"] for r in found])
    spread = np.column_stack((some, np.sqrt(np.maximum(longest**2 - (some**2).sum(1), 0))))
    # so many of the sample that the nearer neighbours are hardly ever as many
    share = min(1.0, len(some) / total)
    nearer = np.cumsum([comb(neighbours - 1, n) * share**n * (1 - share) ** (neighbours - 1 - n) for n in range(neighbours)])
    rank = min(neighbours, int(np.searchsorted(nearer, COVERED)) + 1)
    random, size = np.random.default_rng(seed), max(1, ceil(log(max(total / BLOCK, 1.01)) / log(2.5)))
    factors = random.normal(size=(TABLES, size, some.shape[1] + 1))
    width = 1.5 * float(np.sqrt((spread**2).sum(1).mean()))
    grid = Grid(factors, random.uniform(size=(TABLES, size)), width, float(longest), total, names, some, rank)
    return cheapest(grid)


def cheapest(grid: Grid) -> Grid:
    """The grid with as many of its projections as cost least; more are tried while they help."""
    most = grid.factors.shape[1]
    chosen, cost = grid.first(1), grid.first(1).cost() if most > 1 else 0.0
    for size in range(2, most + 1):
        more = grid.first(size)
        if (new := more.cost()) >= cost:
            break
        chosen, cost = more, new
    return chosen


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(counts: np.ndarray, least: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Lists of (least, id), so many in each."""
    pairs = pa.StructArray.from_arrays([pa.array(least, pa.float64()), pa.array(ids, pa.int64())], ["least", "id"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pairs)


def edges(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row a number that at least k of its scores reach, and few more; minus infinity if there are no more than k."""
    n = scores.shape[1]
    if n <= k:
        return np.full(len(scores), -np.inf)
    parts = 16 if n >= 64 * k else 1  # the largest of each part are k different scores
    tops = scores[:, : n // parts * parts].reshape(len(scores), parts, -1).max(1)
    return np.partition(tops, -k, axis=1)[:, -k]


def best(names: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Array:
    """For each query the k vectors of other ids with the largest inner products, ties to smaller ids.

    They are lists of (least, id), with least the negated product. Quick products, whose last digits depend on their
    place in a matrix, only choose the vectors; those in the result are computed one by one.
    """
    own = np.flatnonzero(np.isin(ids, names))
    step, counts, least, found = max(1, (1 << 21) // len(ids)), [], [], []
    for at in range(0, len(names), step):
        name, query = names[at : at + step], queries[at : at + step]
        scores = query @ vectors.T
        row, column = np.nonzero(name[:, None] == ids[own])
        scores[row, own[column]] = -np.inf
        edge = edges(scores, k)
        row, column = np.divmod(np.flatnonzero(scores >= (edge - 1e-9 * np.maximum(1.0, np.abs(edge)))[:, None]), len(ids))
        other = ids[column] != name[row]
        row, column = row[other], column[other]
        exact = np.empty(len(row))
        for a in range(0, len(row), 1 << 16):
            part = slice(a, a + (1 << 16))
            exact[part] = (vectors[column[part]] * query[row[part]]).sum(1)
        order = np.lexsort((ids[column], -exact, row))
        row = row[order]
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        counts.append(np.minimum(np.bincount(row, minlength=len(name)), k))
        least.append(-exact[order])
        found.append(ids[column[order]])
    return _lists(*(np.concatenate(c) for c in (counts, least, found)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query vector the k found with the largest inner product, but not the one with its own id.

    Both inputs have the id and vector columns; ids are long integers. Returns
    (query_id, rank from 1, the id column, score). Unusable vectors take no
    part on either side. Vectors of each length are searched on their own, as
    others have no inner product with them. An id that repeats counts once for
    each different vector.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    found = rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score")).where("false")
    for size in sorted(r[0] for r in asked.select(F.size("v")).distinct().collect()):
        alike = rows.where(F.size("v") == size)
        grid = fit_grid(alike, k)
        if grid is not None:
            found = found.unionByName(_nearest(alike, asked.where(F.size("v") == size), grid, k, id_col))
    return found


def _nearest(rows: DataFrame, asked: DataFrame, grid: Grid, k: int, id_col: str) -> DataFrame:
    """The result of ``nearest`` for vectors and queries (id, v) of one length."""
    shared = rows.sparkSession.sparkContext.broadcast(grid)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = np.floor(shared.value.places(_matrix(batch.column(1)), False)).astype(np.int64)
                for t in range(TABLES):
                    yield pa.RecordBatch.from_arrays([pa.array(cell_ids(t, cells[:, t])), *batch.columns], names=["cell", "id", "v"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = shared.value
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            for row, (places, reach) in enumerate(zip(grid.places(x, True), grid.reaches(batch.column(0).to_numpy(), x).tolist())):
                cells = np.concatenate([cell_ids(t, np.array(grid.probes(places[t], reach))) for t in range(TABLES)])
                at = pa.array(np.full(len(cells), row))
                yield pa.RecordBatch.from_arrays([pa.array(cells), *(c.take(at) for c in batch.columns)], names=["cell", "id", "v"])

    kind = "query_id long, found array<struct<least: double, id: long>>"

    def compare(held: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(held) or not len(asking):
            return pa.table({"query_id": pa.array([], pa.int64()), "found": _lists(*np.empty((3, 0), np.int64))})
        names = asking["id"].to_numpy()
        return pa.table({"query_id": names, "found": best(names, _matrix(asking["v"]), held["id"].to_numpy(), _matrix(held["v"]), k)})

    def merge(found: pa.Table) -> pa.Table:
        """The k best of all that a query found, each once."""
        pairs = found["found"].combine_chunks().flatten()
        least, ids = pairs.field("least").to_numpy(), pairs.field("id").to_numpy()
        order = np.lexsort((ids, least))
        least, ids = least[order], ids[order]
        new = np.ones(len(ids), bool)
        new[1:] = (least[1:] != least[:-1]) | (ids[1:] != ids[:-1])
        least, ids = least[new][:k], ids[new][:k]
        return pa.table({"query_id": found["query_id"][:1], "found": _lists(np.array([len(ids)]), least, ids)})

    def search(held: DataFrame, asking: DataFrame) -> DataFrame:
        found = held.groupBy("cell", "block").cogroup(asking.groupBy("cell", "block")).applyInArrow(compare, kind)
        return found.groupBy("query_id").applyInArrow(merge, kind)

    block = min(LARGER * BLOCK, max(BLOCK, grid.total // BLOCKS))
    schema = "cell long, id long, v array<double>"
    held = rows.mapInArrow(index, schema)
    blocks = held.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("blocks"))
    held = held.join(blocks, "cell").select("cell", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), "id", "v")
    asking = asked.mapInArrow(visits, schema).join(blocks, "cell")
    asking = asking.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "id", "v")
    merged = written(search(held, asking), "neighbours")
    full = merged.where(F.size("found") == k)
    short = asked.join(full, F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        blocks = ceil(grid.total / block)
        held = rows.select(F.lit(0).alias("cell"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "v")
        asking = short.select(F.lit(0).alias("cell"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "id", "v")
        merged = full.unionByName(search(held, asking))
    return merged.select("query_id", F.posexplode("found").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias(id_col), (-F.col("one.least")).alias("score")
    )
