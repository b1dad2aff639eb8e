"""Embedding whitening: principal components by a block Jacobi-Davidson method, without a covariance matrix.

The covariance is used only through its products with a few vectors. Each
product is one pass over the table: a task centres its rows, multiplies them,
and returns a small matrix, so what reaches the driver depends on the number of
dimensions and not on the number of rows.

All wanted components are sought at once. The best approximations within the
subspace so far (Rayleigh-Ritz) each get a correction: the solution of the
projected equation (1 - QQ')(A - theta)(1 - QQ') t = -r, by a few MINRES steps
that run side by side, so that one pass serves them all. Corrections widen the
subspace. Components are locked from the largest down once their residual is
as small as double precision allows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Residuals count as nothing below this part of the largest eigenvalue.
ROUNDING = 64 * np.finfo(float).eps
#: Components whose variance is below this part of the total are noise of rounding and can't be scaled to one.
LEAST_SHARE = 1e-12
#: Steps of the inner solver for each correction.
STEPS = 6
#: Bytes of small matrices that one pass may send to the driver.
SENT = 1 << 27

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """What turns vectors of one length into uncorrelated components of variance one."""

    n: int  #: vectors that it was fitted to
    sums: np.ndarray  #: their sum in each dimension
    components: np.ndarray  #: orthonormal columns, by falling variance
    variances: np.ndarray
    total: float  #: variance of all dimensions together


def vectors_of(column: pa.Array) -> np.ndarray:
    """The vectors of a list column that holds vectors of one length without nulls, a row for each."""
    flat = column.flatten()
    whole = pa.types.is_integer(flat.type)
    values = flat.to_numpy(zero_copy_only=False).astype(np.int64 if whole else np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each vector's distance from the mean; exact for whole numbers."""
    return vectors * n - sums


def _passes(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of an array of so many numbers that ``work`` makes of some rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = work(vectors_of(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])], names=["total", "kind"])

    # the number of tasks bounds what they send
    tasks = max(16, min(4096, SENT // (8 * size)))
    rows = vectors.coalesce(tasks).mapInArrow(run, "total binary, kind string").collect()
    return sum(np.frombuffer(r.total, r.kind) for r in rows)


def _orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal base of what the columns add to the columns of ``against``."""
    norms = np.linalg.norm(vectors, axis=0)
    vectors = vectors[:, norms > 0] / norms[norms > 0]
    for _ in range(2):  # once more, as the first time leaves rounding errors
        vectors = vectors - against @ (against.T @ vectors)
    kept, scale, _ = np.linalg.svd(vectors, full_matrices=False)
    kept = kept[:, scale > 1e-10]
    kept = kept - against @ (against.T @ kept)
    return np.linalg.qr(kept)[0]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``right``, after so many MINRES steps.

    ``product`` applies every column's own matrix to that column.
    """
    beta = np.linalg.norm(right, axis=0)
    safe = lambda x: np.where(np.abs(x) > 1e-300, x, 1.0)
    found, old, new = np.zeros_like(right), np.zeros_like(right), right / safe(beta)
    way, before = np.zeros_like(right), np.zeros_like(right)
    rest, last = beta.copy(), np.zeros_like(beta)
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        image = product(new) - old * last
        alpha = (new * image).sum(0)
        image -= new * alpha
        following = np.linalg.norm(image, axis=0)
        # the rotations before, then the one that clears what stands below the diagonal
        far, middle = sin_before * last, cos_before * last
        near, diagonal = cos * middle + sin * alpha, cos * alpha - sin * middle
        length = np.hypot(diagonal, following)
        cos_before, sin_before = cos, sin
        cos, sin = diagonal / safe(length), following / safe(length)
        before, way = way, (new - way * near - before * far) / safe(length)
        found += way * (cos * rest)
        rest = -sin * rest
        old, new, last = new, image / safe(following), following
    return found


def jacobi_davidson(product: Product, size: int, wanted: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their vectors, from its products with columns of vectors."""
    wanted = min(wanted, size)
    locked, values = np.empty((size, 0)), np.empty(0)
    base = _orthonormal(np.random.default_rng(seed).standard_normal((size, wanted)), locked)
    images = product(base)
    best = np.inf
    while True:
        small = base.T @ images
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        base, images = base @ turn, images @ turn
        residuals = images - base * theta
        residuals -= locked @ (locked.T @ residuals)
        norms = np.linalg.norm(residuals, axis=0)
        scale = max([*values[:1], theta[0], 0.0])
        open_pairs = wanted - len(values)
        # within the whole space residuals are nothing but rounding
        full = base.shape[1] + len(values) == size
        good = (norms[:open_pairs] <= ROUNDING * scale) | full
        done = open_pairs if good.all() else int(np.argmin(good))
        locked, values = np.hstack([locked, base[:, :done]]), np.append(values, theta[:done])
        if len(values) == wanted:
            return values, locked
        base, images, theta, residuals = base[:, done:], images[:, done:], theta[done:], residuals[:, done:]
        open_pairs -= done
        if base.shape[1] > 4 * wanted:  # start anew from the best
            base, images = base[:, : 2 * wanted], images[:, : 2 * wanted]
        near, shift = np.hstack([locked, base[:, :open_pairs]]), theta[:open_pairs]
        project = lambda x: x - near @ (near.T @ x)

        def shifted(x: np.ndarray) -> np.ndarray:
            x = project(x)
            return project(product(x) - x * shift)

        corrections = minres(shifted, -project(residuals[:, :open_pairs]), STEPS)
        more = _orthonormal(corrections, np.hstack([locked, base]))
        if not more.shape[1]:  # corrections are rounding errors: go on from chance
            more = _orthonormal(np.random.default_rng(len(values) + base.shape[1]).standard_normal((size, 1)), np.hstack([locked, base]))
        base, images = np.hstack([base, more]), np.hstack([images, product(more)])


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit to a one-column DataFrame of vectors of one length, without nulls; None if it has no rows."""
    first = vectors.first()
    if first is None:
        return None
    size = len(first[0])
    add = lambda rows: np.append(rows.sum(0), rows.dtype.type(len(rows)))
    *sums, n = _passes(vectors, add, size + 1)
    n, sums = int(n), np.array(sums)

    def spread(rows: np.ndarray) -> np.ndarray:
        return ((centred(rows, n, sums) / n) ** 2).sum(0)

    total = float(_passes(vectors, spread, size).sum() / n)

    def product(columns: np.ndarray) -> np.ndarray:
        def work(rows: np.ndarray) -> np.ndarray:
            own = centred(rows, n, sums) / n
            return (own.T @ (own @ columns)).ravel()

        return _passes(vectors, work, columns.size).reshape(columns.shape) / n

    if not total:
        return Whitening(n, sums, np.empty((size, 0)), np.empty(0), total)
    variances, found = jacobi_davidson(product, size, components)
    real = variances > LEAST_SHARE * total
    return Whitening(n, sums, found[:, real], variances[real], total)


def project(model: Whitening, vectors: np.ndarray) -> np.ndarray:
    """The whitened components of vectors, a row for each."""
    return centred(vectors, model.n, model.sums) / model.n @ model.components / np.sqrt(model.variances)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened components is from the identity, at the worst entry."""
    k = len(model.variances)
    if not k:
        return 0.0

    def work(rows: np.ndarray) -> np.ndarray:
        white = project(model, rows)
        return np.append((white.T @ white).ravel(), white.sum(0))

    sums = _passes(vectors, work, k * k + k) / model.n
    return float(np.abs(sums[: k * k].reshape(k, k) - np.outer(sums[k * k :], sums[k * k :]) - np.eye(k)).max())


def squared_distances(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """n² times the squared distance of each row from the mean; exact for whole numbers, null beyond 64 bits."""
    away = centred(rows, n, sums)
    if rows.dtype == np.int64 and rows.size and float(np.abs(away).max()) ** 2 * rows.shape[1] >= 2.0**63:
        exact = (away.astype(object) ** 2).sum(1)
        return pa.array([int(x) if x < 2**63 else None for x in exact], pa.int64())
    return pa.array((away * away).sum(1))


def usable(vector_col: str = "embedding") -> F.Column:
    """Whether a vector is present, not empty, and without null, NaN or infinite entries."""
    inf = F.lit(float("inf"))
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == inf))
    return F.coalesce(~bad & (F.size(vector_col) > 0), F.lit(False))


def whiten(df: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whiten vectors: a row for each vector and component.

    Returns the id column, ``component`` (from 1, by falling variance), ``n``
    (vectors that the components were fitted to), ``deviation`` (n² times the
    squared distance from the mean; exact for vectors of whole numbers, null
    beyond 64 bits), ``whitened`` (the vector's place along the component, in
    standard deviations), ``explained`` (the component's share of the variance)
    and ``identity_error`` (see the function).

    Null and empty vectors and those with null, NaN or infinite entries take no
    part. Vectors of each length are whitened on their own. Components without
    variance are left out, so equal vectors, or a single one, give no rows.
    Repeated and null ids are kept.
    """
    rows = df.select(id_col, vector_col).where(usable(vector_col))
    sizes = sorted(r[0] for r in rows.select(F.size(vector_col)).distinct().collect())
    whole = df.schema[vector_col].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    schema = (
        f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, component int, n long, "
        f"deviation {'long' if whole else 'double'}, whitened double, explained double, identity_error double"
    )
    parts = []
    for size in sizes:
        own = rows.where(F.size(vector_col) == size)
        model = fit(own.select(vector_col), components)
        parts.append(own.mapInArrow(_apply(model, identity_error(own.select(vector_col), model), id_col), schema))
    out = df.sparkSession.createDataFrame([], schema)
    for part in parts:
        out = out.union(part)
    return out


def _apply(model: Whitening, error: float, id_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            if not len(batch) or not k:
                continue
            rows = vectors_of(batch.column(1))
            owner = pa.array(np.repeat(np.arange(len(rows)), k))
            each = lambda values: pa.array(np.tile(values, len(rows)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(owner),
                    each(np.arange(1, k + 1, dtype=np.int32)),
                    each(np.full(k, model.n)),
                    squared_distances(rows, model.n, model.sums).take(owner),
                    pa.array(project(model, rows).ravel()),
                    each(model.variances / model.total),
                    each(np.full(k, error)),
                ],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run
