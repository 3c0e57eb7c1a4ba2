"""Whitening of embeddings along their leading principal components.

The eigenvectors come from a block Jacobi-Davidson search that never forms the covariance: Spark
multiplies the centred vectors with a few columns at a time, and only sums of that size reach the
driver.  The driver keeps a search space of a few hundred columns, takes its Ritz pairs, locks those
that have converged, and widens it by correction equations that MINRES solves roughly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.common import saved

Product = Callable[[np.ndarray], np.ndarray]

_EPS = np.finfo(float).eps
#: Vectors with larger grid values take no part: sums over all vectors would leave 64 bits.
_LARGEST = 1 << 40


def _orthonormal(columns: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """Orthonormal columns that add what ``columns`` hold beyond ``against``; dependent ones are left out."""
    known = np.hstack(against)
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # the second pass removes what rounding left
        columns = columns - known @ (known.T @ columns)
    basis, sizes, _ = np.linalg.svd(columns, full_matrices=False)
    basis = basis[:, sizes > 1e-10]
    basis = basis - known @ (known.T @ basis)
    return np.linalg.qr(basis)[0]


def solve_corrections(product: Product, residuals: np.ndarray, values: np.ndarray, fixed: np.ndarray, steps: int) -> np.ndarray:
    """Roughly solve ``P (A - value) P t = -residual`` for each column by MINRES; ``P`` projects away from ``fixed``.

    All columns advance together, so that each step takes one product.
    """

    def project(x: np.ndarray) -> np.ndarray:
        return x - fixed @ (fixed.T @ x)

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    v = project(-residuals)
    beta = np.linalg.norm(v, axis=0)
    floor = beta * 1e-12
    v, v_old = ratio(v, np.broadcast_to(beta, v.shape)), np.zeros_like(v)
    left, beta = beta, np.zeros_like(beta)
    c, s, c_old, s_old = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    w, w_old, found = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    for _ in range(steps):
        ahead = project(product(v) - values * v) - beta * v_old
        alpha = (v * ahead).sum(axis=0)
        ahead -= alpha * v
        beta_new = np.linalg.norm(ahead, axis=0)
        beta_new[beta_new <= floor] = 0.0
        # Rotate the new column of the tridiagonal matrix, and then its last entry away.
        above, middle, diagonal = s_old * beta, c * c_old * beta + s * alpha, c * alpha - s * c_old * beta
        radius = np.hypot(diagonal, beta_new)
        c_old, s_old, c, s = c, s, ratio(diagonal, radius), ratio(beta_new, radius)
        w, w_old = ratio(v - middle * w - above * w_old, np.broadcast_to(radius, v.shape)), w
        found += c * left * w
        left = -s * left
        v, v_old, beta = ratio(ahead, np.broadcast_to(beta_new, v.shape)), v, beta_new
    return project(found)


def leading_eigenpairs(product: Product, size: int, wanted: int, inner_steps: int = 4, rounds: int = 200, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix of non-negative eigenvalues, and its unit eigenvectors.

    ``product`` multiplies the matrix with a block of columns.  A pair is locked once its residual is
    at the rounding error of such a product, largest values first.
    """
    wanted = min(wanted, size)
    block = min(size, wanted + 4)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((size, block)), locked)
    image = product(basis)
    scale = 0.0
    for _ in range(rounds):
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        scale = max(scale, float(ritz[0]), 0.0)
        residuals = image - basis * ritz
        sizes = np.linalg.norm(residuals, axis=0)
        whole = basis.shape[1] + locked.shape[1] == size
        done = sizes <= 4 * math.sqrt(size) * _EPS * scale
        ready = min(len(done) if done.all() else int(np.argmin(done)), wanted - len(values))
        if ready:
            locked, values = np.hstack([locked, basis[:, :ready]]), np.append(values, ritz[:ready])
            basis, image, ritz, residuals = basis[:, ready:], image[:, ready:], ritz[ready:], residuals[:, ready:]
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if whole:  # nothing to add: what is left of the residuals comes from rotated images, so take them anew
            basis = _orthonormal(basis, locked)
            image = product(basis)
            continue
        some = min(block - len(values), basis.shape[1])
        if basis.shape[1] > 4 * block:  # restart from the best directions
            basis, image = basis[:, : 2 * block], image[:, : 2 * block]
        fixed = np.hstack([locked, basis[:, :some]])
        more = solve_corrections(product, residuals[:, :some], ritz[:some], fixed, inner_steps)
        more = _orthonormal(np.hstack([more, residuals[:, :some]]), locked, basis)[:, :block]
        basis, image = np.hstack([basis, more]), np.hstack([image, product(more)])
    raise ArithmeticError(f"{wanted - len(values)} eigenpairs have not converged in {rounds} rounds")


def grid_vectors(vectors: DataFrame, steps: int = 64, origin: int = 1_000_000, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``: each entry c as ``floor(steps * c) + origin``, packed as 64-bit integers.

    Null and empty vectors, vectors with null or non-finite entries, and entries beyond 2^40 steps are left out.
    """
    rows = vectors.select(vectors[vec_id].alias("vec_id"), vectors[embedding].cast("array<double>").alias("x"))
    usable = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LARGEST / steps))
    rows = rows.where(F.coalesce(usable & (F.size("x") > 0), F.lit(False)))
    schema = T.StructType([rows.schema["vec_id"], T.StructField("x", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("x")
            grid = np.floor(steps * column.flatten().to_numpy(zero_copy_only=False)).astype(np.int64) + origin
            ends = (np.append(0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))) * 8).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(ends), pa.py_buffer(grid)])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), packed], names=schema.names)

    return rows.mapInArrow(pack, schema)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("x").to_pylist()), np.int64).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``part`` over the matrices of all batches: by task, then by a few tasks, then here."""

    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in arrays:
            total = x if total is None else total + x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str]), pa.array([list(total.shape)])], names=["data", "kind", "shape"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for row in batch.to_pylist():
                yield np.frombuffer(row["data"], row["kind"]).reshape(row["shape"])

    schema = "data binary, kind string, shape array<bigint>"
    sums = rows.select("x").mapInArrow(lambda batches: add(part(_matrix(b)) for b in batches if b.num_rows), schema)
    sums = sums.repartition(math.isqrt(rows.sparkSession.sparkContext.defaultParallelism)).mapInArrow(lambda batches: add(unpack(batches)), schema)
    found = [np.frombuffer(r.data, r.kind).reshape(r["shape"]) for r in sums.collect()]
    return sum(found[1:], found[0]) if found else None


@dataclass(frozen=True)
class Whitening:
    """Mean and leading components of grid vectors; ``sums`` and ``count`` give the mean exactly."""

    count: int
    sums: tuple[int, ...]
    values: np.ndarray
    components: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; whole numbers are subtracted first, so that no digits are lost."""
        return _centred(x, self.count, self.sums)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of variance 1, one column for each component."""
        return self.centred(x) @ self.components / np.sqrt(self.values)


def _centred(x: np.ndarray, count: int, sums: tuple[int, ...]) -> np.ndarray:
    near = np.array([s // count for s in sums], np.int64)
    return (x - near) - np.array([s % count for s in sums]) / count


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening:
    """Mean and up to ``components`` principal components of all ``grid_vectors`` in ``rows``, which must have one size.

    Fewer components come back where the vectors vary in fewer directions.  Save ``rows`` first: they are read about ten times.
    """
    sums = _summed(rows, lambda x: np.append(x.sum(axis=0), len(x)))
    if sums is None:
        return Whitening(0, (), np.zeros(0), np.zeros((0, 0)), 0.0)
    *sums, count = map(int, sums)
    sums = tuple(sums)

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, count, sums)
            return centred.T @ (centred @ columns)

        return _summed(rows, part) / count

    trace = float(_summed(rows, lambda x: np.square(_centred(x, count, sums)).sum(keepdims=True))[0, 0]) / count
    if not trace:
        return Whitening(count, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    values, vectors = leading_eigenpairs(product, len(sums), components)
    real = values > len(sums) * 1e-13 * trace
    values, vectors = values[real], vectors[:, real]
    largest = np.abs(vectors).argmax(axis=0)
    return Whitening(count, sums, values, vectors * np.sign(vectors[largest, range(len(values))]), trace)


def identity_error(rows: DataFrame, fit: Whitening) -> float | None:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, over all rows."""
    if not len(fit.values):
        return None

    def moments(x: np.ndarray) -> np.ndarray:
        found = fit.whitened(x)
        return np.vstack([found.T @ found, found.sum(axis=0)])

    total = _summed(rows, moments) / fit.count
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(fit.values))).max())


def exact_deviations(x: np.ndarray, count: int, sums: tuple[int, ...]) -> list[int | None]:
    """Sum over the dimensions of ``(count * x - sum) ** 2`` for each row, exactly; None where 64 bits can't hold it."""
    near = np.array([s // count for s in sums], np.int64)
    apart, rest = x - near, [s % count for s in sums]
    if x.shape[1] * ((int(np.abs(apart).max()) + 1) * count) ** 2 < 1 << 63:
        return np.square(count * apart - np.array(rest, np.int64)).sum(axis=1).tolist()
    found = (sum((count * a - r) ** 2 for a, r in zip(row, rest)) for row in apart.tolist())
    return [f if f < 1 << 63 else None for f in found]


def whiten_vectors(vectors: DataFrame, components: int = 32, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Every usable vector's coordinates along the leading principal components, scaled to variance 1.

    Returns a row for each vector and component: ``vec_id``, ``component`` from 1 by falling variance,
    ``n`` (vectors that the fit used, which are all that are returned), ``deviation`` (the vector's
    squared distance from the mean, times n squared, exactly), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (of all rows' covariance).
    ``grid_vectors`` says which vectors take no part; of vectors of several sizes, only those of the
    commonest size do.  Repeated rows and rows without an id count like others.  Vectors that don't
    vary have no components, and so no rows.
    """
    rows = saved(grid_vectors(vectors, vec_id=vec_id, embedding=embedding))
    sizes = rows.groupBy(F.length("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(2).collect()
    if len(sizes) > 1:
        rows = rows.where(F.length("x") == sizes[0]["size"])
    fit = fit_whitening(rows, components)
    error = identity_error(rows, fit)
    fields = [("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType()), ("whitened", T.DoubleType()), ("explained", T.DoubleType()), ("identity_error", T.DoubleType())]
    schema = T.StructType([rows.schema["vec_id"], *(T.StructField(*x) for x in fields)])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(fit.values)
        for batch in batches:
            if not batch.num_rows or not width:
                continue
            x = _matrix(batch)
            row, n = np.repeat(np.arange(len(x)), width), len(x) * width
            deviation = pa.array(exact_deviations(x, fit.count, fit.sums), pa.int64()).take(pa.array(row))
            component = np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))
            explained = np.tile(fit.values / fit.trace, len(x))
            columns = [component, np.full(n, fit.count), deviation, fit.whitened(x).ravel(), explained, np.full(n, error)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(row)), *map(pa.array, columns)], names=schema.names)

    return rows.mapInArrow(spread, schema)
