"""Whitening of embeddings by spectral divide-and-conquer.

The covariance of all distinct vectors is split into its components without an eigenvalue
routine: the polar factor of the covariance, shifted into the middle of its spectrum, gives
projectors on the directions of larger and of smaller variance, and each part is split again
until single directions are left.  The polar factor comes from a dynamically weighted Halley
iteration (QDWH), which needs only QR factorisations and a handful of steps.

Spark gathers the sums behind the covariance and applies the result to every row; only matrices
of the vectors' dimension are handled in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import matrix
from tidemark.session import new_run_dir
from tidemark.sources.store import materialize

_EPS = np.finfo(float).eps
_EXACT = 2 ** 53  # whole numbers up to here are exact as doubles


# ---------------------------------------------------------------- the spectrum

def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by the QDWH iteration in QR form."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = _EPS  # no singular value that matters is smaller
    for _ in range(20):
        # The weights map singular values of [low, 1] as close to 1 as one step can.
        root = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        s = np.sqrt(1 + root)
        wa = s + np.sqrt(8 - 4 * root + 8 * (2 - low ** 2) / (low ** 2 * s)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (wa + wb * low ** 2) / (1 + wc * low ** 2))
        if moved < np.cbrt(_EPS) and 1 - low < 10 * _EPS:
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below some shift, or None if all is one value."""
    n, diagonal = len(a), np.sort(np.diag(a))
    rng = np.random.default_rng(3)
    if np.linalg.norm(a - np.mean(diagonal) * np.eye(n)) <= 4 * _EPS * scale * n:
        return None
    best = None
    middle = (diagonal[1:] + diagonal[:-1]) / 2
    shifts = [np.median(middle), np.mean(diagonal), *middle[np.argsort(middle - np.median(middle))]]
    for shift in shifts:
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = int(round(np.trace(above)))
        if not 0 < rank < n:
            continue
        # One pass of subspace iteration with a projector finds its range; a second one polishes it.
        q, _ = np.linalg.qr(above @ rng.standard_normal((n, rank)))
        q, _ = np.linalg.qr(above @ q)
        full, _ = np.linalg.qr(np.hstack([q, (np.eye(n) - above) @ rng.standard_normal((n, n - rank))]))
        rest = np.linalg.norm(full[:, rank:].T @ a @ full[:, :rank])
        if best is None or rest < best[0]:
            best = rest, full[:, :rank], full[:, rank:]
        if rest <= 8 * _EPS * scale * np.sqrt(n):
            break
    return best and best[1:]


def spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (as columns) of a symmetric matrix."""
    scale = float(np.linalg.norm(a)) or 1.0
    bases, parts = [], [np.eye(len(a))] if len(a) else []
    while parts:
        basis = parts.pop()
        part = basis.T @ a @ basis
        split = _split((part + part.T) / 2, scale) if basis.shape[1] > 1 else None
        if split is None:
            bases.append(basis)
        else:
            parts += [basis @ side for side in split]
    vectors = np.hstack(bases) if bases else np.zeros((0, 0))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


# ---------------------------------------------------------------- sums over all vectors

def _product(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, exactly; by fast matrix products while doubles can hold the sums."""
    most = float(np.abs(x).max(initial=0))
    if most * most * len(x) < _EXACT:
        return (x.astype(float).T @ x.astype(float)).astype(np.int64)
    return x.T @ x


def _sums(batches) -> Iterator[pa.RecordBatch]:
    """Count, sums and sums of products (upper triangle) of whole-number vectors, in rows that cannot overflow."""
    held, reach = None, 0.0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([held.tolist()], pa.list_(pa.int64()))], names=["sums"])

    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            x = matrix(batch["x"].slice(at, 4096))
            more = float(np.abs(x).max(initial=0)) ** 2 * len(x) + len(x)
            if held is not None and reach + more >= 2.0 ** 62:
                yield row()
                held, reach = None, 0.0
            found = np.concatenate([[len(x)], x.sum(axis=0), _product(x)[np.triu_indices(x.shape[1])]])
            held, reach = found if held is None else held + found, reach + more
    if held is not None:
        yield row()


class Whitening(NamedTuple):
    """How to whiten: count and sums of the fitted vectors, directions and variances of the components."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(distinct: DataFrame, components: int) -> Whitening:
    """Fit on rows of ``x``, whole-number vectors of one length; the covariance is exact before rounding.

    Components without variance are left out, so there can be fewer than asked for.
    """
    totals = (distinct.select("x").mapInArrow(_sums, "sums array<long>").select(F.posexplode("sums"))
              .groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")))
    found = [int(row.total) for row in totals.orderBy("pos").collect()]  # one row per pair of dimensions
    n = found[0] if found else 0
    size = int((np.sqrt(8 * len(found) + 1) - 3) / 2) if found else 0
    sums = found[1:size + 1]
    covariance = np.zeros((size, size))
    for total, i, j in zip(found[size + 1:], *np.triu_indices(size)):
        # in whole numbers of any length, so that centring cancels nothing
        covariance[i, j] = covariance[j, i] = (n * total - sums[i] * sums[j]) / (n * n)
    values, vectors = spectrum(covariance)
    kept = np.flatnonzero(values > size * 8 * _EPS * max(values.max(initial=0), 0))[:components]
    whole = np.trace(covariance)
    return Whitening(n, np.array(sums, object), vectors[:, kept], values[kept], values[kept] / whole if whole else values[kept])


def _whitened(x: np.ndarray, fit: Whitening) -> np.ndarray:
    mean = np.array([s / fit.n for s in fit.sums], float)
    return (x - mean) @ fit.directions / np.sqrt(fit.variances)


def identity_error(distinct: DataFrame, fit: Whitening) -> float | None:
    """The largest entry by which the covariance of the whitened ``x`` rows differs from the identity."""
    size = len(fit.variances)
    if not size:
        return None

    def products(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = _whitened(matrix(batch["x"]), fit)
            total += np.hstack([z.T @ z, z.sum(axis=0)[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["sums"])

    summed = (distinct.select("x").mapInArrow(products, "sums array<double>").select(F.posexplode("sums"))
              .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    total = np.array([row.total for row in summed]).reshape(size, size + 1) / fit.n
    return float(np.abs(total[:, :-1] - np.outer(total[:, -1], total[:, -1]) - np.eye(size)).max())


def _deviation(x: np.ndarray, fit: Whitening) -> pa.Array:
    """The sum of (n * x - sums) ** 2 of each row, exactly; null where it exceeds 64 bits."""
    reach = max([fit.n * float(np.abs(x).max(initial=0)) + abs(float(s)) for s in fit.sums], default=0)
    if reach * reach * max(1, x.shape[1]) < 2.0 ** 63:
        return pa.array((((fit.n * x) - fit.sums.astype(np.int64)) ** 2).sum(axis=1))
    exact = (((fit.n * x.astype(object)) - fit.sums) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 2 ** 63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of every row along the ``components`` directions of largest variance.

    ``vectors`` has vec_id and ``x``, whole-number vectors of one length, without nulls.  Repeated
    vectors count once in the fit, and every row is whitened; a null id stays null.  Without
    variance (one distinct vector, or none) the result is empty.  Returns per row and component:
    vec_id, component (from 1), n, deviation, whitened, explained, identity_error.
    """
    spark = vectors.sparkSession
    distinct = materialize(spark, vectors.select("x").distinct(), new_run_dir(spark, "distinct_vectors"))
    fit = fit_whitening(distinct, components)
    error = identity_error(distinct, fit)
    size = len(fit.variances)

    def applied(batches):
        for batch in batches if size else ():
            x = matrix(batch["x"])
            row = pa.array(np.repeat(np.arange(len(x)), size))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(row), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                 _deviation(x, fit).take(row), pa.array(_whitened(x, fit).ravel()),
                 pa.array(np.tile(fit.explained, len(x)))],
                names=["vec_id", "component", "deviation", "whitened", "explained"])

    rows = vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        applied, "vec_id long, component int, deviation long, whitened double, explained double")
    return rows.select("vec_id", "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                       "explained", F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """Whiten the column ``embedding``, each component taken in whole steps of 1/``steps``.

    Rows whose vector is null, empty or holds a null or non-finite component are left out.
    """
    values = F.col("embedding").cast("array<double>")
    bad = F.exists(values, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = embeddings.where((F.size(values) > 0) & ~bad)
    return whiten(usable.select("vec_id", F.transform(values, lambda c: F.floor(c * float(steps))).alias("x")))
