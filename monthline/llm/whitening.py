"""Whitening of embeddings by an incremental eigendecomposition.

Components are turned into whole numbers floor(scale * c), so counts and sums are exact.
The decomposition is fitted to the distinct vectors:

1. Every task keeps the eigenvalues and eigenvectors of its vectors' scatter matrix. A
   block of vectors is centred and turned (QR) onto as many rows as there are dimensions;
   each row is then added as a rank-one update, which solves the secular equation for the
   new eigenvalues. Directions that an update leaves alone are deflated.
2. Spectra of tasks are merged, a few at a time, by adding one's scaled eigenvectors and
   the distance of the means to the other as further rank-one updates.
3. The merged eigenvectors span the space in which one more pass over the vectors takes
   exactly centred products (Rayleigh-Ritz); their eigenvectors are the components.

Only matrices of a vector's length squared reach the driver. Vectors that are null, empty
or hold a null or non-finite component take no part. Vectors of different lengths are
fitted apart. A component without variance has null coordinates. Repeated ids are rows of
their own, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.llm.tables import written

BLOCK_ROWS = 4096
FAN_IN = 16
_EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each root r of 1 + sum(weights / (poles - r)) = 0 its row of differences poles - r.

    Poles ascend and differ, weights are positive. Each root lies between two poles, the last
    one above all. It is found as its distance from the nearer pole, which keeps small
    differences exact.
    """
    k = len(poles)
    gap = np.append(np.diff(poles), weights.sum())
    right = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(1) < 0
    right[-1] = False
    own = np.arange(k) + right
    away = poles - poles[own][:, None]
    other = np.where(right, -gap, gap)
    low, high = np.where(right, -gap / 2, 0.0), np.where(right, 0.0, gap / 2)
    high[-1] = gap[-1]
    near = own[:, None] == np.arange(k)
    at = (low + high) / 2
    for _ in range(80):
        parts = weights / (away - at[:, None])
        value = 1 + parts.sum(1)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        done = (np.abs(value) <= 4 * k * _EPS * (1 + np.abs(parts).sum(1))) | (high - low <= _EPS * np.abs(at))
        if done.all():
            break
        # The nearer pole keeps its term; all others are taken as one pole at the farther end of the gap.
        parts[near] = 0
        rest, slope = 1 + parts.sum(1), (parts / (away - at[:, None])).sum(1)
        one, two = -at, other - at
        c, s = rest - two * slope, two**2 * slope
        a = c * (one + two) + weights[own] + s
        b = c * one * two + weights[own] * two + s * one
        q = (a + np.copysign(np.sqrt(np.maximum(a * a - 4 * b * c, 0)), a)) / 2
        with np.errstate(all="ignore"):
            tries = at + b / q, at + q / c
        at = np.where(done, at, (low + high) / 2)
        for new in tries:
            at = np.where(~done & (new > low) & (new < high), new, at)
    return away - at[:, None]


def add_outer(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of basis diag(values) basis' + vector vector'."""
    z = vector @ basis
    length = np.linalg.norm(z)
    noise = 8 * _EPS * (values[-1] + length**2)
    if length**2 <= noise * _EPS:
        return values, basis
    basis = basis.copy()
    for i in np.flatnonzero(np.diff(values) <= noise):
        # Equal eigenvalues: turn their two vectors so that only the second one is changed.
        r = np.hypot(z[i], z[i + 1])
        if r > 0:
            cos, sin = z[i + 1] / r, z[i] / r
            basis[:, [i, i + 1]] = basis[:, [i, i + 1]] @ np.array([[cos, sin], [-sin, cos]])
            z[i], z[i + 1] = 0, r
    live = np.flatnonzero(np.abs(z) * length > noise)
    if not len(live):
        return values, basis
    poles, values = values[live], values.copy()
    away = secular_roots(poles, z[live] ** 2)
    # Weights that have exactly these roots give eigenvectors that are orthogonal to rounding.
    ratios = -away.T / (poles - poles[:, None] + np.eye(len(live)))
    weights = np.copysign(np.sqrt(np.abs(np.prod(ratios, axis=1))), z[live])
    turn = weights[:, None] / away.T
    basis[:, live] = basis[:, live] @ (turn / np.linalg.norm(turn, axis=0))
    values[live] = poles - np.diagonal(away)
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n for whole numbers, without the rounding of a large mean."""
    return (x - sums // n) - (sums % n) / n


@dataclass
class Spectrum:
    """Number, sums and decomposed scatter matrix of some whole-number vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def absorb(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add n vectors with these sums; the rows' outer products add up to their scatter."""
        if self.n:
            apart = (self.sums // self.n - sums // n) + ((self.sums % self.n) / self.n - (sums % n) / n)
            rows = np.vstack([rows, apart * np.sqrt(self.n / (self.n + n) * n)])
        for row in rows:
            self.values, self.basis = add_outer(self.values, self.basis, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, x: np.ndarray) -> None:
        sums = x.sum(0)
        self.absorb(len(x), sums, np.linalg.qr(_centred(x, len(x), sums), mode="r"))

    def merge(self, other: Spectrum) -> None:
        self.absorb(other.n, other.sums, np.sqrt(np.maximum(other.values, 0))[:, None] * other.basis.T)

    def to_bytes(self) -> bytes:
        return np.int64(self.n).tobytes() + b"".join(a.tobytes() for a in (self.sums, self.values, self.basis))

    @classmethod
    def from_bytes(cls, state: bytes, size: int) -> Spectrum:
        whole, real = np.frombuffer(state, np.int64), np.frombuffer(state, float)
        return cls(int(whole[0]), whole[1 : size + 1], real[size + 1 : 2 * size + 1], real[2 * size + 1 :].reshape(size, size))


def _matrices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the batch and their vectors as a matrix, for each length, in blocks."""
    vectors = batch.column(column)
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for part in np.split(rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS)):
            yield part, vectors.take(pa.array(part)).flatten().to_numpy().reshape(-1, size)


def _reduced(vectors: DataFrame, start: Callable, add: Callable, merge: Callable) -> dict[int, bytes]:
    """One state for each vector length: tasks add their vectors, then states merge FAN_IN at a time."""

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, object] = {}
        for batch in batches:
            for _, x in _matrices(batch, 0):
                held[x.shape[1]] = add(held.get(x.shape[1]) or start(x.shape[1]), x)
        yield pa.RecordBatch.from_pylist([{"size": s, "state": v.to_bytes()} for s, v in held.items()],
                                         pa.schema({"size": pa.int64(), "state": pa.binary()}))

    def joined(rows: pa.Table) -> pa.Table:
        size = rows["size"][0].as_py()
        parts = [start(size).from_bytes(s.as_py(), size) for s in rows["state"]]
        for other in parts[1:]:
            merge(parts[0], other)
        return pa.table({"size": [size], "part": pa.array([rows["part"][0].as_py() // FAN_IN], pa.int32()),
                         "state": [parts[0].to_bytes()]})

    rows = written(vectors.mapInArrow(states, "size long, state binary").select("size", F.spark_partition_id().alias("part"), "state"),
                   "spectra")
    width = (rows.agg(F.max("part")).first()[0] or 0) + 1
    while width > 1:
        rows = rows.groupBy("size", F.expr(f"part DIV {FAN_IN}")).applyInArrow(joined, "size long, part int, state binary")
        width = -(-width // FAN_IN)
    return {r["size"]: bytes(r["state"]) for r in rows.collect()}


class _Products:
    """A sum of matrices of products."""

    def __init__(self, total: np.ndarray):
        self.total = total

    def to_bytes(self) -> bytes:
        return self.total.tobytes()

    @classmethod
    def from_bytes(cls, state: bytes, size: int) -> _Products:
        total = np.frombuffer(state, float)
        side = round(len(total) ** 0.5)
        return cls(total.reshape(side, side).copy())

    def merge(self, other: _Products) -> None:
        self.total += other.total


def _products(vectors: DataFrame, maps: dict[int, tuple]) -> dict[int, np.ndarray]:
    """Mean products of the centred vectors' coordinates under each length's map (n, sums, matrix)."""

    def add(state: _Products, x: np.ndarray) -> _Products:
        n, sums, matrix = maps[x.shape[1]]
        y = _centred(x, n, sums) @ matrix
        state.total += y.T @ y
        return state

    sums = _reduced(vectors, lambda size: _Products(np.zeros((maps[size][2].shape[1],) * 2)), add, _Products.merge)
    return {size: _Products.from_bytes(state, size).total / maps[size][0] for size, state in sums.items()}


@dataclass
class Whitening:
    """Fitted to n distinct vectors with these sums; scales holds a column for each component."""

    n: int
    sums: np.ndarray
    scales: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each vector length, fitted to the distinct rows of the column of whole-number vectors."""
    distinct = written(vectors.distinct(), "distinct_vectors")

    def add(state: Spectrum, x: np.ndarray) -> Spectrum:
        state.add(x)
        return state

    spectra = {size: Spectrum.from_bytes(state, size)
               for size, state in _reduced(distinct, Spectrum.empty, add, Spectrum.merge).items()}
    ritz = _products(distinct, {size: (s.n, s.sums, s.basis) for size, s in spectra.items()})
    models = {}
    for size, s in spectra.items():
        values, turn = np.linalg.eigh(ritz[size])
        values, chosen = np.maximum(values[::-1], 0), (s.basis @ turn)[:, ::-1][:, :components]
        top = values[: chosen.shape[1]]
        flat = top <= 64 * size * _EPS * values[0]
        scales = np.where(flat, np.nan, chosen / np.sqrt(np.where(flat, 1, top)))
        models[size] = Whitening(s.n, s.sums, scales, top / max(values.sum(), np.finfo(float).tiny), 0.0)
    varied = {size: (m.n, m.sums, m.scales[:, ~np.isnan(m.scales[0])]) for size, m in models.items()}
    for size, covariance in _products(distinct, varied).items():
        models[size].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    return models


def whiten(embeddings: DataFrame, components: int = 16, scale: int = 1024, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Rows (id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    Components count from 1 by falling variance. whitened: the vector's coordinate, of variance 1
    over the n distinct vectors; deviation: the squared distance n * x - sum from their mean, null
    beyond 63 bits; explained: the component's share of all variance; identity_error: how far the
    covariance of all coordinates is from the identity.
    """
    values = F.transform(vector_column, lambda c: c.cast("double"))
    usable = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (embeddings.where((F.size(vector_column) > 0) & usable)
            .select(F.col(id_column).cast("long").alias("id"), F.transform(values, lambda c: F.floor(c * scale)).alias("x")))
    models = fit(rows.select("x"), components)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _matrices(batch, 1):
                m = models[x.shape[1]]
                k = m.scales.shape[1]
                apart = m.n * x - m.sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
                coordinate = (_centred(x, m.n, m.sums) @ m.scales).ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(part, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(x) * k, m.n)), pa.array(np.repeat((apart**2).sum(1), k), mask=np.repeat(~fits, k)),
                     pa.array(coordinate, mask=np.isnan(coordinate)), pa.array(np.tile(m.explained, len(x))),
                     pa.array(np.full(len(x) * k, m.identity_error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(coordinates, "id long, component int, n long, deviation long, whitened double, explained double, "
                                        "identity_error double").withColumnRenamed("id", id_column)
