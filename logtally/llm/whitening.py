"""Whitening vectors: projections on their main components, each with variance one.

Vectors are whole numbers, so their sums and products add up exactly on all
executors. The scatter matrix that results gives the exact characteristic
polynomial of the covariance, modulo one prime per task. Its largest roots are the
variances of the components, known to many digits; inverse iteration with exact
residuals finds the direction that belongs to each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import polynomials, storage

COMPONENTS = 16
# Digits (binary) of directions while they are refined.
_FINE = 120
_MOMENTS = "size int, i int, j int, value decimal(38,0)"
_WHITENED = (
    "vec_id {}, component int, n long, deviation decimal(38,0), whitened double, explained double"
)


@dataclass(frozen=True)
class Whitening:
    """What vectors of one length need to be whitened: their number, sums, and the components."""

    n: int
    sums: np.ndarray  # exact, as Python integers
    directions: np.ndarray  # a unit vector per column
    variances: np.ndarray
    explained: np.ndarray

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates of each vector, and its exact squared distance from the mean, times n squared."""
        near = np.array([int(s) // self.n for s in self.sums], dtype=np.int64)
        rest = self.sums - self.n * near
        moved = vectors - near
        centred = moved - np.array([float(Fraction(int(r), self.n)) for r in rest])
        reach = self.n * (int(np.abs(moved).max(initial=0)) + 1)
        kind = np.int64 if reach**2 * vectors.shape[1] < 2**63 else object
        apart = moved.astype(kind) * self.n - rest.astype(kind)
        return centred @ self.directions / np.sqrt(self.variances), (apart * apart).sum(axis=1)


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of each length in an Arrow list column: (rows, matrix)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths())
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(vectors: np.ndarray) -> np.ndarray:
    """The sum of all vectors' outer products, exact."""
    most = int(np.abs(vectors).max(initial=0)) ** 2 * len(vectors)
    if most < 2**53:
        floats = vectors.astype(np.float64)
        return (floats.T @ floats).astype(np.int64).astype(object)
    kind = np.int64 if most < 2**63 else object
    return (vectors.T.astype(kind) @ vectors.astype(kind)).astype(object)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count (i = j = -1), sums (j = -1) and products of the vectors of each length."""
    held: dict[int, list] = {}
    for batch in batches:
        for _, vectors in _blocks(batch.column(0)):
            size = vectors.shape[1]
            n, sums, products, start = held.get(size) or (0, 0, 0, vectors[0])
            moved = vectors - start
            held[size] = [n + len(moved), sums + moved.sum(axis=0).astype(object), products + _products(moved), start]
    for size, (n, moved_sums, moved_products, start) in held.items():
        start = start.astype(object)
        sums = moved_sums + n * start
        cross = np.outer(moved_sums, start)
        products = moved_products + cross + cross.T + n * np.outer(start, start)
        i, j = np.triu_indices(size)
        values = [n, *sums, *products[i, j]]
        places = [np.r_[-1, np.arange(size), i], np.r_[-1, np.full(size, -1), j]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(values), size), pa.int32()),
                *(pa.array(p, pa.int32()) for p in places),
                pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0)),
            ],
            ["size", "i", "j", "value"],
        )


def _scatter(moments: list) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums, and n squared times the covariance, from (i, j, value) rows."""
    entries = {(r.i, r.j): int(r.value) for r in moments}
    n = entries[-1, -1]
    sums = np.array([entries[i, -1] for i in range(max(i for i, _ in entries) + 1)], dtype=object)
    matrix = np.empty((len(sums), len(sums)), dtype=object)
    for (i, j), value in entries.items():
        if j >= 0:
            matrix[i, j] = matrix[j, i] = n * value - sums[i] * sums[j]
    return n, sums, matrix


def _polynomials_of(matrix: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomials.characteristic_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(f) for f in found], pa.list_(pa.int64()))], ["prime", "coefficients"]
            )

    return run


def _directions(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """A unit eigenvector per root, by inverse iteration; those of equal roots stand at right angles.

    Equations are solved in doubles, but for residuals taken exactly, which
    makes up for the digits lost where roots lie close together.
    """
    rng = np.random.default_rng(1)
    scale = float(roots[0]) if roots else 1.0
    floats = np.array([[float(Fraction(int(v)) / Fraction(scale)) for v in row] for row in matrix])
    found: list[np.ndarray] = []
    for rank, root in enumerate(roots):
        share = float(root / Fraction(scale))
        shifted = floats - np.eye(len(floats)) * share * (1 + 2.0**-40)
        same = [v for v, r in zip(found, roots[:rank], strict=True) if abs(r - root) <= root / 2**60]
        vector = np.linalg.solve(shifted, rng.standard_normal(len(floats)))
        vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
        for _ in range(2):
            for other in same:
                vector -= other * (other @ vector)
        fine = np.array([int(v * 2.0**60) << (_FINE - 60) for v in vector / np.linalg.norm(vector)], dtype=object)
        wanted = int(root * 2**_FINE)
        for _ in range(4):
            rest = matrix @ fine - np.array([wanted * v >> _FINE for v in fine], dtype=object)
            step = np.linalg.solve(shifted, np.array([float(Fraction(int(r), 2**_FINE) / Fraction(scale)) for r in rest]))
            fine = fine - np.array([int(Fraction(float(s)) * 2**_FINE) for s in step], dtype=object)
        vector = np.array([float(Fraction(int(v), 2**_FINE)) for v in fine])
        for other in same:
            vector -= other * (other @ vector)
        vector /= np.linalg.norm(vector)
        found.append(vector * np.sign(vector[np.argmax(np.abs(vector))]))
    return np.array(found).reshape(len(found), len(matrix)).T


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of each length of ``vectors`` (vector: whole numbers), each row counting once.

    What reaches the driver is as large as a vector is long, squared, however many there are.
    """
    moments = storage.saved(
        vectors.select("vector").mapInArrow(_moments, _MOMENTS).groupBy("size", "i", "j").agg(F.sum("value").cast("decimal(38,0)").alias("value")),
        "vector_moments",
    )
    found = {}
    for (size,) in moments.select("size").distinct().collect():
        n, sums, matrix = _scatter(moments.where(F.col("size") == size).collect())
        trace = int(np.trace(matrix))
        primes = polynomials.enough_primes(trace, size)
        tasks = vectors.sparkSession.createDataFrame([(p,) for p in primes], "prime long").repartition(len(primes))
        residues = tasks.mapInArrow(_polynomials_of(matrix), "prime long, coefficients array<long>").collect()
        whole = polynomials.combined({r.prime: np.array(r.coefficients) for r in residues})
        roots = polynomials.largest_roots(whole, components)
        found[size] = Whitening(
            n,
            sums,
            _directions(matrix, roots),
            np.array([float(r / n**2) for r in roots]),
            np.array([float(r / trace) for r in roots]),
        )
    return found


def _squares(model: dict[int, Whitening]):
    """Sums of products of the coordinates of each partition's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, vectors in _blocks(batch.column(0)):
                places, _ = model[vectors.shape[1]](vectors)
                sums[vectors.shape[1]] = sums.get(vectors.shape[1], 0) + places.T @ places
        for size, square in sums.items():
            i, j = (x.ravel() for x in np.indices(square.shape))
            columns = [np.full(len(i), size, np.int32), i.astype(np.int32), j.astype(np.int32), square.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "i", "j", "value"])

    return run


def identity_error(vectors: DataFrame, model: dict[int, Whitening]) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at its worst entry."""
    sums = vectors.select("vector").mapInArrow(_squares(model), "size int, i int, j int, value double")
    entries = sums.groupBy("size", "i", "j").agg(F.sum("value").alias("value")).collect()
    return max((abs(r.value / model[r["size"]].n - (r.i == r.j)) for r in entries), default=0.0)


def _whitened(model: dict[int, Whitening]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _blocks(batch.column(1)):
                fit = model[vectors.shape[1]]
                places, apart = fit(vectors)
                count = places.shape[1]
                again = pa.array(np.repeat(np.arange(len(rows)), count))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)).take(again),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                        pa.array(np.full(len(again), fit.n, dtype=np.int64)),
                        pa.array([Decimal(int(a)) for a in apart], pa.decimal128(38, 0)).take(again),
                        pa.array(places.ravel()),
                        pa.array(np.tile(fit.explained, len(rows))),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"],
                )

    return run


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of each vector on the main components, scaled to variance one.

    ``vectors`` has vec_id and vector (whole numbers). Components come from the
    distinct vectors, each counted once: unit eigenvectors of their covariance,
    numbered from 1 by falling variance. Returns a row per vector and component:
    vec_id, component, n (distinct vectors), deviation (the squared distance
    from their mean times n squared, exact), whitened, explained (the
    component's share of all variance) and identity_error (how far the covariance
    of the results is from the identity, the same in all rows).

    Components without variance can't be scaled and are left out, so there may
    be fewer than ``components``, or none, if all vectors are equal. Vectors of
    different lengths are whitened apart. Rows with a null or empty vector are
    left out; repeated rows each get their results.
    """
    sound = vectors.where(F.size("vector") > 0).select("vec_id", "vector")
    distinct = storage.saved(sound.select("vector").distinct(), "distinct_vectors")
    model = fitted(distinct, components)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return sound.mapInArrow(_whitened(model), _WHITENED.format(kind)).withColumn(
        "identity_error", F.lit(identity_error(distinct, model))
    )
