"""Exact polynomials and whitening against NumPy and plain Python."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from logtally.llm import polynomials, queries, whitening


def polynomial(matrix):
    primes = polynomials.enough_primes(int(np.trace(matrix)), len(matrix))
    return polynomials.combined({p: polynomials.characteristic_modulo(matrix, p) for p in primes})


def gram(rng, size, rank):
    rows = np.array([[rng.randrange(-50, 50) for _ in range(size)] for _ in range(rank)], dtype=object)
    return rows.T @ rows


def test_polynomials_and_roots():
    rng = random.Random(2)
    assert polynomial(np.array([[2, 1], [1, 2]], dtype=object)) == [3, -4, 1]
    assert polynomial(np.diag([5, 5, 0, 7]).astype(object)) == [0, -175, 95, -17, 1]
    assert polynomials.largest_roots([0, -175, 95, -17, 1], 9) == pytest.approx([7, 5, 5], rel=1e-20)
    for size, rank in ((1, 1), (3, 8), (9, 4), (20, 60)):
        matrix = gram(rng, size, rank)
        roots = polynomials.largest_roots(polynomial(matrix), 6)
        true = sorted(np.linalg.eigvalsh(matrix.astype(float)))[::-1][: min(6, size, rank)]
        assert [float(r) for r in roots] == pytest.approx(true, rel=1e-9)
    assert polynomials.roots_above([6, -5, 1], Fraction(2)) == 1  # roots 2 and 3


def rows_of(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    return whitening.whitened(table).collect()


def check(rows, vectors):
    """Compare with eigenvectors by NumPy, of centred vectors."""
    fit = np.array(sorted(set(map(tuple, vectors))), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    keep = [k for k in range(len(values))[::-1] if values[k] > 1e-9 * values.max()][:16]
    assert len(rows) == len(keep) * len(vectors)
    mine = np.array([(v * n - sums).astype(float) / n for v in np.array(vectors, dtype=object)])
    for row in rows:
        assert row.n == n
        assert int(row.deviation) == sum((n * x - s) ** 2 for x, s in zip(vectors[row.vec_id], sums, strict=True))
        assert row.explained == pytest.approx(values[keep[row.component - 1]] / values.sum(), rel=1e-8)
        assert 0 <= row.identity_error < 1e-9
    for number, k in enumerate(keep, 1):
        got = np.array([r.whitened for r in sorted(rows, key=lambda r: r.vec_id) if r.component == number])
        true = mine @ axes[:, k] / np.sqrt(values[k])
        assert np.abs(got - true * np.sign(got @ true)).max() < 1e-7


def test_matches_numpy(spark):
    rng = random.Random(7)
    vectors = [[1_000_000 + rng.randrange(-9, 9) * (i + 1) for i in range(20)] for _ in range(200)]
    vectors += [vectors[0]] * 300  # one very common vector
    check(rows_of(spark, vectors), vectors)
    line = [[7 + 3 * t, 5 - t, 10**9 * t] for t in range(5)]  # all on a line, and large
    check(rows_of(spark, line), line)


def test_equal_variances_and_odd_vectors(spark):
    square = [[1, 1, 0], [1, -1, 0], [-1, 1, 0], [-1, -1, 0]]
    rows = rows_of(spark, [*square, None, [], [4]])
    assert sorted({(r.vec_id, r.component) for r in rows}) == [(v, c) for v in range(4) for c in (1, 2)]
    assert max(r.identity_error for r in rows) < 1e-12
    assert rows_of(spark, []) == []
    assert rows_of(spark, [[3, 4], [3, 4]]) == []
    mixed = [*square, [1, 2], [3, 5], [0, 1]]
    assert {r.vec_id: r.n for r in rows_of(spark, mixed)} == {0: 4, 1: 4, 2: 4, 3: 4, 4: 3, 5: 3, 6: 3}


def test_query_leaves_out_unsound_vectors(spark, tmp_path):
    rows = [(0, [0.1, 0.5]), (1, [0.3, -0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(map(tuple, queries.whitened_embeddings(spark, str(tmp_path)).select("vec_id", "component", "n", "deviation").collect()))
    # floor(64 * c): (6, 32) and (19, -32), so twice each half distance
    assert got == [(0, 1, 2, 13**2 + 64**2), (1, 1, 2, 13**2 + 64**2)]
