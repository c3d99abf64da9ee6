"""Highest inner products against all products."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from logtally.llm import products


def brute(rows, k):
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            scaled = [math.floor(256 * x) for x in v]
            whole[i] = min(whole.get(i, scaled), scaled)
    for query in (i for i in whole if i % 5 == 0):
        scores = [
            (-sum(a * b for a, b in zip(whole[query], v, strict=True)), i)
            for i, v in whole.items()
            if i != query and len(v) == len(whole[query])
        ]
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            yield query, rank, i, -score


@pytest.mark.parametrize("scale", [1.0, 2e5])
def test_matches_all_products(spark, monkeypatch, scale):
    monkeypatch.setattr(products, "BLOCK_ROWS", 40)
    monkeypatch.setattr(products, "QUERY_ROWS", 16)
    rng = random.Random(4)
    rows = []
    for i in range(500):
        stretch = scale * rng.choice([0.1, 0.5, 1, 1, 1, 4])
        rows.append((i, [stretch * rng.gauss(0, 1) * (3 if j == i % 4 else 0.3) for j in range(8)]))
    same = rows[7][1]
    rows += [(1000 + i, same) for i in range(60)]  # ties
    rows += [(2000, None), (2005, []), (2010, [1.0, None]), (2015, [math.nan] * 8), (2020, [math.inf] * 8), (None, same)]
    rows += [(2025, [0.0] * 8), (2030, [1.0, 2.0]), (2031, [2.0, 1.0]), (2035, []), rows[0], (5, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", products.whole_numbers(F.col("embedding")).alias("vector"))
    got = products.top_products(vectors, vectors.where("vec_id % 5 = 0"), 5).collect()
    assert sorted(tuple(r) for r in got) == sorted(brute(rows, 5))


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert products.top_products(vectors, vectors, 5).collect() == []
