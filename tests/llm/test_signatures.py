"""Near duplicates by signatures against all pairs. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from logtally.llm import signatures
from tests.llm import corpora
from tests.llm.test_near_documents import edited, least_reachable


def shingles(text):
    words = corpora.spaced_words(text)
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def alike(a, b):
    return bool(a) and bool(b) and 100 * len(a & b) >= 80 * len(a | b)


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    seeds = [corpora.sentence(rng, n, 5000) for n in (3, 4, 6, 8, 12, 20, 60, 100, 300)]
    line = corpora.sentence(rng, 30, 5000)
    texts = [*corpora.ODD_TEXTS, *corpora.ODD_TEXTS, "ONE two", "one TWO", "a b c d", "a b c d e", "a b c d e f"]
    texts += [edited(rng, rng.choice(seeds), rng.randrange(6)) for _ in range(250)]
    texts += [edited(rng, seeds[7], rng.randrange(1, 7)) for _ in range(150)]  # a large group, many just outside
    for _ in range(10):  # copies of a copy, alike by what the original lacks
        middle = edited(rng, seeds[7], rng.randrange(3, 6))
        texts += [edited(rng, middle, rng.randrange(3)) for _ in range(5)]
        texts.append(" ".join(middle.split(" ")[: rng.randrange(75, 100)]))
    texts += [line + corpora.sentence(rng, rng.randrange(1, 60), 5000) for _ in range(80)]  # a common passage
    rng.shuffle(texts)
    rows = signatures.near_groups(corpora.documents(spark, texts).withColumnRenamed("source", "node")).collect()
    sets = [shingles(t) for t in texts]
    expected = least_reachable(sets, alike)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_all_within_the_distance_meet():
    rng = np.random.default_rng(5)
    symbols = rng.integers(0, 2**16, (500, 40), dtype=np.uint64)
    changed = symbols.copy()
    for row in changed:  # as many errors as pigeonholes allow, spread as badly as can be
        for place in rng.permutation(10)[:9] * 4:
            row[place : place + 2] += np.uint64(1)
        row[rng.integers(0, 40)] += np.uint64(1)
    distance = (symbols != changed).sum(axis=1)
    met = (signatures.chunk_keys(symbols) == signatures.chunk_keys(changed)).any(axis=1)
    assert distance.max() == 19
    assert met.all()


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(4, "same words here"), (4, "same words here"), (None, "same words here"), (None, "other"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in signatures.near_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(4, 1, 4), (4, 1, 4), (None, 1, 4), (None, 1, None), (7, 0, 7)], key=str)
    assert signatures.near_groups(docs.limit(0)).collect() == []


def test_sketches_never_overstate_the_distance(spark):
    rng = np.random.default_rng(6)
    one = rng.integers(0, 2**16, (400, 80), dtype=np.uint64)
    changes = rng.random((400, 80)) < rng.random((400, 1))
    other = np.where(changes, rng.integers(0, 2**16, (400, 80), dtype=np.uint64), one)
    distances = (one != other).sum(axis=1).tolist()
    parts = [signatures.sketches(symbols).view(np.int64).T.tolist() for symbols in (one, other)]
    sketch = "struct<s1: long, s2: long, s3: long, s4: long, s5: long>"
    rows = spark.createDataFrame(
        [(d, tuple(a), tuple(b)) for d, a, b in zip(distances, *parts, strict=True)], f"distance int, one {sketch}, other {sketch}"
    )
    near = {r.distance for r in rows.where(signatures._near("one", "other")).collect()}
    far = {r.distance for r in rows.where(~signatures._near("one", "other")).collect()}
    assert min(far) > signatures.DISTANCE
    assert max(near) < signatures.DISTANCE + 16
