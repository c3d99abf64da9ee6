"""Source targets and the words taken of each document."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logtally.llm import mixing
from logtally.llm.words import spaced_word_count
from tests.llm import corpora


def brute_targets(sizes):
    """Excess over three times a source's size is shared again by weight until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        open_ -= above
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_and_budgets(spark, seed):
    rng = random.Random(seed)
    names = ["b", "a", "é", "B", "", None, "zz"][: 3 + seed]
    texts = [corpora.sentence(rng, rng.randrange(0, 40)) for _ in range(300)] + corpora.ODD_TEXTS
    rows = [(i, t, rng.choice(names[: 1 + int(len(names) * rng.random())]), "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    mixed = mixing.mixed(docs, spaced_word_count(F.col("text")))
    got = mixed.collect()
    assert sorted(got) == sorted(mixing.mixed(docs.repartition(5), spaced_word_count(F.col("text"))).collect())
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len(corpora.spaced_words(texts[r.doc_id]))
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(brute_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)


def test_chosen_documents_repeat_whole(spark):
    docs = corpora.documents(spark, ["one two three"] * 5 + ["four five"] * 100 + ["", None], sources=("a",))
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 5, "a").otherwise("b")).withColumn("size", F.lit("kept"))
    chosen = mixing.mix_documents(docs)
    assert chosen.columns == docs.columns
    rows = chosen.collect()
    assert sum(r.doc_id < 5 for r in rows) == 15
    assert 60 <= sum(r.doc_id >= 5 for r in rows) <= 100
    assert {r["size"] for r in rows} == {"kept"}
    assert mixing.mix_documents(docs.limit(0)).collect() == []
    assert mixing.mix_documents(docs.where("text is null")).collect() == []


def test_columns_of_any_name_and_rows_without_an_id(spark):
    rows = [(None, f"word {i} here", "a", i, i, i, i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _start int, _key int, _range int, row int")
    mixed = mixing.mixed(docs, spaced_word_count(F.col("text")), content=F.xxhash64("text")).collect()
    assert sorted((r._start, r._key, r._range, r.row, r.taken) for r in mixed) == [(i, i, i, i, 3) for i in range(300)]
    assert mixing.mix_documents(docs).columns == docs.columns
