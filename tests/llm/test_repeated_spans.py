"""Removed bytes against a comparison of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from logtally.llm import repeated_spans
from tests.llm import corpora


def brute(texts, length):
    datas = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in datas for i in range(len(d) - length + 1))
    for data in datas:
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        yield len(data), sum(gone), sum(g and not h for g, h in zip(gone, [False, *gone], strict=False)), kept


@pytest.mark.parametrize("group", [1000, 2])
def test_matches_a_comparison_of_all_strings(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_spans, "_GROUP", group)
    rng = random.Random(11)
    passages = [corpora.sentence(rng, n) for n in (20, 30, 38, 40, 60, 200)]
    passages += [p[:199] for p in passages] + [p[3:203] for p in passages]
    texts = [*corpora.ODD_TEXTS, "é" * 100, "é" * 100, "z" * 199, "z" * 199, "ab" * 101]
    for _ in range(90):
        parts = [rng.choice([rng.choice(passages), corpora.sentence(rng, rng.randrange(60))]) for _ in range(rng.randrange(5))]
        texts.append("".join(parts))
    texts += texts[30:36]
    docs = corpora.documents(spark, texts).withColumnRenamed("lang", "key")
    rows = {r.doc_id: r for r in repeated_spans.without_repeats(docs).collect()}
    assert len(rows) == len(texts)
    for i, expected in enumerate(brute(texts, 200)):
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == expected, i


def test_repeated_rows_and_null_ids_are_documents_of_their_own(spark):
    rng = random.Random(2)
    text = corpora.sentence(rng, 80)
    docs = spark.createDataFrame([(1, text), (1, text), (None, None), (None, text[:150])], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in repeated_spans.without_repeats(docs).collect()) == sorted(
        [(len(text.encode()),) * 2] * 2 + [(0, 0), (len(text[:150].encode()), 0)]
    )
    assert repeated_spans.without_repeats(docs.limit(0)).collect() == []


def test_few_texts_without_doubtful_strings_are_sent_on(spark):
    keyed = spark.range(-5000, 5000).selectExpr("xxhash64(id) as key", "cast(id as string) as text")
    wanted = keyed.where("text % 10 = 0").select("key")
    found = {r.text for r in repeated_spans._likely(keyed, wanted).collect()}
    assert {str(i) for i in range(-5000, 5000, 10)} <= found
    assert len(found) <= 1010
