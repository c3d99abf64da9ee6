"""Held-out accuracy of the quality classifier on invented good and bad documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logtally.llm import quality
from tests.llm import corpora


def junk(rng, text):
    kind = rng.randrange(3)
    words = text.split()
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in words)
    if kind == 1:
        return " ".join(words[0] for _ in words)
    return " | ".join(w + "$$$" for w in words)


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(6)
    texts = [corpora.sentence(rng, rng.randrange(20, 200)) for _ in range(900)]
    good = [rng.random() < 0.8 for _ in texts]
    docs = corpora.documents(spark, [t if g else junk(rng, t) for t, g in zip(texts, good, strict=True)])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    model = quality.trained(docs, quality.quality_labels(labels))
    rows = quality.scored(docs.withColumn("held_out", quality.held_out(F.col("doc_id"))), "text", model).collect()
    unseen = [r for r in rows if r.held_out]
    assert 200 < len(unseen) < 400
    assert sum((r.score >= 0.5) == good[r.doc_id] for r in unseen) / len(unseen) > 0.97
    assert quality.trained(docs.repartition(3), quality.quality_labels(labels)) is not None


def test_odd_texts_and_labels(spark):
    docs = corpora.documents(spark, corpora.ODD_TEXTS * 2).withColumn("score", F.lit("old"))
    for rows in ([], [(4, 1), (4, 1), (5, None), (None, 0)], [(i, i % 2) for i in range(9)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        scores = quality.scored(docs, "text", quality.trained(docs, quality.quality_labels(labels))).collect()
        assert len(scores) == len(corpora.ODD_TEXTS) * 2
        assert all(0 <= r.score <= 1 for r in scores)
    kept = quality.good_documents(docs, spark.createDataFrame([(4, 1)], "doc_id long, quality int"))
    assert kept.columns == docs.columns
    assert kept.count() == docs.count()
    assert quality.good_documents(docs.limit(0), labels).collect() == []
