"""Groups of near duplicates against all pairs."""

from __future__ import annotations

import random

from logtally.llm import near_documents
from logtally.llm.components import components
from tests.llm import corpora


def shingles(text):
    words = corpora.spaced_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_reachable(sets, linked):
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if root[a] != root[b] and linked(sets[a], sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def alike(a, b):
    return bool(a) and bool(b) and 100 * len(a & b) >= 75 * len(a | b)


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    seeds = [corpora.sentence(rng, n, 5000) for n in (3, 5, 6, 8, 12, 20, 60, 60, 100, 300)]
    line = corpora.sentence(rng, 30, 5000)
    texts = [*corpora.ODD_TEXTS, *corpora.ODD_TEXTS, "ONE two", "one TWO", "a b c d e", "a b c d e f", "a b c d e f g"]
    texts += [edited(rng, rng.choice(seeds), rng.randrange(6)) for _ in range(300)]
    texts += [edited(rng, seeds[8], rng.randrange(1, 3)) for _ in range(80)]  # a large group
    texts += [line + corpora.sentence(rng, rng.randrange(1, 60), 5000) for _ in range(80)]  # a common passage
    rng.shuffle(texts)
    docs = corpora.documents(spark, texts).withColumnRenamed("source", "size")
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in near_documents.near_groups(docs).collect()}
    sets = [shingles(t) for t in texts]
    expected = least_reachable(sets, alike)
    assert rows == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    kept = near_documents.first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_copies_that_miss_their_original(spark):
    rng = random.Random(5)
    original = corpora.sentence(rng, 100, 5000)
    texts = [original] * 3 + [edited(rng, original, rng.randrange(1, 7)) for _ in range(150)]
    for _ in range(12):  # copies of a copy, alike among themselves by what the original lacks
        middle = edited(rng, original, rng.randrange(3, 6))
        texts += [edited(rng, middle, rng.randrange(3)) for _ in range(5)]
        texts.append(" ".join(middle.split(" ")[: rng.randrange(75, 100)]))
    rng.shuffle(texts)
    sets = [shingles(t) for t in texts]
    expected = least_reachable(sets, alike)
    assert 5 < len(set(expected)) < len(texts) - 50
    rows = near_documents.near_groups(corpora.documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))


def test_chains_connect(spark):
    rng = random.Random(1)
    order = rng.sample(range(1000), 200)
    links = list(zip(order[:-1], order[1:], strict=True)) + [(2000, 2001), (2001, 2002), (3000, 3000)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == 203
    assert {r.root for r in rows if r.node < 2000} == {min(order)}
    assert {r.root for r in rows if r.node >= 2000} == {2000}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(4, "same words here"), (4, "same words here"), (None, "same words here"), (None, "other"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in near_documents.near_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(4, 1, 4), (4, 1, 4), (None, 1, 4), (None, 1, None), (7, 0, 7)], key=str)
    assert near_documents.near_groups(docs.limit(0)).collect() == []


def test_texts_that_share_an_id_are_kept_apart(spark):
    a, b = "one text of a few words", "quite another text with other words"
    rows = [(3, a, 1), (7, a, 2), (7, b, 3), (9, None, 4), (9, None, 5), (None, b + " and more", 6), (None, b, 7), (8, b, 8), (8, b, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    assert sorted(r.key for r in near_documents.first_of_groups(docs).collect()) == [1, 3, 4, 5, 6]
    alone = spark.createDataFrame([(1, a, 1), (1, b, 2), (2, b, 3), (2, b, 3)], "doc_id long, text string, key int")
    assert sorted(r.key for r in near_documents.first_of_groups(alone).collect()) == [1, 2]
    assert near_documents.first_of_groups(docs.limit(0)).collect() == []


def test_copies_send_their_shingles_once(spark):
    text = corpora.sentence(random.Random(2), 60)
    texts = spark.range(5000, numPartitions=2).selectExpr("id as key", f"'{text}' as text")
    counts = near_documents.token_counts(texts.select("text"), near_documents.shingles)
    rows = texts.mapInArrow(near_documents.prefixes(counts, near_documents.shingles), near_documents.PREFIXES)
    assert rows.where("size(prefix) > 0").count() == 2
    assert rows.select("node", "size").distinct().count() == 1
