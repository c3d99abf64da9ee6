"""Benchmark passages found in documents, against a search word by word."""

from __future__ import annotations

import random

from logtally.llm import decontamination
from tests.llm import corpora


def brute(text, items, window):
    words, hit, found = corpora.plain_words(text), set(), set()
    for item_id, item in items:
        item = corpora.plain_words(item)
        size = min(window, len(item))
        for start in range(len(item) - size + 1 if item else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == item[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def test_matches_a_search_word_by_word(spark):
    rng = random.Random(3)
    items = [(i, corpora.sentence(rng, rng.choice([1, 2, 5, 9, 10, 11, 30]))) for i in range(14)]
    items += [(2, "again " * 12), (20, None), (21, "?!"), (None, "nobody owns this one passage of ten words at all"), items[6]]
    texts = [corpora.sentence(rng, 60) for _ in range(20)]
    for i in range(30):
        inserted = corpora.plain_words(items[i % len(items)][1])
        cut = rng.randrange(len(inserted) + 1)
        texts.append(f"{corpora.sentence(rng, 12)} {' '.join(inserted[cut // 2:]).upper()} {corpora.sentence(rng, 5)}")
    texts += [*corpora.ODD_TEXTS, "again " * 40, items[5][1], items[5][1]]
    docs = corpora.documents(spark, texts).withColumnRenamed("lang", "words")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, benchmark).collect()}
    assert got == {i: brute(text, items, 10) for i, text in enumerate(texts)}


def test_rare_words_that_meet_without_a_whole_window_are_near(spark):
    item = "red orange yellow green blue indigo violet black white grey"
    docs = corpora.documents(spark, [item.replace("black", "pink"), item, "black " * 5])
    found = decontamination.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    rows = {r.doc_id: (r["items"], r.near_items) for r in found.collect()}
    assert rows == {0: ([], ["7"]), 1: (["7"], []), 2: ([], [])}


def test_rare_words_may_stand_a_few_words_off(spark):
    common = "orange yellow green blue indigo violet black white"
    texts = {
        "red orange yellow so green blue indigo so violet black white so grey": ["7"],
        "red orange yellow green blue violet black grey": ["7"],
        f"red {common} and then four more grey": [],
        "red red red": [],
        "grey grey": [],
        f"{common} " * 9: [],
    }
    docs = corpora.documents(spark, list(texts))
    benchmark = spark.createDataFrame([(7, f"red {common} grey")], "item_id long, text string")
    rows = decontamination.contamination(docs, benchmark).collect()
    assert {r.doc_id: r.near_items for r in rows} == dict(enumerate(texts.values()))
    assert all(r.n_hit == 0 for r in rows)


def test_a_kept_index_serves_another_benchmark(spark, tmp_path):
    docs = corpora.documents(spark, ["one two three four", "four three two one", None])
    decontamination.posting_lists(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    for item, n_hit in [("two three", {0: 2, 1: 0, 2: 0}), ("three two one", {0: 0, 1: 3, 2: 0})]:
        benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
        assert {r.doc_id: r.n_hit for r in decontamination.passages(index, benchmark).collect()} == n_hit


def test_empty_tables(spark):
    docs = corpora.documents(spark, ["some words"])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, benchmark).collect()[0].n_hit == 0
    assert decontamination.contamination(docs.limit(0), benchmark).collect() == []


def test_columns_of_any_name_stay_as_they_are(spark):
    item = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(1, item, "x", 5), (2, "clean", "y", 6)], "doc_id long, text string, _text string, key int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.clean_documents(docs, benchmark).collect()] == [(2, "clean", "y", 6)]
