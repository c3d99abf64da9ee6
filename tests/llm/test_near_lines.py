"""Removed lines against a comparison of all lines."""

from __future__ import annotations

import random

from logtally.llm import near_lines
from tests.llm import corpora


def test_matches_a_comparison_of_all_lines(spark):
    rng = random.Random(9)
    seeds = [corpora.sentence(rng, n, 3000).replace("\n", " ") for n in (1, 2, 4, 8, 12, 25, 40, 40)]
    texts = [*corpora.ODD_TEXTS, "", "\n\n", "one\nONE\n"]
    for _ in range(120):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            words = rng.choice([*seeds, corpora.sentence(rng, 20, 3000).replace("\n", " ")]).split(" ")
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    docs = corpora.documents(spark, texts).withColumnRenamed("lang", "key")
    rows = {r.doc_id: r.kept for r in near_lines.without_near_lines(docs).collect()}
    assert rows == _expected(texts)
    assert near_lines.without_near_lines(docs.limit(0)).collect() == []


def test_finds_partners_among_many_lines_of_the_same_words(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.sample([f"w{i}" for i in range(26)], rng.randrange(6, 22))) for _ in range(250)]
    rows = {r.doc_id: r.kept for r in near_lines.without_near_lines(corpora.documents(spark, texts)).collect()}
    assert rows == _expected(texts)


def test_long_lines_with_one_rare_word_in_common_are_not_compared(spark, monkeypatch):
    one, other = ([f"{side}{i}" for i in range(200)] for side in "ab")
    texts = [" ".join(["rare", *one]), " ".join(["rare", *other]), *["\n".join(one + other)] * 3]
    compared = []

    def similar_pairs(texts, nodes, pairs, *rest, asked=near_lines.join.similar_pairs):
        compared.extend(pairs.collect())
        return asked(texts, nodes, pairs, *rest)

    monkeypatch.setattr(near_lines.join, "similar_pairs", similar_pairs)
    removed = {r.doc_id: r.n_removed for r in near_lines.without_near_lines(corpora.documents(spark, texts)).collect()}
    assert removed == {0: 0, 1: 0, 2: 0, 3: 400, 4: 400}
    assert compared == []


def test_lines_looked_up_again_bring_only_the_words_they_ask_for(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(rng.sample([f"w{i}" for i in range(26)], rng.randrange(6, 22))) for _ in range(250)]
    texts += [" ".join(f"other{i}x{j}" for j in range(40)) for i in range(50)]
    brought = []

    def entries(parts, asked=None, build=near_lines._entries):
        brought.append(asked)
        return build(parts, asked)

    monkeypatch.setattr(near_lines, "_entries", entries)
    rows = {r.doc_id: r.kept for r in near_lines.without_near_lines(corpora.documents(spark, texts)).collect()}
    assert rows == _expected(texts)
    first, again = brought
    assert first is None
    assert 0 < again.sum() <= 26


def test_long_lines_are_told_apart_before_their_words_are_counted(spark, monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(["rare", *rng.sample([f"w{i}" for i in range(2000)], 110)]) for _ in range(60)]
    met = []

    def saved(df, name, save=near_lines.storage.saved):
        table = save(df, name)
        if name == "met_lines":
            met.append(table.count())
        return table

    monkeypatch.setattr(near_lines.storage, "saved", saved)
    removed = {r.doc_id: r.n_removed for r in near_lines.without_near_lines(corpora.documents(spark, texts)).collect()}
    assert removed == dict.fromkeys(range(60), 0)
    assert met == [0]


def _expected(texts):
    """What is left of each text by a comparison of every line with all earlier ones."""
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = set(corpora.spaced_words(line))
            if not words or not any(100 * len(words & e) >= 75 * len(words | e) for e in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    return expected
