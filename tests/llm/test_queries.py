"""The corpus jobs and the pipeline over a small folder of tables. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import pytest

from logtally.llm import queries
from tests.llm import corpora

PASSAGE = "a passage of the benchmark that some documents repeat word for word"


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose worth keeping, junk, copies, near copies and benchmark passages: the folder and its documents."""
    rng = random.Random(11)
    good = [corpora.sentence(rng, rng.randrange(30, 90), 3000) for _ in range(120)]
    junk = [" ".join(rng.choice(["buy", "now", "click", "$$$", "win"]) for _ in range(rng.randrange(10, 60))) for _ in range(60)]
    texts = [*good, *good[:20], *(t + " with an end" for t in good[20:40]), *(f"{t} {PASSAGE}" for t in good[40:50]), *junk, None, ""]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="logtally-test-")
    spark.createDataFrame(rows, corpora.SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(t not in junk), 0) for i, t in enumerate(texts) if t]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, PASSAGE), (8, "nothing like it")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(enumerate(texts)), set(junk)


def test_pipeline_keeps_one_of_each_good_text(spark, corpus):
    folder, texts, junk = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.shard for r in rows} <= set(range(24))
    kept = {r.doc_id for r in rows}
    assert not {i for i in kept if texts[i] in junk or PASSAGE in (texts[i] or "")}
    assert len(kept & set(range(120))) >= 115  # the classifier may err on a few
    assert not kept & set(range(120, 140))
    assert {r.text for r in rows} <= set(texts.values())


def test_contamination_lists_items(spark, corpus):
    folder, texts, _ = corpus
    for r in queries.benchmark_contamination(spark, folder).collect():
        words = corpora.plain_words(texts[r.doc_id])
        hit = PASSAGE in (texts[r.doc_id] or "")
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), 12 * hit, int(hit), hit)
        assert r.items_sha256 == hashlib.sha256(b"7" if hit else b"").hexdigest()


def test_shards_number_their_documents(spark, corpus):
    folder, texts, _ = corpus
    slots = defaultdict(list)
    for r in queries.document_shards(spark, folder).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "bytes")
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_spans_are_cut_out(spark, corpus):
    folder, texts, _ = corpus
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts = Counter(d[i : i + 200] for d in data.values() for i in range(len(d) - 199))
    for r in queries.repeated_span_removal(spark, folder).collect():
        own = data[r.doc_id]
        gone = {i + j for i in range(len(own) - 199) if starts[own[i : i + 200]] > 1 for j in range(200)}
        kept = bytes(b for i, b in enumerate(own) if i not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(own), len(gone), sum(i - 1 not in gone for i in gone))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_mix_and_quality_cover_all_documents(spark, corpus):
    folder, texts, junk = corpus
    mix = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r.size for r in mix} == {i: len(corpora.spaced_words(t)) for i, t in texts.items()}
    assert abs(sum(r.taken for r in mix) - sum(r.size for r in mix)) <= 3
    scores = queries.document_quality(spark, folder).collect()
    assert {r.doc_id for r in scores} == set(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) for r in scores)
    right = [r.predicted == (texts[r.doc_id] not in junk) for r in scores if r.held_out and texts[r.doc_id]]
    assert sum(right) > 0.9 * len(right)
