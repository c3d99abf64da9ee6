"""Shards near equal in bytes, places without gaps, and maps edited with few moves."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import pytest

from logtally.llm import sharding
from tests.llm import corpora


def test_shards_are_balanced_and_numbered_without_gaps(spark):
    rng = random.Random(1)
    texts = [corpora.sentence(rng, rng.randrange(1, 60)) for _ in range(600)] + corpora.ODD_TEXTS
    docs = corpora.documents(spark, texts)
    rows = sharding.shard_places(docs.union(docs.limit(3)), 7).collect()
    assert len(rows) == len(texts) + 3
    held, places = defaultdict(int), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        held[r.shard] += r.size
        places[r.shard].append(r.place)
    assert sorted(held) == list(range(7))
    assert max(held.values()) - min(held.values()) <= max(r.size for r in rows)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_documents_keep_their_columns_and_null_ids_spread(spark):
    docs = spark.createDataFrame([(None, f"text {i}", 5) for i in range(200)], "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs, 4).collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "shard"}
    assert {r.shard for r in rows} == {0, 1, 2, 3}
    assert sharding.shard_documents(docs.limit(0), 4).collect() == []
    assert sharding.shard_places(docs.limit(0), 4).collect() == []


def test_a_new_shard_takes_slots_and_others_stay(spark, scratch):
    rng = random.Random(2)
    sizes = {slot: rng.randrange(1, 100) for slot in range(sharding.SLOTS)}
    first = sharding.new_map(sizes, 5)
    grown = sharding.rebalanced(first, sizes, 6)
    moved = [slot for slot in sizes if first.shards[slot] != grown.shards[slot]]
    assert grown.version == 2
    assert {grown.shards[slot] for slot in moved} == {5}
    even = sum(sizes.values()) / 6
    assert abs(sum(sizes[slot] for slot in moved) - even) <= sharding.TOLERANCE * even
    assert sharding.rebalanced(grown, sizes).shards == grown.shards
    for version in (first, grown):
        sharding.store_map(spark, version, scratch + "/map")
    assert sharding.stored_map(spark, scratch + "/map", 1) == first
    assert sharding.stored_map(spark, scratch + "/map", 2) == grown


def test_a_grown_corpus_keeps_most_documents_in_their_shards(spark, scratch):
    rng = random.Random(4)
    texts = [corpora.sentence(rng, rng.randrange(1, 60)) for _ in range(900)]
    folder = scratch + "/map"
    before, after = (
        {r.doc_id: r.shard for r in sharding.shard_places(corpora.documents(spark, texts[:n]), 5, folder).collect()}
        for n in (800, 900)
    )
    assert sum(before[i] != after[i] for i in before) < 80
    assert sharding.latest_version(spark, folder) == 2
    rows = sharding.shard_documents(corpora.documents(spark, texts), 6, folder).collect()
    assert all(r.shard in (after[r.doc_id], 5) for r in rows)
    assert {r.shard for r in rows} == set(range(6))
    with pytest.raises(ValueError, match="6 shards"):
        sharding.shard_documents(corpora.documents(spark, texts), 5, folder)


def test_a_version_folder_without_a_map_is_passed_over(spark, scratch):
    docs = corpora.documents(spark, ["some text"] * 50)
    folder = scratch + "/map"
    sharding.shard_documents(docs, 3, folder)
    os.mkdir(folder + "/version=2")  # as a run leaves it that was stopped while writing
    sharding.shard_documents(docs, 3, folder)
    assert sharding.latest_version(spark, folder) == 3
