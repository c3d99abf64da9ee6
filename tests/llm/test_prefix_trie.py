"""The prefix trie against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from logtally.llm import prefix_trie, queries

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(turns, extra=()):
    """Rows of the query for (conv_id, turn, role, text) whose turns have no ties."""
    talks = defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[conv].append((role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
            if depth:
                children[tuple(talk[: depth - 1])].add(tuple(talk[:depth]))
        ends[tuple(talk)].append(conv)

    def sums(node):
        found = [sums(c) for c in children[node]] or [(1, 0)]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(f[0] for f in found), own + sum(f[1] for f in found)

    return sorted(
        (
            (who[0], len(node), members[node[:-1]][0] if node else None, len(who), len(children[node]), *sums(node))
            + (hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),)
            for node, who in list(members.items())
        ),
        key=str,
    )


def found(spark, turns, extra=()):
    rows = queries.conversation_trie(
        spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c,) for c in extra], "conv_id long")
    )
    return sorted((tuple(r) for r in rows.collect()), key=str)


def talks(rng, n):
    turns = []
    for conv in range(n):
        for turn in range(rng.randrange(1, 7)):
            turns.append((conv * 3, turn or None, rng.choice(["user", None]), rng.choice(["hé", "x" * 300, "", None])))
    return turns


def test_matches_a_trie_built_by_hand(spark, monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(prefix_trie, "_SIBLINGS", 3)
    monkeypatch.setattr(prefix_trie, "_STRETCH", 50)
    turns = talks(rng, 150) + [(5000 + i, 0, "user", f"hello {i}") for i in range(40)]
    turns += [(9000 + i, t, "user", f"same {t}") for i in range(2500) for t in range(2)]  # one very common conversation
    rng.shuffle(turns)
    assert found(spark, turns, (1, 2, -5)) == expected(turns, (1, 2, -5))


def test_list_positions_drop_out_and_return(spark):
    order = random.Random(3).sample(range(10**6), 700)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None], strict=True)), "arc long, next long")
    rows = prefix_trie.list_positions(links, at_once=40).collect()
    assert {r.arc: r.position for r in rows} == {arc: i for i, arc in enumerate(order)}


def test_odd_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, 1, "user", "lost")]) == []
    assert found(spark, [], (7, 8)) == expected([], (7, 8))
    twice = [(1, 1, "user", "again"), (1, 1, "user", "again"), (2, 1, "user", "again")]
    assert found(spark, twice) == expected(twice)
    turns = [(c, t, "user", str(t)) for c, n in ((1, 400), (2, 390)) for t in range(n)]  # long, with extra columns
    rows = spark.createDataFrame([(*t, 1, 2, 3) for t in turns], SCHEMA + ", node int, start int, depth int")
    nodes, _ = prefix_trie.prefix_trie(rows)
    assert nodes.count() == 401
    assert nodes.where("depth = 0").first().saved_tokens == sum(len(str(t)) for t in range(390))
