"""The trie of what conversations have in common from their start on.

Conversations that begin with the same turns share a node for each of these
turns. Sums over subtrees come from an Euler tour: every node has an arc that
enters it and one that leaves it, and the tour runs through all arcs, from each
to the next. Arcs only know their neighbours at first. Ranking the list gives
each its position: again and again, a third of the arcs drop out and leave their
length to the arc before them, until few are left to be numbered at once; then
those that dropped out take their places again. With positions known, a subtree
is a stretch of the tour, and its sum a difference of two prefix sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import storage

# Arcs that are numbered in one step once the others have dropped out.
NUMBERED_AT_ONCE = 1 << 14
# Children of a node linked in one group; more are dealt to several groups, linked in turn.
_SIBLINGS = 1 << 10
# Positions whose prefix sums are made in one group.
_STRETCH = 1 << 14
_POSITIONS = "arc long, position long"


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for every start of every conversation: conv_id, depth, start, last (is it all of it), parent, size."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(text, role, F.lit(1)).alias("two"),
        F.octet_length(text).cast("long").alias("size"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    deeper = (
        rows.withColumn("depth", F.row_number().over(order).cast("long"))
        .withColumn("one", F.bit_xor(F.xxhash64("depth", "one")).over(before))
        .withColumn("two", F.bit_xor(F.xxhash64("two", "depth")).over(before))
        .withColumn("start", F.struct("one", "two"))
        .withColumn("parent", F.coalesce(F.lag("start").over(order), _top()))
        .withColumn("last", F.lead("depth").over(order).isNull())
        .select("conv_id", "depth", "start", "parent", "size", "last")
    )
    ids = rows.select("conv_id", F.lit(False).alias("last")).distinct()
    if conversations is not None:
        all_ids = conversations.where("conv_id is not null").select("conv_id", F.lit(True).alias("last"))
        ids = ids.union(all_ids).groupBy("conv_id").agg(F.min("last").alias("last"))
    tops = ids.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), _top().alias("start"), F.lit(None).alias("parent"), F.lit(0).cast("long").alias("size"), "last"
    )
    return deeper.union(tops)


def _top() -> Column:
    return F.struct(F.lit(0).cast("long").alias("one"), F.lit(0).cast("long").alias("two"))


def _tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a list: arc, next. A node's arcs are twice its number to enter and one more to leave."""
    children = nodes.where("parent is not null").select("node", "parent")
    groups = nodes.select(F.col("node").alias("parent"), F.ceil(F.col("n_children") / _SIBLINGS).alias("groups"))
    dealt = storage.saved(
        children.join(groups, "parent").withColumn("group", F.pmod(F.xxhash64("node"), "groups")), "trie_siblings"
    )
    heads = dealt.groupBy("parent", "group").agg(F.min("node").alias("head"))
    after = F.lead("head").over(Window.partitionBy("parent").orderBy("group"))
    heads = storage.saved(heads.withColumn("after", after), "trie_sibling_groups")
    first = heads.groupBy("parent").agg(F.min_by("head", "group").alias("first"))
    sibling = F.lead("node").over(Window.partitionBy("parent", "group").orderBy("node"))
    leaving = dealt.withColumn("sibling", sibling).join(heads, ["parent", "group"])
    enter, leave = (lambda node: node * 2), (lambda node: node * 2 + 1)
    return (
        nodes.where("n_children = 0").select(enter(F.col("node")).alias("arc"), leave(F.col("node")).alias("next"))
        .union(first.select(enter(F.col("parent")), enter(F.col("first"))))
        .union(leaving.select(leave(F.col("node")), F.coalesce(enter(F.coalesce("sibling", "after")), leave(F.col("parent")))))
        .union(nodes.where("parent is null").select(leave(F.col("node")), F.lit(None)))
    )


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions of all arcs of a short list."""
    arcs = {arc: (after, steps) for b in batches for arc, after, steps in zip(*(c.to_pylist() for c in b.columns), strict=True)}
    at = next(iter(arcs.keys() - {after for after, _ in arcs.values()}), None)
    order, positions, position = [], [], 0
    while at is not None:
        order.append(at)
        positions.append(position)
        at, steps = arcs[at]
        position += steps
    yield pa.RecordBatch.from_arrays([pa.array(order, pa.int64()), pa.array(positions, pa.int64())], ["arc", "position"])


def list_positions(links: DataFrame, at_once: int = NUMBERED_AT_ONCE) -> DataFrame:
    """Positions (arc, position from 0) in the list that ``links`` (arc, next) make; next is null at the end.

    In each round the arcs drop out whose random number is below those of both
    neighbours, so never two in a row. ``at_once`` bounds what one task numbers.
    """
    none = F.lit(None).cast("long")
    arcs = storage.saved(
        links.select("arc", "next", none.alias("prev"))
        .union(links.where("next is not null").select("next", none, "arc"))
        .groupBy("arc")
        .agg(F.max("next").alias("next"), F.max("prev").alias("prev"))
        .withColumn("steps", F.lit(1).cast("long")),
        "tour_arcs",
    )
    rounds = []
    while arcs.count() > at_once:
        number = F.xxhash64("arc", F.lit(len(rounds)))
        out = (number < F.xxhash64("next", F.lit(len(rounds)))) & (number < F.xxhash64("prev", F.lit(len(rounds))))
        out &= F.col("next").isNotNull() & F.col("prev").isNotNull()
        gone = arcs.where(out)
        rounds.append(gone)
        arcs = storage.saved(
            arcs.where(~out)
            .select("arc", "next", "prev", "steps", none.alias("new_next"), none.alias("new_prev"))
            .union(gone.select("prev", none, none, "steps", "next", none))
            .union(gone.select("next", none, none, F.lit(0).cast("long"), none, "prev"))
            .groupBy("arc")
            .agg(
                F.coalesce(F.max("new_next"), F.max("next")).alias("next"),
                F.coalesce(F.max("new_prev"), F.max("prev")).alias("prev"),
                F.sum("steps").alias("steps"),
            ),
            "tour_arcs",
        )
    placed = storage.saved(arcs.select("arc", "next", "steps").coalesce(1).mapInArrow(_numbered, _POSITIONS), "tour_positions")
    for gone in reversed(rounds):
        after = placed.withColumnRenamed("arc", "next")
        back = gone.select("arc", "next", "steps").join(after, "next").select("arc", F.col("position") - F.col("steps"))
        placed = storage.saved(placed.union(back), "tour_positions")
    return placed


def _subtree_sums(nodes: DataFrame, positions: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Per node the sums of ``values`` over it and all nodes below it."""
    entered = F.col("arc") % 2 == 0
    placed = positions.withColumn("node", F.shiftright("arc", 1)).join(nodes.select("node", *[v.alias(k) for k, v in values.items()]), "node")
    stretch = F.floor(F.col("position") / _STRETCH)
    events = storage.saved(
        placed.select(
            "node", "position", entered.alias("entered"), stretch.alias("stretch"), *[F.when(entered, F.col(k)).otherwise(0).alias(k) for k in values]
        ),
        "tour_values",
    )
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = events.groupBy("stretch").agg(*[F.sum(k).alias(k) for k in values])
    starts = stretches.select("stretch", *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(f"{k}_before") for k in values])
    upto = Window.partitionBy("stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = events.select("*", *[F.sum(k).over(upto).alias(f"{k}_upto") for k in values]).join(storage.saved(starts, "tour_sums"), "stretch")

    def below(k: str) -> Column:
        prefix = F.col(f"{k}_before") + F.col(f"{k}_upto")
        return F.sum(F.when(F.col("entered"), F.col(k) - prefix).otherwise(prefix)).alias(k)

    return sums.groupBy("node").agg(*[below(k) for k in values])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (conv_id, turn, role, text): its nodes, and where conversations end.

    Nodes have node (a number valid for this result only), parent (null for the
    top), depth, conv_id (the least of the conversations through it),
    parent_conv_id, n_convs, n_children, n_leaves (nodes without children in
    the subtree, which includes its top) and saved_tokens: the bytes of text
    that need not be stored or computed again, summed over the subtree. Ends
    have node and conv_id.

    Turns come in the order of ``turn``, null first, and equal ones in that of a
    hash; repeated rows are turns of their own. A null role or text is like an
    empty one. Rows without conv_id take no part. ``conversations`` (conv_id)
    adds those that have no turns; they end at the top. Without any
    conversation there are no nodes. Other columns are ignored.
    """
    prefixes = storage.saved(_prefixes(turns, conversations), "conversation_prefixes")
    starts = storage.saved(
        prefixes.groupBy("start")
        .agg(
            F.min("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.min("parent").alias("parent_start"),
            F.min("size").alias("size"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "trie_starts",
    )
    children = starts.groupBy("parent_start").agg(F.count("*").alias("n_children")).where("parent_start is not null")
    inner = storage.saved(
        starts.join(children.withColumnRenamed("parent_start", "start"), "start").select(
            F.col("start").alias("parent_start"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children"
        ),
        "trie_inner_nodes",
    )
    own = inner.select(F.col("parent").alias("node"), "n_children")
    up = inner.select("parent_start", "parent", "parent_conv_id")
    nodes = storage.saved(
        storage.joined(storage.joined(starts, up, "parent_start", "left"), own, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .drop("parent_start"),
        "trie_nodes",
    )
    sums = _subtree_sums(
        nodes,
        list_positions(_tour(nodes)),
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")},
    )
    ends = prefixes.where("last").join(starts.select("start", "node"), "start").select("node", "conv_id")
    return nodes.join(sums, "node").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    ), ends


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's lists, comma-joined; rows come sorted by node."""
    node, digest = None, None
    for batch in batches:
        nodes, found = [], []
        for at, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if at == node:
                digest.update(b",")
            else:
                if node is not None:
                    nodes.append(node)
                    found.append(digest.hexdigest())
                node, digest = at, hashlib.sha256()
            digest.update(ids.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.string())], ["node", "sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], ["node", "sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node with ends the SHA-256 of their conv_ids in rising order, comma-joined: node, sha256.

    Ids are first joined in stretches of a thousand numbers, so that a node at
    which very many conversations end has few rows, read one after another.
    """
    stretches = ends.groupBy("node", F.shiftright("conv_id", 10).alias("stretch")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )
    ordered = stretches.repartition("node").sortWithinPartitions("node", "stretch")
    return ordered.select("node", "ids").mapInArrow(_digests, "node long, sha256 string")
