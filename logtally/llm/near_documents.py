"""Groups of near-duplicate documents: an exact Jaccard join with multi-match prefixes.

A document is the set of its five-word shingles. In an order common to all
documents, rare shingles first, two sets as similar as the threshold asks must
share a shingle among the first few of each, and ``need`` shingles if each of
these prefixes is longer by ``need`` - 1. How many matches a document asks for is
chosen by what its prefix would cost in candidates.

Large groups of copies would make all their pairs candidates. So each document
is first compared with the few others that stand for most of its prefix
shingles. Only candidates which that leaves in different components are paired.

Many edited copies may just miss the threshold with the document they come
from, their *home*. Two sets of one home that are similar, though one of them is
not similar to the home, differ from it in much the same way. So within a home
candidates are found by these differences, the rarest first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import storage
from logtally.llm.components import components
from logtally.llm.hashing import LOWER, SPACED, Slices, mixed, text_chunks, word_bounds

SHINGLE = 5
PERCENT = 75
# The most matches a document may ask for.
MOST_NEEDED = 3
# Documents that each one is compared with before pairs are made.
PIVOTS = 4
# Counters of how often shingles occur, over the whole corpus. Shingles that share one count together.
_COUNTERS = 1 << 20
_COUNTER_BLOCK = 1 << 14
# Sets whose sizes differ by less than this factor are of one length class.
_LENGTH_STEP = 1.01
PREFIXES = "key long, node long, size int, need int, prefix array<long>, serves array<byte>"
# Takes texts lying one after another and gives (text, token) pairs in order, each once.
Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Bytes kept of each shingle's hash in stored sets.
_KEPT = 6


def shingles_of(length: int) -> Tokens:
    """The distinct shingles of ``length`` words of texts lying one after another: (text, shingle) pairs in order."""

    def found(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = LOWER[data]
        starts, ends, before = word_bounds(data, offsets, SPACED)
        words = Slices(data)(starts, ends)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        counts = np.diff(before)
        runs, whole = words, np.minimum(counts, length)
        out_text, out_hash = [], []
        for n in range(1, length + 1):
            if n > 1:
                runs = mixed(runs[: len(runs) - 1] * np.uint64(0x100000001B3) + words[n - 1 :]) if len(runs) else runs
            texts = owner[: len(runs)]
            fits = (texts == owner[n - 1 :][: len(runs)]) & (whole[texts] == n)
            out_text.append(texts[fits])
            out_hash.append(runs[fits])
        texts, hashes = np.concatenate(out_text), np.concatenate(out_hash)
        order = np.lexsort((hashes, texts))
        texts, hashes = texts[order], hashes[order]
        fresh = np.ones(len(texts), dtype=bool)
        fresh[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
        return texts[fresh], hashes[fresh]

    return found


shingles = shingles_of(SHINGLE)


def set_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number per set of tokens, equal for equal sets; its last two bits are 0. Tokens come set by set."""
    cuts = np.r_[0, np.cumsum(sizes)]
    folded = np.add.reduceat(np.append(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)), np.uint64(0)), cuts[:-1])
    return mixed(np.where(sizes > 0, folded, np.uint64(0)) + sizes.astype(np.uint64)) & ~np.uint64(3)


def first_seen(nodes: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which sets a task meets for the first time; ``seen`` has those it met before."""
    found = np.array([n not in seen and not seen.add(n) for n in nodes.tolist()], dtype=bool)
    return found


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(_COUNTERS)).astype(np.int64)


def _counted(tokens: Tokens):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                np.add.at(counts, _counter(tokens(data, offsets)[1]), 1)
        yield from _count_rows(dict(enumerate(counts.reshape(-1, _COUNTER_BLOCK))))

    return run


def _count_rows(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if blocks:
        # The narrowest whole numbers that hold the counts.
        packed = [b.astype(np.min_scalar_type(int(b.max()))) for b in blocks.values()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(blocks), pa.int32()),
                pa.array([p.itemsize for p in packed], pa.int32()),
                pa.array([p.tobytes() for p in packed], pa.binary()),
            ],
            ["block", "width", "counts"],
        )


def _unpacked(width: int, counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, dtype=f"u{width}").astype(np.int64)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, width, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[block] = sums.get(block, 0) + _unpacked(width, counts)
    yield from _count_rows(sums)


def token_counts(texts: DataFrame, tokens: Tokens) -> np.ndarray:
    """How often the tokens of each counter occur in all texts; of one size whatever the corpus."""
    schema = "block int, width int, counts binary"
    blocks = texts.mapInArrow(_counted(tokens), schema).repartition("block").mapInArrow(_summed, schema).collect()
    counts = np.zeros((_COUNTERS // _COUNTER_BLOCK, _COUNTER_BLOCK), dtype=np.int64)
    for row in blocks:
        counts[row.block] = _unpacked(row.width, row["counts"])
    return np.minimum(counts.ravel(), 2**32 - 1).astype(np.uint32)


def prefixes(counts: np.ndarray, tokens: Tokens):
    """Per text its set (node, size, need) and prefix: shingles, each with the matches it serves from.

    A task gives the prefix of a set once. Further texts of that set get an empty one, so
    that a text copied very often doesn't send its shingles again with every copy.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                texts, hashes = tokens(data, offsets)
                n = end - row
                sizes = np.bincount(texts, minlength=n)
                cuts = np.r_[0, np.cumsum(sizes)]
                nodes = set_keys(hashes, sizes)
                common = counts[_counter(hashes)]
                order = np.lexsort((hashes, common, texts))
                place = np.arange(len(hashes)) - cuts[texts]
                least = -(-sizes * PERCENT // 100)  # what a partner must share
                serves = np.maximum(1, place - (sizes - least)[texts] + 1)
                kept = serves <= np.minimum(MOST_NEEDED, np.maximum(least, 1))[texts]
                costs = np.stack([
                    np.bincount(texts, common[order] * (serves <= m), minlength=n) * (1 / m + 0.1) for m in range(1, MOST_NEEDED + 1)
                ])
                costs[np.arange(1, MOST_NEEDED + 1)[:, None] > np.maximum(least, 1)] = np.inf
                need = np.argmin(costs, axis=0) + 1
                kept &= first_seen(nodes, seen)[texts]
                prefix = hashes[order][kept].view(np.int64)
                bounds = np.r_[0, np.cumsum(np.bincount(texts[kept], minlength=n))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, n),
                        pa.array(nodes.view(np.int64)),
                        pa.array(sizes.astype(np.int32)),
                        pa.array(need.astype(np.int32)),
                        pa.ListArray.from_arrays(bounds, pa.array(prefix)),
                        pa.ListArray.from_arrays(bounds, pa.array(serves[kept].astype(np.int8))),
                    ],
                    ["key", "node", "size", "need", "prefix", "serves"],
                )

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle, those whose shingle another row has; some come twice."""
    last = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            shingle = rows.column(0).to_numpy()
            same = shingle[1:] == shingle[:-1]
            yield from rows.filter(pa.array(np.r_[False, same] | np.r_[same, False])).to_batches()
            last = batch.slice(batch.num_rows - 1)


def _sets(tokens: Tokens):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                texts, hashes = tokens(data, offsets)
                cuts = np.searchsorted(texts, np.arange(end - row + 1)) * _KEPT
                kept = hashes.view(np.uint8).reshape(-1, 8)[:, 8 - _KEPT :].tobytes()
                packed = pa.array([kept[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), packed], ["node", "members"])

    return run


def _compared_at(percent: int):
    def members(packed: bytes) -> np.ndarray:
        wide = np.zeros((len(packed) // _KEPT, 8), dtype=np.uint8)
        wide[:, 8 - _KEPT :] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, _KEPT)
        return wide.view(np.uint64).ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike, common, outside, missing = [], [], [], []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = members(one.as_py()), members(other.as_py())
                both = np.sort(np.concatenate([one, other]))
                shared = int((both[1:] == both[:-1]).sum())
                alike.append(100 * shared >= percent * (len(one) + len(other) - shared))
                common.append(shared)
                for only, here, there in ((outside, one, other), (missing, other, one)):
                    only.append(np.setdiff1d(here, there, assume_unique=True).view(np.int64) if 2 * shared > len(one) else None)
            columns = [pa.array(alike, pa.bool_()), pa.array(common, pa.int32())]
            columns += [pa.array(only, pa.list_(pa.int64())) for only in (outside, missing)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *columns], ["a", "b", "alike", "common", "outside", "missing"]
            )

    return run


def shared_entries(sets: DataFrame) -> DataFrame:
    """The prefix tokens that several sets have: shingle, node, serves (the matches from which it counts)."""
    entries = sets.select("node", F.explode(F.arrays_zip("prefix", "serves")).alias("at")).select(
        F.col("at.prefix").alias("shingle"), (F.col("node") + F.col("at.serves") - 1).alias("entry")
    )
    shared = entries.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_shared, "shingle long, entry long")
    entry = F.col("entry")
    return storage.saved(shared.distinct(), "shared_tokens").select(
        "shingle", entry.bitwiseAND(F.lit(~3)).alias("node"), (entry.bitwiseAND(F.lit(3)) + 1).alias("serves")
    )


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text")


def compared_pairs(
    texts: DataFrame, nodes: DataFrame, pairs: DataFrame, tokens: Tokens, percent: int = PERCENT
) -> DataFrame:
    """The pairs (a, b) of sets with what their whole sets have in common.

    ``alike`` says if they are similar enough and ``common`` how many tokens
    they share. ``outside`` lists the tokens of a that b lacks, if those are
    less than half, and ``missing`` then lists those of b that a lacks. ``texts`` has key and text, ``nodes`` the key of a text that
    has each set.
    """
    pairs = storage.saved(pairs, "candidate_pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("key", "node")
    texts = storage.joined(texts, storage.saved(wanted, "candidate_texts"), "key")
    sets = storage.saved(
        texts.select("node", "text").mapInArrow(_sets(tokens), "node long, members binary").dropDuplicates(["node"]), "shingle_sets"
    )
    one = sets.select(F.col("node").alias("a"), F.col("members").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("members").alias("other"))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "one", "other").mapInArrow(
        _compared_at(percent), "a long, b long, alike boolean, common int, outside array<long>, missing array<long>"
    )


def similar_pairs(
    texts: DataFrame, nodes: DataFrame, pairs: DataFrame, tokens: Tokens, percent: int = PERCENT
) -> DataFrame:
    """Those of the pairs (a, b) of sets that are similar enough, by their whole sets."""
    return storage.saved(compared_pairs(texts, nodes, pairs, tokens, percent).where("alike").select("a", "b"), "similar_pairs")


def homes_of(looks: DataFrame) -> DataFrame:
    """Per set its home: node, home, common, outside, missing.

    Of the sets that hold over half of it, that is the one which does so for most others.
    """
    held = looks.where("outside is not null")
    votes = storage.saved(held.groupBy("b").agg(F.count("*").alias("votes")), "home_votes")
    return storage.saved(
        storage.joined(held, votes, "b")
        .groupBy(F.col("a").alias("node"))
        .agg(F.max_by(F.struct(F.col("b").alias("home"), "common", "outside", "missing"), F.struct("votes", "b")).alias("at"))
        .select("node", "at.*"),
        "homes",
    )


def enough_common(common: Column, one: Column, other: Column, percent: int = PERCENT) -> Column:
    """Whether two sets of these sizes are similar if they share ``common`` tokens."""
    return (100 + percent) * common >= percent * (one + other)


def pairs_of_one_home(homes: DataFrame, roots: DataFrame, nodes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs (a, b) of one home, in different components, that can be similar by how they differ from it.

    What two sets have apart is what their differences from the home have apart.
    If that is little enough for the sets to be similar, the differences must
    share tokens, one of them so early in a common order that enough can follow.
    """
    apart = F.concat("outside", F.transform("missing", F.bitwise_not))
    strays = storage.saved(
        storage.joined(homes.join(nodes.select("node", "size"), "node"), roots, "node", "left").select(
            "node", "home", "size", F.coalesce("root", "node").alias("root"), F.size(apart).alias("apart"), F.explode(apart).alias("token")
        ),
        "differences_from_home",
    )
    shared = strays.groupBy("home", "token").count().where("count > 1")
    own = Window.partitionBy("node")
    after = F.count("*").over(own) - F.row_number().over(own.orderBy("count", "token")) + 1  # tokens from here on
    placed = storage.saved(strays.join(shared, ["home", "token"]).withColumn("after", after), "shared_differences")
    one, other = placed.alias("one"), placed.alias("other")
    allowed = (100 - percent) * (F.col("one.size") + F.col("other.size"))
    return (
        one.join(other, (F.col("one.home") == F.col("other.home")) & (F.col("one.token") == F.col("other.token")))
        .where("one.root < other.root")
        .where(2 * (100 + percent) * F.least("one.after", "other.after") >= (100 + percent) * (F.col("one.apart") + F.col("other.apart")) - allowed)
        .select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
        .distinct()
    )


def set_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sets of all texts (key, node, size, need), and the components (node, root) of those that have links."""
    texts = docs.select("text")
    keyed = docs.select(_text_key().alias("key"), "text")
    counts = token_counts(texts, shingles)
    sets = keyed.mapInArrow(prefixes(counts, shingles), PREFIXES)
    shared = shared_entries(sets)
    members = storage.saved(sets.select("key", "node", "size", "need"), "document_sets")
    nodes = storage.saved(
        members.where("size > 0").groupBy("node").agg(F.min("key").alias("key"), F.min("size").alias("size"), F.min("need").alias("need")),
        "distinct_sets",
    )
    postings = storage.saved(shared.join(nodes.select("node", "size", "need"), "node"), "prefix_postings")

    # Of documents of like length, the one with most shared shingles stands for each shingle it has:
    # the original of edited copies, rather than a long document that quotes it.
    weights = postings.groupBy("node").agg(F.count("*").alias("weight"))
    like = F.floor(F.log("size") / math.log(100 / PERCENT))
    pivots = postings.join(weights, "node").groupBy("shingle", like.alias("like")).agg(
        F.max_by(F.struct("node", "size"), F.struct("weight", "node")).alias("pivot")
    )
    met = (
        postings.join(pivots, "shingle")
        .where(lengths_fit(F.col("size"), F.col("pivot.size")) & (F.col("node") != F.col("pivot.node")))
        .groupBy(F.col("node").alias("a"), F.col("pivot.node").alias("b"))
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= MOST_NEEDED)
    )
    nearest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("shared"), "b"))
    closest = met.withColumn("rank", nearest).where(F.col("rank") <= PIVOTS).select("a", "b")
    looks = storage.saved(compared_pairs(keyed, nodes, closest, shingles), "first_looks")
    first = looks.where("alike").select("a", "b")
    roots = storage.saved(components(first), "first_components")
    homes = homes_of(looks)

    placed = storage.saved(
        storage.joined(storage.joined(postings, roots, "node", "left"), homes.drop("outside", "missing"), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("home", F.coalesce("home", "node"))
        .withColumn("common", F.coalesce("common", "size"))
        .withColumn("length", F.floor(F.log("size") / math.log(_LENGTH_STEP))),
        "placed_postings",
    )
    hopeful = placed.join(storage.saved(chances(placed), "chances"), "node")
    one, other = hopeful.alias("one"), hopeful.alias("other")
    need = F.greatest("one.need", "other.need")
    left = (
        one.join(
            other,
            (F.col("one.shingle") == F.col("other.shingle"))
            & (F.col("one.length") == F.col("other.partner"))
            & (F.col("one.partner") == F.col("other.length")),
        )
        .where("one.root < other.root")
        .where(lengths_fit(F.col("one.size"), F.col("other.size")))
        .where((F.col("one.serves") <= need) & (F.col("other.serves") <= need))
        .where(
            (F.col("one.home") != F.col("other.home"))
            | enough_common(F.least("one.common", "other.common"), F.col("one.size"), F.col("other.size"))
        )
        .groupBy(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
        .agg(
            F.count("*").alias("shared"),
            F.first(prefix_share(F.col("one.size"), F.col("other.size"), F.greatest("one.size", "other.size"), need)).alias("least"),
        )
        .where("shared >= least")
        .select("a", "b")
        .union(pairs_of_one_home(homes, roots, nodes))
        .distinct()
    )
    roots = storage.saved(components(first.union(similar_pairs(keyed, nodes, left, shingles))), "document_components")

    return members, roots


def near_groups(docs: DataFrame) -> DataFrame:
    """Per document the group it belongs to: doc_id, n_shingles, component_id.

    Two documents are linked if their sets of shingles have a Jaccard
    similarity of at least 75%, exactly; groups are what links connect, and
    component_id is the least doc_id of the group. A document of fewer than
    five words has them as its one shingle. One without words has none and is a
    group of its own. Repeated rows are in one group; where all ids of a group
    are null, component_id is null.
    """
    return named_groups(docs, *set_groups(docs))


def grouped_texts(docs: DataFrame, members: DataFrame, roots: DataFrame) -> DataFrame:
    """Per row of ``docs``: key, doc_id, size (of its set) and group; group is null without words."""
    ids = storage.saved(docs.select(_text_key().alias("key"), "doc_id"), "document_keys")
    placed = ids.join(members.select("key", "node", "size").distinct(), "key").join(roots, "node", "left")
    return placed.select("key", "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("root", "node")).alias("group"))


def named_groups(docs: DataFrame, members: DataFrame, roots: DataFrame) -> DataFrame:
    """Per document the size of its set and the least doc_id of its component."""
    placed = storage.saved(grouped_texts(docs, members, roots).select("doc_id", "size", "group"), "grouped_documents")
    least = storage.saved(placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least")), "group_ids")
    return storage.joined(placed, least, "group", "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
    )


def prefix_share(one: Column, other: Column, longer: Column, need: Column | int) -> Column:
    """Shingles that the prefixes of two sets of these sizes share, if the sets are similar enough.

    That is what the sets must share less what can lie behind the prefix, which
    is longest for the ``longer`` set.
    """
    behind = F.greatest(F.lit(0), F.ceil(longer * PERCENT / 100) - need)
    return F.greatest(F.lit(1), F.ceil((one + other) * PERCENT / (100 + PERCENT)) - behind)


def chances(placed: DataFrame) -> DataFrame:
    """Which lengths a set could still find a partner of: node, partner (a class of lengths).

    Counts the set's prefix shingles that sets of that length in other
    components have at all. Where these are too few for the best case, no pair
    has to be looked at. Sets of the same home count only if they are so short
    that what the home has in common with both can make them similar.
    """
    present = placed.groupBy("shingle", F.col("length").alias("partner")).agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.min("size").alias("shortest"), F.max("size").alias("longest"),
        F.min("home").alias("low_home"), F.max("home").alias("high_home"),
    )
    size = F.col("size")
    fits = (100 * F.col("longest") >= PERCENT * size) & (100 * size >= PERCENT * F.col("shortest"))
    elsewhere = (F.col("low_home") != F.col("home")) | (F.col("high_home") != F.col("home"))
    most = prefix_share(size, F.col("shortest"), F.greatest(size, F.col("longest")), MOST_NEEDED)
    return (
        placed.join(present, "shingle")
        .where(fits & ((F.col("low") != F.col("root")) | (F.col("high") != F.col("root"))))
        .where(elsewhere | enough_common(F.col("common"), size, F.col("shortest")))
        .groupBy("node", "size", "partner")
        .agg(F.count("*").alias("shared"), F.min("shortest").alias("shortest"), F.max("longest").alias("longest"))
        .where(F.col("shared") >= most)
        .select("node", "partner")
    )


def lengths_fit(one: Column, other: Column, percent: int = PERCENT) -> Column:
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def first_of_groups(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    It is the one of least doc_id; rows without an id come last. Rows that share an
    id but not a text are judged by their texts, so a text without near
    duplicates always stays, as do rows without words. Of a row that is repeated
    one stays.
    """
    texts = storage.saved(grouped_texts(docs, *set_groups(docs)).where("group is not null"), "grouped_texts")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    firsts = storage.saved(
        texts.groupBy("group").agg(F.min_by("key", order).alias("key")).select("key").withColumn("first", F.lit(True)), "first_texts"
    )
    counted = texts.groupBy("key").count().join(firsts, "key", "left")
    copies = storage.saved(counted.where("first is null or count > 1").select("key", F.col("first").isNotNull().alias("again")), "near_copies")
    packed = docs.select(_text_key().alias("key"), F.struct("*").alias("row"))
    again = copies.where("again")
    kept = storage.joined(packed, copies, "key", "left_anti")
    if not again.isEmpty():
        kept = kept.union(storage.joined(packed, again.select("key"), "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")
