"""Groups of near-duplicate documents by a Hamming join of min-hash signatures.

A signature has 40 symbols: the low 16 bits of the least of all hashes of a
document's shingles, for 40 hash functions. Two documents differ in as small a
share of them as their sets differ. The signature is cut into ten chunks of
four symbols. If no more than 19 symbols differ, some chunk has one error at
most. So every chunk is looked up with each of its symbols left out in turn, and
all pairs within that distance meet. A pair at the threshold of similarity
misses every chunk once in twenty-seven million times.

Documents that share a passage meet too. Most such pairs are dropped where they
meet, by a finer distance: over 80 symbols, of the greatest hashes too, of which
four bits each go along with every chunk. A pair at the threshold exceeds it
once in millions of times. What is left is compared by whole sets. In large
groups not all pairs are: each document is first compared with those that most
others meet, and then with what is left in other components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import near_documents as sets
from logtally.llm import storage
from logtally.llm.components import components
from logtally.llm.hashing import mixed, text_chunks

SHINGLE = 4
PERCENT = 80
CHUNKS = 10
CHUNK = 4
SYMBOL_BITS = 16
# Symbols out of 80 in which similar documents may differ.
DISTANCE = 35
# Bits kept of each of the 80 symbols, packed into five whole numbers.
_SKETCH_BITS = 4
_PARTS = ("s1", "s2", "s3", "s4", "s5")
_PACKED = 2 * CHUNKS * CHUNK // len(_PARTS)
# Documents that each one is compared with before all candidates are.
PIVOTS = 4
_SEEDS = np.random.default_rng(41).integers(1, 2**63, (CHUNKS * CHUNK, 2), dtype=np.uint64) | np.uint64(1)
_SIGNED = "key long, node long, size int, chunks array<long>, " + ", ".join(f"{s} long" for s in _PARTS)

shingles = sets.shingles_of(SHINGLE)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The symbols of each set, a row per set: those of least hashes, then those of greatest ones.

    ``starts`` says where each set begins in ``hashes``.
    """
    ends = []
    for seed, factor in _SEEDS:
        values = (hashes ^ seed) * factor
        ends.append((np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)))
    symbols = np.array(ends).transpose(2, 1, 0).reshape(len(starts), -1)
    return mixed(symbols) & np.uint64((1 << SYMBOL_BITS) - 1)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """What to look each set's chunks up by: the symbols of a chunk but one, for every chunk and symbol."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK):
            key = np.full(len(symbols), chunk * CHUNK + left_out + 1, dtype=np.uint64)
            for i in range(CHUNK):
                if i != left_out:
                    key = (key << np.uint64(SYMBOL_BITS)) | symbols[:, chunk * CHUNK + i]
            keys.append(key)
    return np.stack(keys, axis=1)


def sketches(symbols: np.ndarray) -> np.ndarray:
    """The last bits of each set's symbols, packed: a row for each of ``_PARTS``."""
    places = np.arange(_PACKED, dtype=np.uint64) * np.uint64(_SKETCH_BITS)
    bits = (symbols & np.uint64((1 << _SKETCH_BITS) - 1)).reshape(len(symbols), len(_PARTS), _PACKED) << places
    return bits.sum(axis=2, dtype=np.uint64).T


def _near(one: str, other: str) -> Column:
    """Whether the sketches of two sets allow their symbols to be within the distance."""

    def differing(part: str) -> Column:
        apart = F.col(f"{one}.{part}").bitwiseXOR(F.col(f"{other}.{part}"))
        bits = apart
        for by in range(1, _SKETCH_BITS):
            bits = bits.bitwiseOR(F.shiftrightunsigned(apart, by))
        return F.bit_count(bits.bitwiseAND(F.lit(sum(1 << i * _SKETCH_BITS for i in range(_PACKED)))))

    return sum((differing(p) for p in _PARTS[1:]), differing(_PARTS[0])) <= DISTANCE


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its set (node, size), and once per task and set its chunks and sketch."""
    seen: set[int] = set()
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column(1)):
            texts, hashes = shingles(data, offsets)
            sizes = np.bincount(texts, minlength=end - row)
            nodes = sets.set_keys(hashes, sizes)
            new = np.flatnonzero(sets.first_seen(nodes, seen) & (sizes > 0))
            kept = np.isin(texts, new)
            starts = np.r_[0, np.cumsum(sizes[new])][:-1].astype(np.int64)
            symbols = signatures(hashes[kept], starts) if len(new) else np.zeros((0, 2 * CHUNKS * CHUNK), np.uint64)
            keys = chunk_keys(symbols)
            sketch = np.zeros((len(_PARTS), end - row), dtype=np.uint64)
            sketch[:, new] = sketches(symbols)
            repeated = np.isin(np.arange(end - row), new, invert=True)
            bounds = np.zeros(end - row + 1, dtype=np.int32)
            bounds[new + 1] = keys.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, end - row),
                    pa.array(nodes.view(np.int64)),
                    pa.array(sizes.astype(np.int32)),
                    pa.ListArray.from_arrays(np.cumsum(bounds, dtype=np.int32), pa.array(keys.ravel().view(np.int64))),
                    *(pa.array(part.view(np.int64), mask=repeated) for part in sketch),
                ],
                ["key", "node", "size", "chunks", *_PARTS],
            )


def _meetings(nodes: DataFrame) -> DataFrame:
    """The chunks that several sets have: chunk, node, size, the parts of its sketch, n_sets."""
    chunks = nodes.select("node", "size", *_PARTS, F.explode("chunks").alias("chunk"))
    shared = storage.saved(chunks.groupBy("chunk").agg(F.count("*").alias("n_sets")).where("n_sets > 1"), "shared_chunks")
    return storage.saved(storage.joined(chunks, shared, "chunk"), "chunk_meetings")


def _closest(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with the few that it meets most, among those that most others meet."""
    weights = storage.saved(met.groupBy("node").agg(F.sum("n_sets").alias("weight")), "chunk_weights")
    pivots = storage.saved(
        storage.joined(met, weights, "node")
        .groupBy("chunk")
        .agg(F.max_by(F.struct("node", "size", *_PARTS), F.struct("weight", "node")).alias("pivot")),
        "chunk_pivots",
    )
    pairs = (
        storage.joined(met.alias("own"), pivots, "chunk")
        .where(_near("own", "pivot"))
        .where(sets.lengths_fit(F.col("size"), F.col("pivot.size"), PERCENT) & (F.col("node") != F.col("pivot.node")))
        .groupBy(F.col("node").alias("a"), F.col("pivot.node").alias("b"))
        .agg(F.count("*").alias("shared"))
    )
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("shared"), "b"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= PIVOTS).select("a", "b")


def _left_pairs(met: DataFrame, roots: DataFrame, homes: DataFrame) -> DataFrame:
    """Pairs (a, b) that meet, in different components and not of one home.

    A chunk's main component is that of its first set. Only sets outside it look
    for partners, so members of a large component aren't paired with each other.
    """
    placed = storage.saved(
        storage.joined(storage.joined(met.drop("n_sets"), roots, "node", "left"), homes.select("node", "home"), "node", "left").select(
            "chunk",
            "node",
            "size",
            *_PARTS,
            F.coalesce("root", "node").alias("root"),
            F.coalesce("home", "node").alias("home"),
        ),
        "placed_chunks",
    )
    mixed_chunks = storage.saved(
        placed.groupBy("chunk")
        .agg(
            F.min("root").alias("low_root"),
            F.max("root").alias("high_root"),
            F.min("home").alias("low_home"),
            F.max("home").alias("high_home"),
            F.max_by("root", F.struct("size", "node")).alias("main"),
        )
        .where("low_root <> high_root and low_home <> high_home")
        .select("chunk", "main"),
        "mixed_chunks",
    )
    open_ = storage.joined(placed, mixed_chunks, "chunk")
    one, other = open_.where("root <> main").alias("one"), open_.alias("other")
    return (
        one.join(other, F.col("one.chunk") == F.col("other.chunk"))
        .where("one.home <> other.home and one.root <> other.root and (other.root = other.main or one.node < other.node)")
        .where(sets.lengths_fit(F.col("one.size"), F.col("other.size"), PERCENT))
        .where(_near("one", "other"))
        .select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b"))
        .distinct()
    )


def near_groups(docs: DataFrame) -> DataFrame:
    """Per document the group it belongs to: doc_id, n_shingles, component_id.

    Two documents are linked if their sets of four-word shingles have a Jaccard
    similarity of at least 80%, by their whole sets; groups are what links
    connect, and component_id is the least doc_id of the group. A document of
    fewer than four words has them as its one shingle. One without words, or
    without text, has none and is a group of its own. Repeated rows are in one
    group; where all ids of a group are null, component_id is null. Other columns
    are ignored. An empty table gives an empty one.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    signed = storage.saved(keyed.mapInArrow(_signed, _SIGNED), "document_signatures")
    nodes = storage.saved(
        signed.where("size > 0").groupBy("node").agg(F.min("key").alias("key"), F.min("size").alias("size"), *[F.max(c).alias(c) for c in ("chunks", *_PARTS)]),
        "distinct_sets",
    )
    met = _meetings(nodes)
    nodes = nodes.select("node", "key", "size")
    looks = storage.saved(sets.compared_pairs(keyed, nodes, _closest(met), shingles, PERCENT), "first_looks")
    first = looks.where("alike").select("a", "b")
    roots = storage.saved(components(first), "first_components")
    homes = sets.homes_of(looks)
    left = _left_pairs(met, roots, homes).union(sets.pairs_of_one_home(homes, roots, nodes, PERCENT)).distinct()
    links = first.union(sets.similar_pairs(keyed, nodes, left, shingles, PERCENT))
    return sets.named_groups(docs, signed.select("key", "node", "size"), storage.saved(components(links), "document_components"))
