"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, ordered from rare to common. Sets similar
enough share a word in the first quarter of each, and ``need`` words if each of
these prefixes is longer by ``need`` - 1. Where two lines meet at such a
word, three filters drop them unless the sets can still be similar: by their
lengths, by how many words follow its place in both, and by a bitmap of
each set, since no more bits can differ than words do. Longer sets have longer
bitmaps, as a short one would say nothing about them. Lines that pass at
enough words are compared whole, first with the one whose bitmap is closest. Those that
this settles need no further partners.

The words travel packed, many to a row. Of very many partners at one word only a
few are taken, the closest first. Lines that have more of them are compared with
their closest one however many words they met at. Those that this doesn't settle
are looked up again, for which only the words they ask for travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm import near_documents as join
from logtally.llm import storage
from logtally.llm.hashing import LOWER, SPACED, Slices, text_chunks, word_bounds

PERCENT = join.PERCENT
# Words of the corpus for each part of the lookup; about a third of them are in prefixes.
_PART_WORDS = 1 << 20
# Pairs of lines compared at a time.
_PAIRS = 1 << 17
# Partners that a line takes at one word before it is looked up again, and among how many it looks for the closest.
_PARTNERS, _LOOKED_AT = 4, 1 << 10
# Marks for the words that lines looked up again ask for; words that share one travel together.
_MARKS = 1 << 22
# Marks in one of Spark's bitmaps.
_MARK_BLOCK = 1 << 15
# More partners than a line can have.
_ALL = 1 << 62
# Shared words that lines of so many different words or more ask for; shorter ones ask for one.
_NEEDED, _LONG = 2, 16
# Sets of so many words have bitmaps of 128, 256 and 512 bits, smaller ones of 64.
_WIDER = (64, 128, 256)
_WIDEST = 1 << len(_WIDER)
_LINES = "first_id long, document long, number int, node long, size int, bits array<long>, prefix array<int>"
_ENTRY = np.dtype([("node", "i8"), ("word", "u4"), ("size", "i4"), ("place", "i4"), ("bits", "u8", _WIDEST)])


def all_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words, A-Z lower-cased, of texts lying one after another, with their places; repeated ones again."""
    data = LOWER[data]
    starts, ends, _ = word_bounds(data, offsets, SPACED)
    return starts, Slices(data)(starts, ends)


def line_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words, A-Z lower-cased, of lines lying one after another."""
    starts, words = all_words(data, offsets)
    lines = np.searchsorted(offsets, starts, side="right") - 1
    # One number to sort by, of the line and as much of the word as fits beside it.
    free = np.uint64(64 - len(offsets).bit_length())
    order = np.argsort((lines.astype(np.uint64) << free) | (words >> (np.uint64(64) - free)))
    lines, words = lines[order], words[order]
    fresh = np.ones(len(lines), dtype=bool)
    fresh[1:] = (lines[1:] != lines[:-1]) | (words[1:] != words[:-1])
    return lines[fresh], words[fresh]


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines whose numbers are listed."""
    for batch in batches:
        counts, gone, kept = [], [], []
        for text, numbers in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            lines, numbers = (text or "").split("\n"), set(numbers or ())
            counts.append(len(lines) if text else 0)
            gone.append(len(numbers))
            kept.append(None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in numbers))
        columns = [pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_lines", "n_removed", "kept"])


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _need(sizes: np.ndarray) -> np.ndarray:
    return np.where(sizes < _LONG, 1, _NEEDED)


def _widths(sizes: np.ndarray) -> np.ndarray:
    """How many numbers of 64 bits the bitmaps of sets of these sizes have."""
    return 1 << np.searchsorted(_WIDER, sizes, side="right")


def _bitmaps(words: np.ndarray, lines: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Of each line in turn the bits that an odd number of its words have."""
    bits = np.zeros(widths.sum(), dtype=np.uint64)
    block = (words >> np.uint64(50)).astype(np.int64) & (widths[lines] - 1)
    np.bitwise_xor.at(bits, (np.cumsum(widths) - widths)[lines] + block, np.uint64(1) << (words >> np.uint64(58)))
    return bits


def _differing(bits: np.ndarray, widths: np.ndarray):
    """Counts the bits that differ between sets, the longer bitmap folded to the length of the shorter one."""
    folded = {_WIDEST: bits}
    for width in range(len(_WIDER))[::-1]:
        longer = folded[2 << width]
        folded[1 << width] = longer[:, : 1 << width] ^ longer[:, 1 << width :]

    def count(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        shorter, differ = np.minimum(widths[one], widths[other]), np.zeros(len(one), dtype=np.int64)
        for width, maps in folded.items():
            mine = np.flatnonzero(shorter == width)
            differ[mine] = np.bitwise_count(maps[one[mine]] ^ maps[other[mine]]).sum(axis=1)
        return differ

    return count


def _rarity(counts: np.ndarray) -> np.ndarray:
    """Counts on a scale of 16 bits, the rarest first."""
    return np.minimum(np.log2(counts + 1.0) * 2048, 65535).astype(np.uint16)


def _line_sets(rarity: np.ndarray):
    """The lines with words of each text: their sets, and once per task and set its rarest words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, documents = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for row, _, data, offsets in text_chunks(batch.column(2)):
                breaks = np.flatnonzero(data == ord("\n")) + 1
                starts = np.union1d(offsets, breaks)
                lines, words = line_words(data, starts)
                sizes = np.bincount(lines, minlength=len(starts))
                worded = np.flatnonzero(sizes)
                lines, sizes, starts = np.searchsorted(worded, lines), sizes[worded], starts[worded]
                if not len(worded):
                    continue
                cuts = np.r_[0, np.cumsum(sizes)]
                nodes = join.set_keys(words, sizes)
                widths = _widths(sizes)
                common = rarity[(words % np.uint64(len(rarity))).astype(np.int64)].astype(np.uint64)
                rank = (common << np.uint64(31)) | (words >> np.uint64(33))
                if len(worded) <= 1 << 17:
                    order = np.argsort((lines.astype(np.uint64) << np.uint64(47)) | rank)
                else:
                    order = np.lexsort((rank, lines))
                places = np.arange(len(words)) - cuts[lines]
                early = (100 * (places - _need(sizes[lines]) + 1) <= (100 - PERCENT) * sizes[lines]) & join.first_seen(nodes, seen)[lines]
                prefix = (words[order][early] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
                bounds = np.r_[0, np.cumsum(np.bincount(lines[early], minlength=len(worded)))].astype(np.int32)
                text = np.searchsorted(offsets, starts, side="right") - 1
                numbers = np.searchsorted(breaks, starts, side="right") - np.searchsorted(breaks, offsets[text], side="right")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[row + text]),
                        pa.array(documents[row + text]),
                        pa.array(numbers.astype(np.int32)),
                        pa.array(nodes.view(np.int64)),
                        pa.array(sizes.astype(np.int32)),
                        pa.ListArray.from_arrays(np.r_[0, np.cumsum(widths)].astype(np.int32), _bitmaps(words, lines, widths).view(np.int64)),
                        pa.ListArray.from_arrays(bounds, pa.array(prefix)),
                    ],
                    ["first_id", "document", "number", "node", "size", "bits", "prefix"],
                )

    return run


def _entry_bytes(width: int) -> int:
    """Bytes of an entry whose bitmap has ``width`` numbers; the rest is zero."""
    return _ENTRY.itemsize - 8 * (_WIDEST - width)


def _entries(parts: int, asked: np.ndarray | None = None):
    """The prefix words of lines, packed by part; only those marked in ``asked``, if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 4))
            words = batch.column(3).flatten().to_numpy().view(np.uint32)
            counts = np.diff(batch.column(3).offsets.to_numpy())
            line = np.repeat(np.arange(len(node)), counts)
            place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
            if asked is not None:
                wanted = asked[words % np.uint32(_MARKS)]
                line, place, words = line[wanted], place[wanted], words[wanted]
            if not len(words):
                continue
            widths = _widths(size)
            bits = np.zeros((len(node), _WIDEST), dtype=np.uint64)
            bits[np.arange(_WIDEST) < widths[:, None]] = batch.column(2).flatten().to_numpy().view(np.uint64)
            # Those of one part and one length of bitmap go together.
            group = (words % np.uint32(parts)).astype(np.int64) * (_WIDEST + 1) + widths[line]
            order = np.argsort(group.astype(np.min_scalar_type(parts * (_WIDEST + 1))), kind="stable")
            line, group = line[order], group[order]
            rows = np.empty(len(order), dtype=_ENTRY)
            rows["node"], rows["bits"], rows["word"] = node[line] - node[0], bits[line], words[order] // np.uint32(parts)
            # Lines that don't ask for partners have a negative size.
            rows["size"], rows["place"] = np.where(asks, size, -size)[line], place[order]
            cuts = np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)]
            part, width = np.divmod(group[cuts[:-1]], _WIDEST + 1)
            # Byte by byte, as most bytes of most numbers are zero and compress well together.
            packed = [
                rows[a:b].view(np.uint8).reshape(b - a, -1).T[: _entry_bytes(w)].tobytes() for a, b, w in zip(cuts[:-1], cuts[1:], width, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(np.full(len(packed), node[0])), pa.array(width.astype(np.int32)), pa.array(packed, pa.binary())],
                ["part", "base", "width", "entries"],
            )

    return run


def _unpacked(packed: list[tuple[int, int, bytes]]) -> np.ndarray:
    counts = [len(data) // _entry_bytes(width) for _, width, data in packed]
    rows, start = np.zeros(sum(counts), dtype=_ENTRY), 0
    for (base, width, data), count in zip(packed, counts, strict=True):
        mine = rows[start : start + count]
        mine.view(np.uint8).reshape(count, -1)[:, : _entry_bytes(width)] = np.frombuffer(data, dtype=np.uint8).reshape(-1, count).T
        mine["node"] += base
        start += count
    return rows


def _partners(rows: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Per entry up to ``most`` earlier lines with its word that pass the filters: a, b, need, differ, and whether more may follow.

    ``differ`` is the number of bits in which they differ; of the lines looked at together those with the fewest are taken.
    """
    asks, size = rows["size"] > 0, np.abs(rows["size"].astype(np.int64))
    keys = (rows["word"].astype(np.int64) << 31) | size
    order = np.argsort(keys)
    asks, size, keys = asks[order], size[order], keys[order]
    node, needs, differing = rows["node"][order], _need(size), _differing(rows["bits"][order], _widths(size))
    # Words from here on; up to need - 1 shared ones can come before.
    follow = size - rows["place"][order]
    longest = np.minimum((100 + PERCENT) * (follow + needs - 1) // PERCENT - size, 100 * size // PERCENT)
    at = np.searchsorted(keys, keys - size - (-PERCENT * size // 100))
    end = np.where(asks, np.searchsorted(keys, keys - size + longest, side="right"), at)
    taken, step = np.zeros(len(rows), dtype=np.int64), _LOOKED_AT
    left = np.flatnonzero(at < end)
    while len(left):
        before = np.cumsum(np.minimum(step, end[left] - at[left]))
        for mine in np.split(left, np.unique(np.searchsorted(before, np.arange(_PAIRS, before[-1], _PAIRS)))):
            width = np.minimum(step, end[mine] - at[mine])
            one = np.repeat(mine, width)
            other = np.arange(len(one)) + np.repeat(at[mine] - np.cumsum(width) + width, width)
            at[mine] += width
            earlier = node[other] < node[one]
            one, other = one[earlier], other[earlier]
            sizes, need = size[one] + size[other], np.minimum(needs[one], needs[other])
            passes = (100 + PERCENT) * (np.minimum(follow[one], follow[other]) + need - 1) >= PERCENT * sizes
            one, other, sizes, need = one[passes], other[passes], sizes[passes], need[passes]
            differ = differing(one, other)
            passes = np.flatnonzero((100 + PERCENT) * differ <= (100 - PERCENT) * sizes)
            passes = passes[np.lexsort((differ[passes], one[passes]))]
            one, other, need, differ = one[passes], other[passes], need[passes], differ[passes]
            if len(one):
                rank = taken[one] + np.arange(len(one)) - np.searchsorted(one, one)
                np.add.at(taken, one, 1)
                more = (rank == most - 1) & ((taken[one] > most) | (at[one] < end[one]))
                kept = rank < most
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[kept]) for x in (node[one], node[other], need, differ, more)], ["a", "b", "need", "differ", "more"]
                )
        left = left[(at[left] < end[left]) & (taken[left] < most)]
        step = min(4 * step, _PAIRS)


def _partners_by_part(most: int):
    """``_partners`` of packed entries that come sorted by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, packed = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != part and packed:
                    yield from _partners(_unpacked(packed), most)
                    packed = []
                part = row[0]
                packed.append(row[1:])
        if packed:
            yield from _partners(_unpacked(packed), most)

    return run


def _met(lines: DataFrame, parts: int, most: int, asked: np.ndarray | None = None) -> DataFrame:
    """Pairs (a, b) of lines that share words, b the earlier one: enough (words for similar lines), shared, differ, and if a may have more partners."""
    packed = lines.select("node", "size", "bits", "prefix", "asks").mapInArrow(_entries(parts, asked), "part int, base long, width int, entries binary")
    met = packed.repartition("part").sortWithinPartitions("part").mapInArrow(
        _partners_by_part(most), "a long, b long, need long, differ long, more boolean"
    )
    shared = F.count("*")
    return storage.saved(
        met.groupBy("a", "b").agg(
            (shared >= F.max("need")).alias("enough"), shared.alias("shared"), F.max("differ").alias("differ"), F.max("more").alias("more")
        ),
        "met_lines",
    )


def _marks(lines: DataFrame) -> np.ndarray:
    """Which marks the prefix words of ``lines`` have; of one size however many lines there are."""
    word = F.col("word").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)) % _MARKS
    rows = (
        lines.select(F.explode("prefix").alias("word"))
        .select(word.alias("mark"))
        .groupBy(F.floor(F.col("mark") / _MARK_BLOCK).alias("block"))
        .agg(F.bitmap_construct_agg(F.col("mark") % _MARK_BLOCK).alias("marks"))
        .collect()
    )
    marks = np.zeros((_MARKS // _MARK_BLOCK, _MARK_BLOCK), dtype=bool)
    for row in rows:
        marks[row.block] = np.unpackbits(np.frombuffer(row.marks, dtype=np.uint8), bitorder="little")
    return marks.ravel()


def _repeating(nodes: DataFrame, texts: DataFrame, parts: int) -> DataFrame:
    """The sets (node) that an earlier line's set is similar to; nodes are numbered in the order of first lines."""

    def found(pairs: DataFrame) -> DataFrame:
        return join.similar_pairs(texts, nodes.select("node", "key"), pairs, line_words).select(F.col("a").alias("node")).distinct()

    met = _met(nodes.withColumn("asks", F.lit(True)), parts, _PARTNERS)
    # Where not all partners were taken, those taken at one word may differ from those taken at the next.
    closeness = F.struct("differ", -F.col("shared"), "b")
    closest = met.groupBy("a").agg(
        F.max("more").alias("more"), F.min_by("b", closeness).alias("any"), F.min_by("b", F.when(F.col("enough"), closeness)).alias("enough")
    )
    best = closest.select("a", F.when(F.col("more"), F.col("any")).otherwise(F.col("enough")).alias("b")).where("b is not null")
    settled = storage.saved(found(best), "settled_lines")
    left = storage.joined(met.withColumnRenamed("a", "node"), settled, "node", "left_anti")
    others = left.where("enough").select(F.col("node").alias("a"), "b")
    unsettled = storage.saved(left.where("more").select("node").distinct().withColumn("asks", F.lit(True)), "unsettled_lines")
    if not unsettled.isEmpty():
        asking = storage.joined(nodes, unsettled, "node", "left").withColumn("asks", F.coalesce("asks", F.lit(False)))
        again = _met(asking, parts, _ALL, _marks(storage.joined(nodes, unsettled, "node")))
        others = others.union(again.where("enough").select("a", "b")).distinct()
    return settled.union(found(others))


def without_near_lines(docs: DataFrame) -> DataFrame:
    """Documents without lines similar to an earlier line: doc_id, n_lines, n_removed, kept.

    Lines are similar if their sets of words have a Jaccard similarity of 75%
    or more. Earlier means in a document of smaller id, or further up in the
    same one; a line goes even if the earlier one goes too. Lines without words
    stay. A null text has no lines and stays null. Documents without an id come
    first, in the order of a hash. Repeated rows get equal results.
    """
    keyed = docs.select("doc_id", "text", _key().alias("document"))
    counts = join.token_counts(docs.select("text"), all_words)
    first_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    lines = storage.saved(keyed.select(first_id.alias("first_id"), "document", "text").mapInArrow(_line_sets(_rarity(counts)), _LINES), "line_sets")
    place = F.struct("first_id", "document", "number")
    sets = lines.groupBy(F.col("node").alias("set")).agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), *[F.max(c).alias(c) for c in ("size", "bits", "prefix")]
    )
    key = F.xxhash64("first.document", "first.number")
    nodes = storage.saved(
        sets.orderBy("first").select(F.monotonically_increasing_id().alias("node"), "set", "first", "copies", key.alias("key"), "size", "bits", "prefix"),
        "distinct_line_sets",
    )
    texts = keyed.select("document", F.posexplode(F.split("text", "\n", -1)).alias("number", "text")).select(
        F.xxhash64("document", "number").alias("key"), "text"
    )
    parts = 1 + int(counts.sum(dtype=np.int64)) // _PART_WORDS
    repeating = storage.saved(_repeating(nodes, texts, parts).withColumn("again", F.lit(True)), "repeating_lines")
    # The one place at which a line's set may stay, if any. Sets with one place that repeat nothing stay anyway.
    fates = storage.joined(nodes.select("node", "set", "first", "copies"), repeating, "node", "left").where("again or copies > 1")
    stays = F.when(F.col("again").isNull(), F.col("first")).alias("stays")
    fates = storage.saved(fates.select(F.col("set").alias("node"), stays), "line_fates")
    gone = storage.saved(
        storage.joined(lines.select("node", "document", "number", place.alias("at")), fates, "node")
        .where(~F.col("at").eqNullSafe(F.col("stays")))
        .groupBy("document")
        .agg(F.collect_set("number").alias("numbers")),
        "removed_lines",
    )
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (
        storage.joined(keyed, gone, "document", "left")
        .select("doc_id", "text", "numbers")
        .mapInArrow(_without, f"doc_id {doc_id}, n_lines long, n_removed long, kept string")
    )
