"""Removing long byte strings that occur more than once in a corpus.

Suffixes (starts of byte strings) are ordered by digits, the most significant
first, and only as deep as the threshold length. A group of one needs no
further digit: its string is unique. The digits are

1. the anchor: of all short slices inside the string, the one of least hash,
2. all the text around an anchor that the strings keyed by it can reach,
3. the whole string.

Neighbouring suffixes share their first two digits, so those passes handle one
row for a run of some tens of suffixes. Only suffixes that are still in doubt
after them are expanded for the third. What is left in a group at full depth
is a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm import storage
from logtally.llm.hashing import Slices, text_chunks

LENGTH = 200
_ANCHOR = 64
# Suffixes handled at once in one text; places in a piece fit the low bits of a key.
_PIECE = 1 << 20
_PLACE_BITS = np.uint64((1 << 24) - 1)
# Distinct surroundings of an anchor compared in one group; more are split by hash.
_GROUP = 1000
# Bits that tell which texts to send to a join.
_MARKS = 1 << 26

_RUNS = "key long, first long, last long, anchor long, around long"
_WINDOWS = "anchor long, part int, key long, first long, copies long, starts binary, hashes binary"
_EXTREMES = "key long, first long, low long, high long"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def suffix_runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that share an anchor, in texts lying one after another in ``data``.

    Returns first and last suffix of each run, the hash of the anchor and the
    hash of all bytes from the first suffix to the end of the last one's string.
    """
    if len(data) < length:
        return (np.zeros(0, dtype=np.int64),) * 4
    slices = Slices(data)
    hashes = slices.of_length(anchor)
    keys = _least((hashes & ~_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64), length - anchor + 1)
    crossing = np.zeros(len(keys) + 1, dtype=np.int64)
    np.add.at(crossing, np.clip(offsets[1:-1] - length + 1, 0, len(keys)), 1)
    np.add.at(crossing, np.clip(offsets[1:-1], 0, len(keys)), -1)
    starts = np.flatnonzero(np.cumsum(crossing[:-1]) == 0)
    if not len(starts):
        return (starts,) * 4
    keys = keys[starts]
    cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1))
    first, last = starts[np.r_[0, cuts + 1]], starts[np.r_[cuts, len(starts) - 1]]
    anchors = hashes[(keys[np.r_[0, cuts + 1]] & _PLACE_BITS).astype(np.int64)]
    return first, last, anchors, slices(first, last + length)


def _runs_of(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_chunks(batch.column(1)):
                for piece in range(0, max(1, len(data) - length + 1), _PIECE):
                    part = data[piece : piece + _PIECE + length - 1]
                    bounds = np.clip(offsets - piece, 0, len(part))
                    first, last, anchors, around = suffix_runs(part, bounds, length, min(_ANCHOR, length))
                    owner = np.searchsorted(offsets, first + piece, side="right") - 1
                    begin = offsets[owner] - piece
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (keys[row:end][owner], first - begin, last - begin)]
                        + [pa.array(x.view(np.int64)) for x in (anchors, around)],
                        ["key", "first", "last", "anchor", "around"],
                    )

    return run


def _windows_of(length: int):
    """The strings of the wanted runs of each text, as hashes, dealt to the parts of their anchor's group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                key, text, wanted = (batch.column(i)[row].as_py() for i in range(3))
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                out = []
                for run in wanted:
                    first, last = run["first"], run["last"]
                    for begin in range(first, last + 1, _PIECE):
                        end = min(last + 1, begin + _PIECE)
                        hashes = Slices(data[begin : end + length - 1]).of_length(length)
                        part = hashes % np.uint64(run["parts"])
                        for p in range(run["parts"]):
                            mine = np.flatnonzero(part == p)
                            if len(mine):
                                starts = (mine + begin).astype(np.int64)
                                out.append(
                                    (run["anchor"], p, key, first, run["copies"], starts.tobytes(), hashes[mine].tobytes())
                                )
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _WINDOW_TYPES, strict=True)],
                        ["anchor", "part", "key", "first", "copies", "starts", "hashes"],
                    )

    return run


_WINDOW_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]


def _extremes(rows: pa.Table) -> pa.RecordBatch:
    """Of each run that is in doubt, the first and last suffix whose string another one equals."""
    hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), dtype=np.uint64)
    starts = np.frombuffer(b"".join(rows["starts"].to_pylist()), dtype=np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(h) // 8 for h in rows["hashes"].to_pylist()])
    copies = rows["copies"].to_numpy()
    _, kind = np.unique(hashes, return_inverse=True)
    repeated = np.bincount(kind, weights=copies[owner])[kind] >= 2
    repeated &= copies[owner] == 1
    owner, starts = owner[repeated], starts[repeated]
    ends = np.flatnonzero(np.r_[owner[1:] != owner[:-1], True]) if len(owner) else owner
    begins = np.r_[0, ends[:-1] + 1] if len(owner) else owner
    found = owner[begins]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(rows["key"].to_numpy()[found]),
            pa.array(rows["first"].to_numpy()[found]),
            pa.array(starts[begins]),
            pa.array(starts[ends]),
        ],
        ["key", "first", "low", "high"],
    )


def _extremes_of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare group by group; rows come sorted by group, so only the last one is held back."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        anchor, part = rows["anchor"].to_numpy(), rows["part"].to_numpy()
        open_ = int(np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))[-1]) + 1 if anchor[0] != anchor[-1] or part[0] != part[-1] else 0
        if open_:
            yield _extremes(rows[:open_])
        held = rows[open_:]
    if held is not None and len(held):
        yield _extremes(held)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of each text."""
    for batch in batches:
        ids, texts, spans = (batch.column(i) for i in (0, 1, 2))
        sizes, removed, runs, kept = [], [], [], []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            data = (text or "").encode()
            parts, at, count, gone = [], 0, 0, 0
            upto = -1
            for first, end in sorted((s["first"], s["end"]) for s in own or ()):
                if first > upto:
                    parts.append(data[at:first])
                    count += 1
                gone += max(0, end - max(first, upto))
                at = upto = max(upto, end)
            parts.append(data[at:])
            sizes.append(len(data))
            removed.append(gone)
            runs.append(count)
            kept.append(b"".join(parts))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _likely(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key may be in ``wanted``: all that are, and few others.

    Keys set bits in a table of at most ``_MARKS`` bits, which is small enough to
    broadcast at any size of the corpus.
    """
    word, bit = F.shiftright(F.pmod("key", F.lit(_MARKS)), 6), F.col("key").bitwiseAND(F.lit(63)).cast("int")
    marks = wanted.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return keyed.withColumn("word", word).join(F.broadcast(marks), "word").where(F.getbit("bits", bit) == 1).select(keyed.columns)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per text (its key: a hash of doc_id and text) the spans that repeated strings of ``length`` bytes cover."""
    keyed = docs.select(_text_key().alias("key"), "text")
    runs = keyed.mapInArrow(_runs_of(length), _RUNS)
    # Saved, so that in the join after it the rows of one anchor can be split over tasks.
    repeated = storage.saved(
        runs.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated_anchors"
    )
    runs = storage.saved(storage.joined(runs, repeated, "anchor"), "suffix_runs")

    around = storage.saved(
        runs.groupBy("anchor", "around").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first", "last")).alias("one")
        ),
        "suffix_surroundings",
    )
    same = runs.join(around.where("copies > 1").select("anchor", "around"), ["anchor", "around"]).select(
        "key", "first", (F.col("last") + length).alias("end")
    )

    kinds = around.groupBy("anchor").count().where("count > 1")
    doubtful = storage.saved(
        around.join(kinds, "anchor")
        .select(
            "one.key",
            F.struct(
                "anchor",
                "one.first",
                "one.last",
                "copies",
                F.ceil(F.col("count") / _GROUP).cast("int").alias("parts"),
            ).alias("run"),
        )
        .groupBy("key")
        .agg(F.collect_list("run").alias("wanted")),
        "doubtful_suffixes",
    )
    # Texts travel to these rows at any size of the corpus: plans don't change as it grows.
    windows = _likely(keyed, doubtful).join(doubtful, "key").select("key", "text", "wanted").mapInArrow(
        _windows_of(length), _WINDOWS
    )
    extremes = (
        windows.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(_extremes_of_groups, _EXTREMES)
        .groupBy("key", "first")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    return same.union(extremes.select("key", "low", F.col("high") + length))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without any byte covered by a string of ``length`` bytes that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept``, the remaining bytes; a cut may fall inside a character, so they
    are binary. Texts are judged as UTF-8, as they came in; strings never cross
    documents but may repeat within one. Every copy goes, the first one too. A
    null text is empty. Copies of a row count as documents of their own.
    """
    spans = storage.saved(
        repeated_spans(docs, length).groupBy("key").agg(F.collect_set(F.struct("first", "end")).alias("spans")),
        "repeated_spans",
    )
    keyed = docs.select("doc_id", "text", _text_key().alias("key"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (
        keyed.join(spans, "key", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_cut, f"doc_id {doc_id}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
