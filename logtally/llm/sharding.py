"""Dealing documents to shards through fixed virtual slots.

Every record hashes to one of ``SLOTS`` virtual slots, which never change. A
small versioned map says which shard holds each slot. A new map is balanced by
the bytes of the slots; later ones are made by editing: as few slots as needed
move, so little data is copied when shards are added or grow unevenly.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally import workspace
from logtally.llm import storage

SLOTS = 4096
# Bytes a record takes besides its text.
RECORD_BYTES = 8
# Difference between shards, as a share of their mean, at which slots stay put.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot; ``shards[slot]`` is the shard's number."""

    version: int
    n_shards: int
    shards: tuple[int, ...]


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a record; a null text has none besides the fixed part."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def virtual_slot(doc_id: Column, text: Column) -> Column:
    """The slot of a record, from its id; a record without an id goes by its text."""
    key = F.coalesce(doc_id.cast("string"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).cast("string"))
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame, slot: str, size: str) -> dict[int, tuple[int, int]]:
    """Bytes and rows per slot, at most ``SLOTS`` entries whatever the corpus holds."""
    sums = records.groupBy(slot).agg(F.sum(size), F.count(F.lit(1))).collect()
    return {row[0]: (row[1], row[2]) for row in sums}


def new_map(slot_bytes: dict[int, int], n_shards: int) -> SlotMap:
    """Slots dealt by size, the largest first, each to the shard that has least so far."""
    heap = [(0, 0, shard) for shard in range(n_shards)]
    shards = [0] * SLOTS
    for slot in sorted(range(SLOTS), key=lambda s: (-slot_bytes.get(s, 0), s)):
        held, count, shard = heapq.heappop(heap)
        shards[slot] = shard
        heapq.heappush(heap, (held + slot_bytes.get(slot, 0), count + 1, shard))
    return SlotMap(1, n_shards, tuple(shards))


def rebalanced(current: SlotMap, slot_bytes: dict[int, int], n_shards: int | None = None) -> SlotMap:
    """The next version of ``current``: slots move from the fullest to the emptiest shard.

    Moves end when those two are within ``TOLERANCE`` of the mean shard, so a map
    that is balanced stays as it is. ``n_shards`` may exceed the current number; new
    shards start empty. Shards are never taken away.
    """
    n_shards = max(n_shards or 0, current.n_shards)
    shards, slots, held = list(current.shards), defaultdict(list), [0] * n_shards
    for slot, shard in enumerate(shards):
        slots[shard].append(slot)
        held[shard] += slot_bytes.get(slot, 0)
    while True:
        full, empty = max(range(n_shards), key=lambda s: held[s]), min(range(n_shards), key=lambda s: held[s])
        gap = held[full] - held[empty]
        fitting = [s for s in slots[full] if 0 < slot_bytes.get(s, 0) < gap > TOLERANCE * sum(held) / n_shards]
        if not fitting:
            return SlotMap(current.version + 1, n_shards, tuple(shards))
        moved = min(fitting, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        slots[full].remove(moved)
        slots[empty].append(moved)
        shards[moved] = empty
        held[full] -= slot_bytes[moved]
        held[empty] += slot_bytes[moved]


def store_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Write a version of the map below ``folder``; a version is written once and never changed."""
    rows = F.posexplode(_listed(slot_map.shards)).alias("slot", "shard")
    spark.range(1).select(F.lit(slot_map.n_shards).alias("n_shards"), rows).coalesce(1).write.parquet(
        f"{folder}/version={slot_map.version}"
    )


def stored_map(spark: SparkSession, folder: str, version: int) -> SlotMap:
    """Read a version of the map back."""
    rows = spark.read.parquet(f"{folder}/version={version}").orderBy("slot").collect()
    return SlotMap(version, rows[0]["n_shards"], tuple(row["shard"] for row in rows))


def latest_version(spark: SparkSession, folder: str) -> int:
    """The number of the latest map below ``folder``, 0 if there is none."""
    try:
        versions = spark.read.parquet(folder)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return 0
    return versions.agg(F.max("version")).first()[0]


def free_version(spark: SparkSession, folder: str) -> int:
    """The first number above all version folders below ``folder``, with a map in them or not.

    A job that was stopped while writing a map may have left a folder without one.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return max((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), default=0) + 1


def next_map(spark: SparkSession, slot_bytes: dict[int, int], n_shards: int, folder: str | None) -> SlotMap:
    """The map for slots of these sizes, stored below ``folder``.

    The latest map there is rebalanced; without one, or without a folder, a new map is made.
    """
    folder = folder or workspace.run_folder(spark, "slot_map")
    version = latest_version(spark, folder)
    if version:
        current = stored_map(spark, folder, version)
        if current.n_shards > n_shards:
            raise ValueError(f"the map in {folder} has {current.n_shards} shards; they can't be reduced to {n_shards}")
        slot_map = rebalanced(current, slot_bytes, n_shards)
    else:
        slot_map = new_map(slot_bytes, n_shards)
    slot_map = replace(slot_map, version=free_version(spark, folder))
    store_map(spark, slot_map, folder)
    return slot_map


def _listed(values: Sequence[int]) -> Column:
    """A constant array, parsed from one text: quicker to plan than thousands of literals."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def shard_of(slot: Column, slot_map: SlotMap) -> Column:
    """The shard that ``slot_map`` gives a slot."""
    return F.element_at(_listed(slot_map.shards), slot + 1).cast("int")


def shard_documents(docs: DataFrame, n_shards: int, map_folder: str | None = None) -> DataFrame:
    """``docs`` with the column ``shard``, from 0 to ``n_shards`` - 1, shards near equal in bytes.

    An input column named ``shard`` is replaced. An empty table stays empty.
    Repeated rows go to one shard. With a ``map_folder`` kept between runs, few
    documents change their shard when the corpus grows.
    """
    slot = virtual_slot(F.col("doc_id"), F.col("text"))
    sized = docs.select(slot.alias("slot"), record_bytes(F.col("text")).alias("size"))
    sizes = slot_sizes(sized, "slot", "size")
    slot_map = next_map(docs.sparkSession, {slot: size for slot, (size, _) in sizes.items()}, n_shards, map_folder)
    return docs.withColumn("shard", shard_of(slot, slot_map))


def shard_places(docs: DataFrame, n_shards: int, map_folder: str | None = None) -> DataFrame:
    """Per document its shard and its place there, counted from 0 without gaps.

    Returns doc_id, size, text_crc32, shard, place, virtual_slot. A null text
    has the checksum of an empty one. Places follow the order of virtual slots
    and, inside one, of ids, so numbering needs no task to see a whole shard.
    ``map_folder`` is as in ``shard_documents``.
    """
    text = F.col("text")
    records = storage.saved(
        docs.select(
            "doc_id",
            record_bytes(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            virtual_slot(F.col("doc_id"), text).alias("virtual_slot"),
        ),
        "shard_records",
    )
    sizes = slot_sizes(records, "virtual_slot", "size")
    slot_map = next_map(docs.sparkSession, {slot: size for slot, (size, _) in sizes.items()}, n_shards, map_folder)
    before, rows = [], [0] * n_shards
    for slot, shard in enumerate(slot_map.shards):
        before.append(rows[shard])
        rows[shard] += sizes.get(slot, (0, 0))[1]
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    place = F.element_at(_listed(before), F.col("virtual_slot") + 1) + within - 1
    return records.select(
        "doc_id",
        "size",
        "text_crc32",
        shard_of(F.col("virtual_slot"), slot_map).alias("shard"),
        place.alias("place"),
        "virtual_slot",
    )
