"""Exact search for the highest inner products, over vectors grouped by length.

Vectors of similar length form blocks. A first look at the longest vectors
gives every query a score that its results must reach. That score, divided by
the query's length and the greatest length in a block, is the cosine a vector
of the block needs. Above 1 the block is passed over. If it is high, the
query's largest coordinate narrows the block down; if low, the vectors' lengths
do. Products are computed for what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import storage

SCALE = 256
BLOCK_ROWS = 2048
QUERY_ROWS = 512
# Lengths in one bucket differ by this factor at most.
_LENGTH_STEP = 1.1
# Local cosine from which a coordinate narrows a block down better than lengths.
_HIGH_COSINE = 0.7


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null if any is missing or not finite."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(vectors: DataFrame, rows: int, by_length: bool, name: str) -> DataFrame:
    """Vectors packed into blocks of about ``rows``: size, bucket, block, length (the greatest), ids, values."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    bucket = F.floor(F.log(F.greatest(length, F.lit(1.0))) / float(np.log(_LENGTH_STEP))) if by_length else F.lit(0)
    placed = vectors.select("vec_id", "vector", F.size("vector").alias("size"), length.alias("length"), bucket.alias("bucket"))
    counts = placed.groupBy("size", "bucket").count()
    part = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / rows))
    members = F.col("members")
    return storage.saved(
        placed.join(counts, ["size", "bucket"])
        .groupBy("size", "bucket", part.alias("part"))
        .agg(F.max("length").alias("length"), F.collect_list(F.struct("vec_id", "vector")).alias("members"))
        .select(
            "size",
            "bucket",
            F.xxhash64("size", "bucket", "part").alias("block"),
            "length",
            members["vec_id"].alias("ids"),
            F.flatten(members["vector"]).alias("values"),
        ),
        name,
    )


def _candidates(values: np.ndarray, lengths: np.ndarray, query: np.ndarray, length: float, bar: float) -> np.ndarray:
    """Rows of a block that may reach ``bar`` with the query."""
    cosine = bar / max(length * lengths.max(), 1e-9)
    if cosine > 1 + 1e-9:
        return np.zeros(0, dtype=np.int64)
    if cosine < _HIGH_COSINE:
        return np.flatnonzero(lengths * length >= bar - 1e-6 * abs(bar))
    focus = int(np.argmax(np.abs(query)))
    share = query[focus] / length
    spread = np.sqrt(max(0.0, 1 - cosine**2)) * np.sqrt(max(0.0, 1 - share**2)) + 1e-6
    shares = values[:, focus] / np.maximum(lengths, 1e-9)
    return np.flatnonzero(np.abs(shares - cosine * share) <= spread + (1 - cosine) * abs(share))


def _best_of(k: int):
    """Per pair of a query block and a block, each query's ``k`` best rows of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = max(1, batch.column("size")[row].as_py())
                query_ids, ids, bars = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("query_ids", "ids", "bars")
                )
                queries, values = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("query_values", "values")
                )
                if not batch.column("size")[row].as_py():
                    queries, values = np.zeros(len(query_ids), np.int64), np.zeros(len(ids), np.int64)
                queries, values = queries.reshape(-1, size), values.reshape(-1, size)
                floats = values.astype(np.float64)
                lengths = np.sqrt((floats**2).sum(axis=1))
                query_lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
                # Doubles hold products exactly up to 2**53; beyond it whole numbers are slower but right.
                exact = query_lengths.max() * lengths.max() < 2**52
                table = floats if exact else values
                out = []
                for i, query in enumerate(queries):
                    near = _candidates(floats, lengths, query.astype(np.float64), query_lengths[i], bars[i])
                    near = near[ids[near] != query_ids[i]]
                    if not len(near):
                        continue
                    scores = (table[near] @ query.astype(table.dtype)).astype(np.int64)
                    if len(near) > k:
                        reach = np.partition(scores, len(near) - k)[len(near) - k]
                        near, scores = near[scores >= reach], scores[scores >= reach]
                    order = np.lexsort((ids[near], -scores))[:k]
                    out.append((np.full(len(order), query_ids[i]), ids[near][order], scores[order]))
                if out:
                    columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*out, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def _scored(pairs: DataFrame, k: int) -> DataFrame:
    ordered = pairs.select("size", "query_ids", "query_values", "bars", "ids", "values")
    return ordered.mapInArrow(_best_of(k), "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors of highest inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and vector (whole numbers). Equal scores go to the
    smaller vec_id. A query is never its own result, and finds only vectors
    with as many components as it has. Rows without an id or a vector take no
    part; of several rows with one id the least vector counts. Scores must fit
    64 bits.
    """

    def distinct(rows: DataFrame) -> DataFrame:
        sound = rows.where("vec_id is not null and vector is not null")
        return sound.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    blocks = _blocks(distinct(vectors), BLOCK_ROWS, True, "vector_blocks")
    asked = _blocks(distinct(queries), QUERY_ROWS, False, "query_blocks").select(
        "size", F.col("block").alias("query_block"), F.col("length").alias("query_length"),
        F.col("ids").alias("query_ids"), F.col("values").alias("query_values"),
    )
    # First look: the block of the longest vectors.
    longest = blocks.groupBy("size").agg(F.max_by("block", F.struct("length", "block")).alias("block"), F.max("bucket").alias("top"))
    ends = storage.saved(longest.join(blocks.drop("size", "bucket", "length"), "block").drop("block"), "longest_vectors")
    none = F.transform("query_ids", lambda _: F.lit(float("-inf")))
    seen = _scored(storage.joined(asked.withColumn("bars", none), ends.drop("top"), "size"), k)
    reached = seen.groupBy("query_id").agg(F.min("score").alias("bar"), F.count("*").alias("found"))
    bars = storage.saved(
        asked.select("query_block", F.posexplode("query_ids").alias("at", "query_id"))
        .join(reached.where(F.col("found") == k), "query_id", "left")
        .groupBy("query_block")
        .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce(F.col("bar").cast("double"), F.lit(float("-inf"))).alias("bar")))).alias("bars"))
        .withColumn("least", F.array_min("bars.bar"))
        .withColumn("bars", F.col("bars.bar")),
        "query_bars",
    )
    # Which buckets of lengths, and which of their blocks, each query block has to see; only then do the vectors travel.
    reach = F.col("least") / F.greatest("query_length", F.lit(1e-9))
    lowest = F.when(reach > 1, F.floor(F.log(reach) / float(np.log(_LENGTH_STEP))) - 1).otherwise(0)
    wanted = (
        asked.select("size", "query_block", "query_length")
        .join(bars.select("query_block", "least"), "query_block")
        .join(ends.select("size", "top"), "size")
        .where(lowest <= F.col("top"))
        .withColumn("bucket", F.explode(F.sequence(F.greatest(lowest, F.lit(0)), "top")))
        .join(blocks.select("size", "bucket", "block", "length"), ["size", "bucket"])
        .where("least <= query_length * length * (1 + 1e-9)")
        .select("query_block", "block")
    )
    pairs = (
        wanted.repartition("block", "query_block")
        .join(asked.drop("query_length").join(bars.drop("least"), "query_block"), "query_block")
        .join(blocks.select("block", "ids", "values"), "block")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return _scored(pairs, k).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
