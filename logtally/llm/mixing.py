"""Mixing sources to target weights.

Each source gets a share of the mix by its weight, but never more than a few
times what it holds. Its documents are ordered by a hash-random key, cut into
key ranges, and summed up over the ranges, which gives every document the
number of words before it in its source. A document is taken once per full
epoch, and once more, whole or in part, if it starts before the source's
remaining budget ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import storage
from logtally.llm.words import spaced_word_count

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
# Key ranges per source: the top bits of the key.
_RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """The words each source gives to a mix as large as all sources together.

    ``sizes`` has one row per source: source (null allowed) and source_size.
    Sources take the repeating ``weights`` in the order of their code points,
    null last. Targets are shares by weight, cut at ``max_epochs`` times the
    source's size, with the excess shared again among the others. That is the
    level L at which min(max_epochs * size, weight * L) adds up to all words:
    with sources ordered by the level that fills them, L is the highest of the
    levels left after filling the first 0, 1, 2, ... of them.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(
        F.lit([float(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1
    )
    weighed = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_epochs))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return level.select("source", "source_size", target.alias("target"))


def mixed(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    content: Column | None = None,
) -> DataFrame:
    """``docs`` with size, source_size, target and taken: the words the mix takes of each.

    ``docs`` needs doc_id and source, either of which may be null; input
    columns named like the new ones are replaced. A document of no words gives
    none. The same input and ``seed`` always give the same mix; repeated rows
    count as documents of their own. An empty table gives an empty one.
    ``content``, a hash of the document, tells those without an id apart.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.lit(None) if content is None else content))
    new = ["size", "source_size", "target", "taken"]
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c not in new]).alias("row"),
        "source",
        size.alias("size"),
        key.alias("_key"),
        F.shiftrightunsigned(key, 64 - _RANGE_BITS).alias("_range"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source"),
    )
    ranges = storage.saved(
        rows.groupBy("_source", "_range").agg(F.first("source").alias("source"), F.sum("size").alias("words")),
        "mix_ranges",
    )
    totals = ranges.groupBy("_source").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(totals.select("source", "source_size"), weights, max_epochs).select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source"),
        "source_size",
        "target",
    )
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "_source", "_range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_start")
    ).join(targets, "_source")

    in_range = Window.partitionBy("_source", "_range").orderBy("_key", "row.doc_id", "size")
    before = F.col("_start") + F.coalesce(
        F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return (
        rows.drop("source")
        .join(starts, ["_source", "_range"])
        .withColumn("taken", (epochs * F.col("size") + last).cast("long"))
        .select("row.*", *new)
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents of the mix, whole, each as often as it is taken.

    A document cut by its source's budget is kept whole if at least half of it
    is taken. Columns are those of ``docs``; documents of no words go.
    """
    packed = docs.select("doc_id", "source", F.struct("*").alias("_document"))
    taken = mixed(packed, spaced_word_count(F.col("_document.text")), weights, max_epochs, content=F.xxhash64("_document.text")).where("size > 0")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    repeated = taken.withColumn("_copies", copies).where("_copies > 0")
    return repeated.select("_document", F.explode(F.sequence(F.lit(1), "_copies"))).select("_document.*")
