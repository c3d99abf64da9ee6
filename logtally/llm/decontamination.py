"""Finding benchmark passages in a corpus with a positional inverted index.

The index is stored once and serves any number of benchmarks without the
texts: one entry per word of each document, with its position. Each block of
documents keeps its entries in the order of the words, so that building the
index moves no data between machines and equal words lie together.

Counts from the index say which words of each benchmark window are rarest.
Their posting lists are shifted by the word's place in its item, so the lists of
two words of one passage meet where the passage would begin. Where they do,
the lists of all the item's words are intersected in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import storage
from logtally.llm.words import plain_words

WINDOW = 10
# Posting lists that must meet before words are compared.
RAREST = 2
# How far the distance of two rare words may be from that in the item for a near match.
SLACK = 3


def word_keys(text: Column) -> Column:
    """The plain words of ``text`` as 64-bit keys, in order."""
    return F.transform(plain_words(text), lambda w: F.xxhash64(w))


def posting_lists(docs: DataFrame) -> DataFrame:
    """The index of a corpus: row, word (key), position, and doc_id and n_words once per document.

    A document's first entry has no word and carries the last two columns; null
    elsewhere. It is stored in the shared folder; write it to a folder of your
    own to keep it.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", word_keys(F.col("text")).alias("words"))
    entries = keyed.select(
        "row", "doc_id", F.size("words").alias("n_words"), F.posexplode(F.concat(F.array(F.lit(None).cast("long")), "words")).alias("at", "word")
    )
    own = F.col("word").isNull()
    return storage.saved(
        entries.select(
            "row",
            "word",
            F.when(~own, F.col("at") - 1).alias("position"),
            F.when(own, F.col("doc_id")).alias("doc_id"),
            F.when(own, F.col("n_words")).alias("n_words"),
        ).sortWithinPartitions("word"),
        "posting_lists",
    )


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items with words: item, item_id, words."""
    items = benchmark.select("item_id", word_keys(F.col("text")).alias("words")).where(F.size("words") > 0)
    return storage.saved(
        items.distinct().withColumn("item", F.xxhash64("item_id", "words")), "benchmark_items"
    )


def rare_places(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The places (item, place, word) of the rarest words of every window of every item."""
    placed = items.select("item", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    vocabulary = storage.saved(placed.select("word").distinct(), "benchmark_vocabulary")
    counts = storage.joined(index.select("word"), vocabulary, "word").groupBy("word").count()
    first = F.greatest(F.lit(0), F.col("place") - window + 1)
    last = F.greatest(F.lit(0), F.least(F.col("place"), F.col("length") - window))
    starts = placed.join(counts, "word").withColumn("start", F.explode(F.sequence(first, last)))
    rarity = Window.partitionBy("item", "start").orderBy("count", "place")
    return (
        starts.withColumn("rank", F.row_number().over(rarity))
        .where(F.col("rank") <= RAREST)
        .select("item", "place", "word")
        .distinct()
    )


def alignments(index: DataFrame, items: DataFrame, window: int, slack: int) -> DataFrame:
    """Where posting lists of an item's rare words meet: row, item, shift.

    ``shift`` is the position in the document at which the item would begin.
    Two words also meet if their shifts differ by up to ``slack``; the later
    shift is given then. Items of one word need one list only.
    """
    places = storage.saved(rare_places(index, items, window), "benchmark_rare_places")
    shifted = storage.joined(index.select("row", "word", "position"), places, "word").select(
        "row", "item", "place", (F.col("position") - F.col("place")).alias("shift")
    )
    near = F.lit(False)
    if slack:
        shifted = shifted.repartition("row", "item")  # serves the sums and the window
        before = Window.partitionBy("row", "item").orderBy("shift").rangeBetween(-slack, -1)
        # Neither one word of the document nor one of the item makes a pair with itself.
        near = F.exists(
            F.collect_list(F.struct("shift", "place")).over(before),
            lambda b: (b["place"] != F.col("place")) & (b["shift"] + b["place"] != F.col("shift") + F.col("place")),
        )
    met = (
        shifted.groupBy("row", "item", "shift")
        .agg(F.count("*").alias("count"), F.min("place").alias("place"))
        .withColumn("near", near)
    )
    needed = items.select("item", F.least(F.size("words"), F.lit(RAREST)).alias("needed"))
    return storage.joined(met, needed, "item").where("near or count >= needed").select("row", "item", "shift")


def whole_windows(index: DataFrame, items: DataFrame, met: DataFrame, window: int) -> DataFrame:
    """The runs of an item's words that stand in a document and hold a window: row, item_id, first, end.

    ``met`` has the alignments to look at. An item of fewer words must stand there whole.
    """
    rows = storage.saved(met.select("row").distinct(), "benchmark_rows")
    standing = storage.joined(index.select("row", "word", "position"), rows, "row", "left_semi")
    placed = items.select("item", "item_id", F.least(F.size("words"), F.lit(window)).alias("least"), F.posexplode("words").alias("place", "word"))
    expected = met.join(placed, "item").withColumn("position", F.col("shift") + F.col("place"))
    in_order = Window.partitionBy("row", "item", "shift").orderBy("place")
    runs = (
        expected.join(standing, ["row", "word", "position"])
        .withColumn("run", F.col("place") - F.row_number().over(in_order))
        .groupBy("row", "item", "shift", "run")
        .agg(F.min("position").alias("first"), (F.max("position") + 1).alias("end"), F.first("least").alias("least"), F.first("item_id").alias("item_id"))
    )
    return runs.where(F.col("end") - F.col("first") >= F.col("least")).select("row", "item_id", "first", "end")


def passages(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Per document of a stored index the benchmark items it repeats; results as of ``contamination``."""
    items = benchmark_items(benchmark)
    met = storage.saved(alignments(index, items, window, slack), "benchmark_alignments")
    earlier = Window.partitionBy("row").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("first", F.coalesce(F.max("end").over(earlier), "first"))
    windows = whole_windows(index, items, met, window).withColumn("fresh", F.greatest(F.lit(0), F.col("end") - covered))
    touched = storage.joined(met, items.select("item", "item_id"), "item").select("row", "item_id").distinct()
    listed = F.array_sort(F.collect_set(F.when(F.col("fresh").isNotNull(), F.col("item_id").cast("string"))))
    hits = storage.saved(
        windows.select("row", "item_id", "fresh")
        .unionByName(touched, allowMissingColumns=True)
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"), listed.alias("items"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("met"))
        .select("row", "n_hit", "items", F.array_except("met", "items").alias("near_items")),
        "benchmark_hits",
    )
    none = F.array().cast("array<string>")
    return storage.joined(index.where("word is null").select("row", "doc_id", "n_words"), hits, "row", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Per document the benchmark items it repeats.

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter one. Returns doc_id, n_words, n_hit (words inside windows that
    occur), items (ids of the items with occurring windows, as sorted strings)
    and near_items: further items of which two rare words stand as far apart as
    in the item, give or take ``slack`` words, without a whole window. Null texts
    and items have no words. Words of an item without an id are hit, but the item is not listed.
    Repeated rows each get their own result.
    """
    return passages(posting_lists(docs), benchmark, window, slack)


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any word in a window of the benchmark, with all their columns."""
    text = F.xxhash64("text")
    found = contamination(docs.select(text.alias("doc_id"), "text"), benchmark, window, slack=0)
    hit = storage.saved(found.where("n_hit > 0").select(F.col("doc_id").alias("key")).distinct(), "benchmark_texts")
    packed = docs.select(text.alias("key"), F.struct("*").alias("row"))
    return storage.joined(packed, hit, "key", "left_anti").select("row.*")
