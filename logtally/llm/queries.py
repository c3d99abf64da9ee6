"""Corpus jobs over a folder of tables: each runs one operator on a whole table.

They return compact results, one row per document, page or match, with counts
and checksums in place of texts; the operators return the texts and lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import (
    decontamination,
    licenses,
    mixing,
    near_documents,
    near_lines,
    prefix_trie,
    products,
    quality,
    repeated_spans,
    sharding,
    signatures,
    storage,
    url_rules,
    whitening,
)
from logtally.llm.words import spaced_word_count

SHARDS = 24


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many of its words repeat benchmark passages, and of how many items."""
    found = decontamination.contamination(
        storage.documents(spark, folder), storage.table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page whether its address is allowed or blocked, and by which rule."""
    return url_rules.judged(storage.table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str, map_folder: str | None = None) -> DataFrame:
    """Per document its shard out of 24 of near equal bytes, and its place in the shard.

    Runs with the same ``map_folder`` keep most documents in their shards.
    """
    places = sharding.shard_places(storage.documents(spark, folder), SHARDS, map_folder)
    return places.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the licenses it mentions and where the plain phrases for them stand."""
    found = licenses.license_mentions(storage.documents(spark, folder))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many of its words a mix of all sources by weight takes."""
    docs = storage.documents(spark, folder)
    sizes = docs.select("doc_id", "source", spaced_word_count(F.col("text")).alias("size"))
    return mixing.mixed(storage.saved(sizes, "document_sizes"), F.col("size")).drop("source")


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the bytes lost to repeated strings of 200 bytes, and a checksum of the rest."""
    cut = repeated_spans.without_repeats(storage.documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document a quality score, by a model that learned from two thirds of the labels."""
    docs = storage.documents(spark, folder)
    model = quality.trained(docs, quality.quality_labels(storage.table(spark, folder, "labels")))
    rows = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "text")
    return quality.scored(rows, "text", model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding the five others of highest inner product."""
    table = storage.table(spark, folder, "embeddings")
    vectors = storage.saved(
        table.select("vec_id", products.whole_numbers(F.col("embedding")).alias("vector")), "whole_vectors"
    )
    return products.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the group of near duplicates it belongs to, named by its least id."""
    return near_documents.near_groups(storage.documents(spark, folder))


def near_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many lines nearly repeat earlier ones, and a checksum of the rest."""
    kept = near_lines.without_near_lines(storage.documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per shared start of conversations its size, what sharing it saves, and a checksum of those that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    digests = storage.saved(prefix_trie.end_digests(ends), "end_digests")
    return storage.joined(nodes, digests, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding its coordinates on the 16 main components, each of variance one.

    ``deviation`` is null where it exceeds 64 bits.
    """
    table = storage.table(spark, folder, "embeddings")
    whole = products.whole_numbers(F.col("embedding"), 64)
    vectors = table.select("vec_id", F.transform(whole, lambda x: x + 1_000_000).alias("vector"))
    return whitening.whitened(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))


def near_duplicates_by_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its group of near duplicates, and whether it is the one of the group to keep."""
    groups = signatures.near_groups(storage.documents(spark, folder))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
