"""From raw documents to sharded training data, in five stages.

Each stage takes the documents that the one before kept, and its result is
written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.llm import decontamination, mixing, near_documents, quality, sharding, storage
from logtally.llm.queries import SHARDS


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, storage.table(spark, folder, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_documents.first_of_groups(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontamination.clean_documents(docs, storage.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str, map_folder: str | None = None) -> DataFrame:
    """The documents with their shard, dealt by the slot map in ``map_folder`` if one is there."""
    return sharding.shard_documents(docs, SHARDS, map_folder)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str, map_folder: str | None = None) -> DataFrame:
    """All stages, applied to the documents of ``folder``; ``map_folder`` keeps the slot map between runs."""
    docs = storage.documents(spark, folder)
    for name, stage in STAGES:
        kept = {"map_folder": map_folder} if stage is assign_shards else {}
        docs = storage.saved(stage(spark, docs, folder, **kept), name.replace(" ", "_"))
    return docs
