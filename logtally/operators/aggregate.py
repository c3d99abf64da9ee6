"""Aggregations and orderings the reports are built from.

All aggregations are hash aggregations with fixed-width buffers, so Spark
runs a partial step in every map task and shuffles only per-task partial
counts: a level or interval holding most of the rows costs no more than any
other. Orderings are global sorts (range exchange), used on aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_bucket_level(records: DataFrame) -> DataFrame:
    """Rows per (bucket, level): bucket, level, match_count."""
    return records.groupBy("bucket", "level").agg(F.count(F.lit(1)).alias("match_count"))


def count_by_bucket(records: DataFrame) -> DataFrame:
    """Rows per bucket: bucket, match_count."""
    return records.groupBy("bucket").agg(F.count(F.lit(1)).alias("match_count"))


def count_by_level(records: DataFrame) -> DataFrame:
    """Rows per level: level, message_count."""
    return records.groupBy("level").agg(F.count(F.lit(1)).alias("message_count"))


def max_length_by_level(records: DataFrame, length: str = "message_length") -> DataFrame:
    """Largest ``length`` per level: level, max_length."""
    return records.groupBy("level").agg(F.max(length).alias("max_length"))


def key_order(keys: list[str]) -> list[Column]:
    """Ascending byte order of text keys (DEBUG, ERROR, INFO, WARN for levels)."""
    return [F.col(k).asc() for k in keys]


def count_order(count: str = "match_count", tie_break: tuple[str, ...] = ("bucket",)) -> list[Column]:
    """Largest count first; ties broken by the given keys, ascending."""
    return [F.col(count).desc(), *[F.col(k).asc() for k in tie_break]]


def sort_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` in ascending byte order of ``keys``."""
    return df.orderBy(*key_order(keys))


def sort_by_count_desc(df: DataFrame, count: str = "match_count", tie_break: tuple[str, ...] = ("bucket",)) -> DataFrame:
    """``df`` with the largest count first, every row kept."""
    return df.orderBy(*count_order(count, tie_break))
