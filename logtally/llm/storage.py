"""Intermediate tables in the shared folder, and joins that broadcast only small sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally import workspace

# Largest side to broadcast, in bytes of its saved files; in memory it may take some times as much.
BROADCAST_BYTES = 8 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: a lost executor costs a read of the files and not a
    rerun of what made them.
    """
    path = workspace.run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "inner") -> DataFrame:
    """Join with a saved table ``small``, broadcast only if its files are small.

    The planner's statistics of a saved table are the sizes of its files.
    Beyond the limit the planner picks a shuffle join, in which adaptive
    execution splits partitions of hot keys.
    """
    size = int(str(small._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return big.join(F.broadcast(small) if size <= BROADCAST_BYTES else small, on, how)


def literal_rows(spark: SparkSession, rows: list[Column]) -> DataFrame:
    """A table of literal structs, for rule lists that callers hold in code."""
    return spark.range(1).select(F.inline(F.array(*rows)))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return table(spark, folder, "documents")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
