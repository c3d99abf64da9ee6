"""Loading the service's tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` under the folder. Only the columns a
caller selects are read (Parquet column pruning), and filters on them reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.evaluation import computed_once

LOG_LINES = "log_lines"
LOG_FILES = "log_files"
FILE_DATES = "file_dates"
REPORT_PARAMS = "report_params"
COUNT_RUNS = "count_runs"
COUNT_LINES = "count_lines"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster when its scan yields too few partitions.

    Parsing log lines is CPU-bound regex work. A large table arrives in many
    file splits and is left alone; a small one stored as a single Parquet
    row group would be one task on one core, so its rows are dealt
    round-robin to as many partitions as the cluster has cores.

    The optimizer would push the parsing filters below the exchange, back
    into the single scan task, so ``line`` is pinned after the exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    spread_out = df.repartition(cores)
    return spread_out.withColumn("line", computed_once(F.col("line")))


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per text line read from a log file: line_id, file_id, line_no, line."""
    return load(spark, folder, LOG_LINES)


def log_lines_to_parse(spark: SparkSession, folder: str) -> DataFrame:
    """``log_lines`` for jobs that spend their time on parsing: a table of few splits is spread first."""
    return spread(log_lines(spark, folder))


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file found under the input directory."""
    return load(spark, folder, LOG_FILES)


def file_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each file's lines were written."""
    return load(spark, folder, FILE_DATES)


def report_params(spark: SparkSession, folder: str) -> DataFrame:
    """Named parameter sets (pattern, interval_seconds) reports can run with."""
    return load(spark, folder, REPORT_PARAMS)


def count_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier runs of a report's first stage and their status."""
    return load(spark, folder, COUNT_RUNS)


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of the count files those runs saved."""
    return load(spark, folder, COUNT_LINES)
