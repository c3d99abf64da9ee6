"""The distribution report on a directory of log text, with an account of every matching record per file.

Text files have no line ids, so each line read counts. The text is read once:
lines are reduced to counts per file, interval and level, and only lines with
an unreadable time are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions import grammar as g
from logtally.functions.evaluation import computed_once
from logtally.plans import reports
from logtally.sources import sinks


def line_account(
    lines: DataFrame, pattern: str = g.DEFAULT_PATTERN, interval_seconds: int = reports.DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """Lines per path, level, bucket and bad_line: line_count.

    A matching record has a level, and either a bucket or, if its time cannot
    be read, itself as ``bad_line``. All other lines have none of the three.
    """
    line = F.col("line")
    possible = line.contains(" [") & line.contains("- ")
    level = F.when(possible, F.nullif(g.group(line, g.TIMED_LINE, 2), F.lit("")))
    matches = F.col("timed_level").isNotNull() & g.contains_pattern(g.message_group(line, g.TIMED_LINE, 3), pattern)
    ms = F.when(F.col("level").isNotNull(), clock.ms_of_day(g.group(line, g.TIMED_LINE, 1)))
    read = (
        lines.select("path", "line", computed_once(level).alias("timed_level"))
        .withColumn("level", computed_once(F.when(matches, F.col("timed_level"))))
        .withColumn("ms_of_day", computed_once(ms))
    )
    return read.groupBy(
        "path",
        "level",
        clock.bucket_of(F.col("ms_of_day"), interval_seconds).alias("bucket"),
        F.when(F.col("level").isNotNull() & F.col("ms_of_day").isNull(), line).alias("bad_line"),
    ).agg(F.count("*").alias("line_count"))


def report_directory(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    work_dir: str,
    pattern: str = g.DEFAULT_PATTERN,
    interval_seconds: int = reports.DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Write ``out_dir/report.tsv`` and return path, line_count, counted_records and quarantined_records.

    ``lines`` has path and line, as ``scan.read_text_logs`` and
    ``scan.read_log_pieces`` return them. The report replaces an earlier one only once it
    is complete. Records with unreadable times go to ``work_dir/quarantine``: path,
    level, line, and line_count, how often the file holds that line.
    """
    line_account(lines, pattern, interval_seconds).write.parquet(f"{work_dir}/account")
    account = spark.read.parquet(f"{work_dir}/account")
    bad = account.where(F.col("bad_line").isNotNull())
    bad.select("path", "level", F.col("bad_line").alias("line"), "line_count").write.parquet(f"{work_dir}/quarantine")
    counts = account.where(F.col("bucket").isNotNull()).groupBy("bucket", "level").agg(F.sum("line_count").alias("match_count"))
    reports.write_distribution(reports.label_bucket_levels(counts, interval_seconds), out_dir)

    def lines_with(column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(column).isNotNull(), F.col("line_count"))), F.lit(0))

    return account.groupBy("path").agg(
        F.sum("line_count").alias("line_count"),
        lines_with("bucket").alias("counted_records"),
        lines_with("bad_line").alias("quarantined_records"),
    )
