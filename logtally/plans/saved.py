"""Reports remade from saved first-stage counts, and housekeeping of those files.

``count_lines`` holds the text lines of the count files earlier runs saved and
``count_runs`` says what each run counted and whether it finished. The run
listing is small and joins to the lines by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.operators.joins import join_small
from logtally.sources import saved_counts as saved
from logtally.sources import sinks

SUCCEEDED = "succeeded"


def _parsed(count_lines: DataFrame, count_runs: DataFrame, how: str = "left") -> DataFrame:
    """Count lines with their run's kind, interval and status, and the parsed line."""
    runs = count_runs.select("run_id", "kind", "interval_seconds", "status")
    joined = join_small(count_lines, runs, "run_id", how)
    return joined.withColumn("c", saved.parse_count_line(F.col("line"), F.col("kind")))


def reload_saved_counts(count_lines: DataFrame, count_runs: DataFrame) -> DataFrame:
    """Saved count lines read back as typed rows, any run status, copies included.

    Columns: entry_id, run_id, kind, bucket, level (NULL for ERROR counts),
    match_count.
    """
    accepted = _parsed(count_lines, count_runs).where("c.accepted")
    return accepted.select(
        "entry_id", "run_id", "kind", "c.bucket", "c.level", F.col("c.match_count").alias("match_count")
    )


def saved_count_rejects(count_lines: DataFrame, count_runs: DataFrame) -> DataFrame:
    """Saved count lines that cannot be read back: entry_id, run_id, part_file, line."""
    rejected = _parsed(count_lines, count_runs).where(~F.col("c.accepted"))
    return rejected.select("entry_id", "run_id", "part_file", "line")


def _finished(count_lines: DataFrame, count_runs: DataFrame, kind: str) -> DataFrame:
    """Accepted lines of succeeded runs of one kind, with the run's interval."""
    runs = count_runs.where((F.col("kind") == kind) & (F.col("status") == SUCCEEDED))
    return _parsed(count_lines, runs, "inner").where("c.accepted")


def pattern_distribution_from_saved_counts(count_lines: DataFrame, count_runs: DataFrame) -> DataFrame:
    """Labelled by-level counts of finished runs, one row per accepted line, never summed.

    Columns: entry_id, run_id, interval_start, level, match_count, bucket.
    """
    rows = _finished(count_lines, count_runs, saved.BY_LEVEL)
    return rows.select(
        "entry_id",
        "run_id",
        clock.interval_label(F.col("c.bucket"), F.col("interval_seconds")).alias("interval_start"),
        "c.level",
        F.col("c.match_count").alias("match_count"),
        F.col("c.bucket").alias("bucket"),
    )


def error_intervals_from_saved_counts(count_lines: DataFrame, count_runs: DataFrame) -> DataFrame:
    """Labelled ERROR counts of finished runs, one row per accepted line, never summed.

    Columns: entry_id, run_id, match_count, interval_start, bucket. Rank order
    within a run is match_count descending, then bucket, then entry_id.
    """
    rows = _finished(count_lines, count_runs, saved.ERRORS)
    return rows.select(
        "entry_id",
        "run_id",
        F.col("c.match_count").alias("match_count"),
        clock.interval_label(F.col("c.bucket"), F.col("interval_seconds")).alias("interval_start"),
        F.col("c.bucket").alias("bucket"),
    )


def write_distribution_per_run(report: DataFrame, path: str) -> None:
    """Replace ``path`` with one report file per run (``run_id=...`` folders)."""
    sinks.write_reports_by(
        report, path, "run_id", ["interval_start", "level", "match_count"], ["interval_start", "level", "bucket"]
    )


def write_error_intervals_per_run(report: DataFrame, path: str) -> None:
    """Replace ``path`` with one rank-ordered report file per run."""
    order = [F.col("match_count").desc(), F.col("bucket").asc(), F.col("entry_id").asc()]
    sinks.write_reports_by(report, path, "run_id", ["match_count", "interval_start"], order)


def stale_saved_outputs(count_lines: DataFrame, count_runs: DataFrame) -> DataFrame:
    """Saved count files of runs that did not succeed: run_id, status, part_file, line_count.

    Counted per (run_id, part_file) first; the run status joins the counts.
    """
    per_file = count_lines.groupBy("run_id", "part_file").agg(F.count(F.lit(1)).alias("line_count"))
    unfinished = count_runs.where(F.col("status") != SUCCEEDED).select("run_id", "status")
    joined = join_small(per_file, unfinished, "run_id")
    return joined.select("run_id", "status", "part_file", "line_count")
