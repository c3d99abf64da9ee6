"""Sweeps: the distribution report's counting over many parameters in one scan.

Running one report per candidate would scan the logs once per candidate.
Instead each record is scanned once and turned into one small key row per
candidate that applies to it, and all candidates aggregate together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions import grammar as g
from logtally.operators import buckets, parse
from logtally.plans import reports
from logtally.plans.params import ParamSet

SWEEP_INTERVALS = (1, 2, 5, 10, 60, 300, 3600)
# Patterns evaluated per scan; more parameter sets take further scans.
PATTERNS_PER_SCAN = 32


def interval_sweep(
    lines: DataFrame,
    pattern: str = g.DEFAULT_PATTERN,
    intervals: tuple[int, ...] = SWEEP_INTERVALS,
) -> DataFrame:
    """Per interval length: report_rows, max_count and total_count of the distribution report.

    Records are first counted per (whole second, level), which every whole
    interval length coarsens exactly; only those counts are expanded to the
    candidate lengths. Columns: interval_seconds, report_rows, max_count,
    total_count.
    """
    for n in intervals:
        clock.check_interval(n)
    keyed = buckets.with_bucket(
        reports.matching_timed_records(lines, pattern).select("time_text", "level"), 1, buckets.SKIP
    )
    per_second = keyed.groupBy(F.col("bucket").alias("second"), "level").agg(F.count(F.lit(1)).alias("n"))
    expanded = per_second.select(
        F.explode(F.array(*[F.lit(n) for n in intervals])).alias("interval_seconds"), "second", "level", "n"
    )
    bucket = clock.floor_div(F.col("second"), F.col("interval_seconds"))
    rows = expanded.groupBy("interval_seconds", bucket.alias("bucket"), "level").agg(
        F.sum("n").alias("match_count")
    )
    return rows.groupBy("interval_seconds").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.max("match_count").cast("long").alias("max_count"),
        F.sum("match_count").cast("long").alias("total_count"),
    ).select(F.col("interval_seconds").cast("long").alias("interval_seconds"), "report_rows", "max_count", "total_count")


def _sweep_chunk(records: DataFrame, sets: list[ParamSet]) -> DataFrame:
    """(param_id, bucket, level, n) counts for one group of parameter sets."""
    ms = F.col("ms_of_day")
    hits = [
        F.when(
            g.contains_pattern(F.col("message"), p.pattern),
            F.struct(
                F.lit(p.param_id).cast("long").alias("param_id"),
                clock.bucket_of(ms, p.interval_seconds).alias("bucket"),
            ),
        )
        for p in sets
    ]
    found = records.select("level", F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h"))
    return found.groupBy("h.param_id", "h.bucket", "level").agg(F.count(F.lit(1)).alias("n"))


def pattern_sweep(lines: DataFrame, sets: list[ParamSet]) -> DataFrame:
    """Per valid parameter set: match_lines, bucket_level_rows and bad_times.

    A record yields a key row only for the sets whose pattern it matches, so
    the expansion is bounded by actual matches. Columns: param_id,
    match_lines, bucket_level_rows, bad_times.
    """
    records = buckets.with_time_of_day(parse.parse_timed_logs(lines.select("line")).select("time_text", "level", "message"))
    spark = lines.sparkSession
    wanted = spark.createDataFrame([(p.param_id,) for p in sets], "param_id bigint")
    chunks = [sets[i : i + PATTERNS_PER_SCAN] for i in range(0, len(sets), PATTERNS_PER_SCAN)]
    counts = spark.createDataFrame([], "param_id bigint, bucket bigint, level string, n bigint")
    for chunk in chunks:
        counts = counts.unionByName(_sweep_chunk(records, chunk))
    readable = F.col("bucket").isNotNull()
    summary = counts.groupBy("param_id").agg(
        F.sum(F.when(readable, F.col("n"))).alias("match_lines"),
        F.count_if(readable).alias("bucket_level_rows"),
        F.sum(F.when(~readable, F.col("n"))).alias("bad_times"),
    )
    zero = F.lit(0).cast("long")
    return wanted.join(summary, "param_id", "left").select(
        "param_id",
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in ("match_lines", "bucket_level_rows", "bad_times")],
    )
