"""All four reports for one parameter set from a single scan of the logs.

Each line is parsed once by the three grammars and counted by interval and by
the levels they read. This hash aggregation (partial step before the shuffle)
is bounded by intervals times levels, and every report's rows are made from its
result. They are saved once as a lineage cut, and the four report files are cut
from the saved rows.

The distribution and error reports set aside records with unreadable times
rather than failing, so one bad line does not stop the bundle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions import grammar as g
from logtally.functions.evaluation import computed_once
from logtally.functions.text import utf16_length
from logtally.plans import reports
from logtally.plans.params import ParamSet

DISTRIBUTION = "pattern_distribution_skip_bad_times"
ERRORS = "error_intervals_skip_bad_times"
LEVELS = "level_counts"
LONGEST = "longest_match_by_level"
REPORTS = (DISTRIBUTION, ERRORS, LEVELS, LONGEST)


def _key(report: str, bucket, level, length=None) -> F.Column:
    return F.struct(
        F.lit(report).alias("report"),
        (bucket if bucket is not None else F.lit(None)).cast("long").alias("bucket"),
        (level if level is not None else F.lit(None)).cast("string").alias("level"),
        (length if length is not None else F.lit(None)).cast("long").alias("length"),
    )


def _readings(lines: DataFrame) -> DataFrame:
    """Messages with what stands before them: message, clock, and the levels lv, tm and er.

    These are the levels that the level-only, timed and error grammars read, null
    where a grammar doesn't read this message. Only on a line with a line
    terminator inside can the grammars find different messages; on any other, the
    time text starts the line, so the clock is read from the line itself.
    """
    line = F.col("line")
    # No grammar parses a line without "- ", as blank and trace lines are.
    # Every line the timed or error grammar parses is parsed by the level-only
    # grammar too, so this filter loses no report row.
    levels = lines.where(line.contains("- ")).select("line", computed_once(g.group(line, g.LEVEL_LINE, 1)).alias("lv"))
    none = F.lit(None).cast("string")
    timed, error = (F.nullif(g.group(line, x, 2), F.lit("")) for x in (g.TIMED_LINE, g.ERROR_LINE))
    error = F.when(line.contains("ERROR"), error)

    def reading(message: Column, time: Column, lv: Column, tm: Column, er: Column) -> Column:
        return F.struct(message.alias("message"), time.alias("time"), lv.alias("lv"), tm.alias("tm"), er.alias("er"))

    apart = F.array(
        reading(g.group(line, g.LEVEL_LINE, 2), none, F.col("lv"), none, none),
        reading(g.group(line, g.TIMED_LINE, 3), g.group(line, g.TIMED_LINE, 1), none, timed, none),
        reading(g.group(line, g.ERROR_LINE, 3), g.group(line, g.ERROR_LINE, 1), none, none, error),
    )
    as_one = F.array(reading(F.substring_index(line, "- ", -1), line, F.col("lv"), timed, error))
    found = levels.where("lv <> ''").select(F.inline(F.when(g.has_line_terminator(line), apart).otherwise(as_one)))
    clocked = found.withColumn("clock", computed_once(clock.clock_text(F.col("time"))))
    return clocked.select("message", computed_once(clock.ms_of_clock(F.col("clock"))).alias("ms"), "lv", "tm", "er")


def _pattern_counts(lines: DataFrame, steps: dict[str, int]) -> DataFrame:
    """Readings counted per pattern they contain and interval of its length in ``steps``.

    Columns: pattern (its place in ``steps``, or -1 for all readings), interval,
    lv, tm, er, readings and longest.
    """
    readings = _readings(lines).withColumn("length", utf16_length(F.col("message")))
    patterns = [F.when(g.contains_pattern(F.col("message"), p), F.lit(i)) for i, p in enumerate(steps)]
    matched = readings.select("ms", "lv", "tm", "er", "length", F.explode(F.array(F.lit(-1), *patterns)).alias("pattern"))
    step = F.element_at(F.array(*[F.lit(1000 * n) for n in steps.values()]), F.col("pattern") + 1)
    searched = F.col("pattern") >= 0
    return (
        matched.where("pattern is not null")
        .groupBy(
            "pattern",
            F.when(searched, clock.floor_div(F.col("ms"), step)).alias("interval"),
            "lv",
            *[F.when(searched, F.col(c)).alias(c) for c in ("tm", "er")],
        )
        .agg(F.count(F.lit(1)).alias("readings"), F.max("length").alias("longest"))
    )


def batch_rows(lines: DataFrame, sets: list[ParamSet]) -> DataFrame:
    """Rows of all four reports for several parameter sets: param_id, report, bucket, level, match_count, max_length.

    Each line is parsed once and searched once for each different pattern. Sets
    that share a pattern share its counts, taken in intervals that theirs are made of.
    """
    steps: dict[str, int] = {}
    for s in sets:
        steps[s.pattern] = math.gcd(steps.get(s.pattern, 0), clock.check_interval(s.interval_seconds))
    places = {p: i for i, p in enumerate(steps)}

    def users(pattern: str | None) -> Column:
        found = [(s.param_id, s.interval_seconds // steps[s.pattern]) for s in sets if pattern in (None, s.pattern)]
        return F.array(*[F.struct(F.lit(i).cast("long").alias("param_id"), F.lit(n).cast("long").alias("n")) for i, n in found])

    by_pattern = F.array(users(None), *[users(p) for p in places])
    counts = _pattern_counts(lines, steps).select("*", F.inline(F.element_at(by_pattern, F.col("pattern") + 2)))
    bucket = clock.floor_div(F.col("interval"), F.col("n"))
    keys = F.array(
        F.when((F.col("pattern") < 0) & F.col("lv").isNotNull(), _key(LEVELS, None, F.col("lv"))),
        F.when((F.col("pattern") >= 0) & F.col("lv").isNotNull(), _key(LONGEST, None, F.col("lv"), F.col("longest"))),
        F.when(F.col("tm").isNotNull() & bucket.isNotNull(), _key(DISTRIBUTION, bucket, F.col("tm"))),
        F.when(F.col("er").isNotNull() & bucket.isNotNull(), _key(ERRORS, bucket, None)),
    )
    exploded = counts.select("param_id", "readings", F.explode(keys).alias("k")).where("k is not null")
    return exploded.groupBy("param_id", "k.report", "k.bucket", "k.level").agg(
        F.sum("readings").alias("match_count"), F.max("k.length").alias("max_length")
    )


def bundle_rows(lines: DataFrame, pattern: str, interval_seconds: int) -> DataFrame:
    """Rows of all four reports: report, bucket, level, match_count, max_length."""
    return batch_rows(lines, [ParamSet(0, "", pattern, interval_seconds)]).drop("param_id")


def split_reports(rows: DataFrame, interval_seconds: int) -> dict[str, DataFrame]:
    """The four reports, in their own columns, cut from ``bundle_rows`` output."""

    def of(name: str) -> DataFrame:
        return rows.where(F.col("report") == name)

    distribution = reports.label_bucket_levels(of(DISTRIBUTION).select("bucket", "level", "match_count"), interval_seconds)
    errors = reports.label_error_buckets(of(ERRORS).select("bucket", "match_count"), interval_seconds)
    levels = of(LEVELS).select("level", F.col("match_count").alias("message_count"))
    longest = of(LONGEST).select("level", "max_length")
    return {DISTRIBUTION: distribution, ERRORS: errors, LEVELS: levels, LONGEST: longest}


def run_report_bundle(
    spark: SparkSession, lines: DataFrame, params: ParamSet, out_dir: str, work_dir: str
) -> DataFrame:
    """Write the four reports under ``out_dir/<report>`` and return (report, row_count).

    Each report file is replaced in one step, so a rerun after a stop rewrites
    all four with the same content. ``work_dir`` receives the aggregated rows.
    """
    rows = bundle_rows(lines, params.pattern, params.interval_seconds)
    rows.write.mode("overwrite").parquet(work_dir)
    saved_rows = spark.read.parquet(work_dir)
    parts = split_reports(saved_rows, params.interval_seconds)
    reports.write_distribution(parts[DISTRIBUTION], f"{out_dir}/{DISTRIBUTION}")
    reports.write_error_intervals(parts[ERRORS], f"{out_dir}/{ERRORS}")
    reports.write_level_counts(parts[LEVELS], f"{out_dir}/{LEVELS}")
    reports.write_longest_match(parts[LONGEST], f"{out_dir}/{LONGEST}")
    names = spark.createDataFrame([(r,) for r in REPORTS], "report string")
    counts = saved_rows.groupBy("report").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, "report", "left").select(
        "report", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )
