"""Profiles of the log collection: per level, per file, per host, per day, per interval.

Each is one scan and one hash aggregation with a partial step before the
shuffle. Joins to the file listing happen after aggregation where the
grouping allows, so only per-file counts meet the listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions import grammar as g
from logtally.functions.text import occurrences, utf16_length
from logtally.operators import buckets, parse
from logtally.operators.joins import join_small
from logtally.plans import reports

QUANTILES = (0.5, 0.9, 0.99)
# Rank error of the quantile sketch is about records / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _count() -> F.Column:
    return F.count(F.lit(1))


def match_rate_by_level(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Per level: message_count, match_count and match_share of messages holding the pattern."""
    records = parse.parse_level_logs(lines.select("line")).select(
        "level", g.contains_pattern(F.col("message"), pattern).alias("matches")
    )
    counts = records.groupBy("level").agg(
        _count().alias("message_count"), F.count_if("matches").alias("match_count")
    )
    return counts.withColumn("match_share", F.col("match_count") / F.col("message_count"))


def pattern_occurrence_counts(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Per level with a match: match_lines (records matching) and occurrences (their sum)."""
    records = parse.parse_level_logs(lines.select("line")).select(
        "level", occurrences(F.col("message"), pattern).alias("n")
    )
    found = records.where(F.col("n") > 0)
    return found.groupBy("level").agg(
        _count().alias("match_lines"), F.sum("n").cast("long").alias("occurrences")
    )


def message_length_quantiles_by_level(lines: DataFrame) -> DataFrame:
    """Per level: exact record count and approximate p50, p90, p99 of UTF-16 message length.

    The quantile sketch merges across partitions, so a dominant level costs
    no more than a small one.
    """
    measured = parse.parse_level_logs(lines.select("line")).select(
        "level", utf16_length(F.col("message")).alias("length")
    )
    summary = measured.groupBy("level").agg(
        _count().alias("records"),
        F.percentile_approx("length", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return summary.select(
        "level",
        "records",
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def distinct_matching_messages_approx(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Per level: estimated number of different matching message texts (HyperLogLog++)."""
    records = reports.grep_matching(parse.parse_level_logs(lines.select("line")), pattern)
    return records.groupBy("level").agg(
        F.approx_count_distinct("message", DISTINCT_RSD).cast("long").alias("distinct_messages")
    )


def longest_matching_message_text(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Per level, the longest matching message itself: level, line_id, message, max_length.

    Ties go to the smallest line_id. A struct maximum keeps it one aggregation
    with a partial step, not a window over a whole level.
    """
    records = reports.grep_matching(parse.parse_level_logs(lines.select("line_id", "line")), pattern)
    ranked = records.select(
        "level",
        F.struct(
            utf16_length(F.col("message")).alias("max_length"),
            (-F.col("line_id")).alias("neg_id"),
            F.col("line_id").alias("line_id"),
            F.col("message").alias("message"),
        ).alias("best"),
    )
    top = ranked.groupBy("level").agg(F.max("best").alias("best"))
    return top.select("level", "best.line_id", "best.message", "best.max_length")


def log_volume_by_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per visible file: line_count, parsed_count, error_count, match_count, with its path.

    ``lines`` may hold lines of other files too. Counts are taken per file_id
    first and joined to the visible ``files`` afterwards, so a large file is
    summed up where its lines are read.
    """
    level = g.group(F.col("line"), g.LEVEL_LINE, 1)
    message = g.message_group(F.col("line"), g.LEVEL_LINE, 2)
    parsed = level != ""
    per_line = lines.select(
        "file_id",
        parsed.alias("parsed"),
        (level == "ERROR").alias("error"),
        (parsed & g.contains_pattern(message, g.DEFAULT_PATTERN)).alias("matched"),
    )
    counts = per_line.groupBy("file_id").agg(
        _count().alias("line_count"),
        F.count_if("parsed").alias("parsed_count"),
        F.count_if("error").alias("error_count"),
        F.count_if("matched").alias("match_count"),
    )
    return join_small(counts, files.select("file_id", "path"), "file_id").select(
        "file_id", "path", "line_count", "parsed_count", "error_count", "match_count"
    )


def level_counts_by_file_column(lines: DataFrame, files: DataFrame, column, name: str) -> DataFrame:
    """Level-record counts grouped by a value derived from the file listing.

    Records are counted per (file_id, level) first, then joined to the
    listing and summed per (value, level).
    """
    per_file = (
        parse.parse_level_logs(lines.select("file_id", "line"))
        .groupBy("file_id", "level")
        .agg(_count().alias("n"))
    )
    keyed = files.select("file_id", column.alias(name))
    joined = join_small(per_file, keyed, "file_id")
    return joined.groupBy(name, "level").agg(F.sum("n").cast("long").alias("message_count"))


def level_counts_by_host(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Level records per writing host and level: host, level, message_count."""
    return level_counts_by_file_column(lines, files, F.col("host"), "host")


def daily_level_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Level records per UTC arrival date of their file and level."""
    return level_counts_by_file_column(lines, files, clock.utc_date(F.col("arrived_at")), "arrival_date")


def error_share_by_interval(lines: DataFrame, interval_seconds: int = 300) -> DataFrame:
    """Per interval: timed messages, ERROR messages and their share; no pattern filter."""
    records = parse.parse_timed_logs(lines.select("line")).select("time_text", "level")
    keyed = buckets.with_bucket(records, interval_seconds, buckets.SKIP)
    counts = keyed.groupBy("bucket").agg(
        _count().alias("message_count"), F.count_if(F.col("level") == "ERROR").alias("error_count")
    )
    return counts.select(
        "bucket",
        clock.interval_label(F.col("bucket"), interval_seconds).alias("interval_start"),
        "message_count",
        "error_count",
        (F.col("error_count") / F.col("message_count")).alias("error_share"),
    )


def busiest_intervals_by_level(distribution: DataFrame) -> DataFrame:
    """Per level, the row with the largest match_count; ties to the smallest bucket."""
    best = F.struct(
        F.col("match_count").alias("match_count"),
        (-F.col("bucket")).alias("neg_bucket"),
        F.col("bucket").alias("bucket"),
        F.col("interval_start").alias("interval_start"),
    )
    top = distribution.groupBy("level").agg(F.max(best).alias("best"))
    return top.select("level", "best.bucket", "best.interval_start", "best.match_count")


def interval_level_matrix(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN, interval_seconds: int = 2) -> DataFrame:
    """One row per interval, one count column per level, and their total.

    Built straight from the matching records with one aggregation; a level
    absent from an interval counts 0.
    """
    keyed = buckets.with_bucket(
        reports.matching_timed_records(lines, pattern).select("time_text", "level"),
        interval_seconds,
        buckets.SKIP,
    )
    per_level = {
        f"{word.lower()}_count": F.count_if(F.col("level") == word) for word in sorted(g.LEVEL_WORDS)
    }
    counts = keyed.groupBy("bucket").agg(*[c.alias(n) for n, c in per_level.items()])
    total = sum((F.col(n) for n in per_level), F.lit(0)).cast("long")
    return counts.select(
        "bucket",
        clock.interval_label(F.col("bucket"), interval_seconds).alias("interval_start"),
        *per_level,
        total.alias("total_count"),
    )


def top_error_intervals(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN, interval_seconds: int = 2, k: int = 10) -> DataFrame:
    """The k intervals with the most matching ERROR messages: rank, bucket, interval_start, match_count.

    Uses a top-k (each partition keeps its best k, then they are merged), so
    no task sees all intervals.
    """
    ranked = reports.error_intervals(lines, pattern, interval_seconds, buckets.SKIP)
    top = ranked.orderBy(F.col("match_count").desc(), F.col("bucket").asc()).limit(k)
    return _number_rows(top)


def _number_rows(top: DataFrame) -> DataFrame:
    """Adds rank 1..k to an already small, ordered top-k."""
    order = Window.orderBy(F.col("match_count").desc(), F.col("bucket").asc())
    return top.select(
        F.row_number().over(order).cast("long").alias("rank"), "bucket", "interval_start", "match_count"
    )


def top_interval_error_lines(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN, interval_seconds: int = 2) -> DataFrame:
    """Matching ERROR records with readable times in the top-ranked interval.

    ``lines`` need line_id, file_id, line_no and line. The top interval is a
    one-row table, broadcast to the records.
    """
    top = top_error_intervals(lines, pattern, interval_seconds, 1).select("bucket")
    records = buckets.with_bucket(
        reports.matching_error_records(lines.select("line_id", "file_id", "line_no", "line"), pattern),
        interval_seconds,
        buckets.SKIP,
    )
    return records.join(F.broadcast(top), "bucket").select("line_id", "file_id", "line_no", "bucket", "message")


def pattern_distribution_by_host(
    lines: DataFrame, files: DataFrame, pattern: str = g.DEFAULT_PATTERN, interval_seconds: int = 2
) -> DataFrame:
    """Matching messages per writing host, interval and level, bad times left out.

    Shows which machines drive a burst. ``lines`` are the visible lines; the
    host joins per file from the listing (broadcast after a size check), and
    the counts aggregate with a partial step, so a busy host is no hotter
    than any other. Columns: host, interval_start, level, match_count, bucket.
    """
    with_host = join_small(lines.select("file_id", "line"), files.select("file_id", "host"), "file_id")
    records = reports.matching_timed_records(with_host, pattern).select("host", "time_text", "level")
    keyed = buckets.with_bucket(records, interval_seconds, buckets.SKIP)
    counts = keyed.groupBy("host", "bucket", "level").agg(_count().alias("match_count"))
    return counts.select(
        "host",
        clock.interval_label(F.col("bucket"), interval_seconds).alias("interval_start"),
        "level",
        "match_count",
        "bucket",
    )


def error_bursts(
    lines: DataFrame, pattern: str = g.DEFAULT_PATTERN, interval_seconds: int = 2, min_count: int = 2
) -> DataFrame:
    """Runs of consecutive intervals with at least ``min_count`` matching ERROR messages.

    Each run of adjacent busy intervals becomes one burst: first_bucket,
    last_bucket, start and end labels, intervals, error_count and peak_count.
    The runs are found on the per-interval counts (bounded by the intervals of
    a day), as consecutive bucket numbers minus their rank.
    """
    counts = reports.error_intervals(lines, pattern, interval_seconds, buckets.SKIP)
    busy = counts.where(F.col("match_count") >= min_count).select("bucket", "match_count")
    run = busy.withColumn("run", F.col("bucket") - F.row_number().over(Window.orderBy("bucket")))
    bursts = run.groupBy("run").agg(
        F.min("bucket").alias("first_bucket"),
        F.max("bucket").alias("last_bucket"),
        _count().alias("intervals"),
        F.sum("match_count").cast("long").alias("error_count"),
        F.max("match_count").alias("peak_count"),
    )
    return bursts.select(
        "first_bucket",
        "last_bucket",
        clock.interval_label(F.col("first_bucket"), interval_seconds).alias("start"),
        clock.interval_label(F.col("last_bucket") + 1, interval_seconds).alias("end"),
        "intervals",
        "error_count",
        "peak_count",
    )
