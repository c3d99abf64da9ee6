"""The four reports, as DataFrame transforms over log lines, and jobs that write them.

Every transform takes a DataFrame with a ``line`` column, from the line table
or from text files, and returns a lazy DataFrame. Plans are one scan, a
filter, and a hash aggregation whose partial step runs before the shuffle, so
only per-partition counts cross the network and a level or interval holding
most lines costs no more than any other.

- pattern_distribution: matching messages per interval and level.
- error_intervals: intervals ranked by matching ERROR messages.
- level_counts: all messages per level.
- longest_match_by_level: length of the longest matching message per level.

The distribution and error reports run in two stages, as a team would run
them on a cluster: the first saves counts per interval number as text (a
lineage cut that a later run can reuse); the second labels them and writes the
report file. Labelling happens after aggregation, once per interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions import grammar as g
from logtally.functions.text import utf16_length
from logtally.operators import aggregate, buckets, parse
from logtally.sources import saved_counts as saved
from logtally.sources import sinks

DEFAULT_INTERVAL_SECONDS = 2

DISTRIBUTION_COLUMNS = ["interval_start", "level", "match_count", "bucket"]
ERROR_COLUMNS = ["match_count", "interval_start", "bucket"]
DISTRIBUTION_ORDER = ["interval_start", "level", "bucket"]


def error_order() -> list:
    """Rank order of the error report: match_count descending, then bucket."""
    return aggregate.count_order("match_count", ("bucket",))


def grep_matching(records: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Records whose message contains ``pattern``; a record matching twice is kept once."""
    return records.where(g.contains_pattern(F.col("message"), pattern))


def matching_timed_records(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Timed-grammar records whose message contains the pattern, with their time text.

    The pattern is tested first; the time text is extracted only for records
    that match.
    """
    return parse.with_time_text(grep_matching(parse.timed_messages(lines), pattern))


def matching_error_records(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Error-grammar records whose message contains the pattern, with their time text."""
    found = grep_matching(parse.timed_messages(lines, g.ERROR_LINE), pattern)
    return parse.with_time_text(found, g.ERROR_LINE)


def may_have_bad_time(line) -> F.Column:
    """False for lines whose time is sure to be readable, cheaply.

    The timed and error grammars start their match where a line segment
    starts, and their time text runs up to a " [", so it holds any clock the
    segment starts with. A line with no line terminator that starts with a
    clock therefore always has a readable time; only the other lines need the
    full grammar to find unreadable times.
    """
    starts_with_clock = line.rlike(clock.CLOCK)
    return ~starts_with_clock | g.has_line_terminator(line)


def bad_time_matches(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN, errors_only: bool = False) -> DataFrame:
    """Matching timed (or ERROR) records whose time cannot be read, for quarantine."""
    candidates = lines.where(may_have_bad_time(F.col("line")))
    parse_records = matching_error_records if errors_only else matching_timed_records
    return buckets.bad_time_records(parse_records(candidates, pattern))


# ---------------------------------------------------------------- stage one


def bucket_level_counts(
    lines: DataFrame,
    pattern: str = g.DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    on_bad_time: str = buckets.FAIL,
) -> DataFrame:
    """Matching timed records per (bucket, level): bucket, level, match_count, saved_line."""
    keyed = buckets.with_bucket(
        matching_timed_records(lines, pattern).select("time_text", "level"), interval_seconds, on_bad_time
    )
    counts = aggregate.count_by_bucket_level(keyed)
    return counts.withColumn(
        "saved_line", saved.count_line_text(F.col("bucket"), F.col("match_count"), F.col("level"))
    )


def error_bucket_counts(
    lines: DataFrame,
    pattern: str = g.DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    on_bad_time: str = buckets.FAIL,
) -> DataFrame:
    """Matching ERROR records per bucket: bucket, match_count, saved_line."""
    keyed = buckets.with_bucket(
        matching_error_records(lines, pattern).select("time_text"), interval_seconds, on_bad_time
    )
    counts = aggregate.count_by_bucket(keyed)
    return counts.withColumn("saved_line", saved.count_line_text(F.col("bucket"), F.col("match_count")))


# ---------------------------------------------------------------- stage two


def label_bucket_levels(counts: DataFrame, interval_seconds) -> DataFrame:
    """Adds interval_start to (bucket, level, match_count) rows; never merges rows."""
    label = clock.interval_label(F.col("bucket"), interval_seconds)
    return counts.withColumn("interval_start", label).select(*DISTRIBUTION_COLUMNS)


def label_error_buckets(counts: DataFrame, interval_seconds) -> DataFrame:
    """Adds interval_start to (bucket, match_count) rows; never merges rows."""
    label = clock.interval_label(F.col("bucket"), interval_seconds)
    return counts.withColumn("interval_start", label).select(*ERROR_COLUMNS)


# ---------------------------------------------------------------- reports


def pattern_distribution(
    lines: DataFrame,
    pattern: str = g.DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    on_bad_time: str = buckets.FAIL,
) -> DataFrame:
    """Matching messages per interval and level: interval_start, level, match_count, bucket.

    Buckets an hour apart share interval_start and stay separate rows. With
    ``on_bad_time='fail'`` a matching record with an unreadable time fails the
    job; with ``'skip'`` it is left out.
    """
    counts = bucket_level_counts(lines, pattern, interval_seconds, on_bad_time)
    return label_bucket_levels(counts.drop("saved_line"), interval_seconds)


def error_intervals(
    lines: DataFrame,
    pattern: str = g.DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    on_bad_time: str = buckets.FAIL,
) -> DataFrame:
    """Intervals by matching ERROR messages: match_count, interval_start, bucket.

    Every interval appears; rank order (count descending, then bucket) is
    applied when the report is written or ranked.
    """
    counts = error_bucket_counts(lines, pattern, interval_seconds, on_bad_time)
    return label_error_buckets(counts.drop("saved_line"), interval_seconds)


def level_counts(lines: DataFrame) -> DataFrame:
    """All messages per level, no pattern: level, message_count."""
    return aggregate.count_by_level(parse.parse_level_logs(lines.select("line")).select("level"))


def longest_match_by_level(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Longest matching message per level, whole message in UTF-16 units: level, max_length."""
    records = grep_matching(parse.parse_level_logs(lines.select("line")), pattern)
    measured = records.select("level", utf16_length(F.col("message")).alias("message_length"))
    return aggregate.max_length_by_level(measured)


# ---------------------------------------------------------------- jobs that write


def run_pattern_distribution(
    spark: SparkSession,
    lines: DataFrame,
    temp_dir: str,
    report_dir: str,
    pattern: str = g.DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    on_bad_time: str = buckets.FAIL,
) -> DataFrame:
    """Run the distribution report in two stages and return its rows.

    Stage one replaces ``temp_dir`` with saved bucket-level counts; stage two
    reads them back, labels them and replaces ``report_dir`` with one file of
    interval_start, level, match_count ordered by interval_start, level,
    bucket. A failing first stage writes no report.
    """
    counts = bucket_level_counts(lines, pattern, interval_seconds, on_bad_time)
    saved.save_counts(counts, temp_dir)
    report = label_bucket_levels(saved.read_counts(spark, temp_dir, saved.BY_LEVEL), interval_seconds)
    sinks.write_report(report, report_dir, ["interval_start", "level", "match_count"], aggregate.key_order(DISTRIBUTION_ORDER))
    return report


def run_error_intervals(
    spark: SparkSession,
    lines: DataFrame,
    temp_dir: str,
    report_dir: str,
    pattern: str = g.DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    on_bad_time: str = buckets.FAIL,
) -> DataFrame:
    """Run the error report in two stages and return its rows.

    Stage one replaces ``temp_dir`` with saved per-bucket counts; stage two
    replaces ``report_dir`` with one file of match_count, interval_start,
    ordered by match_count descending, then bucket.
    """
    counts = error_bucket_counts(lines, pattern, interval_seconds, on_bad_time)
    saved.save_counts(counts, temp_dir)
    report = label_error_buckets(saved.read_counts(spark, temp_dir, saved.ERRORS), interval_seconds)
    sinks.write_report(report, report_dir, ["match_count", "interval_start"], error_order())
    return report


def write_level_counts(counts: DataFrame, report_dir: str) -> None:
    """Replace ``report_dir`` with the level counts, one file in byte order of level."""
    sinks.write_report(counts, report_dir, ["level", "message_count"], aggregate.key_order(["level"]))


def write_longest_match(longest: DataFrame, report_dir: str) -> None:
    """Replace ``report_dir`` with the longest-match lengths, one file ordered by level."""
    sinks.write_report(longest, report_dir, ["level", "max_length"], aggregate.key_order(["level"]))


def write_distribution(report: DataFrame, report_dir: str) -> None:
    """Replace ``report_dir`` with a distribution report file."""
    sinks.write_report(report, report_dir, ["interval_start", "level", "match_count"], aggregate.key_order(DISTRIBUTION_ORDER))


def write_error_intervals(report: DataFrame, report_dir: str) -> None:
    """Replace ``report_dir`` with an error report file in rank order."""
    sinks.write_report(report, report_dir, ["match_count", "interval_start"], error_order())
