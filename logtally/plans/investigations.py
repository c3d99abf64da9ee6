"""Looking into what the reports found: matched strings, templates, context and unusual days.

Lines are aggregated or ranked before they meet the file listing, so no step
deals all lines of one large file to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions import grammar as g
from logtally.operators import buckets, parse
from logtally.operators.joins import join_small
from logtally.plans import reports

CONTEXT_LINES = 5
BASELINE_DAYS = 7
BASELINE_INTERVAL_SECONDS = 300
# Line numbers per block in which the lines of a file are ranked.
RANK_BLOCK = 100_000

# A whole word that holds a digit; it can only begin where a word does.
_WORD_WITH_DIGIT = r"(?<![^ \t])[^ \t0-9]*+[0-9][^ \t]*+"


def matched_string_trace(lines: DataFrame, files: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Every string the pattern finds: matched_text, line_count, host_count, error_count.

    Occurrences are taken left to right without overlap. A line counts once for
    a string, however often it holds it or was delivered.
    """
    found = F.array_distinct(F.regexp_extract_all(F.col("message"), F.lit(pattern), F.lit(0)))
    records = reports.grep_matching(parse.parse_level_logs(lines.select("line_id", "file_id", "line")), pattern)
    held = records.select("line_id", "file_id", "level", F.explode(found).alias("matched_text")).distinct()
    per_file = held.groupBy("matched_text", "file_id").agg(
        F.count("*").alias("lines"), F.count_if(F.col("level") == "ERROR").alias("errors")
    )
    per_host = (
        join_small(per_file, files.select("file_id", "host"), "file_id")
        .groupBy("matched_text", "host")
        .agg(F.sum("lines").alias("lines"), F.sum("errors").alias("errors"))
    )
    return per_host.groupBy("matched_text").agg(
        F.sum("lines").alias("line_count"), F.count("host").alias("host_count"), F.sum("errors").alias("error_count")
    )


def template_of(message: F.Column) -> F.Column:
    """The words of ``message`` joined by single spaces, those with a digit replaced by ``#``."""
    masked = F.regexp_replace(message, _WORD_WITH_DIGIT, "#")
    return F.trim(F.regexp_replace(masked, r"[ \t]+", " "))


def message_templates(lines: DataFrame, files: DataFrame, dates: DataFrame) -> DataFrame:
    """Messages that differ only in numbers and ids, per level, with counts, hosts and first and last date.

    A line counts once, however often it was delivered. Files without a date
    count, but give no date.
    """
    records = parse.parse_level_logs(lines.select("line_id", "file_id", "line"))
    distinct = records.select("line_id", "file_id", "level", template_of(F.col("message")).alias("template")).distinct()
    per_file = distinct.groupBy("level", "template", "file_id").agg(F.count("*").alias("records"))
    dated = files.select("file_id", "host").join(dates.select("file_id", "log_date"), "file_id", "left")
    per_host = (
        join_small(per_file, dated, "file_id")
        .groupBy("level", "template", "host")
        .agg(F.sum("records").alias("records"), F.min("log_date").alias("first"), F.max("log_date").alias("last"))
    )
    return per_host.groupBy("level", "template").agg(
        F.sum("records").alias("message_count"),
        F.count("host").alias("host_count"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def line_places(lines: DataFrame, block_lines: int = RANK_BLOCK) -> DataFrame:
    """Adds place, the rank of a line in its file by line_no, then line_id.

    Ranks are taken within blocks of line numbers; a file's blocks are then
    offset by the lines before them.
    """
    blocked = lines.withColumn("block", clock.floor_div(F.col("line_no"), block_lines))
    sizes = blocked.groupBy("file_id", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("file_id", "block").orderBy("line_no", "line_id"))
    return (
        blocked.withColumn("within", within)
        .join(offsets, ["file_id", "block"])
        .withColumn("place", F.col("offset") + F.col("within"))
        .drop("block", "within", "offset")
    )


def error_marks(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Each line once, without its text: line_id, file_id, line_no, and whether it is a matching ERROR."""
    line = F.col("line")
    error = line.contains("ERROR") & (g.group(line, g.ERROR_LINE, 2) != "")
    matches = error & g.contains_pattern(g.message_group(line, g.ERROR_LINE, 3), pattern)
    return lines.select("line_id", "file_id", "line_no", matches.alias("is_error")).distinct()


def matching_error_context(
    marks: DataFrame, lines: DataFrame, files: DataFrame, context_lines: int = CONTEXT_LINES
) -> DataFrame:
    """The lines around each matching ERROR: error_line_id, position, file_id, line_id, line.

    ``marks`` is the result of ``error_marks``, best saved first as it is read
    more than once. ``position`` counts lines after the error, 0 being the error
    itself. A line near several errors appears once for each.
    """
    placed = line_places(marks)
    errors = join_small(placed.where("is_error"), files.select("file_id"), "file_id", "left_semi")
    steps = F.sequence(F.lit(-context_lines).cast("long"), F.lit(context_lines).cast("long"))
    wanted = errors.select(
        "file_id", F.col("line_id").alias("error_line_id"), "place", F.explode(steps).alias("position")
    ).withColumn("place", F.col("place") + F.col("position"))
    near = placed.select("file_id", "line_id", "place").join(wanted, ["file_id", "place"])
    texts = lines.select("line_id", "line").join(near.select("line_id").distinct(), "line_id", "left_semi").distinct()
    return near.join(texts, "line_id").select("error_line_id", "position", "file_id", "line_id", "line")


def daily_interval_counts(
    lines: DataFrame,
    files: DataFrame,
    dates: DataFrame,
    pattern: str = g.DEFAULT_PATTERN,
    interval_seconds: int = BASELINE_INTERVAL_SECONDS,
) -> DataFrame:
    """Matching messages per day, interval and level: log_date, bucket, level, match_count.

    The day is that of the line's file; files without one are left out, as are
    unreadable times.
    """
    records = reports.matching_timed_records(lines.select("file_id", "line"), pattern)
    per_file = (
        buckets.with_bucket(records, interval_seconds, buckets.SKIP)
        .groupBy("file_id", "bucket", "level")
        .agg(F.count("*").alias("n"))
    )
    dated = files.select("file_id").join(dates.select("file_id", "log_date"), "file_id")
    return join_small(per_file, dated, "file_id").groupBy("log_date", "bucket", "level").agg(F.sum("n").alias("match_count"))


def against_earlier_days(
    counts: DataFrame, interval_seconds: int = BASELINE_INTERVAL_SECONDS, days: int = BASELINE_DAYS
) -> DataFrame:
    """Adds interval_start, baseline_days and baseline to ``daily_interval_counts``.

    The baseline is the mean count of the same interval and level over those of
    the ``days`` dates before that have any count at all; NULL if none has.
    ``counts`` is read more than once and best saved first.
    """
    later = F.explode(F.sequence(F.lit(1), F.lit(days)))
    known = (
        counts.select("log_date")
        .distinct()
        .select("log_date", later.alias("ahead"))
        .groupBy(F.date_add("log_date", F.col("ahead")).alias("log_date"))
        .agg(F.count("*").alias("baseline_days"))
    )
    earlier = Window.partitionBy("bucket", "level").orderBy(F.unix_date("log_date")).rangeBetween(-days, -1)
    summed = counts.withColumn("earlier", F.coalesce(F.sum("match_count").over(earlier), F.lit(0)))
    return summed.join(known, "log_date", "left").select(
        "log_date",
        "bucket",
        "level",
        clock.interval_label(F.col("bucket"), interval_seconds).alias("interval_start"),
        "match_count",
        F.coalesce("baseline_days", F.lit(0)).cast("long").alias("baseline_days"),
        (F.col("earlier") / F.col("baseline_days")).alias("baseline"),
    )
