"""Incidents on real dates: error sessions per host, hosts that fail together, and unusual orders of messages.

Log lines carry a clock and no date, so a record's moment is taken from the
date of its file. Records of files without a date are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions import grammar as g
from logtally.operators import buckets, parse
from logtally.operators.joins import join_small
from logtally.plans.investigations import RANK_BLOCK, template_of

SESSION_GAP_MS = 60_000
MEETING_WINDOW_MS = 60_000
RARE_PERCENT = 2


def dated_files(files: DataFrame, dates: DataFrame) -> DataFrame:
    """Files with a date: file_id, host, log_date."""
    return files.select("file_id", "host").join(dates.select("file_id", "log_date"), "file_id")


def moment(log_date: Column, ms_of_day: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00 UTC; hours past 23 run into the next day."""
    return F.unix_date(log_date).cast("long") * (24 * clock.MS_PER_HOUR) + ms_of_day


def error_summaries(lines: DataFrame, dated: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """ERROR records with a readable time per host, span and template: errors, first_ms, last_ms.

    A span is so short that two records in it are never more than ``gap_ms``
    apart. Sessions are therefore made of whole spans, and however many errors a
    host logs, only its spans have to be put in order. A line counts once,
    however often it was delivered.
    """
    records = buckets.with_time_of_day(parse.parse_error_logs(lines.select("line_id", "file_id", "line")))
    timed = records.where(F.col("ms_of_day").isNotNull()).select(
        "line_id", "file_id", "ms_of_day", template_of(F.col("message")).alias("template")
    )
    at_ms = moment(F.col("log_date"), F.col("ms_of_day")).alias("at_ms")
    once = join_small(timed, dated, "file_id").select("line_id", "host", at_ms, "template").distinct()
    return once.groupBy("host", clock.floor_div(F.col("at_ms"), gap_ms + 1).alias("span"), "template").agg(
        F.count("*").alias("errors"), F.min("at_ms").alias("first_ms"), F.max("at_ms").alias("last_ms")
    )


def error_sessions(summaries: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Runs of a host's errors with no longer pause than ``gap_ms``: host, start_ms, end_ms, error_count, main_template.

    ``summaries`` is the result of ``error_summaries`` for the same gap, best
    saved first as it is read twice. ``main_template`` is the one most errors
    share, ties to the first in byte order.
    """
    spans = summaries.groupBy("host", "span").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    order = Window.partitionBy("host").orderBy("span")
    pause = F.col("first_ms") - F.lag("last_ms").over(order)
    opened = F.when(pause.isNull() | (pause > gap_ms), F.col("first_ms"))
    starts = spans.withColumn("opened", opened).select("host", "span", F.max("opened").over(order).alias("start_ms"))
    per_template = (
        summaries.join(starts, ["host", "span"])
        .groupBy("host", "start_ms", "template")
        .agg(F.sum("errors").alias("errors"), F.max("last_ms").alias("last_ms"))
    )
    commonest = F.min(F.struct((-F.col("errors")).alias("fewer"), "template"))
    return per_template.groupBy("host", "start_ms").agg(
        F.max("last_ms").alias("end_ms"), F.sum("errors").alias("error_count"), commonest["template"].alias("main_template")
    ).select("host", "start_ms", "end_ms", "error_count", "main_template")


def cross_host_bursts(sessions: DataFrame, window_ms: int = MEETING_WINDOW_MS) -> DataFrame:
    """Pairs of hosts whose error sessions meet, with how often, and how often each began first.

    Sessions meet if neither starts more than ``window_ms`` after the other's
    end. Returns host_a, host_b (in byte order), meetings, a_first, b_first,
    a_sessions and b_sessions. Each session looks only at the slot of time in which it
    starts, where it finds the sessions that had begun by then, so a meeting is
    found once, however long both last. ``sessions`` is best saved first.
    """
    slot_ms = max(window_ms, clock.MS_PER_MINUTE)
    start, until = F.col("start_ms"), F.col("end_ms") + window_ms
    running = sessions.select(
        F.col("host").alias("earlier"),
        start.alias("earlier_start"),
        until.alias("until"),
        F.explode(F.sequence(clock.floor_div(start, slot_ms), clock.floor_div(until, slot_ms))).alias("slot"),
    )
    starting = sessions.select("host", "start_ms", clock.floor_div(start, slot_ms).alias("slot"))
    before = F.col("earlier_start") < start
    tied = (F.col("earlier_start") == start) & (F.col("earlier") < F.col("host"))
    met = starting.join(running, "slot").where(
        (F.col("earlier") != F.col("host")) & (before | tied) & (start <= F.col("until"))
    )
    a, b = F.least("earlier", "host"), F.greatest("earlier", "host")
    pairs = met.groupBy(a.alias("host_a"), b.alias("host_b")).agg(
        F.count("*").alias("meetings"),
        F.count_if(before & (F.col("earlier") == a)).alias("a_first"),
        F.count_if(before & (F.col("earlier") == b)).alias("b_first"),
    )
    totals = sessions.groupBy("host").agg(F.count("*").alias("sessions"))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("host").alias(f"host_{side}"), F.col("sessions").alias(f"{side}_sessions")), f"host_{side}")
    return pairs.select("host_a", "host_b", "meetings", "a_first", "b_first", "a_sessions", "b_sessions")


def thread_records(lines: DataFrame, block_lines: int = RANK_BLOCK) -> DataFrame:
    """Each timed record once, with the next one of its thread where both stand in one block of line numbers.

    Returns line_id, file_id, line_no, thread, level, template, next (level
    and template, or NULL at the end of a block) and opens (first of its
    block). Blocks keep a busy thread of a long file from filling one task.
    """
    records = parse.parse_timed_logs(lines.select("line_id", "file_id", "line_no", "line"))
    once = records.select(
        "line_id",
        "file_id",
        "line_no",
        g.group(F.col("line"), g.THREAD_LINE, 2).alias("thread"),
        "level",
        template_of(F.col("message")).alias("template"),
    ).distinct()
    block = clock.floor_div(F.col("line_no"), block_lines)
    here = Window.partitionBy("file_id", "thread", block).orderBy("line_no", "line_id")
    following = F.lead(F.struct("level", "template")).over(here)
    return once.withColumns({"next": following, "opens": F.row_number().over(here) == 1})


def rare_message_transitions(records: DataFrame, percent: int = RARE_PERCENT) -> DataFrame:
    """Kinds of messages that follow another in at most ``percent`` of the cases, with a line to start from.

    A kind is a level and a template. ``records`` is the result of
    ``thread_records``, best saved first as it is read more than once. Returns level,
    template, next_level, next_template, pair_count, from_count (all followed
    records of the first kind) and example_line_id.
    """
    across = Window.partitionBy("file_id", "thread").orderBy("line_no", "line_id")
    ends = records.where(F.col("opens") | F.col("next").isNull())
    over_borders = ends.withColumn("after", F.lead(F.struct("level", "template")).over(across)).where(F.col("next").isNull())
    columns = ("line_id", "level", "template")
    followed = records.select(*columns, "next").union(over_borders.select(*columns, "after")).where(F.col("next").isNotNull())
    pairs = followed.groupBy(
        "level", "template", F.col("next.level").alias("next_level"), F.col("next.template").alias("next_template")
    ).agg(F.count("*").alias("pair_count"), F.min("line_id").alias("example_line_id"))
    totals = followed.groupBy("level", "template").agg(F.count("*").alias("from_count"))
    rare = pairs.join(totals, ["level", "template"]).where(F.col("pair_count") * 100 <= F.col("from_count") * percent)
    return rare.select(
        "level", "template", "next_level", "next_template", "pair_count", "from_count", "example_line_id"
    )
