"""Parsing log lines into records, and the lines no grammar parses.

Each parser keeps the input's other columns (line_id, file_id, ...) so results
can be traced back to their lines. Repeated input rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import grammar as g
from logtally.functions.evaluation import computed_once


# Literal text each grammar needs; a byte search rules lines out before the
# regex runs (most lines hold no ERROR, blank and trace lines hold no "- ").
_REQUIRED_TEXT = {g.TIMED_LINE: (" [", "- "), g.ERROR_LINE: ("ERROR", " [", "- "), g.LEVEL_LINE: ("- ",)}


def _parse(lines: DataFrame, grammar: str, fields: dict[str, int], level_group: int) -> DataFrame:
    line = F.col("line")
    possible = F.lit(True)
    for text in _REQUIRED_TEXT[grammar]:
        possible = possible & line.contains(text)
    level = F.when(possible, g.group(line, grammar, level_group)).otherwise(F.lit(""))
    parsed = lines.withColumn("level", level).where(F.col("level") != "")
    extracted = {
        name: g.message_group(line, grammar, i) if name == "message" else g.group(line, grammar, i)
        for name, i in fields.items()
    }
    # Later filters on the message (the pattern) or the time (bad times) use
    # the extracted values instead of running the grammar again.
    return parsed.withColumns({name: computed_once(value) for name, value in extracted.items()})


def parse_timed_logs(lines: DataFrame) -> DataFrame:
    """Timed records: adds time_text, level, message (timed grammar); drops other lines.

    The level is the last level word following a bracketed thread, so a
    message quoting ``[relay] INFO up - ...`` reads as INFO.
    """
    return _parse(lines, g.TIMED_LINE, {"time_text": 1, "message": 3}, 2)


def parse_error_logs(lines: DataFrame) -> DataFrame:
    """ERROR records: adds time_text, level = 'ERROR', message (error grammar).

    Not the timed records filtered to ERROR: the ERROR word is part of the
    grammar, so a line whose message quotes an INFO header is still ERROR here.
    """
    return _parse(lines, g.ERROR_LINE, {"time_text": 1, "message": 3}, 2)


def timed_messages(lines: DataFrame, grammar: str = g.TIMED_LINE) -> DataFrame:
    """Level and message of the timed (or error) grammar, without the time text.

    Reports that filter on the message take the time text afterwards with
    ``with_time_text``, so the costliest group is extracted only for the
    records that are kept.
    """
    return _parse(lines, grammar, {"message": 3}, 2)


def with_time_text(records: DataFrame, grammar: str = g.TIMED_LINE) -> DataFrame:
    """Adds time_text, group 1 of the timed (or error) grammar, to its records."""
    return records.withColumn("time_text", computed_once(g.group(F.col("line"), grammar, 1)))


def parse_level_logs(lines: DataFrame) -> DataFrame:
    """Level records: adds level, message (level-only grammar); drops other lines.

    The level is the first level word anywhere in the line, even in a thread
    name; lines need no time or thread.
    """
    return _parse(lines, g.LEVEL_LINE, {"message": 2}, 1)


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Lines the level-only grammar rejects, with a reason.

    Every report drops them: a line the level-only grammar rejects fails the
    timed and error grammars too. ``reason`` is 'blank' (empty or only blanks),
    'continuation' (a stack-trace line) or 'other'.
    """
    rejected = lines.where(g.group(F.col("line"), g.LEVEL_LINE, 1) == "")
    reason = (
        F.when(F.col("line").rlike(g.BLANK_LINE), "blank")
        .when(F.col("line").rlike(g.TRACE_OR_CAUSE_LINE), "continuation")
        .otherwise("other")
    )
    return rejected.withColumn("reason", reason)


def level_readings(lines: DataFrame) -> DataFrame:
    """Adds both level readings of each line: first_level and timed_level (NULL if none)."""
    return lines.withColumns(
        {
            "first_level": g.level_reading(F.col("line")),
            "timed_level": g.timed_level_reading(F.col("line")),
        }
    )


def level_parser_disagreements(lines: DataFrame) -> DataFrame:
    """Distinct lines both grammars parse with different levels.

    Columns: line_id, line, timed_level, first_level. Repeats are removed
    after the filter, so only disagreeing lines are shuffled.
    """
    read = level_readings(lines.select("line_id", "line"))
    differ = read.where(
        F.col("first_level").isNotNull()
        & F.col("timed_level").isNotNull()
        & (F.col("first_level") != F.col("timed_level"))
    )
    return differ.select("line_id", "line", "timed_level", "first_level").distinct()
