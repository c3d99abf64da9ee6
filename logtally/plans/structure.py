"""The structured log table: one row per distinct line with every parsed reading.

Columns: line_id, file_id, path, line_no, line; level and message from the
level-only grammar; timed_level from the timed grammar; ms_of_day of the timed
record (NULL for a bad time); message_length in UTF-16 units; matches, whether
the default pattern is in the message. Lines no grammar parses stay, with
NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions import grammar as g
from logtally.functions.evaluation import computed_once
from logtally.functions.text import utf16_length
from logtally.operators.dedupe import deduplicate_lines
from logtally.operators.joins import join_small


def structure_lines(lines: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """Parsed readings of each row of ``lines`` (which carry path); no de-duplication."""
    line = F.col("line")
    levels = {
        "level": computed_once(F.nullif(g.group(line, g.LEVEL_LINE, 1), F.lit(""))),
        "timed_level": computed_once(F.nullif(g.group(line, g.TIMED_LINE, 2), F.lit(""))),
    }
    texts = {
        "message": computed_once(F.when(F.col("level").isNotNull(), g.message_group(line, g.LEVEL_LINE, 2))),
        "time_text": computed_once(F.when(F.col("timed_level").isNotNull(), g.group(line, g.TIMED_LINE, 1))),
    }
    message = F.col("message")
    return lines.withColumns(levels).withColumns(texts).select(
        "line_id",
        "file_id",
        "path",
        "line_no",
        "line",
        "level",
        "message",
        "timed_level",
        clock.ms_of_day(F.col("time_text")).alias("ms_of_day"),
        utf16_length(message).alias("message_length"),
        F.coalesce(g.contains_pattern(message, pattern), F.lit(False)).alias("matches"),
    )


def structure_log_lines(lines: DataFrame, paths: DataFrame, pattern: str = g.DEFAULT_PATTERN) -> DataFrame:
    """One structured row per distinct line_id of ``lines``.

    ``lines`` hold line_id, file_id, line_no, line; ``paths`` map file_id to
    path. Copies are removed first, on the raw columns, so the path joins and
    parsing runs once per line after the shuffle.
    """
    distinct = deduplicate_lines(lines)
    with_path = join_small(distinct, paths.select("file_id", "path"), "file_id")
    return structure_lines(with_path, pattern)
