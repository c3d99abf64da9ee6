"""Removing re-delivered copies of log lines.

A re-delivered line repeats its row exactly, line_id included. Lines with the
same text but different ids are different lines and all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LINE_COLUMNS = ("line_id", "file_id", "line_no", "line")


def deduplicate_lines(lines: DataFrame, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """One row per line_id.

    Copies are identical in every column, so the rows are made distinct over
    all ``columns``: a hash aggregation with no aggregate functions. Its
    partial step collapses copies inside each map task before the shuffle, so
    even a line re-delivered into a large share of all rows sends at most one
    row per task to the task that owns it.
    """
    return lines.select(*columns).distinct()
