"""Profiles and drill-downs on small made-up logs, against rows worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.plans import profiles, reports

PATTERN = "hit"


def _error(second: int, text: str = "hit") -> str:
    return f"00:{second // 60:02d}:{second % 60:02d}.000 [main] ERROR app - {text}"


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up log lines. Intervals of 2 seconds: 0 and 1 have two errors, 2 one, 5 three, 9 two.
    seconds = [0, 1, 2, 3, 4, 10, 10, 11, 18, 19]
    texts = [_error(s, f"hit {i}") for i, s in enumerate(seconds)]
    texts += [
        "00:00:30.000 [main] INFO app - hit one",
        "00:00:20.000 [main] INFO app - hit two",
        "00:00:18.000 [main] ERROR app - nothing",
        "2026-01-01 00:00:10.000 [main] ERROR app - hit",
    ]
    return spark.createDataFrame([(i, 1, i, t) for i, t in enumerate(texts)], "line_id long, file_id long, line_no long, line string")


def test_adjacent_busy_intervals_are_one_burst(lines):
    got = [tuple(r) for r in profiles.error_bursts(lines, PATTERN).orderBy("first_bucket").collect()]
    assert got == [
        (0, 1, "00:00", "00:04", 2, 4, 2),
        (5, 5, "00:10", "00:12", 1, 3, 3),
        (9, 9, "00:18", "00:20", 1, 2, 2),
    ]


def test_top_intervals_put_the_earlier_of_equals_first(lines):
    got = [tuple(r) for r in profiles.top_error_intervals(lines, PATTERN, k=3).orderBy("rank").collect()]
    assert got == [(1, 5, "00:10", 3), (2, 0, "00:00", 2), (3, 1, "00:02", 2)]
    assert sorted(r.line_id for r in profiles.top_interval_error_lines(lines, PATTERN).collect()) == [5, 6, 7]


def test_busiest_interval_of_a_level_is_the_earliest_of_equals(lines):
    distribution = reports.pattern_distribution(lines, PATTERN, on_bad_time="skip")
    got = {r.level: (r.bucket, r.interval_start, r.match_count) for r in profiles.busiest_intervals_by_level(distribution).collect()}
    assert got == {"ERROR": (5, "00:10", 3), "INFO": (10, "00:20", 1)}


def test_longest_message_of_equals_is_that_of_the_least_line(lines):
    got = {r.level: (r.line_id, r.message, r.max_length) for r in profiles.longest_matching_message_text(lines, PATTERN).collect()}
    assert got == {"ERROR": (0, "hit 0", 5), "INFO": (10, "hit one", 7)}


def test_floor_division_is_exact_beyond_doubles(spark):
    values = [2**62 + 1, 2**53 + 3, -1, -4, 0, None]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: (r.three, r.same) for r in rows.select("v", clock.floor_div(F.col("v"), 3).alias("three"), clock.floor_div(F.col("v"), F.lit(1)).alias("same")).collect()}
    assert got == {v: (None, None) if v is None else (v // 3, v) for v in values}
