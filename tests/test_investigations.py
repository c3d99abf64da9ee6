"""Templates, line places and daily baselines on small made-up rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from logtally.plans import investigations


def test_templates_mask_whole_words_with_a_digit(spark):
    made_up = ["  job 17\tof  a9b done ", "", "\t", "no numbers", "x" * 20_000, "é5 ٣ end."]
    rows = spark.createDataFrame([(m,) for m in made_up], "message string")
    found = [r[0] for r in rows.select(investigations.template_of(F.col("message"))).collect()]
    assert found == ["job # of # done", "", "", "no numbers", "x" * 20_000, "# ٣ end."]


def test_places_run_on_across_blocks(spark):
    numbers = [(1, -3), (2, 0), (3, 4), (4, 4), (5, 99), (6, 1000)]
    lines = spark.createDataFrame([(i, f, n) for f in (1, 2) for i, n in numbers], "line_id long, file_id long, line_no long")
    places = investigations.line_places(lines, block_lines=5).collect()
    assert sorted((r.file_id, r.line_id, r.place) for r in places) == [(f, i, i) for f in (1, 2) for i in range(1, 7)]


def test_baseline_is_the_mean_of_earlier_days_with_any_count(spark):
    day = datetime.date(2026, 3, 10)
    rows = [(0, 5, "INFO", 8), (-1, 5, "INFO", 3), (-2, 6, "INFO", 9), (-7, 5, "INFO", 6), (-8, 5, "INFO", 100)]
    counts = spark.createDataFrame(
        [(day + datetime.timedelta(days=d), b, level, n) for d, b, level, n in rows],
        "log_date date, bucket long, level string, match_count long",
    )
    found = {((r.log_date - day).days, r.bucket): (r.baseline_days, r.baseline) for r in investigations.against_earlier_days(counts).collect()}
    assert found == {(0, 5): (3, 3.0), (-1, 5): (3, 106 / 3), (-2, 6): (2, 0.0), (-7, 5): (1, 100.0), (-8, 5): (0, None)}
