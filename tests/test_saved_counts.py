"""Reading saved count lines back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtally.sources import saved_counts as saved


@pytest.mark.parametrize(
    "line, kind, expected",
    [
        ("16210\tWARN\t12", "by_level", (16210, "WARN", 12)),
        ("  16210 WARN   12\t", "by_level", (16210, "WARN", 12)),
        ("-1113\tINFO\t3", "by_level", (-1113, "INFO", 3)),
        ("16345\tDEBUG\t-1450073199", "by_level", (16345, "DEBUG", -1450073199)),
        ("+7\tINFO\t+2", "by_level", (7, "INFO", 2)),
        ("16345\tWARN\tn/a", "by_level", None),
        ("", "by_level", None),
        ("   ", "errors", None),
        ("285\t1", "errors", (285, None, 1)),
        ("285\t1", "by_level", None),
        ("285\tINFO\t1", "errors", None),
        ("9223372036854775807\t2147483647", "errors", (9223372036854775807, None, 2147483647)),
        ("9223372036854775808\t1", "errors", None),
        ("1\t2147483648", "errors", None),
        ("1.5\t2", "errors", None),
        ("1 2", "errors", None),
    ],
)
def test_parse_count_line(spark, line, kind, expected):
    df = spark.createDataFrame([(line, kind)], "line string, kind string")
    row = df.select(saved.parse_count_line(F.col("line"), F.col("kind")).alias("c")).first().c
    if expected is None:
        assert not row.accepted
    else:
        assert row.accepted
        assert (row.bucket, row.level, row.match_count) == expected


def test_save_and_read_back(spark, scratch):
    counts = spark.createDataFrame([(5, "INFO", 3), (-2, "ERROR", 1)], "bucket long, level string, match_count long")
    with_text = counts.withColumn(
        "saved_line", saved.count_line_text(F.col("bucket"), F.col("match_count"), F.col("level"))
    )
    saved.save_counts(with_text, scratch)
    saved.save_counts(with_text, scratch)
    back = saved.read_counts(spark, scratch, saved.BY_LEVEL)
    assert sorted(map(tuple, back.collect())) == [(-2, "ERROR", 1), (5, "INFO", 3)]


def test_counts_beyond_32_bits_survive_saving_but_not_older_files(spark, scratch):
    big = 3_000_000_000
    counts = spark.createDataFrame([(1, "INFO", big), (2, "WARN", 7)], "bucket long, level string, match_count long")
    text = saved.count_line_text(F.col("bucket"), F.col("match_count"), F.col("level"))
    saved.save_counts(counts.withColumn("saved_line", text), scratch)
    assert {tuple(r) for r in saved.read_counts(spark, scratch, saved.BY_LEVEL).collect()} == {(1, "INFO", big), (2, "WARN", 7)}
    errors = counts.withColumn("saved_line", saved.count_line_text(F.col("bucket"), F.col("match_count")))
    saved.save_counts(errors, scratch + "/errors")
    assert {tuple(r) for r in saved.read_counts(spark, scratch + "/errors", saved.ERRORS).collect()} == {(1, big), (2, 7)}
    older = spark.read.text(scratch).select(saved.parse_count_line(F.col("value"), F.lit(saved.BY_LEVEL)).alias("c"))
    assert sorted(r.c.accepted for r in older.collect()) == [False, True]
