"""Clock arithmetic, interval labels, UTF-16 lengths and pattern checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions.text import compiles_as_java_regex, occurrences, utf16_length


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()[0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("10:46:52.000", 38_812_000),
        ("25:61:00.000", 93_660_000),
        ("10:00:00.5", 36_000_005),
        ("  \t10:00:00.5 trailing", 36_000_005),
        ("10:46:56.000 [main] ERROR app.A - fwd", 38_816_000),
        ("999999999:0:0.0", 999_999_999 * 3_600_000),
        ("2024-01-01 10:46:52.000", None),
        ("", None),
        ("10:46", None),
        ("-1:00:00.000", None),
        ("1 0:00:00.000", None),
        ("1234567890:00:00.000", None),
    ],
)
def test_ms_of_day(spark, text, expected):
    assert _one(spark, clock.ms_of_day(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "bucket, n, label",
    [
        (0, 2, "00:00"),
        (19406, 2, "46:52"),
        (21207, 2, "46:54"),
        (46830, 2, "01:00"),
        (-1, 2, "59:58"),
        (-1113, 2, "22:54"),
        (109, 300, "05:00"),
        (9_223_372_036_854_775_807, 3600, "00:00"),
        (-9_223_372_036_854_775_808, 7, "29:04"),
    ],
)
def test_interval_label(spark, bucket, n, label):
    assert _one(spark, clock.interval_label(F.col("v"), n), bucket, "v long") == label


def test_label_matches_python_arithmetic(spark):
    cases = [(b, n) for b in (-7201, -3601, -61, -1, 0, 1, 59, 1799, 43199, 10**12) for n in (1, 2, 7, 60, 3600)]
    df = spark.createDataFrame(cases, "b long, n int")
    got = df.select("b", "n", clock.interval_label(F.col("b"), F.col("n")).alias("l")).collect()
    for row in got:
        t = row.b * row.n
        assert row.l == f"{(t // 60) % 60:02d}:{t % 60:02d}"


def test_bucket_is_floor_division(spark):
    values = [0, 1, 1999, 2000, 3_599_999_999_999_999]
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = [r[0] for r in df.select(clock.bucket_of(F.col("ms"), 2)).collect()]
    assert got == [v // 2000 for v in values]


def test_utc_date_ignores_session_zone(spark):
    import datetime

    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        ts = datetime.datetime(2026, 3, 5, 23, 30, tzinfo=datetime.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(clock.utc_date(F.col("t"))).first()[0] == datetime.date(2026, 3, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utf16_length_counts_supplementary_characters_twice(spark):
    assert _one(spark, utf16_length(F.col("v")), "ab\U0001F600") == 4
    assert _one(spark, utf16_length(F.col("v")), "café 日志") == 7
    assert _one(spark, utf16_length(F.col("v")), "") == 0


def test_occurrences_are_non_overlapping_left_to_right(spark):
    run = "ae0" * 20
    assert _one(spark, occurrences(F.col("v"), "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"), run) == 2
    assert _one(spark, occurrences(F.col("v"), "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"), "ae0" * 4) == 0


def test_java_regex_check(spark):
    df = spark.createDataFrame(
        [("([a-c]",), ("",), (None,), ("(?i)time(d)?out",), ("café|日志",)], "p string"
    )
    got = [r[0] for r in df.select(compiles_as_java_regex(F.col("p"))).collect()]
    assert got == [False, True, False, True, True]
