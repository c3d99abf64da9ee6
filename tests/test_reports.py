"""The four reports on hand-made edge-case lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edge_lines import EDGE_LINES, edge_frame
from logtally.operators import buckets, parse
from logtally.plans import reports


def _levels(df):
    return {r.line_id: r.level for r in df.select("line_id", "level").collect()}


def test_each_grammar_reads_its_own_level(spark):
    lines = edge_frame(spark)
    timed = _levels(parse.parse_timed_logs(lines))
    errors = _levels(parse.parse_error_logs(lines))
    first = _levels(parse.parse_level_logs(lines))
    for i, (_line, want_timed, want_error, want_first) in enumerate(EDGE_LINES, start=1):
        assert timed.get(i) == want_timed, i
        assert errors.get(i) == want_error, i
        assert first.get(i) == want_first, i


def test_message_is_text_after_last_dash(spark):
    lines = edge_frame(spark)
    messages = {r.line_id: r.message for r in parse.parse_level_logs(lines).collect()}
    assert messages[7] == "done"
    assert messages[15] == ""
    timed = {r.line_id: r for r in parse.parse_timed_logs(lines).collect()}
    assert timed[11].time_text == "10:46:56.000 [main] ERROR app.A - fwd"


def test_pattern_distribution_skips_bad_times(spark):
    got = reports.pattern_distribution(edge_frame(spark), on_bad_time=buckets.SKIP)
    rows = [tuple(r) for r in got.orderBy("interval_start", "level", "bucket").collect()]
    assert rows == [
        ("01:00", "DEBUG", 1, 46830),
        ("46:52", "DEBUG", 1, 19406),
        ("46:52", "INFO", 2, 19406),
        ("46:54", "ERROR", 2, 19407),
        ("46:54", "ERROR", 1, 21207),
        ("46:56", "INFO", 1, 19408),
        ("46:58", "WARN", 1, 19409),
    ]


def test_pattern_distribution_fails_on_bad_time(spark):
    with pytest.raises(Exception, match="unreadable time"):
        reports.pattern_distribution(edge_frame(spark)).collect()
    # Without the bad line the same report succeeds.
    assert reports.pattern_distribution(edge_frame(spark, with_bad_time=False)).count() == 7


def test_error_intervals_use_error_grammar(spark):
    got = reports.error_intervals(edge_frame(spark), on_bad_time=buckets.SKIP)
    rows = [tuple(r) for r in got.orderBy(*reports.error_order()).collect()]
    assert rows == [(2, "46:54", 19407), (1, "46:56", 19408), (1, "46:54", 21207)]
    with pytest.raises(Exception, match="unreadable time"):
        reports.error_intervals(edge_frame(spark)).collect()


def test_level_counts(spark):
    got = {r.level: r.message_count for r in reports.level_counts(edge_frame(spark)).collect()}
    assert got == {"DEBUG": 1, "ERROR": 6, "INFO": 4, "WARN": 3}


def test_longest_match_measures_whole_message_in_utf16(spark):
    got = {r.level: r.max_length for r in reports.longest_match_by_level(edge_frame(spark)).collect()}
    assert got == {"DEBUG": 15, "ERROR": 17, "INFO": 35, "WARN": 17}


def test_total_count_does_not_depend_on_interval(spark):
    lines = edge_frame(spark)
    totals = set()
    for n in (1, 2, 7, 300, 3600):
        df = reports.pattern_distribution(lines, interval_seconds=n, on_bad_time=buckets.SKIP)
        totals.add(df.agg(F.sum("match_count")).first()[0])
    assert totals == {9}


def test_result_does_not_depend_on_partitioning(spark):
    lines = edge_frame(spark)
    one = reports.pattern_distribution(lines.coalesce(1), on_bad_time=buckets.SKIP)
    many = reports.pattern_distribution(lines.repartition(7), on_bad_time=buckets.SKIP)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_empty_input_gives_empty_reports(spark):
    empty = spark.createDataFrame([], "line_id long, file_id long, line_no long, line string")
    df = reports.pattern_distribution(empty, on_bad_time=buckets.SKIP)
    assert df.count() == 0
    assert df.columns == ["interval_start", "level", "match_count", "bucket"]
    assert reports.level_counts(empty).count() == 0


def test_interval_must_be_positive(spark):
    with pytest.raises(ValueError):
        reports.pattern_distribution(edge_frame(spark), interval_seconds=0)


def test_two_stage_report_writes_ordered_file(spark, scratch):
    lines = edge_frame(spark)
    for _ in range(2):
        report = reports.run_pattern_distribution(
            spark, lines, f"{scratch}/temp", f"{scratch}/report", on_bad_time=buckets.SKIP
        )
    assert report.count() == 7
    import glob

    files = [p for p in glob.glob(f"{scratch}/report/*") if not p.split("/")[-1].startswith(("_", "."))]
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as handle:
        text = handle.read().splitlines()
    assert text == [
        "01:00\tDEBUG\t1",
        "46:52\tDEBUG\t1",
        "46:52\tINFO\t2",
        "46:54\tERROR\t2",
        "46:54\tERROR\t1",
        "46:56\tINFO\t1",
        "46:58\tWARN\t1",
    ]


def test_sorts_follow_byte_order_and_rank_order(spark):
    from logtally.operators import aggregate

    distribution = reports.pattern_distribution(edge_frame(spark), on_bad_time=buckets.SKIP)
    by_key = aggregate.sort_by_key(distribution, ["interval_start", "level", "bucket"]).collect()
    assert [(r.interval_start, r.level) for r in by_key][:3] == [("01:00", "DEBUG"), ("46:52", "DEBUG"), ("46:52", "INFO")]
    ranked = aggregate.sort_by_count_desc(reports.error_intervals(edge_frame(spark), on_bad_time=buckets.SKIP))
    assert [r.bucket for r in ranked.collect()] == [19407, 19408, 21207]


def test_unparsed_reasons(spark):
    rows = [
        (1, ""),
        (2, " \t "),
        (3, " \u2028"),
        (4, "\tat a.B.run(B.java:1)"),
        (5, "  Caused by: x"),
        (6, "10:00:00.000 [m] TRACE a - x"),
        (7, "10:00:00.000 [m] INFO a - x"),
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r.line_id: r.reason for r in parse.unparsed_lines(df).collect()}
    assert got == {1: "blank", 2: "blank", 3: "other", 4: "continuation", 5: "continuation", 6: "other"}


def test_report_file_round_trips_with_its_schema(spark, scratch):
    from logtally.sources import sinks

    report = reports.pattern_distribution(edge_frame(spark), on_bad_time=buckets.SKIP)
    reports.write_distribution(report, f"{scratch}/r1")
    back = sinks.read_report(spark, f"{scratch}/r1", "interval_start string, level string, match_count bigint")
    want = report.select("interval_start", "level", "match_count")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
