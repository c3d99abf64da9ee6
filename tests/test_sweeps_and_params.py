"""Parameter checks and sweeps, against one report run per candidate."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from logtally.operators import buckets
from logtally.plans import params, reports, sweeps
from logtally.sources import scan, tables


def _lines(spark, folder):
    return scan.visible_lines(tables.log_lines(spark, folder), tables.log_files(spark, folder))


def test_validate_report_params(spark):
    rows = [
        (1, "default", "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}", 2),
        (2, "broken", "([a-c]", 2),
        (3, "missing", None, 2),
        (4, "empty", "", 3600),
        (5, "zero", "x", 0),
        (6, "negative", "x", -5),
        (7, "no_interval", "x", None),
        (8, "flags", "(?i)time(d)?out", 60),
    ]
    df = spark.createDataFrame(rows, "param_id long, name string, pattern string, interval_seconds int")
    got = {r.param_id: (r.valid, r.reason is None) for r in params.validate_report_params(df).collect()}
    assert got == {
        1: (True, True),
        2: (False, False),
        3: (False, False),
        4: (True, True),
        5: (False, False),
        6: (False, False),
        7: (False, False),
        8: (True, True),
    }
    assert [p.param_id for p in params.valid_param_sets(df)] == [1, 4, 8]
    import pytest

    with pytest.raises(params.InvalidParams):
        params.require_param_set(df, 2)
    assert params.require_param_set(df, 1).interval_seconds == 2


def test_interval_sweep_matches_one_report_per_length(spark, data_root):
    lines = _lines(spark, f"{data_root}/sf0.001")
    got = {r.interval_seconds: (r.report_rows, r.max_count, r.total_count) for r in sweeps.interval_sweep(lines).collect()}
    totals = set()
    for n in sweeps.SWEEP_INTERVALS:
        report = reports.pattern_distribution(lines, interval_seconds=n, on_bad_time=buckets.SKIP)
        row = report.agg(F.count(F.lit(1)), F.max("match_count"), F.sum("match_count")).first()
        assert got[n] == tuple(row)
        totals.add(row[2])
    assert len(totals) == 1


def test_pattern_sweep_matches_one_scan_per_set(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = _lines(spark, folder)
    sets = params.valid_param_sets(tables.report_params(spark, folder))
    got = {r.param_id: (r.match_lines, r.bucket_level_rows, r.bad_times) for r in sweeps.pattern_sweep(lines, sets).collect()}
    assert set(got) == {p.param_id for p in sets}
    for p in sets:
        report = reports.pattern_distribution(lines, p.pattern, p.interval_seconds, buckets.SKIP)
        row = report.agg(F.count(F.lit(1)), F.sum("match_count")).first()
        bad = buckets.bad_time_records(reports.matching_timed_records(lines, p.pattern)).count()
        assert got[p.param_id] == (row[1] or 0, row[0], bad)


def test_approximate_profiles_stay_within_bounds(spark, data_root):
    from logtally.functions.text import utf16_length
    from logtally.operators import parse
    from logtally.plans import profiles

    lines = _lines(spark, f"{data_root}/sf0.01")
    records = parse.parse_level_logs(lines)
    lengths = {}
    for r in records.select("level", utf16_length(F.col("message")).alias("n")).collect():
        lengths.setdefault(r.level, []).append(r.n)
    for row in profiles.message_length_quantiles_by_level(lines).collect():
        values = sorted(lengths[row.level])
        n = len(values)
        assert row.records == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n

    matching = reports.grep_matching(records)
    exact = {r.level: r.n for r in matching.groupBy("level").agg(F.count_distinct("message").alias("n")).collect()}
    for row in profiles.distinct_matching_messages_approx(lines).collect():
        assert abs(row.distinct_messages - exact[row.level]) <= 0.05 * exact[row.level]
