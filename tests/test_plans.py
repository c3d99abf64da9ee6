"""Plan shape: no Python evaluation, partial aggregation before the shuffle, pruned scans."""

from __future__ import annotations

from logtally.functions.grammar import DEFAULT_PATTERN
from logtally.plans import bundle, profiles, reports
from logtally.sources import scan, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lines(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return scan.visible_lines(tables.log_lines(spark, folder), tables.log_files(spark, folder))


def test_reports_stay_in_the_jvm_and_aggregate_before_shuffling(spark, data_root):
    lines = _lines(spark, data_root)
    for df in (
        reports.pattern_distribution(lines, on_bad_time="skip"),
        reports.error_intervals(lines, on_bad_time="skip"),
        reports.level_counts(lines),
        reports.longest_match_by_level(lines),
        profiles.match_rate_by_level(lines),
        bundle.bundle_rows(lines, DEFAULT_PATTERN, 2),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "partial_" in plan
        assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(reports.level_counts(_lines(spark, data_root)))
    assert "ReadSchema: struct<file_id:bigint,line:string>" in plan
