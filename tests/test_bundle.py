"""The one-scan bundle gives the same four reports as running each report alone."""

from __future__ import annotations

import pytest

from edge_lines import edge_frame
from logtally.functions.grammar import DEFAULT_PATTERN
from logtally.operators import buckets
from logtally.plans import bundle, params, reports
from logtally.sources import scan, tables


def _check(lines, pattern=DEFAULT_PATTERN, n=2):
    parts = bundle.split_reports(bundle.bundle_rows(lines, pattern, n), n)
    alone = {
        bundle.DISTRIBUTION: reports.pattern_distribution(lines, pattern, n, buckets.SKIP),
        bundle.ERRORS: reports.error_intervals(lines, pattern, n, buckets.SKIP),
        bundle.LEVELS: reports.level_counts(lines),
        bundle.LONGEST: reports.longest_match_by_level(lines, pattern),
    }
    for name, want in alone.items():
        got = parts[name].select(*want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), name


def test_bundle_on_edge_lines(spark):
    _check(edge_frame(spark))
    _check(edge_frame(spark), pattern="app", n=7)


def test_bundle_on_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    _check(scan.visible_lines(tables.log_lines(spark, folder), tables.log_files(spark, folder)))


def test_bundle_writes_four_folders_and_refuses_invalid_sets(spark, scratch):
    rows = [(1, "default", DEFAULT_PATTERN, 2), (2, "broken", "([a-c]", 2)]
    sets = spark.createDataFrame(rows, "param_id long, name string, pattern string, interval_seconds int")
    chosen = params.require_param_set(sets, 1)
    counts = bundle.run_report_bundle(spark, edge_frame(spark), chosen, f"{scratch}/out", f"{scratch}/work")
    assert {r.report: r.row_count for r in counts.collect()} == {
        bundle.DISTRIBUTION: 7,
        bundle.ERRORS: 3,
        bundle.LEVELS: 4,
        bundle.LONGEST: 4,
    }
    import os

    assert sorted(os.listdir(f"{scratch}/out")) == sorted(bundle.REPORTS)
    with pytest.raises(params.InvalidParams):
        params.require_param_set(sets, 2)
