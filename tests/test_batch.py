"""The batch over all parameter sets against the single reports."""

from __future__ import annotations

import glob
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logtally.plans import bundle, params, reports, table_jobs
from logtally.sources import scan, sinks, tables


def test_batch_equals_single_reports(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    got = defaultdict(list)
    for r in sorted(table_jobs.report_params_runs(spark, folder, scratch).collect()):
        got[r.param_id, r.report].append(r.text)
    sets = params.valid_param_sets(tables.report_params(spark, folder))
    assert {p for p, _ in got} == {s.param_id for s in sets}
    lines = scan.visible_lines(tables.log_lines(spark, folder), tables.log_files(spark, folder)).cache()
    for s in (sets[0], sets[-1]):
        rows = reports.pattern_distribution(lines, s.pattern, s.interval_seconds, "skip").collect()
        rows.sort(key=lambda r: (r.interval_start.encode(), r.level.encode(), r.bucket))
        want = [f"{r.interval_start}\t{r.level}\t{r.match_count}" for r in rows]
        assert got[s.param_id, "pattern_distribution_skip_bad_times"] == want
        rows = reports.error_intervals(lines, s.pattern, s.interval_seconds, "skip").collect()
        want = [f"{r.match_count}\t{r.interval_start}" for r in sorted(rows, key=lambda r: (-r.match_count, r.bucket))]
        assert got[s.param_id, "error_intervals_skip_bad_times"] == want
        assert got[s.param_id, "level_counts"] == [f"{r[0]}\t{r[1]}" for r in sorted(reports.level_counts(lines).collect())]
        longest = reports.longest_match_by_level(lines, s.pattern).collect()
        assert got[s.param_id, "longest_match_by_level"] == [f"{r[0]}\t{r[1]}" for r in sorted(longest)]
    lines.unpersist()


def test_sets_of_one_pattern_search_for_it_once(spark):
    times = ("00:00:02.500", "00:00:05.999", "00:00:06.000", "1999-01-01 00:00:06.000")
    # The message that the level-only grammar finds here ends at the line separator.
    texts = [*[f"{t} [t] ERROR l - zz9" for t in times], "00:00:01.000 INFO - x\u2028 [t] WARN l - zz9"]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    sets = [params.ParamSet(i, "", "zz9", i) for i in (2, 3, 6)]
    rows = bundle.batch_rows(lines, sets)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("zz9") == 1
    found = {(r.param_id, r.report, r.bucket, r.level): (r.match_count, r.max_length) for r in rows.collect()}
    for s in sets:
        alone = bundle.bundle_rows(lines, s.pattern, s.interval_seconds).collect()
        assert {(s.param_id, *r[:3]): tuple(r[3:]) for r in alone} == {k: v for k, v in found.items() if k[0] == s.param_id}
        for bucket in {2: (1, 2, 3), 3: (0, 1, 2), 6: (0, 1)}[s.interval_seconds]:
            count = 2 if (s.interval_seconds, bucket) == (6, 0) else 1
            assert found[s.param_id, bundle.DISTRIBUTION, bucket, "ERROR"] == (count, None)
            assert found[s.param_id, bundle.ERRORS, bucket, None] == (count, None)
        assert found[s.param_id, bundle.LEVELS, None, "INFO"] == (1, None)
        assert found[s.param_id, bundle.LONGEST, None, "ERROR"] == (4, 3)
    assert len(found) == 3 * 3 + 2 * (3 + 3 + 2)


def test_rerun_leaves_one_copy_and_a_failure_none(spark, scratch):
    def written(texts, fail=False):
        rows = spark.createDataFrame([(1, t) for t in texts], "key int, text string")
        if fail:
            rows = rows.withColumn("text", F.raise_error(F.lit("stopped")).cast("string"))
        return sinks.replace_reports(rows, scratch, ["key"], [F.col("text")])

    (file,) = written(["b", "a"])
    assert written(["c"]) == [file]
    assert [r.text for r in sinks.read_report_lines(spark, [file]).collect()] == ["c"]
    with pytest.raises(Exception, match="stopped"):
        written(["d"], fail=True)
    assert [r.text for r in sinks.read_report_lines(spark, [file]).collect()] == ["c"]
    assert glob.glob(f"{scratch}/key=1/*") == [f"{scratch}/key=1/report.tsv"]
