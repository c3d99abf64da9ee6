"""Streaming jobs: results after stops and restarts equal the batch results."""

from __future__ import annotations

import os
import time

from logtally.operators import buckets
from logtally.plans import reports, structure
from logtally.streaming import jobs

from edge_lines import EDGE_LINES


def _landed_rows():
    # Made-up log files: the edge-case lines spread over three files plus a hidden one.
    rows = []
    for i, (line, *_levels) in enumerate(EDGE_LINES):
        file_id = i % 3 + 1
        rows.append((i + 1, file_id, i + 1, line, f"/logs/input/f{file_id}.log"))
    rows.append((100, 9, 1, EDGE_LINES[0][0], "/logs/input/_hidden.log"))
    return rows


def _land(spark, rows, path):
    df = spark.createDataFrame(rows, jobs.LANDED_SCHEMA)
    df.repartition(2, "file_id").write.mode("append").parquet(path)


def test_streams_equal_batch_after_restart(spark, scratch):
    rows = _landed_rows()
    first = [r for r in rows if r[1] in (1, 9)]
    second = [r for r in rows if r[1] not in (1, 9)]
    # The second wave re-delivers one line of the first wave.
    second.append(first[0])
    landing = f"{scratch}/landing"
    for wave in (first, second):
        _land(spark, wave, landing)
        jobs.run_to_end(jobs.start_level_counts(spark, landing, f"{scratch}/c1", f"{scratch}/r1", files_per_batch=1))
        jobs.run_to_end(
            jobs.start_pattern_distribution(
                spark, landing, f"{scratch}/c2", f"{scratch}/r2", f"{scratch}/q2", files_per_batch=1
            )
        )
        jobs.run_to_end(jobs.start_ingest_log_lines(spark, landing, f"{scratch}/c3", f"{scratch}/t3", files_per_batch=1))
        jobs.run_to_end(jobs.start_error_intervals(spark, landing, f"{scratch}/c4", f"{scratch}/r4", files_per_batch=1))

    all_rows = spark.createDataFrame(first + second, jobs.LANDED_SCHEMA)
    visible = all_rows.where(~all_rows.path.contains("_hidden"))
    level_counts = reports.level_counts(visible)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/r1").collect())) == sorted(map(tuple, level_counts.collect()))

    distribution = reports.pattern_distribution(visible, on_bad_time=buckets.SKIP)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/r2").collect())) == sorted(map(tuple, distribution.collect()))
    assert [r.line_id for r in spark.read.parquet(f"{scratch}/q2").collect()] == [18]

    table = spark.read.parquet(f"{scratch}/t3")
    expected = structure.structure_lines(visible.dropDuplicates(["line_id"]))
    assert table.count() == table.select("line_id").distinct().count() == 18
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, expected.collect()))

    ranked = reports.error_intervals(visible, on_bad_time=buckets.SKIP)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/r4").collect())) == sorted(map(tuple, ranked.collect()))


def test_old_files_and_other_patterns_are_read(spark, scratch):
    # Made-up lines; one file was last modified ten days before the others.
    lines = ["10:00:00.000 [main] INFO a - one zebra", "yesterday [main] INFO a - two zebra", "11:00:00.000 [x] WARN a - three"]
    landing = f"{scratch}/landing"
    for i, line in enumerate(lines):
        rows = [(i, 1, i, line, "/logs/input/f.log")]
        spark.createDataFrame(rows, jobs.LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if i == 0:
            long_ago = time.time() - 10 * 86400
            for name in os.listdir(landing):
                os.utime(f"{landing}/{name}", (long_ago, long_ago))
    jobs.run_to_end(jobs.start_level_counts(spark, landing, f"{scratch}/c1", f"{scratch}/r1"))
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/r1").collect()} == {("INFO", 2), ("WARN", 1)}
    jobs.run_to_end(
        jobs.start_pattern_distribution(spark, landing, f"{scratch}/c2", f"{scratch}/r2", f"{scratch}/q2", pattern="zebra")
    )
    assert [r.match_count for r in spark.read.parquet(f"{scratch}/r2").collect()] == [1]
    assert [r.time_text for r in spark.read.parquet(f"{scratch}/q2").collect()] == ["yesterday"]
    jobs.run_to_end(
        jobs.start_longest_match_by_level(spark, landing, f"{scratch}/c3", f"{scratch}/r3", pattern="zebra|three")
    )
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/r3").collect()} == {("INFO", 9), ("WARN", 5)}
