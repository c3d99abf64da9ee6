"""Duration percentiles against sorted durations."""

from __future__ import annotations

import bisect
import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from logtally.plans import durations, incidents, table_jobs
from logtally.sources import scan, tables

HOUR = 3_600_000
PATTERN = re.compile(durations.DURATION)


def _check(rows, groups):
    assert {(r.grain, r.start_ms, r.template) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.grain, r.start_ms, r.template])
        assert r.records == len(values)
        for name, q in durations.QUANTILES.items():
            low, high = bisect.bisect_left(values, r[name]) + 1, bisect.bisect_right(values, r[name])
            wanted, slack = math.ceil(q * len(values)), 1 + 0.01 * len(values)
            assert low <= high and low - slack <= wanted <= high + slack


def _grains(at_ms):
    return ("hour", at_ms // HOUR * HOUR), ("day", at_ms // (24 * HOUR) * 24 * HOUR), ("all", 0)


def test_percentiles_of_the_tables(spark, data_root):
    folder = f"{data_root}/odd"
    files = scan.visible_files(tables.log_files(spark, folder))
    dated = incidents.dated_files(files, tables.file_dates(spark, folder))
    days = {r.file_id: r.day for r in dated.select("file_id", F.unix_date("log_date").alias("day")).collect()}
    times = {r.line_id: r.ms_of_day for r in table_jobs.time_buckets(spark, folder).collect()}
    file_of = {r.line_id: r.file_id for r in tables.log_lines(spark, folder).select("line_id", "file_id").collect()}
    groups = defaultdict(list)
    for line_id, message in {(r.line_id, r.message) for r in table_jobs.parse_timed_logs(spark, folder).collect()}:
        found = PATTERN.search(message)
        if found and times[line_id] is not None and file_of[line_id] in days:
            words = [w for w in re.split("[ \t]+", message) if w]
            template = " ".join("#" if re.search("[0-9]", w) else w for w in words)
            for grain in _grains(days[file_of[line_id]] * 24 * HOUR + times[line_id]):
                groups[(*grain, template)].append(int(found[1]))
    assert groups
    _check(table_jobs.duration_percentiles(spark, folder).collect(), groups)


def test_large_groups_stay_within_the_allowed_rank(spark):
    n = 120_000
    value = (F.col("id") * 7919 % 100_003) * (F.col("id") % 3)
    clocks = F.concat(F.lpad((F.col("id") % 30).cast("string"), 2, "0"), F.lit(":00:00.000"))
    made_up = F.concat(clocks, F.lit(" [t] INFO l - took "), value.cast("string"), F.lit(" ms"))
    lines = spark.range(n).select(F.col("id").alias("line_id"), F.lit(1).cast("long").alias("file_id"), made_up.alias("line"))
    dated = spark.sql("SELECT 1L AS file_id, 'a' AS host, DATE'1970-01-01' AS log_date")
    groups = defaultdict(list)
    for i in range(n):
        for grain in _grains(i % 30 * HOUR):
            groups[(*grain, "took # ms")].append(i * 7919 % 100_003 * (i % 3))
    _check(durations.duration_percentiles(durations.hourly_durations(lines, dated)).collect(), groups)
