"""The directory report on plain and compressed text files, made up for the test."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from logtally.plans import directory
from logtally.sources import scan

GOOD = "00:00:0{}.000 [t] INFO l - id ae1be2cf3ae0be1"
BAD = "2026-03-01 00:00:01.000 [t] WARN l - id ae1be2cf3ae0be1"


def _write(path, lines, opener=open):
    with opener(path, "wt", encoding="utf-8") as out:
        out.write("".join(f"{line}\n" for line in lines))


def test_report_counts_each_file_and_survives_a_failed_run(spark, scratch):
    logs, out = f"{scratch}/logs", f"{scratch}/out"
    os.mkdir(logs)
    _write(f"{logs}/a.log", [GOOD.format(1), GOOD.format(0), "", BAD, BAD, "\tat trace", "00:00:01.000 [t] INFO l - no id"])
    _write(f"{logs}/b.log.gz", [GOOD.format(4), "x" * 100_000], gzip.open)
    _write(f"{logs}/_hidden.log", [GOOD.format(1)])
    lines = scan.read_text_logs(spark, logs)
    found = directory.report_directory(spark, lines, out, f"{scratch}/work1").collect()
    assert sorted((os.path.basename(r.path), *r[1:]) for r in found) == [("a.log", 7, 2, 2), ("b.log.gz", 2, 1, 0)]
    quarantine = spark.read.parquet(f"{scratch}/work1/quarantine").collect()
    assert [(r.level, r.line, r.line_count) for r in quarantine] == [("WARN", BAD, 2)]
    report = "00:00\tINFO\t2\n00:04\tINFO\t1\n"
    assert open(f"{out}/report.tsv").read() == report

    failing = lines.withColumn("line", F.when(F.col("line") == "", F.raise_error(F.lit("stopped"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="stopped"):
        directory.report_directory(spark, failing, out, f"{scratch}/work2").collect()
    assert open(f"{out}/report.tsv").read() == report

    directory.report_directory(spark, lines.limit(0), out, f"{scratch}/work3").collect()
    assert open(f"{out}/report.tsv").read() == ""
    assert [n for n in os.listdir(out) if not n.startswith(".report")] == ["report.tsv"]
