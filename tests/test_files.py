"""Reading log text files and writing report files."""

from __future__ import annotations

import glob
import gzip
import os

from logtally.plans import reports
from logtally.sources import scan, sinks


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


def test_read_text_logs(spark, scratch):
    _write(f"{scratch}/a.log", b"a\r\nb\rc\n\xffd")
    _write(f"{scratch}/b.log.gz", gzip.compress(b"zipped line\n"))
    _write(f"{scratch}/_h", b"hidden\n")
    _write(f"{scratch}/.h", b"hidden\n")
    _write(f"{scratch}/sub/n.log", b"nested\n")
    flat = sorted(r.line for r in scan.read_text_logs(spark, scratch).collect())
    assert flat == ["a", "b", "c", "zipped line", "�d"]
    deep = sorted(r.line for r in scan.read_text_logs(spark, scratch, recursive=True).collect())
    assert deep == ["a", "b", "c", "nested", "zipped line", "�d"]


def test_visible_paths(spark):
    paths = [
        "/logs/input/app.log",
        "/logs/input/app.log.gz",
        "/logs/input/_app.log",
        "/logs/input/.app.log",
        "/logs/input/archive/app.log",
        "/logs/input/archive/_x.log",
        "/logs/input/.old/app.log",
        "/logs/inputx/app.log",
        "/logs/input/",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    flat = [r.path for r in df.where(scan.visible_path(df.path)).collect()]
    deep = [r.path for r in df.where(scan.visible_path(df.path, recursive=True)).collect()]
    assert flat == ["/logs/input/app.log", "/logs/input/app.log.gz"]
    assert deep == flat + ["/logs/input/archive/app.log"]


def test_report_file_is_replaced_and_read_back_in_order(spark, scratch):
    counts = spark.createDataFrame(
        [("WARN", 3), ("DEBUG", 1), ("INFO", 4), ("ERROR", 6)], "level string, message_count long"
    ).repartition(3)
    target = f"{scratch}/report"
    reports.write_level_counts(counts, target)
    reports.write_level_counts(counts, target)
    data = [p for p in glob.glob(f"{target}/*") if not os.path.basename(p).startswith(("_", "."))]
    assert len(data) == 1
    lines = sinks.read_report_lines(spark, target).orderBy("line_no").collect()
    assert [(r.line_no, r.text) for r in lines] == [
        (1, "DEBUG\t1"),
        (2, "ERROR\t6"),
        (3, "INFO\t4"),
        (4, "WARN\t3"),
    ]
