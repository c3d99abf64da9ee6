"""The scheduled batch: all four reports for every usable parameter set, from one scan of the logs.

Reports are written aside first and then put in place file by file, so a run
that fails leaves the reports of earlier runs as they were.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions import grammar as g
from logtally.operators import buckets, parse
from logtally.plans import bundle, reports
from logtally.plans.params import ParamSet, valid_param_sets, validate_report_params
from logtally.sources import sinks

log = logging.getLogger(__name__)


def bad_time_matches(lines: DataFrame, sets: list[ParamSet]) -> DataFrame:
    """Records with unreadable times, once for each set whose pattern they match, with its param_id."""
    records = buckets.bad_time_records(parse.parse_timed_logs(lines.where(reports.may_have_bad_time(F.col("line")))))
    matched = F.array(*[F.when(g.contains_pattern(F.col("message"), s.pattern), F.lit(s.param_id).cast("long")) for s in sets])
    return records.select(F.explode(F.array_compact(matched)).alias("param_id"), *[c for c in records.columns if c != "param_id"])


def report_lines(rows: DataFrame, sets: list[ParamSet]) -> tuple[DataFrame, list[Column]]:
    """The lines of all report files: param_id, report, text; and what to sort each file by."""
    intervals = F.create_map(*[F.lit(x) for s in sets for x in (s.param_id, s.interval_seconds)])
    start = clock.interval_label(F.col("bucket"), F.element_at(intervals, F.col("param_id")))
    labelled = rows.withColumn("start", start)

    def by_report(texts: dict[str, Column]) -> Column:
        found = F.lit(None)
        for name, text in texts.items():
            found = F.when(F.col("report") == name, text).otherwise(found)
        return found

    text = by_report(
        {
            bundle.DISTRIBUTION: sinks.tsv_line("start", "level", "match_count"),
            bundle.ERRORS: sinks.tsv_line("match_count", "start"),
            bundle.LEVELS: sinks.tsv_line("level", "match_count"),
            bundle.LONGEST: sinks.tsv_line("level", "max_length"),
        }
    )
    order = [
        by_report({bundle.DISTRIBUTION: F.col("start")}),
        F.col("level"),
        by_report({bundle.ERRORS: -F.col("match_count")}),
        F.col("bucket"),
    ]
    return labelled.withColumn("text", text), order


def run_param_sets(spark: SparkSession, lines: DataFrame, params: DataFrame, out_dir: str, work_dir: str) -> DataFrame:
    """Write ``out_dir/param_id=<id>/report=<name>/report.tsv`` for every usable set and return their lines.

    Returns param_id, report, line_no (from 1) and text. Unusable sets are named in
    the log and in ``work_dir/invalid``, and don't stop the others. Matching
    records with unreadable times go to ``work_dir/quarantine`` with the param_id. A
    report without rows has no file; one that an earlier run left stays.
    """
    invalid = validate_report_params(params).where("not valid")
    sinks.write_table(invalid, f"{work_dir}/invalid")
    for row in invalid.orderBy("param_id").collect():
        log.warning("parameter set %s (%s) is left out: %s", row.param_id, row["name"], row.reason)
    sets = valid_param_sets(params)
    if not sets:
        return spark.createDataFrame([], "param_id long, report string, line_no long, text string")
    sinks.write_table(bad_time_matches(lines, sets), f"{work_dir}/quarantine")
    sinks.write_table(bundle.batch_rows(lines, sets), f"{work_dir}/rows")
    rows, order = report_lines(spark.read.parquet(f"{work_dir}/rows"), sets)
    files = sinks.replace_reports(rows, out_dir, ["param_id", "report"], order)
    found = sinks.read_report_lines(spark, files) if files else spark.createDataFrame([], "file string, line_no long, text string")
    return found.select(
        F.regexp_extract("file", r"/param_id=(\d+)/report=", 1).cast("long").alias("param_id"),
        F.regexp_extract("file", r"/report=([^/]+)/[^/]+\z", 1).alias("report"),
        "line_no",
        "text",
    )
