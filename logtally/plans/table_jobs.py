"""Jobs over the service's tables: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``. Jobs whose work includes
writing (reports, quarantines, saved counts, tables) write under a fresh run
folder in the shared checkpoint folder and return what they wrote, read back.
All parameters are the reports' defaults; the DataFrame-level functions in
the other modules take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally import workspace
from logtally.operators import buckets, dedupe, parse, traces
from logtally.plans import (
    batch,
    bundle,
    changes,
    durations,
    incidents,
    investigations,
    params,
    profiles,
    reports,
    saved,
    structure,
    sweeps,
    timeline,
)
from logtally.sources import saved_counts as saved_text
from logtally.sources import scan, sinks, tables

DEFAULT_PARAM_ID = 1


def _visible(spark: SparkSession, folder: str, file_columns: tuple[str, ...] = ()) -> DataFrame:
    """Lines of the visible log files, repeated rows kept."""
    return scan.visible_lines(tables.log_lines_to_parse(spark, folder), tables.log_files(spark, folder), file_columns)


def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = workspace.run_folder(spark, job)
    sinks.write_table(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reading


def scan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the files directly in the input directory, hidden files skipped."""
    return scan.scan_logs(tables.log_lines(spark, folder), tables.log_files(spark, folder))


def scan_logs_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files below the input directory, hidden names skipped."""
    return scan.scan_logs(tables.log_lines(spark, folder), tables.log_files(spark, folder), recursive=True)


def parse_timed_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Timed records of the visible lines: line_id, time_text, level, message."""
    records = parse.parse_timed_logs(_visible(spark, folder).select("line_id", "line"))
    return records.select("line_id", "time_text", "level", "message")


def parse_error_logs(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR records by the error grammar: line_id, time_text, level, message."""
    records = parse.parse_error_logs(_visible(spark, folder).select("line_id", "line"))
    return records.select("line_id", "time_text", "level", "message")


def parse_level_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Level records by the level-only grammar: line_id, level, message."""
    records = parse.parse_level_logs(_visible(spark, folder).select("line_id", "line"))
    return records.select("line_id", "level", "message")


def grep_matching_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Level records whose message holds the default pattern: line_id, level, message."""
    records = parse.parse_level_logs(_visible(spark, folder).select("line_id", "line"))
    return reports.grep_matching(records).select("line_id", "level", "message")


def time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Timed records with ms_of_day, bucket and interval_start at 2 s (NULLs for bad times)."""
    records = parse.parse_timed_logs(_visible(spark, folder).select("line_id", "line"))
    keyed = buckets.time_buckets(records, reports.DEFAULT_INTERVAL_SECONDS)
    return keyed.select("line_id", "level", "ms_of_day", "bucket", "interval_start")


def structure_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated, parsed log table, written as a table and read back."""
    files = tables.log_files(spark, folder)
    lines = scan.visible_lines(tables.log_lines_to_parse(spark, folder), files)
    table = structure.structure_log_lines(lines.select(*dedupe.LINE_COLUMNS), scan.visible_files(files))
    return _write_and_read(spark, table, "structure_log_lines")


def deduplicate_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line_id of the line table once, hidden and archived files included."""
    distinct = dedupe.deduplicate_lines(tables.log_lines(spark, folder))
    return _write_and_read(spark, distinct, "deduplicate_log_lines")


def unparsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the visible lines no grammar parses, with a reason."""
    lines = _visible(spark, folder).select("line_id", "file_id", "line_no", "line")
    return _write_and_read(spark, parse.unparsed_lines(lines), "unparsed_lines")


def bad_time_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of matching timed records whose time cannot be read."""
    lines = _visible(spark, folder).select("line_id", "file_id", "line_no", "line")
    bad = reports.bad_time_matches(lines)
    quarantine = bad.select("line_id", "file_id", "line_no", "time_text", "line")
    return _write_and_read(spark, quarantine, "bad_time_lines")


def level_parser_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visible lines whose timed and level-only readings differ."""
    return parse.level_parser_disagreements(_visible(spark, folder))


def attach_stack_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Records with the number of stack-trace lines that follow them in their file."""
    records = traces.attach_stack_traces(tables.log_lines_to_parse(spark, folder))
    # Hidden files go last: joined before, the lines could be dealt out by file, and a large file to one task.
    return scan.visible_lines(records, tables.log_files(spark, folder)).select(*records.columns)


# ---------------------------------------------------------------- the four reports


def pattern_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Matching messages per interval and level; fails on an unreadable time."""
    run = workspace.run_folder(spark, "pattern_distribution")
    return reports.run_pattern_distribution(
        spark, _visible(spark, folder), f"{run}/temp", f"{run}/report", on_bad_time=buckets.FAIL
    )


def pattern_distribution_skip_bad_times(spark: SparkSession, folder: str) -> DataFrame:
    """Matching messages per interval and level; unreadable times are quarantined."""
    run = workspace.run_folder(spark, "pattern_distribution_skip_bad_times")
    lines = _visible(spark, folder)
    bad = reports.bad_time_matches(lines)
    sinks.write_table(bad.select("line_id", "file_id", "line_no", "time_text", "line"), f"{run}/quarantine")
    return reports.run_pattern_distribution(
        spark, lines, f"{run}/temp", f"{run}/report", on_bad_time=buckets.SKIP
    )


def error_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals ranked by matching ERROR messages; fails on an unreadable time."""
    run = workspace.run_folder(spark, "error_intervals")
    return reports.run_error_intervals(
        spark, _visible(spark, folder), f"{run}/temp", f"{run}/report", on_bad_time=buckets.FAIL
    )


def error_intervals_skip_bad_times(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals ranked by matching ERROR messages; unreadable times are quarantined."""
    run = workspace.run_folder(spark, "error_intervals_skip_bad_times")
    lines = _visible(spark, folder)
    bad = reports.bad_time_matches(lines, errors_only=True)
    sinks.write_table(bad.select("line_id", "file_id", "line_no", "time_text", "line"), f"{run}/quarantine")
    return reports.run_error_intervals(
        spark, lines, f"{run}/temp", f"{run}/report", on_bad_time=buckets.SKIP
    )


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All messages per level, written as the ordered report file and read back from it."""
    path = workspace.run_folder(spark, "level_counts")
    reports.write_level_counts(reports.level_counts(_visible(spark, folder)), path)
    return sinks.read_report(spark, path, "level string, message_count bigint")


def longest_match_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Longest matching message length per level, written as the report file and read back from it."""
    path = workspace.run_folder(spark, "longest_match_by_level")
    reports.write_longest_match(reports.longest_match_by_level(_visible(spark, folder)), path)
    return sinks.read_report(spark, path, "level string, max_length bigint")


def level_counts_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The level-count report file read back line by line: line_no, text."""
    path = workspace.run_folder(spark, "level_counts_tsv")
    reports.write_level_counts(reports.level_counts(_visible(spark, folder)), path)
    return sinks.read_report_lines(spark, path).select("line_no", "text")


def bucket_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """First stage of the distribution report, saved as text and read back."""
    path = workspace.run_folder(spark, "bucket_level_counts")
    saved_text.save_counts(reports.bucket_level_counts(_visible(spark, folder)), path)
    back = spark.read.text(path).select(
        saved_text.parse_count_line(F.col("value"), F.lit(saved_text.BY_LEVEL), "long").alias("c"),
        F.col("value").alias("saved_line"),
    )
    return back.select("c.bucket", "c.level", "c.match_count", "saved_line")


def error_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """First stage of the error report, saved as text and read back."""
    path = workspace.run_folder(spark, "error_bucket_counts")
    saved_text.save_counts(reports.error_bucket_counts(_visible(spark, folder)), path)
    back = spark.read.text(path).select(
        saved_text.parse_count_line(F.col("value"), F.lit(saved_text.ERRORS), "long").alias("c"),
        F.col("value").alias("saved_line"),
    )
    return back.select("c.bucket", "c.match_count", "saved_line")


# ---------------------------------------------------------------- saved counts


def _saved(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.count_lines(spark, folder), tables.count_runs(spark, folder)


def reload_saved_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Saved count lines of any run read back as typed rows."""
    return saved.reload_saved_counts(*_saved(spark, folder))


def saved_count_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of saved count lines that cannot be read back."""
    return _write_and_read(spark, saved.saved_count_rejects(*_saved(spark, folder)), "saved_count_rejects")


def pattern_distribution_from_saved_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled by-level counts of finished runs; one report file per run."""
    report = saved.pattern_distribution_from_saved_counts(*_saved(spark, folder))
    rows = _write_and_read(spark, report, "pattern_distribution_from_saved_counts/rows")
    saved.write_distribution_per_run(rows, workspace.run_folder(spark, "pattern_distribution_from_saved_counts/report"))
    return rows


def error_intervals_from_saved_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled ERROR counts of finished runs; one rank-ordered report file per run."""
    report = saved.error_intervals_from_saved_counts(*_saved(spark, folder))
    rows = _write_and_read(spark, report, "error_intervals_from_saved_counts/rows")
    saved.write_error_intervals_per_run(rows, workspace.run_folder(spark, "error_intervals_from_saved_counts/report"))
    return rows


def stale_saved_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Saved count files of runs that did not finish."""
    return saved.stale_saved_outputs(*_saved(spark, folder))


# ---------------------------------------------------------------- parameters


def validate_report_params(spark: SparkSession, folder: str) -> DataFrame:
    """Each parameter set checked: param_id, name, valid, reason."""
    return params.validate_report_params(tables.report_params(spark, folder))


def report_bundle(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The four reports for parameter set 1 from one scan, written below ``out_dir``: report, row_count.

    Without ``out_dir`` they go to a new folder.
    """
    chosen = params.require_param_set(tables.report_params(spark, folder), DEFAULT_PARAM_ID)
    run = workspace.run_folder(spark, "report_bundle")
    return bundle.run_report_bundle(spark, _visible(spark, folder), chosen, out_dir or f"{run}/reports", f"{run}/rows")


def report_params_runs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All four reports for every usable parameter set, written below ``out_dir``: param_id, report, line_no, text.

    Without ``out_dir`` they go to a new folder.
    """
    run = workspace.run_folder(spark, "report_params_runs")
    return batch.run_param_sets(
        spark, _visible(spark, folder), tables.report_params(spark, folder), out_dir or f"{run}/reports", run
    )


def pattern_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution counting for every valid parameter set in one scan."""
    sets = params.valid_param_sets(tables.report_params(spark, folder))
    return sweeps.pattern_sweep(_visible(spark, folder), sets)


def interval_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution report size, peak and total for candidate interval lengths."""
    return sweeps.interval_sweep(_visible(spark, folder))


# ---------------------------------------------------------------- profiles and drill-downs


def match_rate_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Per level: messages, matching messages and their share."""
    return profiles.match_rate_by_level(_visible(spark, folder))


def pattern_occurrence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per level: matching lines and pattern occurrences."""
    return profiles.pattern_occurrence_counts(_visible(spark, folder))


def message_length_quantiles_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Per level: record count and approximate length percentiles."""
    return profiles.message_length_quantiles_by_level(_visible(spark, folder))


def distinct_matching_messages_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per level: estimated distinct matching message texts."""
    return profiles.distinct_matching_messages_approx(_visible(spark, folder))


def longest_matching_message_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per level: the longest matching message and its line."""
    return profiles.longest_matching_message_text(_visible(spark, folder))


def log_volume_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per visible file: lines, parsed lines, errors and matches."""
    files = tables.log_files(spark, folder)
    return profiles.log_volume_by_file(tables.log_lines_to_parse(spark, folder), scan.visible_files(files))


def level_counts_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Level records per writing host and level."""
    files = tables.log_files(spark, folder)
    return profiles.level_counts_by_host(tables.log_lines_to_parse(spark, folder), scan.visible_files(files))


def daily_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Level records per UTC arrival date of their file and level."""
    files = tables.log_files(spark, folder)
    return profiles.daily_level_counts(tables.log_lines_to_parse(spark, folder), scan.visible_files(files))


def error_share_by_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Per five-minute interval: timed messages and the ERROR share."""
    return profiles.error_share_by_interval(_visible(spark, folder), 300)


def busiest_intervals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Per level, the interval with the most matching messages."""
    distribution = reports.pattern_distribution(_visible(spark, folder), on_bad_time=buckets.SKIP)
    return profiles.busiest_intervals_by_level(distribution)


def interval_level_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Matching counts with one row per interval and one column per level."""
    return profiles.interval_level_matrix(_visible(spark, folder))


def top_error_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The ten intervals with the most matching ERROR messages."""
    return profiles.top_error_intervals(_visible(spark, folder))


def top_interval_error_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Matching ERROR records of the top-ranked interval."""
    return profiles.top_interval_error_lines(_visible(spark, folder))



def pattern_distribution_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Matching messages per writing host, interval and level."""
    files = tables.log_files(spark, folder)
    lines = scan.visible_lines(tables.log_lines_to_parse(spark, folder), files)
    return profiles.pattern_distribution_by_host(lines, scan.visible_files(files))


def error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive 2-second intervals with two or more matching ERROR messages."""
    return profiles.error_bursts(_visible(spark, folder))


# ---------------------------------------------------------------- investigations


def _visible_files(spark: SparkSession, folder: str) -> DataFrame:
    return scan.visible_files(tables.log_files(spark, folder))


def matched_string_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every string the default pattern finds, with its lines, hosts and errors."""
    return investigations.matched_string_trace(tables.log_lines_to_parse(spark, folder), _visible_files(spark, folder))


def message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages grouped by their text without numbers and ids, per level."""
    return investigations.message_templates(
        tables.log_lines_to_parse(spark, folder), _visible_files(spark, folder), tables.file_dates(spark, folder)
    )


def matching_error_context(spark: SparkSession, folder: str) -> DataFrame:
    """The five lines before and after each matching ERROR in its file."""
    lines = tables.log_lines_to_parse(spark, folder)
    marks = _write_and_read(spark, investigations.error_marks(lines), "matching_error_context")
    return investigations.matching_error_context(marks, lines, _visible_files(spark, folder))


def daily_interval_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Matching messages per day, five-minute interval and level, against the seven days before."""
    counts = investigations.daily_interval_counts(
        tables.log_lines_to_parse(spark, folder), _visible_files(spark, folder), tables.file_dates(spark, folder)
    )
    return investigations.against_earlier_days(_write_and_read(spark, counts, "daily_interval_baseline"))


# ---------------------------------------------------------------- incidents


def _dated_files(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.dated_files(_visible_files(spark, folder), tables.file_dates(spark, folder))


def error_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each host's errors with no quiet minute between them, as one incident with real dates."""
    found = incidents.error_summaries(tables.log_lines_to_parse(spark, folder), _dated_files(spark, folder))
    return incidents.error_sessions(_write_and_read(spark, found, "error_sessions"))


def cross_host_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts whose incidents meet in time, and which of them failed first."""
    sessions = _write_and_read(spark, error_sessions(spark, folder), "cross_host_bursts")
    return incidents.cross_host_bursts(sessions)


def rare_message_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that rarely follow the one before them in their thread."""
    records = incidents.thread_records(_visible(spark, folder))
    return incidents.rare_message_transitions(_write_and_read(spark, records, "rare_message_transitions"))


def merged_log_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all hosts as one numbered timeline, also written as text files."""
    run = workspace.run_folder(spark, "merged_log_timeline")
    return timeline.write_timeline(
        spark, tables.log_lines_to_parse(spark, folder), _dated_files(spark, folder), f"{run}/table", f"{run}/text"
    )


def message_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of messages that became more or less frequent, and since which day."""
    daily = changes.daily_templates(tables.log_lines_to_parse(spark, folder), _dated_files(spark, folder))
    return changes.message_rate_changes(_write_and_read(spark, daily, "message_rate_changes"))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of reported durations per kind of message and hour, day or whole period."""
    hourly = durations.hourly_durations(tables.log_lines_to_parse(spark, folder), _dated_files(spark, folder))
    return durations.duration_percentiles(_write_and_read(spark, hourly, "duration_percentiles"))
