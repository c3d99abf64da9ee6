"""Streaming versions of the reports and of the structured log table.

Log files land in a directory as they arrive; each landed file holds the rows
of whole log files (line_id, file_id, line_no, line, path). The file source
picks up new files in arrival order, however old they are, and records its
progress in the checkpoint folder, so a stopped job restarts where it left off
without losing or counting a file twice.

Counts, maxima and the set of seen line ids live in Spark's state store,
which is checkpointed with the progress. After every micro-batch the full
current result replaces the result table, so readers always see a result
that covers whole batches. Nothing is dropped for lateness: clock times carry
no date, so there is no event time to put a watermark on, and the aggregates
are bounded by intervals times levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions import grammar as g
from logtally.operators import buckets
from logtally.plans import reports, structure
from logtally.sources import scan, sinks

LANDED_SCHEMA = "line_id bigint, file_id bigint, line_no bigint, line string, path string"
# Files are read whatever their age: the source would else pass over those
# modified a week before the newest one.
MAX_FILE_AGE = "36500d"


def read_landed_lines(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int | None = None,
    input_dir: str = scan.DEFAULT_INPUT_DIR,
    schema: str = LANDED_SCHEMA,
) -> DataFrame:
    """Stream of the lines of visible log files as their landed files arrive.

    A micro-batch takes all files that have landed, unless ``files_per_batch``
    limits it.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    return stream.where(scan.visible_path(F.col("path"), input_dir))


def _run(
    result: DataFrame,
    checkpoint_dir: str,
    publish,
    output_mode: str = "complete",
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, _batch_id: publish(batch))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_level_counts(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, result_dir: str, **options
) -> StreamingQuery:
    """Keep per-level message counts of all landed lines in ``result_dir``."""
    lines = read_landed_lines(spark, landing_dir, options.pop("files_per_batch", None))
    counts = reports.level_counts(lines)
    return _run(counts, checkpoint_dir, lambda batch: sinks.write_table(batch, result_dir), **options)


def start_longest_match_by_level(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    pattern: str = g.DEFAULT_PATTERN,
    **options,
) -> StreamingQuery:
    """Keep the longest matching message length per level in ``result_dir``."""
    lines = read_landed_lines(spark, landing_dir, options.pop("files_per_batch", None))
    longest = reports.longest_match_by_level(lines, pattern)
    return _run(longest, checkpoint_dir, lambda batch: sinks.write_table(batch, result_dir), **options)


def start_pattern_distribution(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    quarantine_dir: str,
    pattern: str = g.DEFAULT_PATTERN,
    interval_seconds: int = reports.DEFAULT_INTERVAL_SECONDS,
    **options,
) -> list[StreamingQuery]:
    """Keep matching counts per interval and level in ``result_dir``.

    Matching records with unreadable times go to ``quarantine_dir`` (an
    append-only file sink with its own checkpoint) and never fail the stream.
    Returns both streaming queries.
    """
    per_batch = options.pop("files_per_batch", None)
    lines = read_landed_lines(spark, landing_dir, per_batch)
    counts = reports.bucket_level_counts(lines, pattern, interval_seconds, buckets.SKIP).drop("saved_line")

    def publish(batch: DataFrame) -> None:
        sinks.write_table(reports.label_bucket_levels(batch, interval_seconds), result_dir)

    counting = _run(counts, f"{checkpoint_dir}/counts", publish, **options)
    bad = buckets.bad_time_records(reports.matching_timed_records(read_landed_lines(spark, landing_dir, per_batch), pattern))
    quarantine = _append_files(
        bad.select("line_id", "file_id", "line_no", "time_text", "line"),
        f"{checkpoint_dir}/quarantine",
        quarantine_dir,
        options.get("available_now", True),
    )
    return [counting, quarantine]


def start_error_intervals(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    pattern: str = g.DEFAULT_PATTERN,
    interval_seconds: int = reports.DEFAULT_INTERVAL_SECONDS,
    **options,
) -> StreamingQuery:
    """Keep the ranking of intervals by matching ERROR messages in ``result_dir``.

    The result is written as one file in rank order after every batch.
    """
    lines = read_landed_lines(spark, landing_dir, options.pop("files_per_batch", None))
    counts = reports.error_bucket_counts(lines, pattern, interval_seconds, buckets.SKIP).drop("saved_line")

    def publish(batch: DataFrame) -> None:
        ranked = reports.label_error_buckets(batch, interval_seconds)
        ranked.repartition(1).sortWithinPartitions(*reports.error_order()).write.mode("overwrite").parquet(
            result_dir
        )

    return _run(counts, checkpoint_dir, publish, **options)


def _append_files(df: DataFrame, checkpoint_dir: str, path: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest_log_lines(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    table_dir: str,
    pattern: str = g.DEFAULT_PATTERN,
    **options,
) -> StreamingQuery:
    """Append each newly seen line, parsed, to the structured table at ``table_dir``.

    Line ids already stored are remembered in the state store, so a copy
    re-delivered in a later batch is not stored again. The file sink commits
    each batch's files in its log, so a replayed batch never duplicates rows;
    read the table with ``spark.read.parquet(table_dir)``.
    """
    lines = read_landed_lines(spark, landing_dir, options.pop("files_per_batch", None))
    first_seen = lines.dropDuplicates(["line_id"])
    table = structure.structure_lines(first_seen, pattern)
    return _append_files(table, checkpoint_dir, table_dir, options.get("available_now", True))


def run_to_end(queries) -> None:
    """Wait for streaming queries started with the available-now trigger to finish."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
