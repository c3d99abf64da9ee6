"""Time of day and interval columns for timed records, and bad-time handling.

A record's time may not parse (a line that starts with a date, for one). The
reports either fail on such a record or set it aside in a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions.evaluation import computed_once

FAIL = "fail"
SKIP = "skip"


def with_time_of_day(records: DataFrame) -> DataFrame:
    """Adds ms_of_day from time_text (NULL when the time cannot be read)."""
    return records.withColumn("ms_of_day", computed_once(clock.ms_of_day(F.col("time_text"))))


def with_bucket(records: DataFrame, interval_seconds: int, on_bad_time: str = SKIP) -> DataFrame:
    """Adds ms_of_day and bucket; handles unreadable times per ``on_bad_time``.

    ``skip`` leaves such records out, ``fail`` makes the job raise when one is
    met, ``keep`` keeps them with NULL ms_of_day and bucket.
    """
    clock.check_interval(interval_seconds)
    timed = with_time_of_day(records)
    bucket = clock.bucket_of(F.col("ms_of_day"), interval_seconds)
    if on_bad_time == FAIL:
        bad = F.raise_error(F.concat(F.lit("unreadable time in a matching record: "), F.col("time_text")))
        return timed.withColumn("bucket", F.when(F.col("ms_of_day").isNull(), bad).otherwise(bucket))
    if on_bad_time == SKIP:
        return timed.where(F.col("ms_of_day").isNotNull()).withColumn("bucket", bucket)
    if on_bad_time == "keep":
        return timed.withColumn("bucket", bucket)
    raise ValueError(f"on_bad_time must be 'fail', 'skip' or 'keep', got {on_bad_time!r}")


def time_buckets(records: DataFrame, interval_seconds: int = 2) -> DataFrame:
    """Adds ms_of_day, bucket and interval_start to timed records; NULLs for bad times."""
    keyed = with_bucket(records, interval_seconds, "keep")
    label = clock.interval_label(F.col("bucket"), interval_seconds)
    return keyed.withColumn("interval_start", F.when(F.col("bucket").isNotNull(), label))


def bad_time_records(records: DataFrame) -> DataFrame:
    """Timed records whose time cannot be read."""
    return with_time_of_day(records).where(F.col("ms_of_day").isNull()).drop("ms_of_day")
