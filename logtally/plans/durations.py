"""Percentiles of the durations that messages report, from summaries stored once per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.operators import buckets, parse
from logtally.operators.joins import join_small
from logtally.plans.incidents import moment
from logtally.plans.investigations import template_of

# A whole number of milliseconds, as in "took 250 ms".
DURATION = r"(?<![0-9.])([0-9]{1,9}) ms(?![A-Za-z])"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Size of a summary. Ranks are off by about 0.2% of the records at most, a fifth of
# the 1% allowed; groups of fewer records than this are exact.
SKETCH_SIZE = 2_048


def hourly_durations(lines: DataFrame, dated: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """A mergeable summary of durations per UTC hour and template: hour_ms, template, records, sketch.

    Timed records with a readable time and a duration, of files with a date; a
    line counts once, however often it was delivered. Summaries are of bounded
    size, so they can be kept for years and added to hour by hour.
    """
    with_duration = lines.select("line_id", "file_id", "line").where(F.col("line").contains(" ms"))
    records = parse.parse_timed_logs(with_duration)
    duration = F.regexp_extract("message", DURATION, 1).try_cast("long")
    timed = buckets.with_time_of_day(records.withColumn("duration", duration)).where("duration is not null and ms_of_day is not null")
    once = timed.select("line_id", "file_id", "ms_of_day", "duration", template_of(F.col("message")).alias("template")).distinct()
    at_ms = moment(F.col("log_date"), F.col("ms_of_day"))
    hour = clock.floor_div(at_ms, clock.MS_PER_HOUR) * clock.MS_PER_HOUR
    return (
        join_small(once, dated, "file_id")
        .groupBy(hour.alias("hour_ms"), "template")
        .agg(F.count("*").alias("records"), F.kll_sketch_agg_bigint("duration", sketch_size).alias("sketch"))
    )


def duration_percentiles(hourly: DataFrame) -> DataFrame:
    """Percentiles per template and hour, day and whole period: grain, start_ms, template, records, p50, p90, p99.

    ``hourly`` is the stored result of ``hourly_durations``; the logs are not
    read again. Each percentile is a duration that occurs.
    """
    day_ms = 24 * clock.MS_PER_HOUR
    starts = {"hour": F.col("hour_ms"), "day": clock.floor_div(F.col("hour_ms"), day_ms) * day_ms, "all": F.lit(0).cast("long")}
    spans = F.explode(F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("start_ms")) for grain, start in starts.items()]))
    merged = (
        hourly.select(spans.alias("span"), "template", "records", "sketch")
        .groupBy("span.grain", "span.start_ms", "template")
        .agg(F.sum("records").alias("records"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    )
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("grain", "start_ms", "template", "records", *found)
