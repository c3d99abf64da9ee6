"""One chronological, numbered timeline of the lines of all hosts' log files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions.evaluation import computed_once
from logtally.operators.joins import join_small
from logtally.plans.incidents import moment
from logtally.plans.investigations import RANK_BLOCK

# Bits of a row's number within its partition in ``monotonically_increasing_id``.
_ROW_BITS = 33
_ORDER = ("at_ms", "file_id", "line_no", "line_id")


def with_last_clock(lines: DataFrame, block_lines: int = RANK_BLOCK) -> DataFrame:
    """Adds ms_of_day: a line's own clock, else that of the nearest earlier line of its file that has one, else 0.

    Only lines without a clock are brought together with the lines before them,
    and of those only the clocks. Clocks are carried on within blocks of line
    numbers, then from block to block, so that one long file does not fill one task.
    """
    timed = lines.withColumn("clock", computed_once(clock.clock_text(F.col("line"))))
    own = timed.where("clock <> ''").withColumn("ms_of_day", clock.ms_of_clock(F.col("clock"))).drop("clock")
    bare = timed.where("clock = '' or clock is null").drop("clock")
    clocks = own.select("file_id", "line_no", "line_id", F.col("ms_of_day").alias("own_ms"))
    placed = bare.unionByName(clocks, allowMissingColumns=True).withColumn("block", clock.floor_div(F.col("line_no"), block_lines))
    place = F.struct("line_no", "line_id")
    last = placed.groupBy("file_id", "block").agg(F.max_by("own_ms", F.when(F.col("own_ms").isNotNull(), place)).alias("last_ms"))
    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("file_id", "block", F.last("last_ms", ignorenulls=True).over(earlier).alias("carried_ms"))
    here = Window.partitionBy("file_id", "block").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        placed.withColumn("ms_of_day", F.last("own_ms", ignorenulls=True).over(here))
        .where("own_ms is null")
        .join(carried, ["file_id", "block"])
        .withColumn("ms_of_day", F.coalesce("ms_of_day", "carried_ms", F.lit(0)))
    )
    return own.unionByName(found.select(own.columns))


def in_order(lines: DataFrame, dated: DataFrame) -> DataFrame:
    """The lines of all dated files, each once, in partitions that follow each other in time.

    Copies of a line have the same place in time, so they meet where the lines are put in order.
    """
    moments = join_small(
        with_last_clock(join_small(lines.select("line_id", "file_id", "line_no", "line"), dated.select("file_id"), "file_id", "left_semi")),
        dated,
        "file_id",
    ).select(moment(F.col("log_date"), F.col("ms_of_day")).alias("at_ms"), "file_id", "line_no", "line_id", "host", "line")
    return moments.repartitionByRange(*_ORDER).distinct().sortWithinPartitions(*_ORDER)


def write_timeline(spark: SparkSession, lines: DataFrame, dated: DataFrame, table_dir: str, text_dir: str) -> DataFrame:
    """Put the lines of all dated files in order of time, and return them numbered from 1 without gaps.

    ``text_dir`` receives the lines as text files that read in order of their
    names: position, moment in the session's time zone, host and line, separated
    by tabs. Returns position,
    at_ms, host, file_id, line_id and line. A line counts once, however often it
    was delivered.
    """
    # Kept on the executors' disks, partition by partition, while it is counted and written.
    rows = in_order(lines, dated).select(F.monotonically_increasing_id().alias("row"), "*").persist(StorageLevel.DISK_ONLY)
    try:
        # Each partition holds a stretch of time; it is numbered on from the ones before it.
        stretch = F.shiftright("row", _ROW_BITS).alias("stretch")
        before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        sizes = rows.groupBy(stretch).agg(F.count("*").alias("n"))
        offsets = sizes.select("stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
        position = F.col("offset") + F.col("row").bitwiseAND((1 << _ROW_BITS) - 1) + 1
        numbered = rows.select("*", stretch).join(F.broadcast(offsets), "stretch").select(
            position.alias("position"), "at_ms", "host", "file_id", "line_id", "line"
        )
        numbered.write.parquet(f"{table_dir}/ordered")
        text = F.concat_ws("\t", F.col("position").cast("string"), F.timestamp_millis("at_ms").cast("string"), "host", "line")
        numbered.select(text.alias("value")).write.text(text_dir)
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{table_dir}/ordered")
