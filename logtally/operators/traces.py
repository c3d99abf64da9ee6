"""Attaching stack-trace continuation lines to the record they follow.

A continuation line (blanks, then ``at ``) belongs to the nearest earlier
record of the same file, earlier meaning a smaller line_no. A file-wide window
would put a whole file in one task, and one current log may hold a tenth of
all lines, so the work is cut into blocks of ``block_lines`` consecutive line
numbers:

1. Narrow rows (record and continuation lines only, no text) are made
   distinct, copies collapsing before the shuffle, then hash-partitioned on
   (file_id, block). One window over the block gives each continuation its
   owner when the owner lies in the same block, and the block's last record.
2. A window over the per-block last records of a file, ordered by block,
   carries the last earlier record into each block; it is small, one row per
   block.
3. Continuations with no owner in their block take the carried record by an
   equi-join on (file_id, block); they are already partitioned that way, so
   only the small carried table moves.

No step collects a file, a block or a record's trace lines into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import grammar as g
from logtally.functions.clock import floor_div

DEFAULT_BLOCK_LINES = 1 << 16


def attach_stack_traces(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Records with their number of continuation lines.

    Input: line_id, file_id, line_no, line (repeats allowed). Output: one row
    per record with at least one continuation: line_id, file_id, line_no,
    level, trace_lines. Continuations before a file's first record belong to
    none.
    """
    level = g.group(F.col("line"), g.LEVEL_LINE, 1)
    marked = lines.select(
        "file_id",
        "line_no",
        "line_id",
        F.when(level != "", level).alias("level"),
        F.col("line").rlike(g.CONTINUATION_LINE).alias("is_cont"),
    ).where(F.col("level").isNotNull() | F.col("is_cont"))
    blocked = marked.withColumn("block", floor_div(F.col("line_no"), block_lines))
    # Map-side de-duplication first, so a line copied many times cannot pile
    # up in one block's partition; the window then shuffles on (file_id, block).
    distinct = blocked.distinct()

    record = F.when(
        F.col("level").isNotNull(),
        F.struct(
            F.col("line_no").alias("line_no"),
            F.col("line_id").alias("line_id"),
            F.col("level").alias("level"),
        ),
    )
    in_block = Window.partitionBy("file_id", "block").orderBy("line_no", "line_id")
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    windowed = distinct.select(
        "file_id",
        "block",
        "is_cont",
        F.last(record, ignorenulls=True).over(earlier).alias("owner"),
        F.last(record, ignorenulls=True).over(whole).alias("block_last"),
    )

    summary = windowed.select("file_id", "block", "block_last").distinct()
    earlier_blocks = (
        Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = summary.select(
        "file_id",
        "block",
        F.last("block_last", ignorenulls=True).over(earlier_blocks).alias("carried"),
    ).where(F.col("carried").isNotNull())

    conts = windowed.where("is_cont")
    owned_here = conts.where(F.col("owner").isNotNull()).select("file_id", "owner")
    orphans = (
        conts.where(F.col("owner").isNull())
        .join(carried.hint("shuffle_hash"), ["file_id", "block"])
        .select("file_id", F.col("carried").alias("owner"))
    )
    owned = owned_here.unionByName(orphans)
    return owned.groupBy(
        F.col("owner.line_id").alias("line_id"),
        "file_id",
        F.col("owner.line_no").alias("line_no"),
        F.col("owner.level").alias("level"),
    ).agg(F.count(F.lit(1)).alias("trace_lines"))
