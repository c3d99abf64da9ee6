"""Kinds of messages that became more or less frequent, and since which day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators import parse
from logtally.operators.joins import join_small
from logtally.plans.investigations import template_of

# Scores this close are ties.
TIE = 0.000001


def daily_templates(lines: DataFrame, dated: DataFrame) -> DataFrame:
    """Messages per date, level and template: log_date, level, template, n.

    A line counts once, however often it was delivered; files without a date
    are left out.
    """
    records = parse.parse_level_logs(lines.select("line_id", "file_id", "line"))
    once = records.select("line_id", "file_id", "level", template_of(F.col("message")).alias("template")).distinct()
    per_file = once.groupBy("file_id", "level", "template").agg(F.count("*").alias("n"))
    return join_small(per_file, dated, "file_id").groupBy("log_date", "level", "template").agg(F.sum("n").alias("n"))


def _surprise(part: Column, period: Column, whole: Column, everything: Column) -> Column:
    """part * ln(part / expected): ``whole`` of ``everything``, spread evenly, is expected in ``period``; 0 for no part."""
    part, period, whole, everything = (c.cast("double") for c in (part, period, whole, everything))
    return F.when(part > 0, part * F.log(part * everything / (period * whole))).otherwise(0.0)


def message_rate_changes(daily: DataFrame) -> DataFrame:
    """For each kind of message the day from which its share of all messages changed most.

    ``daily`` is the result of ``daily_templates``, best saved first as it is
    read twice. The score is the log-likelihood ratio of one share throughout
    against one before the day and another from it on. Returns level, template,
    change_date, share_before, share_after, message_count and score; of equal
    scores the earliest day counts. A single day gives no rows.

    Between two days on which a kind occurs its score can only peak at either
    end: right after the earlier or at the later one. So two days are tried for
    each day with records of the kind, not every day of the whole period. A day
    between them that ties, as next to nothing was logged in between, is passed over.
    """
    by_day = Window.orderBy("log_date")
    totals = daily.groupBy("log_date").agg(F.sum("n").alias("n"))
    days = totals.select(
        "log_date",
        F.lead("log_date").over(by_day).alias("next_date"),
        (F.sum("n").over(by_day) - F.col("n")).alias("all_before"),
        F.sum("n").over(by_day).alias("all_until"),
        F.sum("n").over(Window.partitionBy()).alias("everything"),
    )
    kind = Window.partitionBy("level", "template")
    so_far = F.sum("n").over(kind.orderBy("log_date"))
    placed = join_small(daily, days, "log_date").withColumns({"until": so_far, "message_count": F.sum("n").over(kind)})
    at_day = F.struct(
        F.col("log_date").alias("change_date"), (F.col("until") - F.col("n")).alias("a"), F.col("all_before").alias("all_a")
    )
    day_after = F.struct(F.col("next_date").alias("change_date"), F.col("until").alias("a"), F.col("all_until").alias("all_a"))
    tried = placed.select("level", "template", "message_count", "everything", F.explode(F.array(at_day, day_after)).alias("c")).select(
        "level", "template", "message_count", "everything", "c.*"
    )
    a, b = F.col("a"), F.col("message_count") - F.col("a")
    all_a, all_b = F.col("all_a"), F.col("everything") - F.col("all_a")
    whole, everything = F.col("message_count"), F.col("everything")
    scored = tried.where(F.col("change_date").isNotNull() & (all_a > 0)).select(
        "level",
        "template",
        "change_date",
        (a / all_a).alias("share_before"),
        (b / all_b).alias("share_after"),
        "message_count",
        (2 * (_surprise(a, all_a, whole, everything) + _surprise(b, all_b, whole, everything))).alias("score"),
    )
    best = scored.withColumn("best", F.max("score").over(kind)).where(F.col("best") - F.col("score") < TIE)
    first = F.min_by(F.struct("change_date", "share_before", "share_after", "message_count", "score"), "change_date")
    return best.groupBy("level", "template").agg(first.alias("c")).select("level", "template", "c.*")
