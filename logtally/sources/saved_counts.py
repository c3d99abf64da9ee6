"""Saved first-stage counts: writing them as text and reading them back.

A report's first stage saves one text line per interval (and level):
``bucket<TAB>level<TAB>count`` for counts by level, ``bucket<TAB>count`` for
ERROR counts. The second stage, or a later run, reads them back without
rescanning the logs. Lines are parsed defensively because saved files may hold
blanks, space-separated fields, ``n/a`` and wrapped-around negative counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BY_LEVEL = "by_level"
ERRORS = "errors"

_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def _integer(field: Column, type_name: str) -> Column:
    """The field as an integer of the given type, NULL if not one or out of range."""
    return F.when(field.rlike(_SIGNED_INTEGER), field.try_cast(type_name))


def parse_count_line(line: Column, kind: Column, count_type: str = "int") -> Column:
    """Struct (accepted, bucket, level, match_count) of one saved count line.

    The line is trimmed of spaces and tabs and split at runs of them. A
    ``by_level`` line needs exactly three fields (bucket, level, count), an
    ``errors`` line exactly two (bucket, count). The bucket is a signed 64-bit
    integer, the count a signed 32-bit one by default, as older saved files
    have it; negative values are kept. Counts this library saved itself are
    read with ``count_type="long"``, since they do not wrap.
    """
    fields = F.split(F.regexp_replace(line, r"^[ \t]+|[ \t]+\z", ""), r"[ \t]+")
    size = F.size(fields)
    is_by_level = kind == F.lit(BY_LEVEL)
    is_errors = kind == F.lit(ERRORS)
    bucket = _integer(F.get(fields, 0), "long")
    level = F.when(is_by_level, F.get(fields, 1))
    count_field = F.when(is_by_level, F.get(fields, 2)).otherwise(F.get(fields, 1))
    count = _integer(count_field, count_type).cast("long")
    shaped = (is_by_level & (size == 3)) | (is_errors & (size == 2))
    accepted = F.coalesce(shaped & bucket.isNotNull() & count.isNotNull(), F.lit(False))
    return F.struct(
        accepted.alias("accepted"),
        bucket.alias("bucket"),
        level.alias("level"),
        count.alias("match_count"),
    )


def count_line_text(bucket: Column, count: Column, level: Column | None = None) -> Column:
    """The saved text of one count: integers in plain decimal, tab-separated."""
    parts = [bucket.cast("string")]
    if level is not None:
        parts.append(level)
    parts.append(count.cast("string"))
    return F.concat_ws("\t", *parts)


def save_counts(counts: DataFrame, path: str) -> None:
    """Replace ``path`` with the ``saved_line`` column of ``counts`` as text files."""
    counts.select(F.col("saved_line").alias("value")).write.mode("overwrite").text(path)


def read_counts(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read counts saved by ``save_counts`` back as typed rows: bucket, [level,] match_count.

    Lines that cannot be read back are left out.
    """
    parsed = spark.read.text(path).select(parse_count_line(F.col("value"), F.lit(kind), "long").alias("c"))
    kept = parsed.where("c.accepted")
    if kind == BY_LEVEL:
        return kept.select("c.bucket", "c.level", "c.match_count")
    return kept.select("c.bucket", "c.match_count")
