"""Text measures and regular-expression checks, all built from JVM functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2.

    Spark's ``length`` counts code points, so an emoji would count 1; the
    reports measure as Java's ``String.length`` does.
    """
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("long")


def occurrences(text: Column, pattern: str) -> Column:
    """Number of non-overlapping matches, found left to right as Java's search does."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def compiles_as_java_regex(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression, else false.

    Runs ``java.util.regex.Pattern.compile`` per row through ``try_reflect``,
    which yields NULL instead of failing the job on a bad pattern.
    """
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return pattern.isNotNull() & compiled.isNotNull()
