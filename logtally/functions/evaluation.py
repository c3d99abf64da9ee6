"""Keeping costly per-row expressions from being evaluated more than once.

Spark's optimizer moves a filter below the projection that computes the
filtered column by copying the column's expression into the filter. For a
regular-expression extraction, or a time parse built from several of them,
the copy runs the regex again on every row, once in the filter and once in
the projection. Reading a column through an expression that depends on the
partition id (always true, but not deterministic to the optimizer) pins the
projection: filters on the column stay above it and use its computed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(col: Column) -> Column:
    """``col`` unchanged, computed where it is projected and not copied into later filters."""
    return F.when(F.spark_partition_id() >= 0, col)
