"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated size of a side that may be broadcast to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Size in its files up to which a side is taken as small without measuring it;
# in memory it may take several times as much.
_SMALL_FILES_BYTES = 8 * 1024 * 1024
# Bytes assumed per value of a fixed-width column, plus per-row overhead.
_FIXED_WIDTH = 8
_ROW_OVERHEAD = 16


def estimated_bytes(df: DataFrame) -> int:
    """Measure a DataFrame: row count times fixed widths plus actual string bytes.

    Runs one small aggregation job over ``df``; use it on dimension tables
    (file listings, run listings), not on the log lines themselves.
    """
    sizes = [F.count(F.lit(1)).alias("rows")]
    fixed = 0
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.sum(F.octet_length(F.col(field.name))).alias(f"b_{len(sizes)}"))
        else:
            fixed += _FIXED_WIDTH
    row = df.agg(*sizes).first()
    rows = row[0] or 0
    variable = sum(v or 0 for v in row[1:])
    return rows * (fixed + _ROW_OVERHEAD) + variable


def fits_broadcast(df: DataFrame) -> bool:
    """True when ``df`` is small enough to send to every executor.

    The planner knows the size of a table's files, which mostly settles it; only
    a larger or an unknown size is measured.
    """
    known = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return known <= _SMALL_FILES_BYTES or estimated_bytes(df) <= BROADCAST_LIMIT_BYTES


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when it measures small enough.

    Beyond the limit the join is left to the planner: a shuffle join, with
    adaptive execution splitting skewed keys (one log file may hold a tenth of
    all lines).
    """
    if fits_broadcast(small):
        small = F.broadcast(small)
    return big.join(small, on, how)
