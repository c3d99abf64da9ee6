"""Report parameter sets: checking them before any report runs.

A set is usable when its pattern is present and compiles as a Java regular
expression (the empty pattern is valid and matches every message) and its
interval is present and at least one second.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import compiles_as_java_regex


def validate_report_params(params: DataFrame) -> DataFrame:
    """One row per parameter set: param_id, name, valid, reason (NULL when valid).

    The pattern is compiled by the JVM, row by row, on the executors.
    """
    pattern = F.col("pattern")
    interval = F.col("interval_seconds")
    reason = (
        F.when(pattern.isNull(), "pattern is missing")
        .when(~compiles_as_java_regex(pattern), "pattern does not compile")
        .when(interval.isNull(), "interval is missing")
        .when(interval < 1, "interval is below one second")
    )
    return params.select(
        "param_id", "name", reason.isNull().alias("valid"), reason.alias("reason")
    )


@dataclass(frozen=True)
class ParamSet:
    param_id: int
    name: str
    pattern: str
    interval_seconds: int


class InvalidParams(ValueError):
    """Raised when a report is asked to run with an unusable parameter set."""


def valid_param_sets(params: DataFrame) -> list[ParamSet]:
    """The usable parameter sets, in param_id order.

    Parameter sets are configuration, a handful of rows that do not grow with
    the logs, so they are brought to the Spark driver to build plans from.
    """
    checked = validate_report_params(params).where("valid").select("param_id")
    rows = params.join(checked, "param_id").orderBy("param_id").collect()
    return [ParamSet(r.param_id, r.name, r.pattern, int(r.interval_seconds)) for r in rows]


def require_param_set(params: DataFrame, param_id: int) -> ParamSet:
    """The parameter set ``param_id``; refuses (raises) if it is missing or invalid."""
    checked = validate_report_params(params.where(F.col("param_id") == param_id))
    found = checked.join(params.select("param_id", "pattern", "interval_seconds"), "param_id").collect()
    if not found:
        raise InvalidParams(f"no parameter set {param_id}")
    row = found[0]
    if not row.valid:
        raise InvalidParams(f"parameter set {param_id} ({row.name}) is invalid: {row.reason}")
    return ParamSet(row.param_id, row.name, row.pattern, int(row.interval_seconds))
