"""Writing reports and tables.

A report file is headerless tab-separated text with integers in plain decimal
and no quoting, written as one ordered file that replaces its folder. Reports
are aggregates whose size is bounded by intervals times levels, so a single
writing task is cheap; the work before it stays distributed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def tsv_line(*columns: str) -> Column:
    """Tab-joined text of the given columns."""
    return F.concat_ws("\t", *[F.col(c).cast("string") for c in columns])


def _switch_in(spark: SparkSession, staged: str, depth: int, path: str) -> list[str]:
    """Move each part file under ``staged`` to ``path/<its folders>/report.tsv``, replacing that in one step.

    ``staged`` is this run's own folder, ``depth`` folders deep, and is removed.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    at = hadoop.Path(staged)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    placed = []
    for part in files.globStatus(hadoop.Path(staged + "/*=*" * depth + "/part-*")) or []:
        names = part.getPath().getParent().toString().split("/")[-depth:] if depth else []
        target = hadoop.Path("/".join([path.rstrip("/"), *names, "report.tsv"]))
        files.mkdirs(target.getParent())
        context.rename(part.getPath(), files.makeQualified(target), overwrite)
        placed.append(target.toString())
    files.delete(at, True)
    return placed


def _staging(path: str) -> str:
    """A new hidden folder below ``path`` for the files of one run."""
    return f"{path.rstrip('/')}/.staged-{uuid.uuid4().hex}"


def write_report(df: DataFrame, path: str, columns: list[str], order_by: list) -> None:
    """Write ``path/report.tsv``, one headerless TSV file of ``columns`` ordered by ``order_by``.

    It takes the place of an earlier report in one step once it is complete, so
    a run that fails leaves the earlier one as it was.
    """
    staged = _staging(path)
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(tsv_line(*columns).alias("value"))
        .write.option("maxRecordsPerFile", 0)
        .text(staged)
    )
    _switch_in(df.sparkSession, staged, 0, path)


def write_reports_by(
    df: DataFrame, path: str, key: str, columns: list[str], order_by: list
) -> None:
    """Replace ``path`` with one ordered TSV file per value of ``key`` (``key=value`` folders).

    Rows are hash-partitioned on the key so each key's rows are written by one
    task into one file.
    """
    (
        df.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .select(F.col(key), tsv_line(*columns).alias("value"))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .partitionBy(key)
        .text(path)
    )


def replace_reports(df: DataFrame, path: str, keys: list[str], order_by: list[Column]) -> list[str]:
    """One ``report.tsv`` per value of ``keys`` below ``path``, with the column ``text`` in order; returns the files.

    All files are first written to a hidden folder of this run. Each then takes
    the place of its earlier version in one step, so readers find the old file or
    the new one, and a run that fails before changes none.
    """
    staged = _staging(path)
    (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .select(*keys, "text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*keys)
        .text(staged)
    )
    return _switch_in(df.sparkSession, staged, len(keys), path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Typed rows of the report files under ``path`` (tab-separated, no header)."""
    return spark.read.schema(schema).option("sep", "\t").option("quote", "").csv(path)


def read_report_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the report files under ``path``, or several paths: file, line_no (from 1), text.

    Each file is read whole, so line numbers follow the file's own order.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value")
    )
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    exploded = files.where(F.col("value") != "").select(
        "file", F.posexplode(F.split(body, "\n")).alias("pos", "text")
    )
    return exploded.select("file", (F.col("pos") + 1).cast("long").alias("line_no"), "text")


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
