"""Alerts for hosts that stop delivering log files.

Every micro-batch of landed files is compared with what the earlier ones left:
the last arrival of each host. The batch's own record holds the alerts that
it raised and the last arrivals after it, so the two can't come apart. A record counts
once it is complete. A batch that is run again after a stop finds its record
or writes it anew, and no alert is lost or raised twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery

from logtally import workspace
from logtally.operators.joins import join_small
from logtally.streaming import jobs

ARRIVALS_SCHEMA = f"{jobs.LANDED_SCHEMA}, host string, arrived_at timestamp"
SILENCE_SECONDS = 24 * 60 * 60

_PLACE = ["file_id", "line_no", "line_id"]
_RECORD = (
    "host string, arrived_at timestamp, last struct<file_id: bigint, line_no: bigint, line_id: bigint>, "
    "line string, resumed_at timestamp, raised boolean, alert boolean"
)


def _records(spark: SparkSession, folder: str) -> dict[int, str]:
    """The complete record of each batch."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    done = hadoop.Path(f"{folder.rstrip('/')}/*/*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    paths = sorted(status.getPath().getParent().toString() for status in found)
    return {int(path.split("/")[-2]): path for path in paths}


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(_RECORD).parquet(*paths) if paths else spark.createDataFrame([], _RECORD)


def after_batch(lines: DataFrame, known: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """The record of one batch: its new alerts and the last arrival of every host.

    ``lines`` are the batch's lines with ``host`` and ``arrived_at``, ``known``
    is the record before it. Lines that have no arrival time are passed over.
    """
    spark = lines.sparkSession
    lines = lines.where("arrived_at is not null")
    known = known.where("resumed_at is null").select("host", "arrived_at", "last", "line", "raised")
    ends = lines.groupBy("host", "arrived_at").agg(F.max(F.struct(*_PLACE)).alias("last"))
    arrivals = (
        ends.unionByName(known, allowMissingColumns=True)
        .groupBy("host", "arrived_at")
        .agg(F.max(F.struct("last", "line")).alias("at"), F.coalesce(F.max("raised"), F.lit(False)).alias("raised"))
    )
    at = F.unix_micros("arrived_at")
    latest = lines.select("arrived_at").union(known.select("arrived_at")).agg(F.max(at)).first()[0]
    resumed = F.lead("arrived_at").over(Window.partitionBy("host").orderBy("arrived_at"))
    until = F.coalesce(F.unix_micros("resumed_at"), F.lit(latest).cast("long"))
    silent = until - at > silence_seconds * 1_000_000
    path = workspace.run_folder(spark, "last_arrivals")
    (
        arrivals.withColumn("resumed_at", resumed)
        .withColumn("silent", silent)
        .where("silent or resumed_at is null")
        .select("host", "arrived_at", "at.*", "resumed_at", "raised", "silent")
        .write.parquet(path)
    )
    kept = spark.read.parquet(path)
    # Only now the text of the few lines that are needed is read.
    wanted = kept.where("line is null").select("last.*").distinct()
    texts = join_small(lines.select(*_PLACE, "line"), wanted, _PLACE).groupBy(*_PLACE).agg(F.max("line").alias("text"))
    texts = texts.select(F.struct(*_PLACE).alias("last"), "text")
    return kept.join(texts, "last", "left").select(
        "host",
        "arrived_at",
        "last",
        F.coalesce("line", "text").alias("line"),
        "resumed_at",
        (F.col("raised") | F.col("silent")).alias("raised"),
        (F.col("silent") & (F.col("resumed_at").isNotNull() | ~F.col("raised"))).alias("alert"),
    )


def start_silent_host_alerts(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    alerts_dir: str,
    silence_seconds: int = SILENCE_SECONDS,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise an alert for each host that delivers nothing for more than ``silence_seconds``.

    Landed files also hold each line's ``host`` and ``arrived_at`` and must come in the order of the
    latter. A silence is noticed with the first batch in which any host's arrival is late enough.
    Read the alerts with ``silent_host_alerts``.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        records = _records(session, alerts_dir)
        if batch_id not in records:
            before = [records[max(records)]] if records else []
            record = after_batch(batch, _read(session, before), silence_seconds)
            record.write.parquet(f"{alerts_dir.rstrip('/')}/{batch_id}/{uuid.uuid4().hex}")

    stream = jobs.read_landed_lines(spark, landing_dir, files_per_batch, schema=ARRIVALS_SCHEMA)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def silent_host_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All silences so far: host, silent_from, resumed_at (null while it lasts), last_file_id, last_line."""
    alerts = _read(spark, list(_records(spark, alerts_dir).values())).where("alert")
    return (
        alerts.groupBy("host", F.col("arrived_at").alias("silent_from"))
        .agg(F.max("resumed_at").alias("resumed_at"), F.max(F.struct("last", "line")).alias("at"))
        .select("host", "silent_from", "resumed_at", F.col("at.last.file_id").alias("last_file_id"), F.col("at.line").alias("last_line"))
    )
