"""Folders for intermediate and output data that every executor can reach.

Jobs that save intermediate results (first-stage counts, quarantines,
streaming checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so runs never
clear each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    When neither it nor a checkpoint folder is set on a local master (a
    laptop or a test), a fresh local folder becomes the checkpoint folder. On
    a cluster an unset value is an error, because a machine-local folder would
    not be seen by other executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = current.rsplit("/", 1)[0] if current else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder all executors can reach")
        root = tempfile.mkdtemp(prefix="logtally-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/logtally/{job}/{uuid.uuid4().hex}"
