"""Session-level helpers: where jobs keep the tables and logs they write.

Jobs that write (the lake table, quarantine, progress logs, stream checkpoints) keep their
files under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so that every
executor and a restarted driver see them. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for the jobs' tables, logs and checkpoints.

    It is ``spark.checkpoint.dir`` when the cluster sets it, else the folder already set
    with ``SparkContext.setCheckpointDir``. When neither is set and Spark runs in local
    mode, a new local folder is created and set as the checkpoint folder; on a cluster an
    unset folder is an error, since a machine-local folder would not be visible to other
    executors.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if folder:
        # DataFrame.checkpoint writes under the context's folder; make sure it is set.
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
        return folder.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="vendalake-"))
    return context.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block each query's shuffle files go as soon as it ends, so that many queries in a row need the disk of one."""
    before = spark.conf.get(FREE_SHUFFLES_KEY)
    spark.conf.set(FREE_SHUFFLES_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES_KEY, before)


def unique_table_name(name: str) -> str:
    """A table name not used before in this catalog (letters, digits and underscores)."""
    return f"{re.sub(r'[^0-9a-zA-Z_]', '_', name)}_{uuid.uuid4().hex[:12]}"
