"""Where jobs keep intermediate files, and small file-system checks.

Intermediate tables (stages, checkpoints, stream state) must live in a folder
every executor can reach. The cluster names it in ``spark.checkpoint.dir``;
jobs read that setting from the session and never fall back to a local
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a checkpoint directory set on the context. Only a local
    session with neither gets a fresh folder of its own (single machine, so
    local disk is shared by every task); a cluster session without one is an
    error rather than a silent machine-local path.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedsmith-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused folder name under the shared work folder."""
    return f"{work_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, checked through Spark's own file listing."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException:
        return False
    return True


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def new_attempt(folder: str) -> str:
    """A fresh ``attempt=<id>`` subfolder of ``folder`` for one write.

    Jobs that may be rerun write every attempt to its own subfolder instead
    of replacing earlier output, so nothing a previous run wrote is ever
    deleted; readers pick a committed attempt.
    """
    # The letter keeps the name text when Spark infers partition value types.
    return f"{folder}/attempt=a{uuid.uuid4().hex[:12]}"


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The path of a committed attempt under ``folder`` (one holding
    ``_SUCCESS``), the earliest by name; None when there is none.

    Attempt names come from Spark's own listing of the visible files (a
    binary-file scan that reads no file contents); an attempt cut short has
    no visible files or no marker and is skipped.
    """
    if not path_exists(spark, folder):
        return None
    listing = spark.read.format("binaryFile").load(folder)
    if "attempt" not in listing.columns:
        return None
    names = sorted(r["attempt"] for r in listing.select("attempt").distinct().collect())
    for name in names:
        path = f"{folder}/attempt={name}"
        if is_complete(spark, path):
            return path
    return None
