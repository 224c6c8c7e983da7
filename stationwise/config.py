"""Session-level settings the jobs read: shared folders and size bounds."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest dimension (in rows) that a job broadcasts after checking its size.
# Above this the job falls back to a shuffle join, so nothing unbounded is
# ever shipped to every executor.
MAX_BROADCAST_ROWS = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write intermediate tables
    put them here, because every executor of a cluster can reach it. When the
    setting is missing, a session on a local master gets one new folder in the
    machine's temporary space; on a cluster that folder would be invisible to
    the other machines, so a missing setting raises there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationwise-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/stationwise/{purpose}/{uuid.uuid4().hex}"


def state_folder(spark: SparkSession, job: str) -> str:
    """Where a job that keeps state between runs has it.

    With the setting ``spark.stationwise.state.dir`` this is the job's own
    folder there, so a run continues what an earlier one began; one such
    directory belongs to one set of tables. Without it, the run starts anew.
    """
    root = spark.conf.get("spark.stationwise.state.dir", None)
    return f"{root.rstrip('/')}/{job}" if root else fresh_folder(spark, job)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Meant for stored tables: the check stops reading after ``max_rows + 1`` rows.
    A computed table would be computed for the check and again for its use.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def free_cache_bytes(spark: SparkSession) -> int:
    """Memory in which the session can still cache rows, over all its machines."""
    machines = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().iterator()
    free = 0
    while machines.hasNext():
        free += machines.next()._2()
    return free
