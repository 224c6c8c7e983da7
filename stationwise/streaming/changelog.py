"""An exactly-once changelog sink for streaming aggregations in update mode.

Every micro-batch's updated rows are written under ``batch_id=<n>``: staged
under a unique name and renamed into place, and skipped when that batch is
already published. A batch replayed after a stop therefore leaves exactly one
copy. Readers take, per key, the row of the highest batch id, which is the
aggregation's current value.

:func:`compact` publishes a snapshot of the current rows; readers then start
from the newest snapshot and read only the batches after it, so reading stays
cheap however long the stream runs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.sources.sinks import is_published, list_names, publish


def batch_writer(path: str):
    """A ``foreachBatch`` function appending each batch's rows to the changelog at ``path``."""
    path = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        publish(spark, f"{path}/batch_id={batch_id}", lambda staging: batch.write.parquet(staging))

    return write


def _published_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of the published ``<prefix>=<id>`` folders directly inside ``folder``."""
    pattern = re.compile(rf"^{prefix}=(\d+)$")
    ids = [int(m.group(1)) for m in map(pattern.match, list_names(spark, folder)) if m]
    return [i for i in ids if is_published(spark, f"{folder}/{prefix}={i}")]


def _current_rows(spark: SparkSession, path: str, keys: list[str], schema: str,
                  upto: int | None = None) -> DataFrame:
    """Latest version per key over the newest snapshot and the batches after it (up to ``upto``)."""
    log = spark.read.parquet(path)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    snapshots = _published_ids(spark, f"{path}/_snapshots", "upto")
    if upto is not None:
        snapshots = [i for i in snapshots if i <= upto]
    if snapshots:
        base = max(snapshots)
        snapshot = spark.read.schema(schema).parquet(f"{path}/_snapshots/upto={base}")
        log = (log.where(F.col("batch_id") > base)
               .unionByName(snapshot.withColumn("batch_id", F.lit(base).cast(log.schema["batch_id"].dataType))))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank", "batch_id")


def read_current(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest version of every key in the changelog at ``path``."""
    path = path.rstrip("/")
    if not _published_ids(spark, path, "batch_id"):
        return spark.createDataFrame([], schema)
    return _current_rows(spark, path, keys, schema)


def compact(spark: SparkSession, path: str, keys: list[str], schema: str) -> int | None:
    """Publish the current rows as a snapshot covering every batch written so far.

    Safe to run while the stream is running: batches published later are read
    on top of the snapshot. Returns the last batch id covered, or None when the
    changelog is empty.
    """
    path = path.rstrip("/")
    ids = _published_ids(spark, path, "batch_id")
    if not ids:
        return None
    upto = max(ids)
    current = _current_rows(spark, path, keys, schema, upto)
    publish(spark, f"{path}/_snapshots/upto={upto}", lambda staging: current.write.parquet(staging))
    return upto
