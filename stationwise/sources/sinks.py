"""Sinks: delimited text folders, single ordered files and atomic publishing.

Reports are written as headerless ``;``-separated text, one line per row. A
folder is published by writing it under a unique staging name and renaming it
into place, so readers and restarts never see a partly written report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.config import fresh_folder


def _delimited_line(df: DataFrame, sep: str = ";") -> Column:
    # NULL becomes an empty field so every line keeps its column positions.
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return F.concat_ws(sep, *fields).alias("value")


def write_text(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write one headerless delimited line per row; fail if ``path`` exists.

    Row order is kept: a globally sorted DataFrame is written as range
    partitions in order, one file per partition.
    """
    df.select(_delimited_line(df, sep)).write.mode("errorifexists").text(path)


def write_single_file(df: DataFrame, path: str, order_by: list, sep: str = ";") -> None:
    """Write a small result as one ordered text file inside folder ``path``."""
    (df.repartition(1)
       .sortWithinPartitions(*order_by)
       .select(_delimited_line(df, sep))
       .write.mode("errorifexists").text(path))


def read_text_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read back a text folder written by :func:`write_text` as its lines."""
    return spark.read.text(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def is_published(spark: SparkSession, path: str) -> bool:
    """A folder counts as written only when its commit marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, src_path, jvm = _hadoop_fs(spark, src)
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    parent = dst_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src_path, dst_path):
        raise RuntimeError(f"could not move {src} to {dst}")


def write_new_file(spark: SparkSession, path: str, content: str) -> None:
    """Create a small text file in one step: write a staged copy, then rename.

    Never overwrites: an existing ``path`` is an error, so commit records are
    append-only and a reader sees either the whole file or none of it.
    """
    fs, hpath, jvm = _hadoop_fs(spark, path)
    if fs.exists(hpath):
        raise RuntimeError(f"{path} already exists")
    staged = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.staged")
    out = fs.create(staged, False)
    out.write(bytearray(content.encode("utf-8")))
    out.close()
    if not fs.rename(staged, hpath):
        raise RuntimeError(f"could not publish {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it is missing)."""
    fs, hpath, _ = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def read_small_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def publish(spark: SparkSession, path: str, write) -> bool:
    """Write a folder with ``write(staging_path)`` and rename it to ``path``.

    Returns False without writing when ``path`` is already published, so a
    restarted job skips finished outputs. The staging folder's name starts with
    an underscore and has no ``=``, so Spark's file listing never reads it as
    part of a table; a
    staging folder left by an earlier, interrupted run is never reused or
    touched, as each run stages under a new name.
    """
    path = path.rstrip("/")
    if is_published(spark, path):
        return False
    if path_exists(spark, path):
        raise RuntimeError(f"{path} exists but was not completely written")
    parent, name = path.rsplit("/", 1)
    # Spark skips names starting with an underscore unless they look like "key=value".
    staging = f"{parent}/_staging-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    write(staging)
    rename(spark, staging, path)
    return True


def stage_table(df: DataFrame, purpose: str, sort_within: list[str] | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` once to a new folder under the session's checkpoint folder and read it back.

    The written table cuts the lineage: a task lost with its executor re-reads
    the table instead of recomputing every step before it, and later filters
    are pruned at the Parquet scan; a cache built on the re-read rows rebuilds a
    lost block from the table. Returns the re-read DataFrame and the folder
    (to pass to :func:`drop_staged`).
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_staged(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Release what :func:`stage_table` made: the folder it wrote in this run and any cached rows."""
    df.unpersist()
    fs, hpath, _ = _hadoop_fs(spark, path)
    fs.delete(hpath, True)
