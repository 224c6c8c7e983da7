"""Helpers shared by the corpus operators: words, staged tables, hash shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.config import fresh_folder

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    Later steps read the table instead of repeating the work before it, also
    after an executor is lost.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with an empty text in place of a missing one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Cross-validation fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def numbered(rows: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """``rows`` with their place in the given order, counted from 0, in a column ``name``.

    Each task sorts a range of the rows and counts its own; the places where the
    ranges begin are added afterwards, so no task sees all rows.
    """
    ranges = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")))
    ranges = staged(ranges, "ordered_rows")
    first, before = F.shiftleft(F.col("_range").cast("long"), 33), Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("_range").count()  # one row per range
              .select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    return (ranges.join(F.broadcast(starts), "_range")
            .select(*rows.columns, (F.col("_start") + F.col("_row") - first).alias(name)))
