"""Removing repeated rows and choosing the current row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default); NULL equals NULL."""
    return (df.select(*cols) if cols else df).distinct()


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row under ``order``, with all columns unchanged.

    One shuffle on the full key; the sort runs per key group, which holds only
    the few versions of one reading, so hot stations do not concentrate work.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def reading_version_order(value: str = "temp") -> list[Column]:
    """Newest version first: latest ``ingested_at``, then largest value (NULL lowest),
    then smallest quality flag (NULL lowest)."""
    return [F.col("ingested_at").desc(), F.col(value).desc_nulls_last(),
            F.col("quality").asc_nulls_first()]
