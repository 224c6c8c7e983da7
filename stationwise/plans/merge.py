"""Maintaining a keyed table of current readings by merging landing days.

Readings land day by day and may correct earlier ones. The current-readings
table holds one row per (station, obs_date, obs_time): the version with the
latest ``ingested_at``, then the largest value (NULL lowest), then the
smallest quality flag (NULL lowest). Because that choice is a maximum under a
fixed order, merging the landing days one at a time or several per commit
gives the same table, and re-merging a day changes nothing.

Each row carries the landing day that brought it (``merged_on``) and the one
that replaced it (``replaced_on``), so the table can be read as it stood after
any landing day, although one commit may merge many of them.

The table is split by observation month. A commit rewrites only the months its
landing days touch (a day's rows are mostly recent, plus a few late ones), each
into a new version folder, and then records in one atomically created file the
last landing day merged and, for every month, the version folder holding it.
A run resumes from the newest record; folders written by a run that stopped
before recording are never read. So each commit costs the size of the months
it touches, not of the whole table.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from stationwise import schemas
from stationwise.operators.dedup import latest_per_key, reading_version_order
from stationwise.sources.sinks import list_names, read_small_file, write_new_file

KEY = ["station", "obs_date", "obs_time"]
COLUMNS = ["station", "obs_date", "obs_time", "temp", "quality", "ingested_at"]
STORED = StructType([*schemas.TEMPERATURE, StructField("merged_on", DateType()), StructField("replaced_on", DateType())])


def _commits(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_commits"


def _month(col: str = "obs_date"):
    return F.date_format(F.col(col), "yyyy-MM")


def last_commit(spark: SparkSession, table_dir: str) -> dict | None:
    """The newest commit record: ``{"seq", "last_day", "months": {month: version}}``, or None."""
    names = [n for n in list_names(spark, _commits(table_dir)) if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_small_file(spark, f"{_commits(table_dir)}/{max(names)}"))


def _read_months(spark: SparkSession, table_dir: str, months: dict, only=None) -> DataFrame:
    paths = [f"{table_dir.rstrip('/')}/{version}/month={m}" for m, version in sorted(months.items())
             if only is None or m in only]
    if not paths:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(*paths)


def read_current_table(spark: SparkSession, table_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """The current-readings table after the last landing day merged, or as it stood after ``as_of``.

    It is empty before the first commit.
    """
    commit = last_commit(spark, table_dir)
    rows = _read_months(spark, table_dir, {} if commit is None else commit["months"])
    current = F.col("replaced_on").isNull()
    if as_of is not None:
        current = (F.col("merged_on") <= F.lit(as_of)) & (current | (F.col("replaced_on") > F.lit(as_of)))
    return rows.where(current).select(*COLUMNS)


def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows with a batch of landed rows merged in, landing day by landing day.

    Of a day's rows for one key the best stays; it replaces the one before it.
    """
    landed = batch.select(*COLUMNS, F.to_date("ingested_at").alias("merged_on"))
    landed = latest_per_key(landed, [*KEY, "merged_on"], reading_version_order("temp"))
    following = F.lead("merged_on").over(Window.partitionBy(*KEY).orderBy("merged_on"))
    return stored.select(*COLUMNS, "merged_on").unionByName(landed).withColumn("replaced_on", following)


def merge_landing_days(spark: SparkSession, readings: DataFrame, table_dir: str, days_per_commit: int | None = None,
                       max_commits: int | None = None) -> dict | None:
    """Merge every landing day not yet merged, in ascending order, into the table at ``table_dir``.

    One commit merges all of them, or ``days_per_commit`` at a time, so that a
    run which stops loses less. The table is the same either way, for every
    landing day. ``max_commits`` stops after that many commits, as a scheduler
    window would. Returns the newest commit record.
    """
    table_dir = table_dir.rstrip("/")
    commit = last_commit(spark, table_dir)
    landing = F.to_date("ingested_at")
    pending = readings.select(landing.alias("d")).distinct()
    if commit is not None:
        pending = pending.where(F.col("d") > F.lit(_dt.date.fromisoformat(commit["last_day"])))
    # The landing days form a calendar, bounded by the span of the data, not by its volume.
    days = sorted(r[0] for r in pending.collect())
    seq = 0 if commit is None else commit["seq"]
    months = {} if commit is None else dict(commit["months"])
    done = 0
    days_per_commit = days_per_commit or max(1, len(days))
    for start in range(0, len(days), days_per_commit):
        if max_commits is not None and done >= max_commits:
            break
        first, last = days[start], days[min(start + days_per_commit, len(days)) - 1]
        batch = readings.where(landing.between(F.lit(first), F.lit(last)))
        # Observation months are a calendar too: at most twelve per year of data.
        touched = sorted(r[0] for r in batch.select(_month().alias("m")).distinct().collect())
        current = _read_months(spark, table_dir, months, only=set(touched))
        # Rebalanced, a month is a few files of a useful size, and a large one is written by several tasks.
        merged = merge_batch(current, batch).withColumn("month", _month()).hint("rebalance", "month")
        seq += 1
        version = f"v{seq:010d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").partitionBy("month").parquet(f"{table_dir}/{version}")
        months.update({m: version for m in touched})
        commit = {"seq": seq, "last_day": last.isoformat(), "months": months}
        write_new_file(spark, f"{_commits(table_dir)}/{seq:010d}.json", json.dumps(commit, sort_keys=True))
        done += 1
    return commit


# The same result in plain SQL: after every landing day is merged, the table equals the latest version per key.
INCREMENTAL_MERGE_TEMPERATURE_SQL = """
SELECT station, obs_date, obs_time, temp, quality, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time
                               ORDER BY ingested_at DESC, temp DESC NULLS LAST, quality ASC NULLS FIRST) AS rn
  FROM temperature_readings)
WHERE rn = 1
"""
