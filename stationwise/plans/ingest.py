"""Loading a landed batch of text lines into typed tables, idempotently.

A batch of raw lines is classified once; valid lines go to four typed tables
(temperature, precipitation, stations, regions) and failing lines to a
quarantine table. Every table is keyed by ``line_id``. Each run appends only
lines whose ``line_id`` the table does not hold yet, and publishes them by
writing a staging folder and renaming it into the table, so re-running a batch,
or resuming after a stop part way, never stores a line twice and never exposes
a half-written file.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise import schemas
from stationwise.sources.landed import CLASSIFIED_LINES_SQL, classify_lines, parse_lines, quarantine
from stationwise.sources.sinks import list_names, rename

TYPED_TABLES = {
    "temperature": schemas.PARSED_TEMPERATURE,
    "precipitation": schemas.PARSED_PRECIPITATION,
    "stations": schemas.PARSED_STATIONS,
    "regions": schemas.PARSED_REGIONS,
}
QUARANTINE_TABLE = "quarantine"
ALL_TABLES = {**TYPED_TABLES, QUARANTINE_TABLE: schemas.QUARANTINE}


def read_ingested(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored table (``temperature``, ``precipitation``, ``stations``, ``regions`` or ``quarantine``)."""
    path = f"{root.rstrip('/')}/{table}"
    schema = ALL_TABLES[table]
    if not any(n.startswith("batch-") for n in list_names(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def _append_new(spark: SparkSession, root: str, table: str, rows: DataFrame, lo, hi) -> None:
    """Append the rows whose line_id the table lacks, published by one rename."""
    stored = read_ingested(spark, root, table)
    if lo is not None:
        # Only ids inside the batch's range can collide; Parquet statistics skip the rest.
        stored = stored.where(F.col("line_id").between(lo, hi))
    new = rows.join(stored.select("line_id"), "line_id", "left_anti")
    token = uuid.uuid4().hex
    staging = f"{root.rstrip('/')}/_staging/{table}-{token}"
    new.write.mode("errorifexists").parquet(staging)
    rename(spark, staging, f"{root.rstrip('/')}/{table}/batch-{token}")


def ingest_lines(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Store a batch of landed lines under ``root`` and return counts per source file:
    source_file, n_lines, n_valid, n_quarantined."""
    classified = classify_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = classified.agg(F.min("line_id"), F.max("line_id")).first()
        lo, hi = bounds[0], bounds[1]
        for kind in TYPED_TABLES:
            _append_new(spark, root, kind, parse_lines(classified, kind, classified=True), lo, hi)
        _append_new(spark, root, QUARANTINE_TABLE, quarantine(classified, classified=True), lo, hi)
        report = (classified.groupBy("source_file")
                  .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("reason").isNull()).alias("n_valid"),
                       F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"))
                  .collect())
    finally:
        classified.unpersist()
    return spark.createDataFrame(report, "source_file string, n_lines bigint, n_valid bigint, n_quarantined bigint")


def stored_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table, n_rows, n_line_ids) of every stored table: equal counts mean no line is stored twice."""
    parts = [read_ingested(spark, root, t).agg(F.lit(t).alias("table"), F.count(F.lit(1)).alias("n_rows"),
                                               F.count_distinct("line_id").alias("n_line_ids"))
             for t in ALL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The same result in plain SQL: lines, parsed lines and quarantined lines per landed file.
INGEST_LANDED_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined
FROM r GROUP BY source_file
"""
