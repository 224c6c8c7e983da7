"""Readers for headerless ``;``-separated text files as they land on shared storage.

Each file kind is read with ``spark.read.text`` (no CSV inference, no
quoting) and parsed by the same rules as landed lines. By default a malformed
line fails the read, as the original text jobs did; ``strict=False`` drops it
instead, and :func:`stationwise.sources.landed.quarantine` lists it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.sources.landed import KIND_FILES, parse_lines


def read_text_lines(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """(line_id, source_file, line) for every line of the text files at ``path``.

    Line ids are unique within one read of the files.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"),
                                        F.lit(KIND_FILES[kind]).alias("source_file"),
                                        F.col("value").alias("line"))


def read_temperature_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """station, obs_date, obs_hour, temp from ``station;date;time;temp[;...]`` lines."""
    return parse_lines(read_text_lines(spark, path, "temperature"), "temperature", strict).drop("line_id")


def read_precipitation_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """station, obs_date, prec from ``station;date;time;prec[;...]`` lines."""
    return parse_lines(read_text_lines(spark, path, "precipitation"), "precipitation", strict).drop("line_id")


def read_stations_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """station, lat, lon from ``station;name;height;lat;lon[;...]`` lines."""
    return parse_lines(read_text_lines(spark, path, "stations"), "stations", strict).drop("line_id")


def read_region_text(spark: SparkSession, path: str, strict: bool = True, region_name: str | None = None) -> DataFrame:
    """station, region_name from ``station[;region]`` lines.

    ``region_name`` names the region of lines that hold a station id alone, as
    in a file that lists one region's stations.
    """
    rows = parse_lines(read_text_lines(spark, path, "regions"), "regions", strict).drop("line_id")
    return rows.withColumn("region_name", F.coalesce("region_name", F.lit(region_name)))
