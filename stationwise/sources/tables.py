"""Readers for the stored weather tables (one Parquet dataset per table), or for landed text files in their place.

Each reader checks that the files hold the declared columns and applies their
declared types, so a changed layout fails loudly instead of reading as NULL, and
Catalyst can push filters and column selections down into the Parquet scan.

A folder may instead hold ``;``-separated text under the names in
:data:`stationwise.sources.landed.SOURCE_FILES`, each a file or a folder of
files. Every job then runs on those; malformed lines are left out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise import schemas
from stationwise.sources.landed import KIND_FILES, parse_rows
from stationwise.sources.sinks import path_exists
from stationwise.sources.text import read_text_lines


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# The kind of text line that each table's rows can be read from.
TEXT_KINDS = {"temperature_readings": "temperature", "precipitation_readings": "precipitation", "stations": "stations",
              "region_stations": "regions"}


def _text_lines(spark: SparkSession, tables_dir: str, kinds) -> DataFrame | None:
    """Lines of the text files of these kinds in ``tables_dir``, numbered together; None if there are none."""
    lines = None
    for kind in kinds:
        path = f"{tables_dir.rstrip('/')}/{KIND_FILES[kind]}"
        if path_exists(spark, path):
            part = read_text_lines(spark, path, kind).drop("line_id")
            lines = part if lines is None else lines.unionByName(part)
    return None if lines is None else lines.select(F.monotonically_increasing_id().alias("line_id"), "source_file", "line")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name with its declared schema; raise if the files lack one of its columns.

    Where the folder has no such table, its rows come from the text files there.
    """
    path, schema = table_path(tables_dir, name), schemas.TABLES[name]
    try:
        columns = spark.read.parquet(path).columns
    except AnalysisException as missing:
        kinds = KIND_FILES if name == "raw_lines" else [TEXT_KINDS[name]] if name in TEXT_KINDS else []
        lines = _text_lines(spark, tables_dir, kinds) if missing.getCondition() == "PATH_NOT_FOUND" else None
        if lines is None:
            raise
        return lines if name == "raw_lines" else parse_rows(lines, TEXT_KINDS[name], schema)
    lacking = set(schema.names) - set(columns)
    if lacking:
        raise ValueError(f"{path} has no column {', '.join(sorted(lacking))}")
    return spark.read.schema(schema).parquet(path)


def read_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temperature_readings")


def read_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "precipitation_readings")


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def read_region_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_stations")


def read_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_targets")


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_lines")


def register_views(spark: SparkSession, tables_dir: str, names=None) -> list[str]:
    """Expose stored tables as temporary views so they can be queried with SQL."""
    names = list(names or schemas.TABLES)
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names
