"""Declared schemas of every stored table. Nothing is inferred."""

from pyspark.sql import types as T

TEMPERATURE = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

PRECIPITATION = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("prec", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

STATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("active_from", T.DateType()),
    T.StructField("active_to", T.DateType()),
    T.StructField("elevation", T.DoubleType()),
])

REGION_STATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

FORECAST_TARGETS = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("place", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("target_date", T.DateType()),
])

RAW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Typed rows parsed from landed text lines.
PARSED_TEMPERATURE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("obs_hour", T.IntegerType()),
    T.StructField("temp", T.DoubleType()),
])

PARSED_PRECIPITATION = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("prec", T.DoubleType()),
])

PARSED_STATIONS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

PARSED_REGIONS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "temperature_readings": TEMPERATURE,
    "precipitation_readings": PRECIPITATION,
    "stations": STATIONS,
    "region_stations": REGION_STATIONS,
    "forecast_targets": FORECAST_TARGETS,
    "raw_lines": RAW_LINES,
}
