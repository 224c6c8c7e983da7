"""SQL over the weather tables by their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.sources.tables import register_views

QUERYABLE = ("temperature_readings", "precipitation_readings", "stations", "region_stations")

# What each region has: members, how many are registered, their measurements and from when to when.
# Readings are counted per station before they meet the members.
STOCK_OF_REGIONS_SQL = """
WITH members AS (SELECT DISTINCT region_name, station FROM region_stations),
registered AS (SELECT DISTINCT station AS registered FROM stations),
temps AS (SELECT station, count(temp) AS n_temps, min(obs_date) AS first_date, max(obs_date) AS last_date
          FROM temperature_readings WHERE temp IS NOT NULL GROUP BY station),
precs AS (SELECT station, count(prec) AS n_precs, min(obs_date) AS first_date, max(obs_date) AS last_date
          FROM precipitation_readings WHERE prec IS NOT NULL GROUP BY station)
SELECT region_name, count(*) AS n_members, count(registered) AS n_registered,
       CAST(coalesce(sum(n_temps), 0) AS BIGINT) AS n_temps, CAST(coalesce(sum(n_precs), 0) AS BIGINT) AS n_precs,
       least(min(temps.first_date), min(precs.first_date)) AS first_date,
       greatest(max(temps.last_date), max(precs.last_date)) AS last_date
FROM members LEFT JOIN registered ON members.station = registered
LEFT JOIN temps ON members.station = temps.station LEFT JOIN precs ON members.station = precs.station
GROUP BY region_name
"""


def query(spark: SparkSession, tables_dir: str, statement: str = STOCK_OF_REGIONS_SQL) -> DataFrame:
    """The rows of any SQL ``statement``; afterwards the session knows the tables by name."""
    register_views(spark, tables_dir, QUERYABLE)
    return spark.sql(statement)
