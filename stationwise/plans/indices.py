"""Climate indices per station and year: dry spells, summer days and frost days.

All of them start from one row per station and day (an aggregation with
map-side partial combining), so a station reporting every few seconds weighs no
more than one reporting once a day. Windows are partitioned by station and
year, so no window partition ever holds more than 366 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.calendar import year
from stationwise.functions.exact import MEASUREMENT_SCALE
from stationwise.operators.aggregates import daily_totals
from stationwise.operators.filters import with_value
from stationwise.plans.profiles import regional_daily_extremes

# Daily maximum above which a day counts as a summer day, and daily minimum
# below which it counts as a frost day, in degrees.
SUMMER_DAY_MAX = 25.0
FROST_DAY_MIN = 0.0


def longest_dry_spell(precip: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Per station and year, the longest run of consecutive calendar days whose
    precipitation total is zero, and the day it starts (the earliest on a tie).

    A day without a total breaks a run, and runs are counted within a year.
    Station-years without any dry day are absent.
    """
    daily = daily_totals(precip, scale=scale, with_count=False)
    dry = daily.where(F.col("daily_prec") == 0.0).select("station", "obs_date", year().alias("year"))
    # Consecutive days share (date - position in the year's sorted dry days): gaps and islands.
    pos = F.row_number().over(Window.partitionBy("station", "year").orderBy("obs_date"))
    runs = (dry.withColumn("run", F.date_sub(F.col("obs_date"), pos))
            .groupBy("station", "year", "run")
            .agg(F.count(F.lit(1)).cast("int").alias("dry_days"), F.min("obs_date").alias("first_day")))
    best = F.row_number().over(Window.partitionBy("station", "year")
                               .orderBy(F.desc("dry_days"), "first_day"))
    return (runs.withColumn("__rank", best).where("__rank = 1")
            .select("station", "year", F.col("dry_days").alias("longest_dry_days"), "first_day"))


def summer_and_frost_days(temps: DataFrame, summer_max: float = SUMMER_DAY_MAX,
                          frost_min: float = FROST_DAY_MIN) -> DataFrame:
    """Per station and year: reporting days, days with a maximum above ``summer_max``
    and days with a minimum below ``frost_min``."""
    days = (with_value(temps, "temp").groupBy("station", "obs_date")
            .agg(F.max("temp").alias("day_max"), F.min("temp").alias("day_min")))
    return (days.groupBy("station", year().alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.count_if(F.col("day_max") > summer_max).alias("summer_days"),
                 F.count_if(F.col("day_min") < frost_min).alias("frost_days")))


def heat_wave_spells(temps: DataFrame, region_stations: DataFrame, threshold: float = SUMMER_DAY_MAX,
                     min_days: int = 3) -> DataFrame:
    """Per region, every run of at least ``min_days`` consecutive calendar days whose regional
    maximum (over member stations) is above ``threshold``: first day, length and peak.

    Readings are reduced to one row per region and day first, so the window over
    each region's hot days holds at most one row per calendar day.
    """
    hot = (regional_daily_extremes(temps, region_stations)
           .where(F.col("max_temp") > threshold).select("region_name", "obs_date", "max_temp"))
    pos = F.row_number().over(Window.partitionBy("region_name").orderBy("obs_date"))
    runs = (hot.withColumn("run", F.date_sub(F.col("obs_date"), pos))
            .groupBy("region_name", "run")
            .agg(F.min("obs_date").alias("first_day"), F.count(F.lit(1)).cast("int").alias("n_days"),
                 F.max("max_temp").alias("peak_temp")))
    return runs.where(F.col("n_days") >= min_days).select("region_name", "first_day", "n_days", "peak_temp")


LONGEST_DRY_SPELL_SQL = """
WITH d AS (SELECT station, obs_date, CAST(year(obs_date) AS INTEGER) AS year
           FROM precipitation_readings WHERE prec IS NOT NULL GROUP BY station, obs_date
           HAVING sum(CAST(prec AS DECIMAL(18,1))) = 0),
i AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station, year ORDER BY obs_date) AS INTEGER) AS run
      FROM d),
r AS (SELECT station, year, run, CAST(count(*) AS INTEGER) AS dry_days, min(obs_date) AS first_day
      FROM i GROUP BY station, year, run)
SELECT station, year, dry_days AS longest_dry_days, first_day FROM (
  SELECT *, row_number() OVER (PARTITION BY station, year ORDER BY dry_days DESC, first_day) AS rk FROM r)
WHERE rk = 1
"""

SUMMER_AND_FROST_DAYS_SQL = """
WITH d AS (SELECT station, obs_date, max(temp) AS day_max, min(temp) AS day_min
           FROM temperature_readings WHERE temp IS NOT NULL GROUP BY station, obs_date)
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n_days,
       count(*) FILTER (WHERE day_max > 25.0) AS summer_days, count(*) FILTER (WHERE day_min < 0.0) AS frost_days
FROM d GROUP BY 1, 2
"""

HEAT_WAVE_SPELLS_SQL = """
WITH m AS (SELECT DISTINCT region_name, station FROM region_stations),
s AS (SELECT station, obs_date, max(temp) AS max_temp FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2),
d AS (SELECT m.region_name, s.obs_date, max(s.max_temp) AS max_temp FROM s JOIN m ON s.station = m.station
      GROUP BY 1, 2 HAVING max(s.max_temp) > 25.0),
i AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY region_name ORDER BY obs_date) AS INTEGER) AS run
      FROM d)
SELECT region_name, min(obs_date) AS first_day, CAST(count(*) AS INTEGER) AS n_days, max(max_temp) AS peak_temp
FROM i GROUP BY region_name, run HAVING count(*) >= 3
"""
