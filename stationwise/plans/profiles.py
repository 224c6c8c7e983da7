"""Station and region temperature profiles: calendars, climatologies, summaries, anomalies.

Means are over raw readings (a day with many readings weighs more) and use an
exact decimal sum divided once by the count. Regional figures first reduce
readings to one row per station and period, then join the membership list,
so the join never sees raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.calendar import add_calendar_columns, month, obs_hour, year
from stationwise.functions.exact import MEASUREMENT_SCALE, exact_mean
from stationwise.operators.aggregates import deal_groups
from stationwise.operators.filters import with_value
from stationwise.operators.joins import region_members


def readings_calendar_columns(temps: DataFrame) -> DataFrame:
    """Every reading with year, month, day, year_month and obs_hour split out."""
    return add_calendar_columns(temps).select(
        "station", "obs_date", "year", "month", "day", "year_month", "obs_hour", "temp")


def station_monthly_climatology(temps: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Each station's mean temperature per calendar month over all years."""
    return (with_value(temps, "temp").groupBy("station", month().alias("month"))
            .agg(exact_mean("temp", scale).alias("avg_temp"), F.count(F.lit(1)).alias("n_readings"),
                 F.count_distinct(year()).alias("n_years")))


def station_yearly_summary(temps: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Per station and year: readings, reporting days, lowest, highest and mean temperature."""
    return (with_value(temps, "temp").groupBy("station", year().alias("year"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.count_distinct("obs_date").alias("n_days"),
                 F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
                 exact_mean("temp", scale).alias("avg_temp")))


def station_monthly_means(temps: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """(station, year, month, avg_temp) over all readings with a value."""
    return (with_value(temps, "temp").groupBy("station", year().alias("year"), month().alias("month"))
            .agg(exact_mean("temp", scale).alias("avg_temp")))


def monthly_temperature_anomaly(temps: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Each station-month's mean against the plain mean of that station's means for the calendar month.

    The baseline is a window over (station, calendar month), whose partitions
    hold one row per year, so no join is needed.
    """
    means = station_monthly_means(temps, scale)
    baseline = F.avg("avg_temp").over(Window.partitionBy("station", "month"))
    return (means.withColumn("baseline", baseline)
            .withColumn("anomaly", F.col("avg_temp") - F.col("baseline"))
            .select("station", "year", "month", "avg_temp", "baseline", "anomaly"))


def hour_of_day_profile(temps: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Each station's mean temperature by hour of day."""
    return (with_value(temps, "temp").groupBy("station", obs_hour().alias("hour"))
            .agg(exact_mean("temp", scale).alias("avg_temp"), F.count(F.lit(1)).alias("n_readings")))


def regional_yearly_temperature_extremes(temps: DataFrame, region_stations: DataFrame) -> DataFrame:
    """Highest and lowest temperature of each region and year over its member stations."""
    per_station = (with_value(temps, "temp").groupBy("station", year().alias("year"))
                   .agg(F.max("temp").alias("max_temp"), F.min("temp").alias("min_temp")))
    joined = per_station.join(region_members(region_stations), "station")
    return (joined.groupBy("region_name", "year")
            .agg(F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
                 F.count(F.lit(1)).alias("n_stations")))


def regional_daily_extremes(temps: DataFrame, region_stations: DataFrame) -> DataFrame:
    """Per region and day: the highest and lowest temperature over member stations and how many
    members reported, to follow heat waves and cold spells across a region."""
    per_station = (with_value(temps, "temp").groupBy("station", "obs_date")
                   .agg(F.max("temp").alias("max_temp"), F.min("temp").alias("min_temp")))
    joined = per_station.join(region_members(region_stations), "station")
    return (joined.groupBy("region_name", "obs_date")
            .agg(F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
                 F.count(F.lit(1)).alias("n_stations")))


def regional_monthly_mean_temperature(temps: DataFrame, region_stations: DataFrame,
                                      scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Plain mean over a region's reporting members of their monthly mean temperatures."""
    joined = station_monthly_means(temps, scale).join(region_members(region_stations), "station")
    return (joined.groupBy("region_name", "year", "month")
            .agg(F.avg("avg_temp").alias("avg_temp"), F.count(F.lit(1)).alias("n_stations")))


def regional_temperature_trend(temps: DataFrame, region_stations: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Warming (or cooling, if negative) of each region in degrees per decade.

    Yearly means are only compared within one station, calendar month and hour,
    so neither stations that open or close nor new observing hours shift the
    trend. Every such series adds its sums of squares and products about its own
    means; their ratio over a region is the common slope.
    """
    readings = with_value(temps, "temp").select("station", month().alias("month"), obs_hour().alias("hour"), year().alias("year"), "temp")
    yearly = deal_groups(readings, ["station", "month", "hour"], temps).groupBy("station", "month", "hour", "year").agg(exact_mean("temp", scale).alias("mean_temp"))
    per_station = (yearly.groupBy("station", "month", "hour")
                   .agg(F.regr_sxy("mean_temp", "year").alias("sxy"), F.regr_sxx("mean_temp", "year").alias("sxx"),
                        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
                   .groupBy("station").agg(F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx"),
                                           F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")))
    return (per_station.join(region_members(region_stations), "station").groupBy("region_name")
            .agg(F.count(F.lit(1)).alias("n_stations"), F.min("first_year").alias("first_year"),
                 F.max("last_year").alias("last_year"), F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx"))
            .where(F.col("sxx") > 0)
            .select("region_name", "n_stations", "first_year", "last_year", (10 * F.col("sxy") / F.col("sxx")).alias("trend_per_decade")))


_MEAN_SQL = "CAST(sum(CAST(temp AS DECIMAL(18,1))) AS DOUBLE) / count(temp)"

READINGS_CALENDAR_COLUMNS_SQL = """
SELECT station, obs_date, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(day(obs_date) AS INTEGER) AS day, strftime(obs_date, '%Y-%m') AS year_month,
       CAST(substr(obs_time, 1, 2) AS INTEGER) AS obs_hour, temp
FROM temperature_readings
"""

STATION_MONTHLY_CLIMATOLOGY_SQL = f"""
SELECT station, CAST(month(obs_date) AS INTEGER) AS month, {_MEAN_SQL} AS avg_temp, count(*) AS n_readings,
       count(DISTINCT year(obs_date)) AS n_years
FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2
"""

STATION_YEARLY_SUMMARY_SQL = f"""
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n_readings,
       count(DISTINCT obs_date) AS n_days, min(temp) AS min_temp, max(temp) AS max_temp, {_MEAN_SQL} AS avg_temp
FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_TEMPERATURE_ANOMALY_SQL = f"""
WITH m AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
                  {_MEAN_SQL} AS avg_temp
           FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT *, avg(avg_temp) OVER (PARTITION BY station, month) AS baseline FROM m)
SELECT station, year, month, avg_temp, baseline, avg_temp - baseline AS anomaly FROM b
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT station, CAST(substr(obs_time, 1, 2) AS INTEGER) AS hour, {_MEAN_SQL} AS avg_temp, count(*) AS n_readings
FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2
"""

REGIONAL_YEARLY_TEMPERATURE_EXTREMES_SQL = """
WITH m AS (SELECT DISTINCT region_name, station FROM region_stations),
s AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, max(temp) AS max_temp, min(temp) AS min_temp
      FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2)
SELECT m.region_name, s.year, max(s.max_temp) AS max_temp, min(s.min_temp) AS min_temp, count(*) AS n_stations
FROM s JOIN m ON s.station = m.station GROUP BY 1, 2
"""

REGIONAL_MONTHLY_MEAN_TEMPERATURE_SQL = f"""
WITH m AS (SELECT DISTINCT region_name, station FROM region_stations),
s AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
             {_MEAN_SQL} AS avg_temp
      FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.region_name, s.year, s.month, avg(s.avg_temp) AS avg_temp, count(*) AS n_stations
FROM s JOIN m ON s.station = m.station GROUP BY 1, 2, 3
"""

REGIONAL_DAILY_EXTREMES_SQL = """
WITH m AS (SELECT DISTINCT region_name, station FROM region_stations),
s AS (SELECT station, obs_date, max(temp) AS max_temp, min(temp) AS min_temp
      FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2)
SELECT m.region_name, s.obs_date, max(s.max_temp) AS max_temp, min(s.min_temp) AS min_temp, count(*) AS n_stations
FROM s JOIN m ON s.station = m.station GROUP BY 1, 2
"""

REGIONAL_TEMPERATURE_TREND_SQL = f"""
WITH c AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, month(obs_date) AS month, substr(obs_time, 1, 2) AS hour,
                  {_MEAN_SQL} AS v
           FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2, 3, 4),
d AS (SELECT station, year, year - avg(year) OVER s AS dx, v - avg(v) OVER s AS dy
      FROM c WINDOW s AS (PARTITION BY station, month, hour)),
m AS (SELECT DISTINCT region_name, station FROM region_stations)
SELECT region_name, count(DISTINCT d.station) AS n_stations, min(year) AS first_year, max(year) AS last_year,
       10 * sum(dx * dy) / sum(dx * dx) AS trend_per_decade
FROM d JOIN m ON d.station = m.station GROUP BY 1 HAVING sum(dx * dx) > 0
"""
