"""Precipitation totals per station, day, month and region.

Totals are exact decimal sums of the non-NULL amounts, repeated rows adding
again (every landed line is a reading); they become doubles only at the end.
Readings are reduced to one row per station and period before any join with a
region list, so a station holding a third of the rows costs one partial row per
task, and the joins only see small aggregated tables.
"""

from __future__ import annotations

from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stationwise.functions.calendar import month, year
from stationwise.functions.exact import MEASUREMENT_SCALE, exact_unit_sum
from stationwise.operators.aggregates import daily_totals, mean_of_station_totals, monthly_totals
from stationwise.operators.extremes import extremes_with_tie
from stationwise.operators.filters import filter_years, with_value
from stationwise.operators.joins import region_members


def daily_precipitation_totals(precip: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """station, obs_date, daily_prec, n_rows for every station-day with a non-NULL amount."""
    return daily_totals(precip, scale=scale).select("station", "obs_date", "daily_prec", "n_rows")


def monthly_precipitation_totals(precip: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """station, year, month, monthly_prec, n_days (distinct reporting days)."""
    return monthly_totals(precip, scale=scale, with_days=True).select(
        "station", "year", "month", "monthly_prec", "n_days")


def wettest_day_per_station(precip: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Each station's day with the largest total, the earliest such day on a tie."""
    daily = daily_totals(precip, scale=scale, with_count=False)
    return extremes_with_tie(daily, ["station"], "daily_prec", tie_col="obs_date").select(
        "station", F.col("max_obs_date").alias("obs_date"), F.col("max_daily_prec").alias("daily_prec"))


def _station_period_totals(precip: DataFrame, years, by_month: bool, scale: int) -> DataFrame:
    rows = with_value(filter_years(precip, years), "prec")
    keys = ["station", year().alias("year")] + ([month().alias("month")] if by_month else [])
    return rows.groupBy(*keys).agg(exact_unit_sum("prec", scale).alias("total"))


def regions_precipitation(precip: DataFrame, region_stations: DataFrame, years=None, by_month: bool = True,
                          scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """For every region: mean over reporting member stations of their monthly (or yearly) totals,
    with the number of stations that reported. Silent members are left out, not zeros."""
    totals = _station_period_totals(precip, years, by_month, scale)
    members = region_members(region_stations)
    joined = totals.join(members, "station")
    keys = ["region_name", "year"] + (["month"] if by_month else [])
    return mean_of_station_totals(joined, keys, "total", "avg_prec", with_count="n_stations", unit_scale=scale)


def all_regions_monthly_precipitation(precip: DataFrame, region_stations: DataFrame,
                                      years=(1993, 2016)) -> DataFrame:
    return regions_precipitation(precip, region_stations, years, by_month=True).select(
        "region_name", "year", "month", "avg_prec", "n_stations")


def regional_yearly_precipitation(precip: DataFrame, region_stations: DataFrame) -> DataFrame:
    return regions_precipitation(precip, region_stations, None, by_month=False).select(
        "region_name", "year", "avg_prec", "n_stations")


@F.pandas_udf(DoubleType())
def _normal_quantile(share: pd.Series) -> pd.Series:
    """The value that a standard normal variable stays below with the given probability."""
    return share.map(NormalDist().inv_cdf)


def regional_drought_index(precip: DataFrame, region_stations: DataFrame, months: int = 3) -> DataFrame:
    """How dry or wet each region's last ``months`` months were against the same months of other years.

    ``prec_3m`` adds up the region's monthly amounts, means over its reporting
    stations; where a month is missing there is no row. Its rank among all years
    becomes the value at which a standard normal variable is as rare, so -1 is a
    dry spell expected about every sixth year and -2 one in forty.
    """
    amounts = regions_precipitation(precip, region_stations, None).withColumn("month_number", F.col("year") * 12 + F.col("month"))
    last = Window.partitionBy("region_name").orderBy("month_number").rangeBetween(1 - months, 0)
    sums = (amounts.select("region_name", "year", "month", F.round(F.sum("avg_prec").over(last), 6).alias("prec_3m"),
                           F.count(F.lit(1)).over(last).alias("found"))
            .where(F.col("found") == months))
    season = Window.partitionBy("region_name", "month")
    alike = Window.partitionBy("region_name", "month", "prec_3m")
    rank = F.rank().over(season.orderBy("prec_3m")) + (F.count(F.lit(1)).over(alike) - 1) / 2
    return (sums.withColumn("n_years", F.count(F.lit(1)).over(season)).withColumn("rank", rank)
            .select("region_name", "year", "month", "prec_3m", "n_years",
                    _normal_quantile((F.col("rank") - 0.44) / (F.col("n_years") + 0.12)).alias("drought_index")))


def station_precipitation_climatology(precip: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Each station's mean monthly total per calendar month, over the years it reported that month."""
    totals = monthly_totals(precip, scale=scale, in_units=True)
    return (mean_of_station_totals(totals, ["station", "month"], "monthly_prec", "avg_monthly_prec",
                                   with_count="n_years", unit_scale=scale)
            .select("station", "month", "avg_monthly_prec", "n_years"))


def station_daily_weather(temps: DataFrame, precip: DataFrame, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Per station and day: lowest and highest temperature and the precipitation total,
    for days present in both tables. Both sides are aggregated on the same key, so the
    join reuses their partitioning."""
    t = (with_value(temps, "temp").groupBy("station", "obs_date")
         .agg(F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp")))
    p = daily_totals(precip, scale=scale, with_count=False)
    return t.join(p, ["station", "obs_date"]).select("station", "obs_date", "min_temp", "max_temp", "daily_prec")


DAILY_PRECIPITATION_TOTALS_SQL = """
SELECT station, obs_date, CAST(sum(CAST(prec AS DECIMAL(18,1))) AS DOUBLE) AS daily_prec, count(*) AS n_rows
FROM precipitation_readings WHERE prec IS NOT NULL GROUP BY station, obs_date
"""

MONTHLY_PRECIPITATION_TOTALS_SQL = """
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(sum(CAST(prec AS DECIMAL(18,1))) AS DOUBLE) AS monthly_prec, count(DISTINCT obs_date) AS n_days
FROM precipitation_readings WHERE prec IS NOT NULL GROUP BY 1, 2, 3
"""

WETTEST_DAY_PER_STATION_SQL = """
WITH d AS (SELECT station, obs_date, CAST(sum(CAST(prec AS DECIMAL(18,1))) AS DOUBLE) AS daily_prec
           FROM precipitation_readings WHERE prec IS NOT NULL GROUP BY station, obs_date)
SELECT station, obs_date, daily_prec FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY daily_prec DESC, obs_date) AS rn FROM d)
WHERE rn = 1
"""


def _regions_sql(by_month: bool, years: bool) -> str:
    month_col = ", CAST(month(obs_date) AS INTEGER) AS month" if by_month else ""
    where = " AND obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'" if years else ""
    keys = "m.region_name, t.year" + (", t.month" if by_month else "")
    group = "1, 2, 3" if by_month else "1, 2"
    return f"""
WITH m AS (SELECT DISTINCT region_name, station FROM region_stations),
t AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year{month_col},
             sum(CAST(prec AS DECIMAL(18,1))) AS total
      FROM precipitation_readings WHERE prec IS NOT NULL{where} GROUP BY {group})
SELECT {keys}, CAST(sum(t.total) AS DOUBLE) / count(*) AS avg_prec, count(*) AS n_stations
FROM t JOIN m ON t.station = m.station GROUP BY {keys}
"""


ALL_REGIONS_MONTHLY_PRECIPITATION_SQL = _regions_sql(by_month=True, years=True)
REGIONAL_YEARLY_PRECIPITATION_SQL = _regions_sql(by_month=False, years=False)

STATION_DAILY_WEATHER_SQL = """
WITH t AS (SELECT station, obs_date, min(temp) AS min_temp, max(temp) AS max_temp
           FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2),
p AS (SELECT station, obs_date, CAST(sum(CAST(prec AS DECIMAL(18,1))) AS DOUBLE) AS daily_prec
      FROM precipitation_readings WHERE prec IS NOT NULL GROUP BY 1, 2)
SELECT t.station, t.obs_date, t.min_temp, t.max_temp, p.daily_prec
FROM t JOIN p ON t.station = p.station AND t.obs_date = p.obs_date
"""

STATION_PRECIPITATION_CLIMATOLOGY_SQL = """
WITH t AS (SELECT station, year(obs_date) AS year, CAST(month(obs_date) AS INTEGER) AS month,
                  sum(CAST(prec AS DECIMAL(18,1))) AS total
           FROM precipitation_readings WHERE prec IS NOT NULL GROUP BY 1, 2, 3)
SELECT station, month, CAST(sum(total) AS DOUBLE) / count(*) AS avg_monthly_prec, count(*) AS n_years
FROM t GROUP BY station, month
"""
