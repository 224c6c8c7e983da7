"""Approximate summaries with bounded memory per group.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna sketches,
both built-in mergeable aggregates: every task builds a fixed-size sketch per
group and only sketches are shuffled, however many rows a hot station or month
holds. Row counts per station need no sketch, since the number of stations is
far smaller than the number of readings; they are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.functions.calendar import month, year
from stationwise.functions.exact import MEASUREMENT_SCALE
from stationwise.operators.aggregates import daily_totals
from stationwise.operators.filters import with_value

# Relative standard deviation of the distinct-count sketches: a sixth of the
# allowed error or less, so that all of some thousand groups stay within bound.
STATION_COUNT_RSD = 0.008
STATION_DAY_RSD = 0.003
# Quantile sketch accuracy: rank error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 1_000


def approx_monthly_station_count(temps: DataFrame, rsd: float = STATION_COUNT_RSD) -> DataFrame:
    """Estimated distinct reporting stations per month."""
    return (with_value(temps, "temp").groupBy(year().alias("year"), month().alias("month"))
            .agg(F.approx_count_distinct("station", rsd).alias("n_stations_est")))


def approx_yearly_station_days(temps: DataFrame, rsd: float = STATION_DAY_RSD) -> DataFrame:
    """Estimated distinct (station, day) pairs with a reading per year."""
    return (with_value(temps, "temp").groupBy(year().alias("year"))
            .agg(F.approx_count_distinct(F.struct("station", "obs_date"), rsd).alias("n_station_days_est")))


def approx_monthly_temperature_quantiles(temps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact reading count and approximate median and 90th percentile of temperature per month."""
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return (with_value(temps, "temp").groupBy(year().alias("year"), month().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("q"))
            .select("year", "month", "n_readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_daily_precipitation_p99(precip: DataFrame, accuracy: int = QUANTILE_ACCURACY,
                                   scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Exact number of daily totals and the approximate 99th percentile of them per station."""
    daily = daily_totals(precip, scale=scale, with_count=False)
    return (daily.groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.percentile_approx("daily_prec", 0.99, accuracy).alias("p99")))


def top_stations_by_readings(temps: DataFrame, share: float = 0.0075) -> DataFrame:
    """Stations holding at least ``share`` of all temperature rows, with their row counts.

    The counts are exact (one partial row per station per task); only the
    total row count travels to the driver, as the threshold.
    """
    counts = temps.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows_est"))
    total = temps.count()
    return counts.where(F.col("n_rows_est") >= F.lit(share * total))
