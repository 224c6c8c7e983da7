"""Climate reports over temperature and precipitation readings.

Each function takes DataFrames and returns a DataFrame; nothing runs until an
action. The SQL constants beside them state the same results in plain SQL over
tables registered under their stored names, and the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.functions.calendar import month, year
from stationwise.functions.exact import MEASUREMENT_SCALE, exact_mean
from stationwise.operators.aggregates import (
    group_count, group_count_distinct, max_daily_total, mean_of_station_totals, monthly_totals,
)
from stationwise.operators.extremes import extremes_with_tie, rows_at_extreme
from stationwise.operators.filters import filter_band, filter_threshold, filter_years, with_value
from stationwise.operators.joins import (
    aggregate_members, join_station_summaries, region_listing_counts, region_members,
)
from stationwise.operators.ordering import sort_by_measure, sort_by_station_and_value

DEFAULT_EXTREME_YEARS = (1950, 2014)
DEFAULT_MEAN_YEARS = (1960, 2014)
DEFAULT_REGION = "Ådalsrike"
DEFAULT_REGION_YEARS = (1993, 2016)


def _year_temps(temps: DataFrame, years) -> DataFrame:
    return (with_value(filter_years(temps, years), "temp")
            .select(year().alias("year"), "station", "temp"))


def yearly_temperature_extreme(temps: DataFrame, which: str = "max",
                               years: tuple[int, int] | None = DEFAULT_EXTREME_YEARS,
                               ties: str = "all", order: str = "value") -> DataFrame:
    """Highest (``which="max"``) or lowest temperature of each year and where it was read.

    ``ties="all"`` returns every reading at the extreme, repeated rows included;
    ``ties="one"`` returns one row per year with the smallest station id among
    those that reached it. Rows come hottest first; ``order="station"`` sorts by
    station text, then temperature, both descending (the order of the (station, value) pairs).
    """
    rows = _year_temps(temps, years)
    n_years = None if years is None else years[1] - years[0] + 1
    if ties == "all":
        out = rows_at_extreme(rows, ["year"], "temp", which, max_groups=n_years)
    elif ties == "one":
        out = extremes_with_tie(rows, ["year"], "temp").select(
            "year", F.col(f"{which}_station").alias("station"), F.col(f"{which}_temp").alias("temp"))
    else:
        raise ValueError("ties must be 'all' or 'one'")
    out = out.select("year", "station", "temp")
    if order == "station":
        return sort_by_station_and_value(out, "temp", ["year"])
    return sort_by_measure(out, "temp", ["year", "station"])


def yearly_max_temperature(temps: DataFrame, years=DEFAULT_EXTREME_YEARS, ties: str = "all", order: str = "value") -> DataFrame:
    return yearly_temperature_extreme(temps, "max", years, ties, order)


def yearly_min_temperature(temps: DataFrame, years=DEFAULT_EXTREME_YEARS, ties: str = "all", order: str = "value") -> DataFrame:
    return yearly_temperature_extreme(temps, "min", years, ties, order)


def yearly_extremes(temps: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Highest and lowest temperature of every year, each with one station that read it."""
    return (extremes_with_tie(_year_temps(temps, years), ["year"], "temp")
            .select("year", "max_temp", "max_station", "min_temp", "min_station").orderBy("year"))


def _warm_rows(temps: DataFrame, threshold: float, inclusive: bool, years) -> DataFrame:
    rows = filter_threshold(filter_years(temps, years), "temp", threshold, inclusive)
    return rows.select(year().alias("year"), month().alias("month"), "station")


def monthly_warm_readings(temps: DataFrame, threshold: float = 10.0, inclusive: bool = False,
                          years=DEFAULT_EXTREME_YEARS) -> DataFrame:
    """Readings above ``threshold`` per month (``>=`` when inclusive), largest count first."""
    counts = group_count(_warm_rows(temps, threshold, inclusive, years), ["year", "month"], "n_readings")
    return sort_by_measure(counts, "n_readings", ["year", "month"])


def monthly_warm_stations(temps: DataFrame, threshold: float = 10.0, inclusive: bool = False,
                          years=DEFAULT_EXTREME_YEARS) -> DataFrame:
    """Distinct stations with a reading above ``threshold`` per month, largest count first."""
    counts = group_count_distinct(_warm_rows(temps, threshold, inclusive, years),
                                  ["year", "month"], "station", "n_stations")
    return sort_by_measure(counts, "n_stations", ["year", "month"])


def monthly_station_mean(temps: DataFrame, years=DEFAULT_MEAN_YEARS,
                         scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Mean of every raw reading per station and month, warmest first."""
    rows = with_value(filter_years(temps, years), "temp")
    out = (rows.groupBy(year().alias("year"), month().alias("month"), "station")
           .agg(exact_mean("temp", scale).alias("avg_temp")))
    return sort_by_measure(out, "avg_temp", ["year", "month", "station"])


def stations_in_bands(temps: DataFrame, precip: DataFrame, temp_band=(25.0, 30.0),
                      prec_band=(100.0, 200.0), inclusive: bool = True,
                      scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Stations whose all-time maximum temperature and largest daily precipitation total
    both lie in their bands, wettest first. Each side is aggregated per station and
    screened before the join, so only the few passing stations are joined."""
    t = filter_band(with_value(temps, "temp").groupBy("station").agg(F.max("temp").alias("max_temp")),
                    "max_temp", temp_band[0], temp_band[1], inclusive)
    p = filter_band(max_daily_total(precip, scale=scale), "max_daily_prec",
                    prec_band[0], prec_band[1], inclusive)
    return sort_by_measure(join_station_summaries(t, p).select("station", "max_temp", "max_daily_prec"),
                           "max_daily_prec", ["station"])


def regional_monthly_precipitation(precip: DataFrame, region_stations: DataFrame,
                                   region_name: str = DEFAULT_REGION, years=DEFAULT_REGION_YEARS,
                                   count_repeated_listings: bool = False,
                                   scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Mean over a region's reporting stations of their monthly precipitation totals.

    Stations silent in a month are left out, not counted as zero. A station
    listed twice counts once, unless ``count_repeated_listings`` is set, in which
    case it enters the mean once per listing, as a plain inner join with the list weighs it.
    Members are applied before aggregating when the list is small enough to
    broadcast, after it otherwise; the monthly totals stay exact unit counts until
    the final division.
    """
    readings = with_value(filter_years(precip, years), "prec")
    listings = region_stations.where(F.col("region_name") == region_name)
    totals = aggregate_members(readings, region_members(region_stations, region_name),
                               lambda rows: monthly_totals(rows, scale=scale, in_units=True), bound=listings)
    weight = None
    if count_repeated_listings:
        totals = totals.join(region_listing_counts(region_stations, region_name), "station")
        weight = "n_listed"
    out = mean_of_station_totals(totals, ["year", "month"], "monthly_prec", "avg_prec", weight=weight,
                                 unit_scale=scale)
    return sort_by_measure(out, "avg_prec", ["year", "month"])


# The reports above in plain SQL, over tables registered under their stored names.

YEARLY_MAX_TEMPERATURE_SQL = """
WITH r AS (
  SELECT CAST(year(obs_date) AS INTEGER) AS year, station, temp FROM temperature_readings
  WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temp IS NOT NULL),
m AS (SELECT year, max(temp) AS temp FROM r GROUP BY year)
SELECT r.year, r.station, r.temp FROM r JOIN m ON r.year = m.year AND r.temp = m.temp
ORDER BY r.temp DESC, r.year, r.station
"""

YEARLY_MIN_TEMPERATURE_SQL = """
WITH r AS (
  SELECT CAST(year(obs_date) AS INTEGER) AS year, station, temp FROM temperature_readings
  WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temp IS NOT NULL),
m AS (SELECT year, min(temp) AS temp FROM r GROUP BY year)
SELECT r.year, r.station, r.temp FROM r JOIN m ON r.year = m.year AND r.temp = m.temp
ORDER BY r.temp DESC, r.year, r.station
"""

YEARLY_MAX_TEMPERATURE_ONE_SQL = """
WITH r AS (
  SELECT CAST(year(obs_date) AS INTEGER) AS year, station, temp FROM temperature_readings
  WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temp IS NOT NULL),
m AS (SELECT year, max(temp) AS temp FROM r GROUP BY year)
SELECT r.year, min(r.station) AS station, m.temp FROM r JOIN m ON r.year = m.year AND r.temp = m.temp
GROUP BY r.year, m.temp ORDER BY m.temp DESC, r.year
"""

YEARLY_MIN_TEMPERATURE_ONE_SQL = """
WITH r AS (
  SELECT CAST(year(obs_date) AS INTEGER) AS year, station, temp FROM temperature_readings
  WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temp IS NOT NULL),
m AS (SELECT year, min(temp) AS temp FROM r GROUP BY year)
SELECT r.year, min(r.station) AS station, m.temp FROM r JOIN m ON r.year = m.year AND r.temp = m.temp
GROUP BY r.year, m.temp ORDER BY m.temp DESC, r.year
"""

YEARLY_EXTREMES_ALL_YEARS_SQL = """
WITH r AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, station, temp
           FROM temperature_readings WHERE temp IS NOT NULL),
m AS (SELECT year, max(temp) AS max_temp, min(temp) AS min_temp FROM r GROUP BY year)
SELECT m.year, m.max_temp,
       (SELECT min(station) FROM r WHERE r.year = m.year AND r.temp = m.max_temp) AS max_station,
       m.min_temp,
       (SELECT min(station) FROM r WHERE r.year = m.year AND r.temp = m.min_temp) AS min_station
FROM m ORDER BY m.year
"""


def _warm_sql(op: str, count: str, alias: str) -> str:
    return f"""
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       {count} AS {alias}
FROM temperature_readings
WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temp {op} 10.0
GROUP BY 1, 2 ORDER BY {alias} DESC, year, month
"""


MONTHLY_WARM_READINGS_SQL = _warm_sql(">", "count(*)", "n_readings")
MONTHLY_WARM_READINGS_INCLUSIVE_SQL = _warm_sql(">=", "count(*)", "n_readings")
MONTHLY_WARM_STATIONS_SQL = _warm_sql(">", "count(DISTINCT station)", "n_stations")
MONTHLY_WARM_STATIONS_INCLUSIVE_SQL = _warm_sql(">=", "count(DISTINCT station)", "n_stations")

MONTHLY_STATION_MEAN_SQL = """
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, station,
       CAST(sum(CAST(temp AS DECIMAL(18,1))) AS DOUBLE) / count(temp) AS avg_temp
FROM temperature_readings
WHERE obs_date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' AND temp IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY avg_temp DESC, year, month, station
"""


def _bands_sql(cmp_temp: str, cmp_prec: str) -> str:
    return f"""
WITH t AS (SELECT station, max(temp) AS max_temp FROM temperature_readings
           WHERE temp IS NOT NULL GROUP BY station),
d AS (SELECT station, obs_date, CAST(sum(CAST(prec AS DECIMAL(18,1))) AS DOUBLE) AS daily
      FROM precipitation_readings WHERE prec IS NOT NULL GROUP BY station, obs_date),
p AS (SELECT station, max(daily) AS max_daily_prec FROM d GROUP BY station)
SELECT t.station, t.max_temp, p.max_daily_prec FROM t JOIN p ON t.station = p.station
WHERE {cmp_temp} AND {cmp_prec}
ORDER BY p.max_daily_prec DESC, t.station
"""


STATIONS_IN_BANDS_SQL = _bands_sql("t.max_temp BETWEEN 25.0 AND 30.0",
                                   "p.max_daily_prec BETWEEN 100.0 AND 200.0")
STATIONS_IN_BANDS_EXCLUSIVE_SQL = _bands_sql("t.max_temp > 25.0 AND t.max_temp < 30.0",
                                             "p.max_daily_prec > 100.0 AND p.max_daily_prec < 200.0")


def _regional_sql(weighted: bool) -> str:
    if weighted:
        members = ("SELECT station, count(*) AS k FROM region_stations "
                   "WHERE region_name = 'Ådalsrike' GROUP BY station")
        mean = "CAST(sum(t.total * m.k) AS DOUBLE) / sum(m.k)"
    else:
        members = "SELECT DISTINCT station, 1 AS k FROM region_stations WHERE region_name = 'Ådalsrike'"
        mean = "CAST(sum(t.total) AS DOUBLE) / count(*)"
    return f"""
WITH m AS ({members}),
t AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
             sum(CAST(prec AS DECIMAL(18,1))) AS total
      FROM precipitation_readings
      WHERE obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31' AND prec IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT t.year, t.month, {mean} AS avg_prec
FROM t JOIN m ON t.station = m.station
GROUP BY t.year, t.month ORDER BY avg_prec DESC, t.year, t.month
"""


REGIONAL_MONTHLY_PRECIPITATION_SQL = _regional_sql(weighted=False)
REGIONAL_MONTHLY_PRECIPITATION_JOINED_SQL = _regional_sql(weighted=True)
