"""Data-quality checks and clean views of the landed readings.

Landed readings carry exact repeats, corrections that land later with a new
value, rows that land weeks late, unknown quality flags and station ids that
the register does not know. These jobs measure all of that, and provide the
de-duplicated and current-version views that other jobs can build on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.calendar import midnight_after, month, obs_hour, year
from stationwise.functions.exact import exact_mean
from stationwise.operators.aggregates import deal_groups
from stationwise.operators.dedup import distinct_rows, latest_per_key, reading_version_order
from stationwise.operators.joins import lookup_join

READING_KEY = ["station", "obs_date", "obs_time"]
# Days after the end of the observation day from which a landed row counts as late.
LATE_AFTER_DAYS = 8


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings with exact repeated rows removed (all columns compared, NULL equal to NULL)."""
    return distinct_rows(deal_groups(readings, READING_KEY, readings))


def latest_readings(readings: DataFrame, value: str = "temp") -> DataFrame:
    """One current row per (station, obs_date, obs_time): the latest landed version."""
    return latest_per_key(readings, READING_KEY, reading_version_order(value))


def _quality_counts(readings: DataFrame, source: str, value: str) -> DataFrame:
    q = F.col("quality")
    return (readings.groupBy(year().alias("year"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(q == "G").alias("n_checked"),
                 F.count_if(q == "Y").alias("n_suspect"), F.count_if(q.isNull()).alias("n_unknown"),
                 F.count_if(F.col(value).isNull()).alias("n_missing_value"))
            .select(F.lit(source).alias("source"), "year", "n_rows", "n_checked", "n_suspect",
                    "n_unknown", "n_missing_value"))


def yearly_quality_counts(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Per reading table and year: rows by quality flag and rows missing their value."""
    return _quality_counts(temps, "temperature", "temp").unionByName(
        _quality_counts(precip, "precipitation", "prec"))


def _landing_lag(readings: DataFrame, source: str, late_after_days: int) -> DataFrame:
    # A row is late when it lands on or after the day ``late_after_days`` after its observation day.
    landing = F.to_date("ingested_at")
    lag = F.datediff(landing, F.col("obs_date"))
    return (readings.select(landing.alias("landing_date"), lag.alias("lag"))
            .groupBy("landing_date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("lag") >= late_after_days).alias("n_late"),
                 F.max("lag").cast("int").alias("max_lag_days"))
            .select(F.lit(source).alias("source"), "landing_date", "n_rows", "n_late", "max_lag_days"))


def landing_lag_profile(temps: DataFrame, precip: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per reading table and landing day: rows landed, rows more than a week late, largest lag."""
    return _landing_lag(temps, "temperature", late_after_days).unionByName(
        _landing_lag(precip, "precipitation", late_after_days))


def check_station_register(stations: DataFrame) -> DataFrame:
    """Station ids listed more than once, with how many distinct versions the copies have."""
    full_row = F.struct(*[F.col(c) for c in stations.columns])
    return (stations.groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(full_row).alias("n_variants"))
            .where(F.col("n_rows") > 1))


def _unregistered(readings: DataFrame, known: DataFrame, source: str) -> DataFrame:
    per_station = (readings.groupBy("station")
                   .agg(F.count(F.lit(1)).alias("n_rows"), F.min("obs_date").alias("first_date"),
                        F.max("obs_date").alias("last_date")))
    return (per_station.join(known, "station", "left_anti")
            .select(F.lit(source).alias("source"), "station", "n_rows", "first_date", "last_date"))


def readings_without_station(temps: DataFrame, precip: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids reporting readings that have no row in the station register.

    Readings are first reduced to one row per station, so the anti-join only
    compares station lists.
    """
    known = stations.select("station").distinct()
    return _unregistered(temps, known, "temperature").unionByName(_unregistered(precip, known, "precipitation"))


def check_region_lists(region_stations: DataFrame, stations: DataFrame) -> DataFrame:
    """Region listings that are repeated or name a station the register does not know."""
    known = stations.select("station").distinct().withColumn("known", F.lit(True))
    listed = region_stations.groupBy("region_name", "station").agg(F.count(F.lit(1)).alias("n_listed"))
    out = (listed.join(known, "station", "left")
           .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))
    return (out.where((F.col("n_listed") > 1) | ~F.col("known"))
            .select("region_name", "station", "n_listed", "known"))


def station_data_coverage(temps: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per station: span, rows, missing values, exact repeats, reporting days and late rows.

    Three aggregations, each smaller than the last: identical rows are counted
    first (collapsing repeats before any further shuffle), then per station and
    day, then per station. No distinct aggregate has to expand the input.
    """
    copies = temps.groupBy(*temps.columns).agg(F.count(F.lit(1)).alias("copies"))
    late = F.col("ingested_at") >= midnight_after("obs_date", late_after_days)
    days = (copies.groupBy("station", "obs_date")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum(F.when(F.col("temp").isNull(), F.col("copies")).otherwise(0)).alias("null_temp"),
                 F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("late")))
    return (days.groupBy("station")
            .agg(F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
                 F.sum("rows").alias("n_rows"), F.sum("null_temp").alias("n_null_temp"),
                 (F.sum("rows") - F.sum("distinct_rows")).alias("n_repeats"),
                 F.count(F.lit(1)).alias("n_days"), F.sum("late").alias("n_late"))
            .select("station", "first_date", "last_date", F.col("n_rows").cast("long"),
                    F.col("n_null_temp").cast("long"), F.col("n_repeats").cast("long"), "n_days",
                    F.col("n_late").cast("long")))


def _outside_activity(readings: DataFrame, activity: DataFrame, stations: DataFrame, source: str) -> DataFrame:
    per_day = readings.groupBy("station", "obs_date").agg(F.count(F.lit(1)).alias("n"))
    joined = lookup_join(per_day, activity, "station", "inner", bound=stations)
    outside = (F.col("obs_date") < F.col("active_from")) | (F.col("obs_date") > F.col("active_to"))
    return (joined.where(outside).groupBy("station", "active_from", "active_to")
            .agg(F.sum("n").alias("n_rows"), F.min("obs_date").alias("first_date"),
                 F.max("obs_date").alias("last_date"))
            .select(F.lit(source).alias("source"), "station", "n_rows", "first_date", "last_date",
                    "active_from", "active_to"))


def readings_outside_station_activity(temps: DataFrame, precip: DataFrame, stations: DataFrame) -> DataFrame:
    """Per reading table and station: readings dated before the station's first day of
    operation or after its last (an open end means still active).

    Readings are first reduced to one row per station and day; the register's
    identical copies collapse to one activity span per station.
    """
    activity = stations.select("station", "active_from", "active_to").distinct()
    return _outside_activity(temps, activity, stations, "temperature").unionByName(
        _outside_activity(precip, activity, stations, "precipitation"))


# Standard deviations from a station's usual temperature for the month and hour
# beyond which a reading is reported as an outlier.
OUTLIER_SIGMAS = 4.0


def temperature_outliers(temps: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Readings more than ``sigmas`` standard deviations from the mean of their station's
    readings in the same calendar month and hour of day, with their quality flag.

    The norms are one aggregation (one row per station, month and hour), joined
    back to the readings. Adaptive execution broadcasts them when they turn out
    small and otherwise splits the partitions of stations with many readings.
    """
    rows = (temps.where(F.col("temp").isNotNull())
            .withColumn("month", month()).withColumn("hour", obs_hour()))
    norms = (rows.groupBy("station", "month", "hour")
             .agg(exact_mean("temp").alias("mean_temp"), F.stddev_samp("temp").alias("sd_temp"))
             .where(F.col("sd_temp") > 0))
    joined = rows.join(norms, ["station", "month", "hour"])
    z = (F.col("temp") - F.col("mean_temp")) / F.col("sd_temp")
    return (joined.withColumn("z", z).where(F.abs(F.col("z")) > sigmas)
            .select("station", "obs_date", "obs_time", "temp", "quality", "mean_temp", "sd_temp", "z"))


# Longest run of days without a reading that is not reported.
TOLERATED_GAP_DAYS = 7


def station_reporting_gaps(temps: DataFrame, stations: DataFrame, tolerated_days: int = TOLERATED_GAP_DAYS) -> DataFrame:
    """Runs of more than ``tolerated_days`` days without a temperature within a station's operation.

    A station that is still active is followed up to the last day of all
    readings. A missing value doesn't cover its day. Each station has at most
    one row per calendar day when the days are compared with the next.
    """
    last_day = temps.agg(F.max("obs_date").alias("last_day"))
    spans = (stations.select("station", "active_from", "active_to").distinct().crossJoin(F.broadcast(last_day))
             .select("station", F.col("active_from").alias("start"), F.coalesce("active_to", "last_day").alias("end"))
             .where(F.col("start") <= F.col("end")))
    covered = (temps.where(F.col("temp").isNotNull()).select("station", "obs_date").distinct().join(spans, "station")
               .where(F.col("obs_date").between(F.col("start"), F.col("end"))).select("station", "obs_date"))
    edges = spans.select("station", F.explode(F.array(F.date_sub("start", 1), F.date_add("end", 1))).alias("obs_date"))
    following = F.lead("obs_date").over(Window.partitionBy("station").orderBy("obs_date"))
    return (covered.union(edges).withColumn("n_days", (F.datediff(following, "obs_date") - 1).cast("long"))
            .where(F.col("n_days") > tolerated_days)
            .select("station", F.date_add("obs_date", 1).alias("first_missing_day"), "n_days"))


def monthly_mean_revisions(temps: DataFrame) -> DataFrame:
    """Station months whose readings changed after the month was first published, on the 8th of the next.

    Compares the version of every reading that was current then with the one
    that is current now: both means, and how many readings were added, changed
    and removed.
    """
    published = F.date_add(F.last_day("obs_date"), 8).cast("timestamp_ntz")
    early = latest_readings(temps.where(F.col("ingested_at") < published))
    keys = ["station", "obs_date", "obs_time"]
    both = latest_readings(temps).select(*keys, "temp").join(
        early.select(*keys, F.col("temp").alias("first_temp")), keys, "left")
    now, first = F.col("temp"), F.col("first_temp")
    return (both.groupBy("station", year().alias("year"), month().alias("month"))
            .agg(exact_mean("first_temp").alias("first_avg"), exact_mean("temp").alias("current_avg"),
                 F.count_if(now.isNotNull() & first.isNull()).alias("n_added"), F.count_if(now != first).alias("n_changed"),
                 F.count_if(now.isNull() & first.isNotNull()).alias("n_removed"))
            .where("n_added + n_changed + n_removed > 0"))


DISTINCT_TEMPERATURE_READINGS_SQL = "SELECT DISTINCT * FROM temperature_readings"

LATEST_TEMPERATURE_READINGS_SQL = """
SELECT station, obs_date, obs_time, temp, quality, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time
                               ORDER BY ingested_at DESC, temp DESC NULLS LAST, quality ASC NULLS FIRST) AS rn
  FROM temperature_readings)
WHERE rn = 1
"""

YEARLY_QUALITY_COUNTS_SQL = """
SELECT 'temperature' AS source, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE quality = 'G') AS n_checked, count(*) FILTER (WHERE quality = 'Y') AS n_suspect,
       count(*) FILTER (WHERE quality IS NULL) AS n_unknown, count(*) FILTER (WHERE temp IS NULL) AS n_missing_value
FROM temperature_readings GROUP BY 2
UNION ALL
SELECT 'precipitation', CAST(year(obs_date) AS INTEGER), count(*), count(*) FILTER (WHERE quality = 'G'),
       count(*) FILTER (WHERE quality = 'Y'), count(*) FILTER (WHERE quality IS NULL),
       count(*) FILTER (WHERE prec IS NULL)
FROM precipitation_readings GROUP BY 2
"""

LANDING_LAG_PROFILE_SQL = """
SELECT 'temperature' AS source, CAST(ingested_at AS DATE) AS landing_date, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) - obs_date > 7) AS n_late,
       CAST(max(CAST(ingested_at AS DATE) - obs_date) AS INTEGER) AS max_lag_days
FROM temperature_readings GROUP BY 2
UNION ALL
SELECT 'precipitation', CAST(ingested_at AS DATE), count(*),
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) - obs_date > 7),
       CAST(max(CAST(ingested_at AS DATE) - obs_date) AS INTEGER)
FROM precipitation_readings GROUP BY 2
"""

CHECK_STATION_REGISTER_SQL = """
SELECT station, count(*) AS n_rows,
       count(DISTINCT (station, name, height, lat, lon, active_from, active_to, elevation)) AS n_variants
FROM stations GROUP BY station HAVING count(*) > 1
"""

READINGS_WITHOUT_STATION_SQL = """
SELECT 'temperature' AS source, station, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM temperature_readings WHERE station NOT IN (SELECT station FROM stations) GROUP BY station
UNION ALL
SELECT 'precipitation', station, count(*), min(obs_date), max(obs_date)
FROM precipitation_readings WHERE station NOT IN (SELECT station FROM stations) GROUP BY station
"""

CHECK_REGION_LISTS_SQL = """
SELECT region_name, station, count(*) AS n_listed,
       station IN (SELECT station FROM stations) AS known
FROM region_stations GROUP BY region_name, station
HAVING count(*) > 1 OR NOT (station IN (SELECT station FROM stations))
"""

STATION_DATA_COVERAGE_SQL = """
WITH d AS (SELECT station, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM temperature_readings) GROUP BY station)
SELECT t.station, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS n_rows,
       count(*) FILTER (WHERE temp IS NULL) AS n_null_temp, count(*) - any_value(d.n_distinct) AS n_repeats,
       count(DISTINCT obs_date) AS n_days,
       count(*) FILTER (WHERE ingested_at >= CAST(obs_date + INTERVAL 8 DAY AS TIMESTAMP)) AS n_late
FROM temperature_readings t JOIN d ON t.station = d.station GROUP BY t.station
"""

READINGS_OUTSIDE_STATION_ACTIVITY_SQL = """
WITH a AS (SELECT DISTINCT station, active_from, active_to FROM stations),
r AS (SELECT 'temperature' AS source, station, obs_date FROM temperature_readings
      UNION ALL SELECT 'precipitation', station, obs_date FROM precipitation_readings)
SELECT r.source, r.station, count(*) AS n_rows, min(r.obs_date) AS first_date, max(r.obs_date) AS last_date,
       a.active_from, a.active_to
FROM r JOIN a ON r.station = a.station
WHERE r.obs_date < a.active_from OR r.obs_date > a.active_to
GROUP BY r.source, r.station, a.active_from, a.active_to
"""

TEMPERATURE_OUTLIERS_SQL = """
WITH r AS (SELECT *, CAST(month(obs_date) AS INTEGER) AS m, CAST(substr(obs_time, 1, 2) AS INTEGER) AS h
           FROM temperature_readings WHERE temp IS NOT NULL),
s AS (SELECT station, m, h, CAST(sum(CAST(temp AS DECIMAL(18,1))) AS DOUBLE) / count(*) AS mean_temp,
             stddev_samp(temp) AS sd_temp
      FROM r GROUP BY station, m, h)
SELECT r.station, r.obs_date, r.obs_time, r.temp, r.quality, s.mean_temp, s.sd_temp,
       (r.temp - s.mean_temp) / s.sd_temp AS z
FROM r JOIN s ON r.station = s.station AND r.m = s.m AND r.h = s.h
WHERE s.sd_temp > 0 AND abs((r.temp - s.mean_temp) / s.sd_temp) > 4.0
"""
