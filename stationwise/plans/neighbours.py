"""What a station's neighbours tell about it: missing temperatures, breaks in its record, maps between stations.

Stations are compared by anomalies, the difference to what is usual at each of
them for the calendar month and hour, so a valley and a hilltop can speak for
each other. Readings are added up per station before neighbours are joined.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.calendar import month, obs_hour, year
from stationwise.functions.exact import MEASUREMENT_SCALE, exact_sum
from stationwise.functions.geo import EARTH_RADIUS_KM, gaussian
from stationwise.operators.filters import with_value
from stationwise.operators.joins import lookup_join, station_coordinates
from stationwise.operators.nearby import blocks_within, near_readings, pairs_within
from stationwise.plans.profiles import monthly_temperature_anomaly
from stationwise.sources.sinks import stage_table


def _against_usual(temps: DataFrame, *keys, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Readings added up by station, month, hour and ``keys``: how many (``n``), their ``usual`` level and summed ``anomaly``."""
    sums = (with_value(temps, "temp").groupBy("station", month().alias("month"), obs_hour().alias("hour"), *keys)
            .agg(F.count(F.lit(1)).alias("n"), exact_sum("temp", scale).alias("total")))
    alike = Window.partitionBy("station", "month", "hour")
    return (sums.withColumn("usual", F.sum("total").over(alike) / F.sum("n").over(alike))
            .withColumn("anomaly", F.col("total") - F.col("n") * F.col("usual")).drop("total"))


def estimate_missing_temperatures(temps: DataFrame, stations: DataFrame, within_km: float = 100.0, h_km: float = 100.0,
                                  h_hours: float = 2.0) -> DataFrame:
    """An estimate for every station, day and time at which all readings lack a temperature.

    It is the station's usual level for the month and hour plus the weighted
    anomalies of that day, its own and those of stations up to ``within_km``
    away; nearer stations and hours weigh more. Without any it is the usual
    level, and NULL if the station has none. ``n_readings`` counts the readings used.
    """
    known, _ = stage_table(_against_usual(temps, "obs_date"), "daily_anomalies")
    usual = known.groupBy("station", "month", "hour").agg(F.first("usual").alias("usual"))
    missing = temps.groupBy("station", "obs_date", "obs_time").agg(F.count("temp").alias("n")).where("n = 0")
    # All times within an hour have the same estimate.
    slots = missing.groupBy("station", "obs_date", obs_hour().alias("at")).agg(F.collect_list("obs_time").alias("times"))
    places = station_coordinates(stations)
    asked, readings = [lookup_join(rows, places, how="left", bound=stations)
                       for rows in (slots.drop("times"), known.select("station", "obs_date", "hour", "n", "anomaly"))]
    heard = near_readings(asked, readings, "obs_date", within_km).select("asked.station", "asked.obs_date", "asked.at", "distance_km", "reading")
    weight = gaussian("distance_km", h_km) * gaussian(F.col("at") - F.col("reading.hour"), h_hours)
    sums = heard.groupBy("station", "obs_date", "at").agg(
        F.sum(weight * F.col("reading.anomaly")).alias("anomaly"), F.sum(weight * F.col("reading.n")).alias("weight"),
        F.sum("reading.n").alias("n_readings"))
    level = usual.withColumnRenamed("hour", "at")
    return (slots.join(sums, ["station", "obs_date", "at"], "left").withColumn("month", month())
            .join(level, ["station", "month", "at"], "left")
            .select("station", "obs_date", F.explode("times").alias("obs_time"),
                    (F.col("usual") + F.coalesce(F.col("anomaly") / (1 + F.col("weight")), F.lit(0.0))).alias("estimate"),
                    F.coalesce("n_readings", F.lit(0)).alias("n_readings")))


def with_estimates(temps: DataFrame, estimates: DataFrame) -> DataFrame:
    """All readings, with estimates in place of missing temperatures and a mark (``estimated``) on those rows."""
    gaps = temps.where(F.col("temp").isNull()).join(estimates, ["station", "obs_date", "obs_time"], "left")
    filled = gaps.select(*[F.col("estimate").alias("temp") if c == "temp" else c for c in temps.columns],
                         F.col("estimate").isNotNull().alias("estimated"))
    return with_value(temps, "temp").withColumn("estimated", F.lit(False)).unionByName(filled)


def _by_year(rows: pd.DataFrame, first: int, n_years: int) -> tuple[np.ndarray, np.ndarray]:
    """A row per station and a column per year: the values (0 where there is none), and 1 where there is one."""
    values, known = np.zeros((len(rows), n_years)), np.zeros((len(rows), n_years))
    at = np.repeat(np.arange(len(rows)), rows["years"].map(len)), np.concatenate(rows["years"].to_list()) - first
    values[at], known[at] = np.concatenate(rows["values"].to_list()), 1.0
    return values, known


def _differences(within_km: float):
    """For two blocks of stations: per left station and year, the summed differences ``e`` to right ones nearby, and their number."""
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"station": [], "year": [], "e": [], "n": []})
        years = np.concatenate([*left["years"], *right["years"]])
        first, n_years = years.min(), int(np.ptp(years)) + 1
        (a, in_a), (b, in_b) = _by_year(left, first, n_years), _by_year(right, first, n_years)
        (lat_a, lon_a), (lat_b, lon_b) = [np.radians(side[["lat", "lon"]].to_numpy()).T for side in (left, right)]
        h = (np.sin((lat_b - lat_a[:, None]) / 2) ** 2
             + np.cos(lat_a)[:, None] * np.cos(lat_b) * np.sin((lon_b - lon_a[:, None]) / 2) ** 2)
        common = in_a @ in_b.T
        near = ((2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0))) <= within_km) & (common > 0)
                & (left["station"].to_numpy()[:, None] != right["station"].to_numpy()))
        usual = np.where(near, (a @ in_b.T - in_a @ b.T) / np.maximum(common, 1.0), 0.0)
        n = in_a * (near.astype(float) @ in_b)
        e = a * n - in_a * (near.astype(float) @ b + usual @ in_b)
        row, year = np.nonzero(n)
        return pd.DataFrame({"station": left["station"].to_numpy()[row], "year": year + first, "e": e[row, year], "n": n[row, year]})

    return compare


def station_breaks(temps: DataFrame, stations: DataFrame, within_km: float = 200.0, least_years: int = 10) -> DataFrame:
    """The year in which each station's level most likely shifted against its neighbours, and by how much.

    Weather moves neighbours alike, so what is left of the difference to them is
    the station's own. ``score`` compares the means before and after the
    ``break_year`` in units of the yearly scatter; above about 9 a shift is
    unlikely to be chance. Stations compared in fewer than ``least_years`` years
    are left out, as are those that never differ.
    """
    yearly = (_against_usual(temps, year().alias("year")).groupBy("station", "year")
              .agg((F.sum("anomaly") / F.sum("n")).alias("value")))
    yearly, _ = stage_table(yearly, "yearly_anomalies")
    records = (yearly.groupBy("station").agg(F.collect_list(F.struct("year", "value")).alias("r"))
               .select("station", F.col("r.year").alias("years"), F.col("r.value").alias("values"))
               .join(station_coordinates(stations), "station"))
    # Pairs of stations grow with the square of their number, so they are compared as matrices, block by block.
    left, right = blocks_within(records, within_km, "station")
    compared = (left.groupBy("pair").cogroup(right.groupBy("pair"))
                .applyInPandas(_differences(within_km), "station string, year int, e double, n double")
                .groupBy("station", "year").agg((F.sum("e") / F.sum("n")).alias("d")))
    whole, so_far = Window.partitionBy("station"), Window.partitionBy("station").orderBy("year")
    upto = so_far.rowsBetween(Window.unboundedPreceding, 0)
    k, n = F.col("k"), F.col("n_years")
    before, after = F.col("sum_before") / k, (F.col("sum_all") - F.col("sum_before")) / (n - k)
    splits = (compared.select("*", F.count(F.lit(1)).over(whole).alias("n_years"), F.avg("d").over(whole).alias("mean"),
                              F.stddev_samp("d").over(whole).alias("deviation"), F.sum("d").over(whole).alias("sum_all"),
                              F.sum("d").over(upto).alias("sum_before"), F.row_number().over(so_far).alias("k"),
                              F.lead("year").over(so_far).alias("break_year"))
              # Stations that equal their neighbours differ by rounding only.
              .where((n >= least_years) & (F.col("deviation") > 1e-9) & F.col("break_year").isNotNull())
              .withColumn("shift", after - before)
              .withColumn("score", (k * F.pow(before - F.col("mean"), 2) + (n - k) * F.pow(after - F.col("mean"), 2))
                          / F.pow("deviation", F.lit(2))))
    best = F.max_by(F.struct("break_year", "n_years", "shift", "score"), F.struct(F.round("score", 9), -F.col("break_year")))
    return splits.groupBy("station").agg(best.alias("best")).select("station", "best.*")


def temperature_anomaly_map(temps: DataFrame, stations: DataFrame, step: float = 0.5, within_km: float = 200.0,
                            h_km: float = 100.0) -> DataFrame:
    """Monthly anomalies on a grid of ``step`` degrees over the area of the stations.

    A point's anomaly is the weighted mean of those of the stations up to
    ``within_km`` away, the nearest weighing most.
    """
    places = station_coordinates(stations)

    def lines(axis: str):
        first, last = F.ceil(F.min(axis) / step), F.floor(F.max(axis) / step)
        return F.when(first <= last, F.sequence(first, last)).alias(axis)

    grid = places.agg(lines("lat"), lines("lon")).select(F.explode("lat").alias("lat"), "lon")
    grid = grid.select((F.col("lat") * step).alias("lat"), F.explode("lon").alias("lon")).withColumn("lon", F.col("lon") * step)
    near = (pairs_within(grid, places, within_km)
            .select("left.lat", "left.lon", "right.station", gaussian("distance_km", h_km).alias("weight")))
    months = monthly_temperature_anomaly(temps).select("station", "year", "month", "anomaly")
    return (months.join(near, "station").groupBy("year", "month", "lat", "lon")
            .agg((F.sum(F.col("weight") * F.col("anomaly")) / F.sum("weight")).alias("anomaly"), F.count(F.lit(1)).alias("n_stations")))


# Distance in km between the places a and b, and every two stations.
_KM = """2 * 6367 * asin(sqrt(least(1, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))))"""
_PAIRS = f"""s AS (SELECT DISTINCT station, lat, lon FROM stations),
near AS (SELECT a.station, b.station AS other, {_KM} AS km FROM s a, s b WHERE a.station <> b.station)"""

FILL_MISSING_TEMPERATURES_SQL = f"""
WITH {_PAIRS},
t AS (SELECT station, obs_date, month(obs_date) AS mon, CAST(substr(obs_time, 1, 2) AS INTEGER) AS h, temp
      FROM temperature_readings WHERE temp IS NOT NULL),
u AS (SELECT station, mon, h, avg(temp) AS usual FROM t GROUP BY 1, 2, 3),
a AS (SELECT t.station, obs_date, t.h, temp - usual AS anomaly FROM t JOIN u ON t.station = u.station AND t.mon = u.mon AND t.h = u.h),
m AS (SELECT station, obs_date, obs_time, CAST(substr(obs_time, 1, 2) AS INTEGER) AS h
      FROM temperature_readings GROUP BY 1, 2, 3 HAVING count(temp) = 0),
p AS (SELECT m.*, m.station AS other, 0.0 AS km FROM m
      UNION ALL SELECT m.*, near.other, near.km FROM m JOIN near ON m.station = near.station WHERE near.km <= 100),
w AS (SELECT p.station, p.obs_date, p.obs_time, a.anomaly, exp(-pow(km / 100, 2)) * exp(-pow((p.h - a.h) / 2.0, 2)) AS w
      FROM p JOIN a ON p.other = a.station AND p.obs_date = a.obs_date),
e AS (SELECT station, obs_date, obs_time, sum(w * anomaly) / (1 + sum(w)) AS anomaly, count(*) AS n FROM w GROUP BY 1, 2, 3)
SELECT m.station, m.obs_date, m.obs_time, u.usual + coalesce(e.anomaly, 0) AS estimate, coalesce(e.n, 0) AS n_readings
FROM m LEFT JOIN e ON m.station = e.station AND m.obs_date = e.obs_date AND m.obs_time = e.obs_time
LEFT JOIN u ON m.station = u.station AND month(m.obs_date) = u.mon AND m.h = u.h
"""

STATION_BREAKS_SQL = f"""
WITH {_PAIRS},
t AS (SELECT station, year(obs_date) AS y, temp - avg(temp) OVER (PARTITION BY station, month(obs_date), substr(obs_time, 1, 2)) AS anomaly
      FROM temperature_readings WHERE temp IS NOT NULL),
v AS (SELECT station, y, avg(anomaly) AS value FROM t GROUP BY 1, 2),
c AS (SELECT a.station, near.other, a.y, a.value - b.value AS diff FROM v a JOIN near ON a.station = near.station
      JOIN v b ON near.other = b.station AND a.y = b.y WHERE near.km <= 200),
e AS (SELECT station, y, diff - avg(diff) OVER (PARTITION BY station, other) AS e FROM c),
d AS (SELECT station, y, avg(e) AS d FROM e GROUP BY 1, 2),
z AS (SELECT *, count(*) OVER (PARTITION BY station) AS n, avg(d) OVER (PARTITION BY station) AS mean,
             stddev_samp(d) OVER (PARTITION BY station) AS dev FROM d),
k AS (SELECT a.station, a.y, a.n, count(CASE WHEN b.y < a.y THEN 1 END) AS k, avg(CASE WHEN b.y < a.y THEN b.d END) AS before,
             avg(CASE WHEN b.y >= a.y THEN b.d END) AS after, any_value(a.mean) AS mean, any_value(a.dev) AS dev
      FROM z a JOIN z b ON a.station = b.station WHERE a.n >= 10 AND a.dev > 1e-9 GROUP BY 1, 2, 3),
r AS (SELECT *, k * pow((before - mean) / dev, 2) + (n - k) * pow((after - mean) / dev, 2) AS score FROM k WHERE k > 0)
SELECT station, CAST(y AS INTEGER) AS break_year, n AS n_years, after - before AS shift, score
FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY round(score, 9) DESC, y) AS place FROM r) WHERE place = 1
"""

TEMPERATURE_ANOMALY_MAP_SQL = f"""
WITH b AS (SELECT DISTINCT station, lat, lon FROM stations),
bounds AS (SELECT min(lat) AS s, max(lat) AS n, min(lon) AS w, max(lon) AS e FROM b),
i AS (SELECT unnest(range(-360, 361)) * 0.5 AS x),
a AS (SELECT i.x AS lat, j.x AS lon FROM i, i j, bounds WHERE i.x BETWEEN s AND n AND j.x BETWEEN w AND e),
near AS (SELECT a.lat, a.lon, b.station, {_KM} AS km FROM a, b),
m AS (SELECT station, year(obs_date) AS year, month(obs_date) AS month, avg(temp) AS level
      FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT station, year, month, level - avg(level) OVER (PARTITION BY station, month) AS anomaly FROM m)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon,
       sum(exp(-pow(km / 100, 2)) * anomaly) / sum(exp(-pow(km / 100, 2))) AS anomaly, count(*) AS n_stations
FROM d JOIN near ON d.station = near.station WHERE km <= 200 GROUP BY 1, 2, 3, 4
"""
