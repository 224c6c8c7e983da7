"""Rain events, estimates and breaks from neighbours, return levels and droughts; built readings are made up for the tests."""

import datetime as dt
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_rows_equal, duck_rows, tables_dir
from stationwise import jobs
from stationwise.operators.nearby import blocks_within, near_readings, pairs_within
from stationwise.plans import events, neighbours, precipitation, return_levels
from stationwise.sources.tables import read_precipitation, read_region_stations, read_temperature

PREC = "station string, obs_date date, obs_time string, prec double"
TEMP = "station string, obs_date date, obs_time string, temp double, ingested_at timestamp_ntz"
PLACE = "station string, lat double, lon double"


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql, rel", [
    (jobs.rain_or_snow, events.RAIN_OR_SNOW_SQL, 0), (jobs.rain_events, events.RAIN_EVENTS_SQL, 0),
    (jobs.fill_missing_temperatures, neighbours.FILL_MISSING_TEMPERATURES_SQL, 1e-8),
    (jobs.station_breaks, neighbours.STATION_BREAKS_SQL, 1e-8)])
def test_equals_sql(spark, job, sql, rel, data):
    assert_matches_sql(job(spark, tables_dir(data)), sql, data, rel=rel)


def test_anomaly_map_equals_sql(spark):
    found = jobs.temperature_anomaly_map(spark, tables_dir("odd")).where("year >= 2010 AND lat < 60")
    expected = duck_rows(f"SELECT * FROM ({neighbours.TEMPERATURE_ANOMALY_MAP_SQL}) WHERE year >= 2010 AND lat < 60", "odd")
    assert expected
    assert_rows_equal(found.collect(), expected, rel=1e-8)


def test_latest_temperature_decides_up_to_three_hours_and_over_midnight(spark):
    new_year, eve = dt.date(2001, 1, 1), dt.date(2000, 12, 31)
    landed = dt.datetime(2001, 1, 3)
    temps = spark.createDataFrame([
        ("a", eve, "22:00:00", 0.5, landed), ("a", eve, "23:30:00", 1.0, landed), ("a", eve, "23:30:00", 9.0, landed - dt.timedelta(1)),
        ("a", new_year, "02:00:00", None, landed), ("b", new_year, "12:00:00", 1.1, landed)], TEMP)
    rain = spark.createDataFrame([
        ("a", new_year, "01:00:00", 2.0), ("a", new_year, "02:30:00", 2.0), ("a", new_year, "02:30:01", 3.0), ("a", new_year, "00:10:00", 0.0),
        ("b", new_year, "12:00:00", 1.0), ("b", new_year, "12:00:00", 1.0), ("b", new_year, "11:59:59", 1.0), ("c", eve, "12:00:00", None)], PREC)
    found = events.rain_or_snow(rain, temps).select("station", "obs_time", "temp", "kind").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("a", "01:00:00", 1.0, "snow"), ("a", "02:30:00", 1.0, "snow"), ("a", "02:30:01", None, "unknown"),
        ("b", "12:00:00", 1.1, "rain"), ("b", "12:00:00", 1.1, "rain"), ("b", "11:59:59", None, "unknown")], key=str)


def test_events_end_after_six_dry_hours(spark):
    rows = [("a", dt.date(2000, 12, 31), "18:00:00", 0.1), ("a", dt.date(2000, 12, 31), "23:59:59", 0.2), ("a", dt.date(2001, 1, 1), "03:00:00", 0.0),
            ("a", dt.date(2001, 1, 1), "05:59:58", 0.7), ("a", dt.date(2001, 1, 1), "11:59:58", 0.1), ("a", dt.date(2001, 1, 1), "17:59:58", 0.1)]
    found = events.rain_events(spark.createDataFrame(rows, PREC)).orderBy("started_at").collect()
    assert [(str(r.started_at), str(r.ended_at), r.total_prec, r.peak_prec, r.n_readings) for r in found] == [
        ("2000-12-31 18:00:00", "2001-01-01 05:59:58", 1.0, 0.7, 3), ("2001-01-01 11:59:58", "2001-01-01 11:59:58", 0.1, 0.1, 1),
        ("2001-01-01 17:59:58", "2001-01-01 17:59:58", 0.1, 0.1, 1)]


def test_all_precipitation_is_in_an_event(spark):
    rows = read_precipitation(spark, tables_dir("odd"))
    total = rows.where("prec > 0").agg(F.sum(F.col("prec").cast("decimal(18,1)"))).first()[0]
    assert events.rain_events(rows).agg(F.sum("total_prec")).first()[0] == pytest.approx(float(total))


def test_near_pairs_also_over_the_date_line_and_the_poles(spark):
    draw = np.random.default_rng(1)
    places = [(float(a), float(o)) for a, o in zip(draw.uniform(-90, 90, 300), draw.uniform(-180, 180, 300))]
    places += [(10.0, 179.9), (10.0, -179.9), (89.9, 0.0), (89.9, 180.0), (50.0, 5.0), (50.0, 5.0)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id int, lat double, lon double")
    found = {(r[0], r[1]) for r in pairs_within(table, table, 700).select("left.id", "right.id").collect()}
    phi, lmb = np.radians(np.array(places)).T
    angle = np.arccos(np.clip(np.sin(phi)[:, None] * np.sin(phi) + np.cos(phi)[:, None] * np.cos(phi) * np.cos(lmb[:, None] - lmb), -1, 1))
    assert found == set(zip(*(x.tolist() for x in np.nonzero(6367 * angle <= 700))))


def test_estimates_beat_the_monthly_mean(spark):
    """Readings are hidden, estimated, and compared with what was measured."""
    temps = read_temperature(spark, tables_dir("sf0.01")).where("temp IS NOT NULL").dropDuplicates(["station", "obs_date", "obs_time"])
    hide = F.crc32(F.concat("station", F.col("obs_date").cast("string"), "obs_time")) % 50 == 0
    stations = spark.read.parquet(f"{tables_dir('sf0.01')}/stations.parquet")
    found = neighbours.estimate_missing_temperatures(temps.withColumn("temp", F.when(~hide, F.col("temp"))), stations)
    means = temps.where(~hide).groupBy("station", F.month("obs_date").alias("month")).agg(F.avg("temp").alias("mean"))
    judged = (temps.where(hide).join(found, ["station", "obs_date", "obs_time"]).withColumn("month", F.month("obs_date"))
              .join(means, ["station", "month"]).agg(F.avg(F.abs(F.col("temp") - F.col("estimate"))), F.avg(F.abs(F.col("temp") - F.col("mean"))),
                                                     F.count("estimate")).first())
    assert judged[2] > 500 and judged[0] < 0.9 * judged[1]


def test_filled_readings_are_marked(spark, scratch):
    found = jobs.fill_missing_temperatures(spark, tables_dir("odd"), table_dir=f"{scratch}/filled")
    filled = spark.read.parquet(f"{scratch}/filled")
    before = read_temperature(spark, tables_dir("odd"))
    assert filled.count() == before.count() and filled.columns == [*before.columns, "estimated"]
    measured = filled.where("NOT estimated").drop("estimated")
    assert measured.exceptAll(before).isEmpty()
    marked = filled.where("estimated").select("station", "obs_date", "obs_time", "temp").distinct()
    assert marked.exceptAll(found.where("estimate IS NOT NULL").select("station", "obs_date", "obs_time", "estimate")).isEmpty()
    assert marked.count() == found.where("estimate IS NOT NULL").count()


def test_planted_breaks_are_found(spark):
    """Ten stations share the weather; one is moved in 1990, one never differs by more than noise."""
    draw = np.random.default_rng(2)
    weather = {y: draw.normal() for y in range(1970, 2010)}
    rows = [(f"s{s}", dt.date(y, 7, 1), "12:00:00", round(15 + s + weather[y] + draw.normal() * 0.1 + (2.0 if s == 3 and y >= 1990 else 0), 3), None)
            for y in weather for s in range(10)]
    places = spark.createDataFrame([(f"s{s}", 60.0 + s / 10, 15.0) for s in range(10)], PLACE)
    found = {r.station: r for r in neighbours.station_breaks(spark.createDataFrame(rows, TEMP), places).collect()}
    assert found["s3"].break_year == 1990 and found["s3"].shift == pytest.approx(2.0, abs=0.15) and found["s3"].n_years == 40
    assert found["s3"].score == max(r.score for r in found.values()) and found["s3"].score > 35


def test_stations_that_equal_their_neighbours_have_no_break(spark):
    rows = [(s, dt.date(y, 7, 1), "12:00:00", 10.1 + y % 7, None) for y in range(1980, 2000) for s in "ab"]
    places = spark.createDataFrame([("a", 60.0, 15.0), ("b", 60.1, 15.0)], PLACE)
    assert neighbours.station_breaks(spark.createDataFrame(rows, TEMP), places).isEmpty()


def level(maxima, return_years):
    """The fit by its definition: sample L-moments from all subsets of three, the shape from a fine search."""
    from itertools import combinations
    from math import gamma, log

    l1 = np.mean(maxima)
    l2 = np.mean([max(p) - min(p) for p in combinations(maxima, 2)]) / 2
    l3 = np.mean([sum(t) - 3 * sorted(t)[1] for t in combinations(maxima, 3)]) / 3
    shapes = np.linspace(-0.9999, 12, 2_000_001) + 1e-9
    k = float(shapes[np.argmin(np.abs(2 * (1 - 3 ** -shapes) / (1 - 2 ** -shapes) - 3 - l3 / l2))])
    scale = l2 * k / ((1 - 2 ** -k) * gamma(1 + k))
    return l1 - scale * (1 - gamma(1 + k)) / k + scale * (1 - (-log(1 - 1 / return_years)) ** k) / k


@pytest.mark.parametrize("maxima", [
    [20.0 + i for i in range(12)], [1.0] * 10 + [2.0, 300.0], [50.0] * 9 + [0.1, 30.0], [7 + (i * 37 % 50) / 10 for i in range(40)],
    [0.1 * 1.5 ** i for i in range(20)]])
def test_return_levels_match_the_definition(spark, maxima):
    rows = [("a", dt.date(1950 + i, 5, 1), "06:00:00", round(x, 3)) for i, x in enumerate(maxima)]
    rows += [("a", dt.date(1950, 6, 1), "06:00:00", 0.1), ("b", dt.date(1950, 6, 1), "06:00:00", 5.0)]
    found = return_levels.precipitation_return_levels(spark.createDataFrame(rows, PREC)).collect()
    assert {(r.station, r.return_years, r.n_years) for r in found} == {("a", t, len(maxima)) for t in (10, 50, 100)}
    for r in found:
        assert r.level == pytest.approx(level([round(x, 3) for x in maxima], r.return_years), rel=1e-3)


def test_return_levels_recover_a_known_distribution(spark):
    shape, scale, middle = -0.15, 12.0, 40.0
    draw = np.random.default_rng(6).uniform(size=4000)
    amounts = middle + scale * (1 - (-np.log(draw)) ** shape) / shape
    rows = [("a", dt.date(1000 + i, 5, 1), "06:00:00", float(round(x, 1))) for i, x in enumerate(amounts)]
    found = {r.return_years: r.level for r in return_levels.precipitation_return_levels(spark.createDataFrame(rows, PREC)).collect()}
    for t, value in found.items():
        assert value == pytest.approx(middle + scale * (1 - (-np.log(1 - 1 / t)) ** shape) / shape, rel=0.04)


@pytest.mark.parametrize("maxima", [[3.3] * 12, [3.3] * 11 + [9.9], [3.3] * 11 + [0.1]])
def test_no_level_without_a_distribution(spark, maxima):
    rows = [("a", dt.date(1950 + i, 5, 1), "06:00:00", x) for i, x in enumerate(maxima)]
    assert [r.level for r in return_levels.precipitation_return_levels(spark.createDataFrame(rows, PREC)).collect()] == [None] * 3


def test_drought_index(spark):
    precip, regions = read_precipitation(spark, tables_dir("odd")), read_region_stations(spark, tables_dir("odd"))
    amounts = {(r.region_name, r.year * 12 + r.month - 1): r.avg_prec
               for r in precipitation.regions_precipitation(precip, regions, None).collect()}
    sums = {(region, at): round(sum(amounts[region, at - i] for i in range(3)), 6) for region, at in amounts
            if all((region, at - i) in amounts for i in range(3))}
    expected = []
    for (region, at), value in sums.items():
        others = [v for (r, a), v in sums.items() if r == region and a % 12 == at % 12]
        rank = sum(v < value for v in others) + (sum(v == value for v in others) + 1) / 2
        expected.append((region, at // 12, at % 12 + 1, value, len(others), NormalDist().inv_cdf((rank - 0.44) / (len(others) + 0.12))))
    assert_rows_equal(precipitation.regional_drought_index(precip, regions).collect(), expected, rel=1e-6)


def test_places_nearby_meet_once_in_blocks(spark):
    # Made-up places, closer together than the blocks are wide.
    places = spark.createDataFrame([(f"s{i}", 58 + i % 7 * 0.6, 14 + i // 7 * 0.9) for i in range(40)], "station string, lat double, lon double")
    left, right = blocks_within(places, 150.0, "station", rows=3)
    met = left.select("pair", F.col("station").alias("a")).join(right.select("pair", F.col("station").alias("b")), "pair").select("a", "b").collect()
    near = pairs_within(places, places, 150.0).select("left.station", F.col("right.station").alias("b")).collect()
    assert len(met) == len(set(met)) and {tuple(r) for r in near} <= {tuple(r) for r in met}
    assert max(r[1] for r in left.groupBy("pair").count().collect()) < 12


def test_readings_nearby_are_found_by_day_and_place(spark):
    # Made-up stations: b is 11 km from a, c is far away, and d has no place.
    asked = spark.createDataFrame([("a", 1, 60.0, 15.0), ("d", 1, None, None)], "station string, day int, lat double, lon double")
    readings = spark.createDataFrame([("a", 1, 60.0, 15.0), ("b", 1, 60.1, 15.0), ("b", 2, 60.1, 15.0), ("c", 1, 50.0, 15.0), ("d", 1, None, None)],
                                     "station string, day int, lat double, lon double")
    found = near_readings(asked, readings, "day", 100.0).select("asked.station", F.col("reading.station").alias("other"), F.round("distance_km").alias("km"))
    assert sorted(map(tuple, found.collect())) == [("a", "a", 0.0), ("a", "b", 11.0), ("d", "d", 0.0)]
