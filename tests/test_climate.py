import datetime as dt

import pytest

from stationwise import jobs
from stationwise.plans import climate

from helpers import assert_matches_sql, assert_rows_equal, tables_dir

CASES = [
    (jobs.yearly_max_temperature, climate.YEARLY_MAX_TEMPERATURE_SQL, False),
    (jobs.yearly_min_temperature, climate.YEARLY_MIN_TEMPERATURE_SQL, False),
    (jobs.yearly_max_temperature_one, climate.YEARLY_MAX_TEMPERATURE_ONE_SQL, True),
    (jobs.yearly_min_temperature_one, climate.YEARLY_MIN_TEMPERATURE_ONE_SQL, True),
    (jobs.yearly_extremes_all_years, climate.YEARLY_EXTREMES_ALL_YEARS_SQL, True),
    (jobs.monthly_warm_readings, climate.MONTHLY_WARM_READINGS_SQL, False),
    (jobs.monthly_warm_readings_inclusive, climate.MONTHLY_WARM_READINGS_INCLUSIVE_SQL, False),
    (jobs.monthly_warm_stations, climate.MONTHLY_WARM_STATIONS_SQL, False),
    (jobs.monthly_warm_stations_inclusive, climate.MONTHLY_WARM_STATIONS_INCLUSIVE_SQL, False),
    (jobs.monthly_station_mean, climate.MONTHLY_STATION_MEAN_SQL, False),
    (jobs.stations_in_bands, climate.STATIONS_IN_BANDS_SQL, True),
    (jobs.stations_in_bands_exclusive, climate.STATIONS_IN_BANDS_EXCLUSIVE_SQL, True),
    (jobs.regional_monthly_precipitation, climate.REGIONAL_MONTHLY_PRECIPITATION_SQL, False),
    (jobs.regional_monthly_precipitation_joined, climate.REGIONAL_MONTHLY_PRECIPITATION_JOINED_SQL, False),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, ordered, data):
    assert_matches_sql(job(spark, tables_dir(data)), sql, data, ordered=ordered)


T_SCHEMA = "station string, obs_date date, obs_time string, temp double, quality string, ingested_at timestamp_ntz"
P_SCHEMA = "station string, obs_date date, obs_time string, prec double, quality string, ingested_at timestamp_ntz"


def _temps(spark):
    # Invented readings around the year bounds, with ties, a repeat and a NULL.
    at = dt.datetime(2020, 1, 1)
    rows = [
        ("100", dt.date(1949, 7, 1), "12:00:00", 24.0), ("100", dt.date(1950, 7, 1), "12:00:00", 10.0),
        ("200", dt.date(1950, 7, 1), "12:00:00", 25.0), ("300", dt.date(1950, 7, 2), "12:00:00", 25.0),
        ("300", dt.date(1950, 7, 2), "12:00:00", 25.0), ("200", dt.date(1950, 7, 2), "03:00:00", 11.0),
        ("100", dt.date(2013, 7, 3), "02:00:00", 14.0), ("100", dt.date(2013, 7, 3), "12:00:00", 27.0),
        ("200", dt.date(2013, 7, 4), "01:00:00", 15.0), ("300", dt.date(2014, 12, 31), "23:00:00", -20.0),
        ("300", dt.date(2015, 7, 1), "12:00:00", 31.0), ("300", dt.date(2013, 7, 5), "12:00:00", None),
    ]
    return spark.createDataFrame([(s, d, t, v, "G", at) for s, d, t, v in rows], T_SCHEMA)


def test_extremes_ties_and_bounds(spark):
    temps = _temps(spark)
    assert_rows_equal(climate.yearly_max_temperature(temps).collect(),
                      [(1950, "200", 25.0), (1950, "300", 25.0), (1950, "300", 25.0),
                       (2013, "100", 27.0), (2014, "300", -20.0)])
    assert_rows_equal(climate.yearly_max_temperature(temps, ties="one").collect(),
                      [(2013, "100", 27.0), (1950, "200", 25.0), (2014, "300", -20.0)], ordered=True)
    assert_rows_equal(climate.yearly_min_temperature(temps).collect(),
                      [(1950, "100", 10.0), (2013, "100", 14.0), (2014, "300", -20.0)])
    by_station = climate.yearly_temperature_extreme(temps, "max", years=None, ties="one", order="station")
    assert [r.station for r in by_station.collect()] == ["300", "300", "200", "100", "100"]


def test_warm_counts_threshold(spark):
    temps = _temps(spark)
    strict = {(r.year, r.month): r.n_readings for r in climate.monthly_warm_readings(temps).collect()}
    incl = {(r.year, r.month): r.n_readings
            for r in climate.monthly_warm_readings(temps, inclusive=True).collect()}
    assert strict == {(1950, 7): 4, (2013, 7): 3}
    assert incl == {(1950, 7): 5, (2013, 7): 3}
    st = {(r.year, r.month): r.n_stations for r in climate.monthly_warm_stations(temps).collect()}
    assert st == {(1950, 7): 2, (2013, 7): 2}


def test_bands_and_region(spark):
    temps = _temps(spark)
    at = dt.datetime(2020, 1, 1)
    prec = spark.createDataFrame([(s, d, "06:00:00", v, "G", at) for s, d, v in [
        ("100", dt.date(1992, 12, 31), 5.0), ("100", dt.date(1993, 1, 1), 60.0),
        ("100", dt.date(1993, 1, 1), 60.0), ("100", dt.date(1993, 1, 2), 10.0),
        ("200", dt.date(1993, 1, 5), 100.0), ("300", dt.date(1993, 1, 5), 150.0),
        ("100", dt.date(2016, 12, 31), 0.0), ("100", dt.date(2017, 1, 1), 7.0),
        ("200", dt.date(1993, 1, 6), None)]], P_SCHEMA)
    assert_rows_equal(climate.stations_in_bands(temps, prec).collect(),
                      [("100", 27.0, 120.0), ("200", 25.0, 100.0)], ordered=True)
    assert_rows_equal(climate.stations_in_bands(temps, prec, inclusive=False).collect(),
                      [("100", 27.0, 120.0)])
    regions = spark.createDataFrame([("100", "R"), ("200", "R"), ("200", "R"), ("400", "R"), ("300", "S")],
                                    "station string, region_name string")
    assert_rows_equal(climate.regional_monthly_precipitation(prec, regions, "R").collect(),
                      [(1993, 1, 115.0), (2016, 12, 0.0)])
    assert_rows_equal(climate.regional_monthly_precipitation(prec, regions, "R",
                                                             count_repeated_listings=True).collect(),
                      [(1993, 1, 110.0), (2016, 12, 0.0)])


def test_member_aggregation_same_either_way(spark):
    from stationwise.operators.aggregates import monthly_totals
    from stationwise.operators.joins import aggregate_members, region_members
    data = tables_dir("odd")
    precip = spark.read.parquet(f"{data}/precipitation_readings.parquet")
    regions = spark.read.parquet(f"{data}/region_stations.parquet")
    members = region_members(regions, climate.DEFAULT_REGION)
    small = aggregate_members(precip, members, monthly_totals)
    large = aggregate_members(precip, members, monthly_totals, max_broadcast_rows=0)
    assert_rows_equal(small.collect(), large.collect())
    assert small.count() > 0
