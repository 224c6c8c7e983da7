import math

import pytest

from stationwise import jobs
from stationwise.plans import indices, precipitation, profiles, quality

from helpers import assert_matches_sql, duck_rows, tables_dir

CASES = [
    (jobs.daily_precipitation_totals, precipitation.DAILY_PRECIPITATION_TOTALS_SQL),
    (jobs.monthly_precipitation_totals, precipitation.MONTHLY_PRECIPITATION_TOTALS_SQL),
    (jobs.wettest_day_per_station, precipitation.WETTEST_DAY_PER_STATION_SQL),
    (jobs.all_regions_monthly_precipitation, precipitation.ALL_REGIONS_MONTHLY_PRECIPITATION_SQL),
    (jobs.regional_yearly_precipitation, precipitation.REGIONAL_YEARLY_PRECIPITATION_SQL),
    (jobs.station_daily_weather, precipitation.STATION_DAILY_WEATHER_SQL),
    (jobs.readings_calendar_columns, profiles.READINGS_CALENDAR_COLUMNS_SQL),
    (jobs.station_monthly_climatology, profiles.STATION_MONTHLY_CLIMATOLOGY_SQL),
    (jobs.station_yearly_summary, profiles.STATION_YEARLY_SUMMARY_SQL),
    (jobs.monthly_temperature_anomaly, profiles.MONTHLY_TEMPERATURE_ANOMALY_SQL),
    (jobs.hour_of_day_profile, profiles.HOUR_OF_DAY_PROFILE_SQL),
    (jobs.regional_yearly_temperature_extremes, profiles.REGIONAL_YEARLY_TEMPERATURE_EXTREMES_SQL),
    (jobs.regional_monthly_mean_temperature, profiles.REGIONAL_MONTHLY_MEAN_TEMPERATURE_SQL),
    (jobs.distinct_temperature_readings, quality.DISTINCT_TEMPERATURE_READINGS_SQL),
    (jobs.latest_temperature_readings, quality.LATEST_TEMPERATURE_READINGS_SQL),
    (jobs.yearly_quality_counts, quality.YEARLY_QUALITY_COUNTS_SQL),
    (jobs.landing_lag_profile, quality.LANDING_LAG_PROFILE_SQL),
    (jobs.check_station_register, quality.CHECK_STATION_REGISTER_SQL),
    (jobs.readings_without_station, quality.READINGS_WITHOUT_STATION_SQL),
    (jobs.check_region_lists, quality.CHECK_REGION_LISTS_SQL),
    (jobs.station_data_coverage, quality.STATION_DATA_COVERAGE_SQL),
    (jobs.readings_outside_station_activity, quality.READINGS_OUTSIDE_STATION_ACTIVITY_SQL),
    (jobs.longest_dry_spell, indices.LONGEST_DRY_SPELL_SQL),
    (jobs.summer_and_frost_days, indices.SUMMER_AND_FROST_DAYS_SQL),
    (jobs.station_precipitation_climatology, precipitation.STATION_PRECIPITATION_CLIMATOLOGY_SQL),
    (jobs.temperature_outliers, quality.TEMPERATURE_OUTLIERS_SQL),
    (jobs.regional_daily_extremes, profiles.REGIONAL_DAILY_EXTREMES_SQL),
    (jobs.heat_wave_spells, indices.HEAT_WAVE_SPELLS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data):
    assert_matches_sql(job(spark, tables_dir(data)), sql, data, rel=1e-9)


def _exact(sql, data):
    return {tuple(r[:-1]): r[-1] for r in duck_rows(sql, data)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_distinct_counts_within_bounds(spark, data):
    exact = _exact("SELECT CAST(year(obs_date) AS INT), CAST(month(obs_date) AS INT), count(DISTINCT station) "
                   "FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2", data)
    got = {(r.year, r.month): r.n_stations_est for r in jobs.approx_monthly_station_count(spark, tables_dir(data)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    exact = _exact("SELECT CAST(year(obs_date) AS INT), count(DISTINCT (station, obs_date)) "
                   "FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1", data)
    got = {(r.year,): r.n_station_days_est for r in jobs.approx_yearly_station_days(spark, tables_dir(data)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.02 * v for k, v in exact.items())


def _rank_ok(values, v, q):
    n = len(values)
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
    return v in values and lt <= hi and le >= lo


def test_approx_quantiles_rank_error(spark):
    data = "sf0.01"
    rows = duck_rows("SELECT CAST(year(obs_date) AS INT), CAST(month(obs_date) AS INT), list(temp) "
                     "FROM temperature_readings WHERE temp IS NOT NULL GROUP BY 1, 2", data)
    values = {(y, m): v for y, m, v in rows}
    got = jobs.approx_monthly_temperature_quantiles(spark, tables_dir(data)).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.year, r.month)]
        assert r.n_readings == len(vals) and r.p50 <= r.p90
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)
    daily = duck_rows("SELECT station, list(d) FROM (SELECT station, obs_date, "
                      "CAST(sum(CAST(prec AS DECIMAL(18,1))) AS DOUBLE) AS d FROM precipitation_readings "
                      "WHERE prec IS NOT NULL GROUP BY 1, 2) GROUP BY 1", data)
    per_station = dict(daily)
    got = jobs.approx_daily_precipitation_p99(spark, tables_dir(data)).collect()
    assert {r.station for r in got} == set(per_station)
    for r in got:
        vals = per_station[r.station]
        assert r.n_days == len(vals) and r.p99 <= max(vals) and _rank_ok(vals, r.p99, 0.99)


def test_top_stations(spark):
    data = "sf0.01"
    counts = dict(duck_rows("SELECT station, count(*) FROM temperature_readings GROUP BY 1", data))
    total = sum(counts.values())
    got = {r.station: r.n_rows_est for r in jobs.approx_top_stations_by_readings(spark, tables_dir(data)).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.005 * total and abs(c - counts[s]) <= 0.001 * total for s, c in got.items())


def test_random_sample_size(spark):
    data = "sf0.01"
    n = duck_rows("SELECT count(*) FROM temperature_readings", data)[0][0]
    got = jobs.sample_readings_random(spark, tables_dir(data)).count()
    assert abs(got - 0.05 * n) <= 5 * math.sqrt(0.0475 * n)


def test_dry_spell_runs(spark):
    import datetime as dt
    # Invented daily amounts: a 3-day dry run broken by rain, a missing day and a new year.
    at = dt.datetime(2020, 1, 1)
    days = [(dt.date(2000, 1, 1), 0.0), (dt.date(2000, 1, 2), 0.0), (dt.date(2000, 1, 3), 0.0),
            (dt.date(2000, 1, 4), 1.2), (dt.date(2000, 1, 5), 0.0), (dt.date(2000, 1, 7), 0.0),
            (dt.date(2000, 12, 30), 0.0), (dt.date(2000, 12, 31), 0.0), (dt.date(2001, 1, 1), 0.0),
            (dt.date(2000, 2, 1), None)]
    rows = [("9", d, "06:00:00", v, "G", at) for d, v in days] + [("9", dt.date(2000, 1, 1), "07:00:00", 0.0, "G", at)]
    precip = spark.createDataFrame(rows, "station string, obs_date date, obs_time string, prec double, "
                                         "quality string, ingested_at timestamp_ntz")
    got = {(r.year): (r.longest_dry_days, r.first_day) for r in indices.longest_dry_spell(precip).collect()}
    assert got == {2000: (3, dt.date(2000, 1, 1)), 2001: (1, dt.date(2001, 1, 1))}


def test_outside_activity_and_outliers_on_built_rows(spark):
    import datetime as dt
    from stationwise.plans import quality as q
    # Invented register spans and readings around them.
    at = dt.datetime(2020, 1, 1)
    stations = spark.createDataFrame([
        ("A", "a", None, 60.0, 15.0, dt.date(2000, 1, 1), dt.date(2000, 12, 31), None),
        ("A", "a", None, 60.0, 15.0, dt.date(2000, 1, 1), dt.date(2000, 12, 31), None),
        ("B", "b", None, 61.0, 16.0, dt.date(2005, 1, 1), None, None)],
        "station string, name string, height double, lat double, lon double, active_from date, active_to date, "
        "elevation double")
    t_schema = "station string, obs_date date, obs_time string, temp double, quality string, ingested_at timestamp_ntz"
    temps = spark.createDataFrame([(s, d, "12:00:00", 1.0, "G", at) for s, d in [
        ("A", dt.date(1999, 12, 31)), ("A", dt.date(2000, 6, 1)), ("A", dt.date(2001, 1, 1)),
        ("B", dt.date(2004, 12, 31)), ("B", dt.date(2020, 5, 5))]], t_schema)
    precip = spark.createDataFrame([], t_schema.replace("temp", "prec"))
    got = {(r.source, r.station): (r.n_rows, r.first_date, r.last_date)
           for r in q.readings_outside_station_activity(temps, precip, stations).collect()}
    assert got == {("temperature", "A"): (2, dt.date(1999, 12, 31), dt.date(2001, 1, 1)),
                   ("temperature", "B"): (1, dt.date(2004, 12, 31), dt.date(2004, 12, 31))}
    # Invented July noon readings: thirty near 20 degrees and one far above them.
    rows = [("S", dt.date(1990 + i, 7, 1), "12:10:00", 20.0 + (i % 3) * 0.1, "G", at) for i in range(30)]
    rows.append(("S", dt.date(2021, 7, 2), "12:40:00", 35.0, "Y", at))
    out = q.temperature_outliers(spark.createDataFrame(rows, t_schema)).collect()
    assert [(r.temp, r.quality) for r in out] == [(35.0, "Y")] and out[0].z > 4
