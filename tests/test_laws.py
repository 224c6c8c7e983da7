"""Relations that must hold between the jobs' results."""

import math

import pytest

from stationwise import jobs

from helpers import assert_rows_equal, duck_rows, tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    return tables_dir(request.param), request.param


def _by(rows, n_keys):
    return {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in rows}


def test_warm_counts(spark, data):
    d, name = data
    readings = _by(jobs.monthly_warm_readings(spark, d).collect(), 2)
    inclusive = _by(jobs.monthly_warm_readings_inclusive(spark, d).collect(), 2)
    stations = _by(jobs.monthly_warm_stations(spark, d).collect(), 2)
    tens = dict(((y, m), n) for y, m, n in duck_rows(
        "SELECT CAST(year(obs_date) AS INT), CAST(month(obs_date) AS INT), count(*) FROM temperature_readings "
        "WHERE temp = 10.0 AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' GROUP BY 1, 2", name))
    assert stations.keys() == readings.keys()
    assert all(stations[k][0] <= readings[k][0] for k in readings)
    for k in set(inclusive) | set(readings):
        assert inclusive.get(k, (0,))[0] == readings.get(k, (0,))[0] + tens.get(k, 0)


def test_bands_and_regions(spark, data):
    d, _ = data
    incl = {r.station for r in jobs.stations_in_bands(spark, d).collect()}
    excl = {r.station for r in jobs.stations_in_bands_exclusive(spark, d).collect()}
    assert excl <= incl
    one = jobs.regional_monthly_precipitation(spark, d).collect()
    every = [(r.year, r.month, r.avg_prec) for r in jobs.all_regions_monthly_precipitation(spark, d).collect()
             if r.region_name == "Ådalsrike"]
    assert_rows_equal(one, every)


def test_totals_are_conserved(spark, data):
    d, name = data
    daily = jobs.daily_precipitation_totals(spark, d).collect()
    monthly = jobs.monthly_precipitation_totals(spark, d).collect()
    total = duck_rows("SELECT CAST(sum(CAST(prec AS DECIMAL(18,1))) AS DOUBLE) FROM precipitation_readings", name)[0][0]
    assert math.isclose(sum(r.daily_prec for r in daily), total, rel_tol=1e-9)
    assert math.isclose(sum(r.monthly_prec for r in monthly), total, rel_tol=1e-9)
    stream_like = sum(r.n_rows for r in daily)
    assert stream_like == duck_rows("SELECT count(prec) FROM precipitation_readings", name)[0][0]


def test_extremes_agree(spark, data):
    d, _ = data
    every = {r.year: r for r in jobs.yearly_extremes_all_years(spark, d).collect()}
    for r in jobs.yearly_max_temperature_one(spark, d).collect():
        assert (every[r.year].max_temp, every[r.year].max_station) == (r.temp, r.station)
    for r in jobs.yearly_min_temperature_one(spark, d).collect():
        assert (every[r.year].min_temp, every[r.year].min_station) == (r.temp, r.station)
    ties = jobs.yearly_max_temperature(spark, d).collect()
    assert {r.year for r in ties} == {y for y in every if 1950 <= y <= 2014}


def test_anomalies_sum_to_zero(spark, data):
    d, _ = data
    sums = {}
    for r in jobs.monthly_temperature_anomaly(spark, d).collect():
        sums[(r.station, r.month)] = sums.get((r.station, r.month), 0.0) + r.anomaly
    assert all(abs(v) < 1e-9 for v in sums.values())


def test_parsing_partitions_the_lines(spark, data):
    d, name = data
    ids = set()
    for job in (jobs.parse_temperature_lines, jobs.parse_precipitation_lines, jobs.parse_station_lines,
                jobs.parse_region_lines, jobs.quarantine_malformed_lines):
        got = [r.line_id for r in job(spark, d).collect()]
        assert not ids & set(got)
        ids |= set(got)
    assert len(ids) == duck_rows("SELECT count(*) FROM raw_lines", name)[0][0]


def test_sweep_default_rows_equal_forecasts(spark, data):
    d, _ = data
    sweep = {(r.target_id, r.hour): (r.pred_sum, r.pred_product)
             for r in jobs.forecast_kernel_bandwidth_sweep(spark, d).collect()
             if (r.h_distance, r.h_date, r.h_time) == (100, 10, 2)}
    sums = {(r.target_id, r.hour): r.prediction for r in jobs.forecast_kernel_sum(spark, d).collect()}
    prods = {(r.target_id, r.hour): r.prediction for r in jobs.forecast_kernel_product(spark, d).collect()}
    assert sweep.keys() == sums.keys() == prods.keys()
    for k, (s, p) in sweep.items():
        assert math.isclose(s, sums[k], rel_tol=1e-9)
        assert (p is None and prods[k] is None) or math.isclose(p, prods[k], rel_tol=1e-9)
