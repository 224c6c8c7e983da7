"""Plan shape: no Python evaluation, pushed-down filters, one readings scan per forecast."""

import pytest

from stationwise import jobs

from helpers import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [
    "yearly_max_temperature", "yearly_min_temperature_one", "yearly_extremes_all_years", "monthly_warm_readings",
    "monthly_warm_stations", "monthly_station_mean", "stations_in_bands", "regional_monthly_precipitation",
    "regional_monthly_precipitation_joined", "forecast_kernel_sum", "forecast_kernel_product",
    "forecast_kernel_bandwidth_sweep", "station_target_distances", "nearest_stations_to_targets", "season_weights",
    "forecast_training_set", "daily_precipitation_totals", "wettest_day_per_station",
    "all_regions_monthly_precipitation", "station_daily_weather", "monthly_temperature_anomaly",
    "latest_temperature_readings", "station_data_coverage", "readings_without_station", "check_region_lists",
    "approx_monthly_station_count", "approx_monthly_temperature_quantiles", "approx_daily_precipitation_p99",
    "sample_readings_hash", "parse_temperature_lines", "quarantine_malformed_lines", "longest_dry_spell",
    "readings_outside_station_activity",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, name):
    text = plan(getattr(jobs, name)(spark, tables_dir("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES), name


def test_kernel_forecast_scans_readings_once(spark):
    text = plan(jobs.forecast_kernel_bandwidth_sweep(spark, tables_dir("sf0.01")))
    assert text.count("temperature_readings.parquet") == 1
    assert "BroadcastNestedLoopJoin" in text


def shuffles_by_target_and_station(text: str) -> bool:
    return any("hashpartitioning(target_id" in line and "station#" in line for line in text.splitlines())


@pytest.mark.parametrize("name", ["choose_kernel_bandwidths", "forecast_kernel_bandwidth_sweep", "forecast_kernel_product"])
def test_kernels_shuffle_no_pairs_of_reading_and_target(spark, name):
    text = plan(getattr(jobs, name)(spark, tables_dir("sf0.01")))
    assert "hashpartitioning(station" in text and not shuffles_by_target_and_station(text)


def test_sum_forecast_pairs_no_reading_with_a_target(spark):
    text = plan(jobs.forecast_kernel_sum(spark, tables_dir("sf0.01")))
    below = text[text.index("BroadcastNestedLoopJoin"):].splitlines()[1]
    assert "HashAggregate" in below or "Project" in below
    assert all(line.count("temp#") == 0 for line in text.splitlines() if "BroadcastNestedLoopJoin" in line)
    assert " * w_" not in text and "q_100_10" not in text


def test_yearly_extremes_with_one_station_scan_once(spark):
    for name in ("yearly_extremes_all_years", "yearly_max_temperature_one", "yearly_min_temperature_one"):
        assert plan(getattr(jobs, name)(spark, tables_dir("sf0.01"))).count("temperature_readings.parquet") == 1


def test_year_range_reaches_the_scan(spark):
    text = plan(jobs.monthly_station_mean(spark, tables_dir("sf0.01")))
    pushed = text[text.index("PushedFilters"):]
    assert "GreaterThanOrEqual(obs_date,1960-01-01)" in pushed and "LessThanOrEqual(obs_date,2014-12-3" in pushed


def test_yearly_extreme_joins_back_by_broadcast(spark):
    text = plan(jobs.yearly_max_temperature(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "Window" not in text


def test_region_members_broadcast_before_aggregating(spark):
    text = plan(jobs.regional_monthly_precipitation(spark, tables_dir("sf0.01")))
    assert "LeftSemi" in text and "BroadcastExchange" in text


def test_trend_deals_series_before_adding_up(spark):
    text = plan(jobs.regional_temperature_trend(spark, tables_dir("sf0.01")))
    assert "partial_sum" not in text[text.index("REPARTITION_BY_NUM"):]


def test_distinct_readings_are_dealt_before_comparing(spark):
    text = plan(jobs.distinct_temperature_readings(spark, tables_dir("sf0.01")))
    assert "HashAggregate" not in text[text.index("REPARTITION_BY_NUM"):]
