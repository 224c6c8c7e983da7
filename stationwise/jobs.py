"""Ready-to-run jobs: each takes a session and the folder holding the stored tables.

Every job reads its tables from ``tables_dir`` (one ``<name>.parquet`` per
table), builds its plan and returns the result as a DataFrame. Jobs whose
result is a report also take an optional ``output`` folder and then write the
rows there as headerless ``;``-separated text, failing if the folder exists.
Further keyword arguments (``years``, ``threshold``, ``temp_band``, ``bandwidths``
and so on) go to the function of :mod:`stationwise.plans` that makes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.config import fresh_folder, state_folder
from stationwise.operators.sampling import sample_hash, sample_random
from stationwise.plans import (
    climate, events, forecast, from_text, indices, ingest, merge, models, neighbours, precipitation, profiles, quality, reports,
    return_levels, sketches, sql,
)
from stationwise.sources.landed import parse_lines, quarantine
from stationwise.sources.sinks import stage_table, write_single_file, write_text
from stationwise.sources.tables import (
    read_precipitation, read_raw_lines, read_region_stations, read_stations, read_targets, read_temperature,
)


def _report(df: DataFrame, output: str | None) -> DataFrame:
    if output:
        write_text(df, output)
    return df


def _forecast_file(df: DataFrame, output: str | None, order=None) -> DataFrame:
    order = order or ["target_id", F.desc("hour")]
    if output:
        write_single_file(df, output, order)
    return df.orderBy(*order)


# Yearly extremes

def yearly_max_temperature(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """Highest temperature of each year 1950-2014 with every reading that reached it."""
    return _report(climate.yearly_max_temperature(read_temperature(spark, tables_dir), **options), output)


def yearly_min_temperature(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """Lowest temperature of each year 1950-2014 with every reading that reached it."""
    return _report(climate.yearly_min_temperature(read_temperature(spark, tables_dir), **options), output)


def yearly_max_temperature_one(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """One row per year 1950-2014: highest temperature and the smallest station id that read it."""
    return _report(climate.yearly_max_temperature(read_temperature(spark, tables_dir), ties="one", **options), output)


def yearly_min_temperature_one(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """One row per year 1950-2014: lowest temperature and the smallest station id that read it."""
    return _report(climate.yearly_min_temperature(read_temperature(spark, tables_dir), ties="one", **options), output)


def yearly_extremes_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest temperature of every year on record, each with one station."""
    return climate.yearly_extremes(read_temperature(spark, tables_dir), years=None)


# Monthly counts and means

def monthly_warm_readings(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """Readings above 10 degrees in each month of 1950-2014."""
    return _report(climate.monthly_warm_readings(read_temperature(spark, tables_dir), **options), output)


def monthly_warm_readings_inclusive(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """Readings of at least 10 degrees in each month of 1950-2014."""
    return _report(climate.monthly_warm_readings(read_temperature(spark, tables_dir), inclusive=True, **options), output)


def monthly_warm_stations(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """Distinct stations with a reading above 10 degrees in each month of 1950-2014."""
    return _report(climate.monthly_warm_stations(read_temperature(spark, tables_dir), **options), output)


def monthly_warm_stations_inclusive(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """Distinct stations with a reading of at least 10 degrees in each month of 1950-2014."""
    return _report(climate.monthly_warm_stations(read_temperature(spark, tables_dir), inclusive=True, **options), output)


def monthly_station_mean(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """Mean temperature of each station in each month of 1960-2014, over raw readings."""
    return _report(climate.monthly_station_mean(read_temperature(spark, tables_dir), **options), output)


# Station screens and regional precipitation

def stations_in_bands(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """Stations with maximum temperature in 25-30 and largest daily precipitation in 100-200, inclusive."""
    return _report(climate.stations_in_bands(read_temperature(spark, tables_dir),
                                             read_precipitation(spark, tables_dir), **options), output)


def stations_in_bands_exclusive(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """As stations_in_bands with open bands."""
    return _report(climate.stations_in_bands(read_temperature(spark, tables_dir),
                                             read_precipitation(spark, tables_dir), inclusive=False, **options), output)


def regional_monthly_precipitation(spark: SparkSession, tables_dir: str, output: str | None = None,
                                   region_name: str = climate.DEFAULT_REGION, **options) -> DataFrame:
    """Mean monthly precipitation over one region's reporting stations, 1993-2016."""
    return _report(climate.regional_monthly_precipitation(
        read_precipitation(spark, tables_dir), read_region_stations(spark, tables_dir), region_name, **options), output)


def regional_monthly_precipitation_joined(spark: SparkSession, tables_dir: str, output: str | None = None,
                                          region_name: str = climate.DEFAULT_REGION, **options) -> DataFrame:
    """As regional_monthly_precipitation, a station listed k times entering the mean k times."""
    return _report(climate.regional_monthly_precipitation(
        read_precipitation(spark, tables_dir), read_region_stations(spark, tables_dir), region_name,
        count_repeated_listings=True, **options), output)


# Forecasts

def _targets(spark: SparkSession, tables_dir: str, place: tuple[float, float, str] | None) -> DataFrame:
    """The stored forecast targets, or ``place`` (latitude, longitude, day) as the only one."""
    if place is None:
        return read_targets(spark, tables_dir)
    lat, lon, day = place
    return spark.range(1, 2).select(
        F.col("id").alias("target_id"), F.lit("place").alias("place"), F.lit(float(lat)).alias("lat"),
        F.lit(float(lon)).alias("lon"), F.lit(day).cast("date").alias("target_date"))


def _forecast_inputs(spark: SparkSession, tables_dir: str, place: tuple[float, float, str] | None = None):
    """Readings, stations and targets; see :func:`_targets` for ``place``."""
    return read_temperature(spark, tables_dir), read_stations(spark, tables_dir), _targets(spark, tables_dir, place)


def forecast_kernel_sum(spark: SparkSession, tables_dir: str, output: str | None = None,
                        place: tuple[float, float, str] | None = None, **options) -> DataFrame:
    """Each target's temperature at hours 24..4 as a kernel-weighted mean, the three kernels added."""
    return _forecast_file(forecast.kernel_forecast(*_forecast_inputs(spark, tables_dir, place), kernel="sum", **options), output)


def forecast_kernel_product(spark: SparkSession, tables_dir: str, output: str | None = None,
                            place: tuple[float, float, str] | None = None, **options) -> DataFrame:
    """Each target's temperature at hours 24..4 as a kernel-weighted mean, the three kernels multiplied."""
    return _forecast_file(forecast.kernel_forecast(*_forecast_inputs(spark, tables_dir, place), kernel="product", **options), output)


def _by_kernel(preds: DataFrame) -> DataFrame:
    """One row per kernel method from a table holding both kernels' predictions side by side."""
    rows = preds.select(F.explode(F.array(
        F.struct(F.lit("kernel_sum").alias("method"), F.col("pred_sum").alias("prediction")),
        F.struct(F.lit("kernel_product").alias("method"), F.col("pred_product").alias("prediction")))).alias("m"),
        "target_id", "hour")
    return rows.select("m.method", "target_id", "hour", forecast.time_label("hour").alias("time_label"),
                       "m.prediction")


def forecast_kernels_sampled(spark: SparkSession, tables_dir: str, fraction: float = 0.05,
                             seed: int | None = None) -> DataFrame:
    """Both kernel forecasts from a Bernoulli sample of the readings (unseeded by default)."""
    temps, stations, targets = _forecast_inputs(spark, tables_dir)
    preds = forecast.kernel_forecasts(sample_random(temps, fraction, seed), stations, targets)
    return _by_kernel(preds).orderBy("method", "target_id", F.desc("hour"))


def forecast_decision_tree(spark: SparkSession, tables_dir: str, output: str | None = None,
                           place: tuple[float, float, str] | None = None, **options) -> DataFrame:
    """Each target's temperature at hours 24..4 from a regression tree trained on earlier readings."""
    return _forecast_file(models.tree_forecast(*_forecast_inputs(spark, tables_dir, place), method="decision_tree", **options), output)


def forecast_random_forest(spark: SparkSession, tables_dir: str, output: str | None = None,
                           place: tuple[float, float, str] | None = None, **options) -> DataFrame:
    """Each target's temperature at hours 24..4 from a five-tree regression forest."""
    return _forecast_file(models.tree_forecast(*_forecast_inputs(spark, tables_dir, place), method="random_forest", **options), output)


def forecast_all_methods(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All four forecasts of every target and hour in one table, tagged by method."""
    temps, stations, targets = _forecast_inputs(spark, tables_dir)
    parts = [_by_kernel(forecast.kernel_forecasts(temps, stations, targets))]
    trees = models.tree_forecasts(temps, stations, targets)
    for method in ("decision_tree", "random_forest"):
        parts.append(trees[method].select(F.lit(method).alias("method"), "target_id", "hour", "time_label",
                                          "prediction"))
    return _forecast_file(forecast.union_forecasts(*parts), output, ["method", "target_id", F.desc("hour")])


def forecast_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast target expanded into its eleven forecast hours, 24 down to 4."""
    return forecast.forecast_grid(read_targets(spark, tables_dir))


def station_target_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance and Gaussian place weight from every station to every target."""
    return forecast.station_target_distances(read_stations(spark, tables_dir), read_targets(spark, tables_dir))


def nearest_stations_to_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stations nearest to each forecast target."""
    return forecast.nearest_stations(read_stations(spark, tables_dir), read_targets(spark, tables_dir))


def season_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circular day distance and season weight of every observation date before each target date."""
    return forecast.season_weights(read_temperature(spark, tables_dir), read_targets(spark, tables_dir))


def forecast_kernel_bandwidth_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both kernel forecasts of every target and hour under 27 bandwidth settings."""
    return forecast.bandwidth_sweep(*_forecast_inputs(spark, tables_dir))


def choose_kernel_bandwidths(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Error of the kernel forecasts under 27 bandwidth settings against what stations nearby measured."""
    return forecast.compare_bandwidths(*_forecast_inputs(spark, tables_dir), **options)


def forecast_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled feature rows of every reading before 2013-07-04."""
    return models.training_set(read_temperature(spark, tables_dir), read_stations(spark, tables_dir))


def forecast_holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE on 2013 readings of tree and forest trained on earlier years, against the training mean."""
    return models.holdout_error(read_temperature(spark, tables_dir), read_stations(spark, tables_dir))


# Precipitation totals

def daily_precipitation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation total of every station on every day it reported."""
    return precipitation.daily_precipitation_totals(read_precipitation(spark, tables_dir))


def monthly_precipitation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation total of every station in every month it reported."""
    return precipitation.monthly_precipitation_totals(read_precipitation(spark, tables_dir))


def wettest_day_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's day with its largest precipitation total."""
    return precipitation.wettest_day_per_station(read_precipitation(spark, tables_dir))


def all_regions_monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional monthly precipitation for every region at once, 1993-2016."""
    return precipitation.all_regions_monthly_precipitation(read_precipitation(spark, tables_dir),
                                                           read_region_stations(spark, tables_dir))


def regional_yearly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean yearly precipitation total over each region's reporting stations."""
    return precipitation.regional_yearly_precipitation(read_precipitation(spark, tables_dir),
                                                       read_region_stations(spark, tables_dir))


def station_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lowest and highest temperature with the precipitation total, per station."""
    return precipitation.station_daily_weather(read_temperature(spark, tables_dir),
                                               read_precipitation(spark, tables_dir))


# Temperature profiles

def readings_calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every temperature reading with its calendar parts and hour split out."""
    return profiles.readings_calendar_columns(read_temperature(spark, tables_dir))


def station_monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's mean temperature for each calendar month over all years."""
    return profiles.station_monthly_climatology(read_temperature(spark, tables_dir))


def station_yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: readings, reporting days, lowest, highest and mean temperature."""
    return profiles.station_yearly_summary(read_temperature(spark, tables_dir))


def monthly_temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-month's mean temperature against the station's usual level for that month."""
    return profiles.monthly_temperature_anomaly(read_temperature(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's mean temperature by hour of day."""
    return profiles.hour_of_day_profile(read_temperature(spark, tables_dir))


def regional_yearly_temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest temperature of each region in each year."""
    return profiles.regional_yearly_temperature_extremes(read_temperature(spark, tables_dir),
                                                         read_region_stations(spark, tables_dir))


def regional_monthly_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over a region's reporting stations of their monthly mean temperatures."""
    return profiles.regional_monthly_mean_temperature(read_temperature(spark, tables_dir),
                                                      read_region_stations(spark, tables_dir))


def regional_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming or cooling of each region in degrees per decade, whatever stations and hours come and go."""
    return profiles.regional_temperature_trend(read_temperature(spark, tables_dir), read_region_stations(spark, tables_dir))


# Data quality and clean views

def distinct_temperature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings with exact repeated rows removed."""
    return quality.distinct_readings(read_temperature(spark, tables_dir))


def latest_temperature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per reading key, keeping the most recently landed correction."""
    return quality.latest_readings(read_temperature(spark, tables_dir))


def yearly_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading table and year, rows by quality flag and missing values."""
    return quality.yearly_quality_counts(read_temperature(spark, tables_dir), read_precipitation(spark, tables_dir))


def landing_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day, readings that arrived and how many of them were late."""
    return quality.landing_lag_profile(read_temperature(spark, tables_dir), read_precipitation(spark, tables_dir))


def check_station_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids listed more than once in the register, and whether the copies agree."""
    return quality.check_station_register(read_stations(spark, tables_dir))


def readings_without_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids that report readings but have no row in the station register."""
    return quality.readings_without_station(read_temperature(spark, tables_dir),
                                            read_precipitation(spark, tables_dir), read_stations(spark, tables_dir))


def check_region_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region listings that are repeated or name no known station."""
    return quality.check_region_lists(read_region_stations(spark, tables_dir), read_stations(spark, tables_dir))


def station_data_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, volume, missing values, repeats and late rows of each station's temperature record."""
    return quality.station_data_coverage(read_temperature(spark, tables_dir))


# Sketches and samples

def approx_monthly_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per month."""
    return sketches.approx_monthly_station_count(read_temperature(spark, tables_dir))


def approx_yearly_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct station-days with a reading per year."""
    return sketches.approx_yearly_station_days(read_temperature(spark, tables_dir))


def approx_monthly_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of temperature per month."""
    return sketches.approx_monthly_temperature_quantiles(read_temperature(spark, tables_dir))


def approx_daily_precipitation_p99(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 99th percentile of each station's daily precipitation totals."""
    return sketches.approx_daily_precipitation_p99(read_precipitation(spark, tables_dir))


def approx_top_stations_by_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations holding a large share of all temperature rows, with their row counts."""
    return sketches.top_stations_by_readings(read_temperature(spark, tables_dir))


def sample_readings_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 5% sample of temperature readings chosen by an MD5 hash with seed 42."""
    return sample_hash(read_temperature(spark, tables_dir), 0.05, 42)


def sample_readings_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 5% Bernoulli sample of temperature readings."""
    return sample_random(read_temperature(spark, tables_dir), 0.05, 42)


# Landed text lines

def parse_temperature_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed temperature readings from the well-formed landed temperature lines."""
    return parse_lines(read_raw_lines(spark, tables_dir), "temperature", strict=strict)


def parse_precipitation_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed precipitation readings from the well-formed landed precipitation lines."""
    return parse_lines(read_raw_lines(spark, tables_dir), "precipitation", strict=strict)


def parse_station_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Station ids with coordinates from the well-formed landed register lines."""
    return parse_lines(read_raw_lines(spark, tables_dir), "stations", strict=strict)


def parse_region_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Station ids with their region from the landed region-membership lines."""
    return parse_lines(read_raw_lines(spark, tables_dir), "regions", strict=strict)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line that fails its file's format, with the first reason it fails."""
    return quarantine(read_raw_lines(spark, tables_dir))


def ingest_landed_lines(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Load the landed lines into typed and quarantine tables under ``output_root``; counts per file.

    Without ``output_root`` the tables go to a new folder under the session's checkpoint folder.
    """
    root = output_root or state_folder(spark, "ingest")
    return ingest.ingest_lines(spark, read_raw_lines(spark, tables_dir), root)


def forecast_from_text(spark: SparkSession, tables_dir: str, output: str | None = None,
                       place: tuple[float, float, str] | None = None, **options) -> DataFrame:
    """All four forecasts side by side straight from landed lines; also written as one text file per method."""
    output = output or fresh_folder(spark, "forecast_from_text")
    return from_text.forecast_from_lines(read_raw_lines(spark, tables_dir), _targets(spark, tables_dir, place), output, **options)


def climate_reports_from_text(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """Six climate reports straight from landed lines, with all listed stations as the region; also written as text."""
    output = output or fresh_folder(spark, "climate_reports_from_text")
    return from_text.climate_reports_from_lines(read_raw_lines(spark, tables_dir), output, **options)


# Maintained tables

def incremental_merge_temperature(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                                  days_per_commit: int | None = None, max_commits: int | None = None) -> DataFrame:
    """Merge the temperature readings' landing days, oldest first, into a keyed current-readings
    table at ``table_dir`` (resuming after its last committed day) and return the table."""
    table_dir = table_dir or state_folder(spark, "current_temperature")
    merge.merge_landing_days(spark, read_temperature(spark, tables_dir), table_dir, days_per_commit, max_commits)
    return merge.read_current_table(spark, table_dir)


def run_climate_reports(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the seven climate reports into their own folders under ``output_root``, skipping
    reports already written; return the rows written per report."""
    root = output_root or state_folder(spark, "climate_reports")
    return reports.run_climate_reports(spark, read_temperature(spark, tables_dir),
                                       read_precipitation(spark, tables_dir),
                                       read_region_stations(spark, tables_dir), root)


# Climate indices and register checks

def longest_dry_spell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year, the longest run of consecutive days with zero precipitation."""
    return indices.longest_dry_spell(read_precipitation(spark, tables_dir))


def summer_and_frost_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year, days above 25 degrees at their warmest and below 0 at their coldest."""
    return indices.summer_and_frost_days(read_temperature(spark, tables_dir))


def readings_outside_station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings dated outside the station's span of operation in the register."""
    return quality.readings_outside_station_activity(read_temperature(spark, tables_dir),
                                                     read_precipitation(spark, tables_dir),
                                                     read_stations(spark, tables_dir))


def station_precipitation_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's mean monthly precipitation total per calendar month."""
    return precipitation.station_precipitation_climatology(read_precipitation(spark, tables_dir))


def temperature_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their station's usual temperature for the month and hour."""
    return quality.temperature_outliers(read_temperature(spark, tables_dir))


def regional_daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest temperature of each region on each day, over its member stations."""
    return profiles.regional_daily_extremes(read_temperature(spark, tables_dir), read_region_stations(spark, tables_dir))


def heat_wave_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more days with a regional maximum above 25 degrees, per region."""
    return indices.heat_wave_spells(read_temperature(spark, tables_dir), read_region_stations(spark, tables_dir))


def station_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, every run of more than seven days without a temperature while it was in operation."""
    return quality.station_reporting_gaps(read_temperature(spark, tables_dir), read_stations(spark, tables_dir))


def monthly_mean_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station months whose mean temperature changed after first publication."""
    return quality.monthly_mean_revisions(read_temperature(spark, tables_dir))


# Events, neighbours and extremes to plan for

def rain_or_snow(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Each measured precipitation as rain or snow, by the latest temperature at its station."""
    return events.rain_or_snow(read_precipitation(spark, tables_dir), read_temperature(spark, tables_dir), **options)


def rain_events(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Spells of precipitation per station with start, end, total and peak, parted by six dry hours."""
    return events.rain_events(read_precipitation(spark, tables_dir), **options)


def fill_missing_temperatures(spark: SparkSession, tables_dir: str, table_dir: str | None = None, **options) -> DataFrame:
    """An estimate for every missing temperature, from the station and its neighbours that day.

    All readings, with the estimates in place and marked, are written to
    ``table_dir`` as Parquet, or to a new folder under the session's checkpoint folder.
    """
    temps = read_temperature(spark, tables_dir)
    found = neighbours.estimate_missing_temperatures(temps, read_stations(spark, tables_dir), **options)
    found, _ = stage_table(found, "estimated_temperatures")
    table_dir = table_dir or fresh_folder(spark, "filled_temperature_readings")
    neighbours.with_estimates(temps, found).write.mode("errorifexists").parquet(table_dir)
    return found


def station_breaks(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The year in which each station's temperature level shifted against its neighbours."""
    return neighbours.station_breaks(read_temperature(spark, tables_dir), read_stations(spark, tables_dir), **options)


def temperature_anomaly_map(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Monthly temperature anomalies on a grid of half a degree over all stations."""
    return neighbours.temperature_anomaly_map(read_temperature(spark, tables_dir), read_stations(spark, tables_dir), **options)


def precipitation_return_levels(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Daily precipitation that each station must expect once in 10, 50 and 100 years."""
    return return_levels.precipitation_return_levels(read_precipitation(spark, tables_dir), **options)


def regional_drought_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How dry or wet each region's last three months were against the same months of other years."""
    return precipitation.regional_drought_index(read_precipitation(spark, tables_dir), read_region_stations(spark, tables_dir))


def query_with_sql(spark: SparkSession, tables_dir: str, statement: str = sql.STOCK_OF_REGIONS_SQL) -> DataFrame:
    """The rows of a SQL statement over the tables by name; by default, each region's stations and measurements."""
    return sql.query(spark, tables_dir, statement)
