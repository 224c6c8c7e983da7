"""Running the seven climate reports into their own folders, resumably.

Each report is written to a staging folder and renamed to its final name only
when complete, so a folder either holds the whole report or does not exist. A
re-run skips every report already published, so stopping part way and
starting again gives the same folders as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.plans import climate
from stationwise.sources.sinks import is_published, publish, write_text


def climate_reports(temps: DataFrame, precip: DataFrame, region_stations: DataFrame,
                    region_name: str = climate.DEFAULT_REGION) -> dict:
    """The seven reports with their default parameters, as (name -> builder)."""
    return {
        "yearly_max_temperature": lambda: climate.yearly_max_temperature(temps),
        "yearly_min_temperature": lambda: climate.yearly_min_temperature(temps),
        "monthly_warm_readings": lambda: climate.monthly_warm_readings(temps),
        "monthly_warm_stations": lambda: climate.monthly_warm_stations(temps),
        "monthly_station_mean": lambda: climate.monthly_station_mean(temps),
        "stations_in_bands": lambda: climate.stations_in_bands(temps, precip),
        "regional_monthly_precipitation": lambda: climate.regional_monthly_precipitation(
            precip, region_stations, region_name),
    }


def run_climate_reports(spark: SparkSession, temps: DataFrame, precip: DataFrame, region_stations: DataFrame,
                        output_root: str, only: list[str] | None = None) -> DataFrame:
    """Write every report not yet published under ``output_root``; return (report, n_rows)
    for every published report (all seven after a complete run).

    ``only`` limits which reports this run writes, as a run stopped part way would.
    """
    root = output_root.rstrip("/")
    reports = climate_reports(temps, precip, region_stations)
    for name, build in reports.items():
        if only is not None and name not in only:
            continue
        publish(spark, f"{root}/{name}", lambda staging, build=build: write_text(build(), staging))
    counts = None
    for name in reports:
        if not is_published(spark, f"{root}/{name}"):
            continue
        part = spark.read.text(f"{root}/{name}").groupBy().count().selectExpr(
            f"'{name}' AS report", "count AS n_rows")
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        return spark.createDataFrame([], "report string, n_rows bigint")
    return counts


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({sql.strip()})"


# The same result in plain SQL: rows per report after a complete run.
RUN_CLIMATE_REPORTS_SQL = "\nUNION ALL\n".join([
    _count_sql("yearly_max_temperature", climate.YEARLY_MAX_TEMPERATURE_SQL),
    _count_sql("yearly_min_temperature", climate.YEARLY_MIN_TEMPERATURE_SQL),
    _count_sql("monthly_warm_readings", climate.MONTHLY_WARM_READINGS_SQL),
    _count_sql("monthly_warm_stations", climate.MONTHLY_WARM_STATIONS_SQL),
    _count_sql("monthly_station_mean", climate.MONTHLY_STATION_MEAN_SQL),
    _count_sql("stations_in_bands", climate.STATIONS_IN_BANDS_SQL),
    _count_sql("regional_monthly_precipitation", climate.REGIONAL_MONTHLY_PRECIPITATION_SQL),
])
