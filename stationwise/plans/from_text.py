"""Forecasts and climate reports straight from landed text lines, with no typed tables in between.

Both jobs parse the lines, set aside the invalid ones and write every result as
text under one output folder. With ``strict`` an invalid line ends the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.operators.joins import lookup_join
from stationwise.plans import climate
from stationwise.plans.forecast import DEFAULT_BANDWIDTHS, kernel_forecasts
from stationwise.plans.models import tree_forecasts
from stationwise.sources.landed import parse_lines, quarantine
from stationwise.sources.sinks import stage_table, write_single_file, write_text

FORECAST_METHODS = ("kernel_sum", "kernel_product", "decision_tree", "random_forest")
REPORT_COLUMNS = {"year": "int", "month": "int", "station": "string", "temp": "double", "prec": "double", "n_stations": "bigint"}
# The measure of each report under its common name.
MEASURES = {"avg_temp": "temp", "max_temp": "temp", "avg_prec": "prec", "max_daily_prec": "prec"}


def listed_coordinates(raw: DataFrame, strict: bool = False) -> DataFrame:
    """``station``, ``lat`` and ``lon`` from the last register line of each station."""
    last = F.max_by(F.struct("lat", "lon"), "line_id").alias("place")
    return parse_lines(raw, "stations", strict).groupBy("station").agg(last).select("station", "place.*")


def forecast_from_lines(raw: DataFrame, targets: DataFrame, output: str, bandwidths=DEFAULT_BANDWIDTHS,
                        strict: bool = False) -> DataFrame:
    """All four forecasts of every target and hour side by side, from landed lines.

    Under ``output``: one text file per method, the invalid lines
    (``quarantine``) and the stations whose readings are left out because no
    line gives their place (``stations_without_place``). With ``strict`` such a
    station is an error too.
    """
    stations, _ = stage_table(listed_coordinates(raw, strict), "listed_stations")
    readings = parse_lines(raw, "temperature", strict)
    counts = readings.groupBy("station").agg(F.count(F.lit(1)).alias("n_readings"))
    counts.join(stations, "station", "left_anti").write.mode("errorifexists").parquet(f"{output}/stations_without_place")
    unplaced = raw.sparkSession.read.schema(counts.schema).parquet(f"{output}/stations_without_place")
    if strict and (first := unplaced.orderBy("station").first()):
        raise ValueError(f"no register line gives the place of station {first['station']!r}")
    quarantine(raw).write.mode("errorifexists").parquet(f"{output}/quarantine")
    readings = lookup_join(readings, stations.select("station"))
    slot = ["target_id", "hour"]
    trees = tree_forecasts(readings, stations, targets)
    kernels = kernel_forecasts(readings, stations, targets, (tuple(bandwidths),)).select(
        *slot, F.col("pred_sum").alias("kernel_sum"), F.col("pred_product").alias("kernel_product"))
    found = (trees["decision_tree"].withColumnRenamed("prediction", "decision_tree")
             .join(trees["random_forest"].select(*slot, F.col("prediction").alias("random_forest")), slot)
             .join(kernels, slot, "left").select(*slot, "time_label", *FORECAST_METHODS))
    found, _ = stage_table(found, "forecasts_from_text")
    for method in FORECAST_METHODS:
        write_single_file(found.select(*slot, "time_label", method), f"{output}/{method}", ["target_id", F.desc("hour")])
    return found.orderBy("target_id", F.desc("hour"))


def climate_reports_from_lines(raw: DataFrame, output: str, years=climate.DEFAULT_EXTREME_YEARS,
                               mean_years=climate.DEFAULT_MEAN_YEARS, region_years=climate.DEFAULT_REGION_YEARS,
                               threshold: float = 10.0, temp_band=(25.0, 30.0), prec_band=(100.0, 200.0),
                               strict: bool = False) -> DataFrame:
    """Six climate reports from landed lines, together in one table and each in its own text folder.

    Every station of the region lines is a member of the one region reported
    on, whether or not the line names a region. The invalid lines are kept
    under ``output`` in ``quarantine``.
    """
    temps, precip = parse_lines(raw, "temperature", strict), parse_lines(raw, "precipitation", strict)
    members = parse_lines(raw, "regions", strict).select("station", F.lit("listed").alias("region_name"))
    by_station = [F.desc("station"), F.desc("temp"), "year"]
    reports = {
        "yearly_max_temperature_one": (climate.yearly_max_temperature(temps, years, ties="one"), by_station),
        "yearly_min_temperature_one": (climate.yearly_min_temperature(temps, years, ties="one"), by_station),
        "monthly_warm_stations": (climate.monthly_warm_stations(temps, threshold, years=years),
                                  [F.desc("n_stations"), "year", "month"]),
        "monthly_station_mean": (climate.monthly_station_mean(temps, mean_years), [F.desc("temp"), "year", "month", "station"]),
        "stations_in_bands": (climate.stations_in_bands(temps, precip, temp_band, prec_band), [F.desc("prec"), "station"]),
        "regional_monthly_precipitation": (climate.regional_monthly_precipitation(precip, members, "listed", region_years),
                                           [F.desc("prec"), "year", "month"]),
    }
    quarantine(raw).write.mode("errorifexists").parquet(f"{output}/quarantine")
    together = None
    for name, (report, order) in reports.items():
        rows, _ = stage_table(report.withColumnsRenamed(MEASURES), name)
        write_text(rows.orderBy(*order), f"{output}/{name}")
        rows = rows.select(F.lit(name).alias("report"), *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in REPORT_COLUMNS.items()])
        together = rows if together is None else together.unionByName(rows)
    return together
