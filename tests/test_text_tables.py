"""Jobs and SQL on landed text files in place of stored tables."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_rows_equal, tables_dir
from stationwise import jobs
from stationwise.plans.sql import STOCK_OF_REGIONS_SQL
from stationwise.sources.landed import parse_lines, quarantine
from stationwise.sources.tables import read_raw_lines, read_table


@pytest.fixture(scope="module")
def text_folder(spark, tmp_path_factory):
    """The landed lines as the text files that they came from."""
    root = tmp_path_factory.mktemp("landed")
    raw = read_raw_lines(spark, tables_dir("sf0.01"))
    for name in ("temperature-readings.csv", "precipitation-readings.csv", "stations.csv", "stations-region.csv"):
        raw.where(F.col("source_file") == name).select("line").write.text(f"{root}/{name}")
    return str(root)


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_stock_of_regions_equals_sql(spark, data):
    assert_matches_sql(jobs.query_with_sql(spark, tables_dir(data)), STOCK_OF_REGIONS_SQL, data)


def test_any_statement_runs(spark):
    found = jobs.query_with_sql(spark, tables_dir("odd"), "SELECT count(*) AS n FROM stations s JOIN region_stations USING (station)")
    assert found.columns == ["n"] and found.first().n > 0


def test_tables_from_text(spark, text_folder):
    raw = read_raw_lines(spark, tables_dir("sf0.01"))
    temps = read_table(spark, text_folder, "temperature_readings")
    assert temps.schema == read_table(spark, tables_dir("sf0.01"), "temperature_readings").schema
    parsed = temps.select("station", "obs_date", F.substring("obs_time", 1, 2).cast("int"), "temp")
    assert_rows_equal(parsed.collect(), parse_lines(raw, "temperature").drop("line_id").collect())
    stations = read_table(spark, text_folder, "stations")
    assert stations.where("active_from IS NULL OR name IS NULL").count() < stations.count() / 10
    lines = read_raw_lines(spark, text_folder)
    assert lines.count() == lines.select("line_id").distinct().count()
    # Reading text takes the carriage returns off.
    assert_rows_equal(*(quarantine(rows).select("source_file", "reason").collect() for rows in (lines, raw)))


def test_jobs_run_on_text(spark, text_folder):
    assert not jobs.yearly_max_temperature(spark, text_folder).isEmpty()
    assert not jobs.rain_events(spark, text_folder).isEmpty()
    assert jobs.query_with_sql(spark, text_folder).where("n_temps > 0").count() > 3


def test_missing_table_is_an_error(spark, text_folder):
    with pytest.raises(AnalysisException, match="forecast_targets"):
        jobs.forecast_grid(spark, text_folder)
