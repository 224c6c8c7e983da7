"""Jobs that read landed text lines, regional trends and the choice of bandwidths, against results worked out another way."""

import datetime as dt
import math

import pytest

from stationwise import jobs
from stationwise.plans import from_text, profiles

from helpers import assert_matches_sql, assert_rows_equal, tables_dir

TARGET = "target_id long, place string, lat double, lon double, target_date date"
READING = "station string, obs_date date, obs_time string, temp double"


def landed(spark, temps=(), precipitation=(), stations=(), regions=()):
    """Invented lines in the landed layouts."""
    files = {"temperature-readings.csv": temps, "precipitation-readings.csv": precipitation,
             "stations.csv": stations, "stations-region.csv": regions}
    rows = [(name, line) for name, lines in files.items() for line in lines]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, source_file string, line string")


def text_lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_forecast_from_lines(spark, scratch):
    raw = landed(spark, ["1;2012-07-04;06:00:00;10.0;G", "1;2012-07-05;12:00:00;20.25;G", "9;2012-07-05;12:00:00;99.0;G", "1;x"],
                 stations=["1;a;2;0.0;0.0", "1;a;2;59.0;18.0", "2;b;2;60.0"])
    targets = spark.createDataFrame([(1, "p", 59.0, 18.0, dt.date(2013, 7, 4)), (2, "p", 59.0, 18.0, dt.date(2012, 7, 4))], TARGET)
    found = from_text.forecast_from_lines(raw, targets, f"{scratch}/out").collect()
    assert [(r.target_id, r.hour) for r in found] == [(1, h) for h in range(24, 2, -2)]
    by_hour = {r.hour: r for r in found}
    assert by_hour[24].time_label == "24:00:00"
    assert by_hour[4].kernel_sum is None and by_hour[6].kernel_product is None and by_hour[8].kernel_sum == 10.0
    assert all(10.0 <= v <= 20.25 for r in found for v in r[3:] if v is not None)
    lines = text_lines(spark, f"{scratch}/out/kernel_sum")
    assert len(lines) == 11 and lines[0].startswith("1;24;24:00:00;") and lines[-1] == "1;4;04:00:00;"
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/stations_without_place").collect()] == [("9", 1)]
    assert {r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()} == {"too_few_fields"}
    with pytest.raises(Exception, match="malformed line"):
        from_text.forecast_from_lines(raw, targets, f"{scratch}/strict", strict=True)
    with pytest.raises(ValueError, match="place of station '9'"):
        from_text.forecast_from_lines(raw.where("line NOT IN ('1;x', '2;b;2;60.0')"), targets, f"{scratch}/unplaced", strict=True)


def test_climate_reports_from_lines(spark, scratch):
    raw = landed(spark, ["1;2000-01-02;06:00:00;10.5;G", "2;2000-01-03;06:00:00;25.0;G", "2;2000-01-03;06:00:00;25.0;G", "1;2001-01-02;06:00:00;-1.25;G"],
                 ["2;2000-01-01;06:00:00;60.0;G", "2;2000-01-01;12:00:00;40.0;G", "3;2000-01-01;06:00:00;7.0;G"], regions=["2", "3;Elsewhere", "3", ""])
    found = from_text.climate_reports_from_lines(raw, f"{scratch}/out").collect()
    expected = [
        ("yearly_max_temperature_one", 2000, None, "2", 25.0, None, None), ("yearly_max_temperature_one", 2001, None, "1", -1.25, None, None),
        ("yearly_min_temperature_one", 2000, None, "1", 10.5, None, None), ("yearly_min_temperature_one", 2001, None, "1", -1.25, None, None),
        ("monthly_warm_stations", 2000, 1, None, None, None, 2),
        ("monthly_station_mean", 2000, 1, "1", 10.5, None, None), ("monthly_station_mean", 2000, 1, "2", 25.0, None, None),
        ("monthly_station_mean", 2001, 1, "1", -1.25, None, None),
        ("stations_in_bands", None, None, "2", 25.0, 100.0, None), ("regional_monthly_precipitation", 2000, 1, None, None, 53.5, None)]
    assert_rows_equal([r[:6] for r in found], [r[:6] for r in expected])
    assert {r.n_stations for r in found if r.report == "monthly_warm_stations"} == {2}
    assert text_lines(spark, f"{scratch}/out/yearly_max_temperature_one") == ["2000;2;25.0", "2001;1;-1.25"]
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1
    with pytest.raises(Exception, match="already exists"):
        from_text.climate_reports_from_lines(raw, f"{scratch}/out")


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_regional_trend_matches_sql(spark, data):
    assert_matches_sql(jobs.regional_temperature_trend(spark, tables_dir(data)), profiles.REGIONAL_TEMPERATURE_TREND_SQL, data, rel=1e-6)


def test_regional_trend_ignores_stations_that_come_and_go(spark):
    # The valley warms by 0.1 a year; the cold mountain station opens late and warms alike.
    rows = [("valley", dt.date(y, 7, 1), "12:00:00", 20 + (y - 2000) / 10) for y in range(2000, 2010)]
    rows += [("mountain", dt.date(y, 7, 1), "06:00:00", (y - 2000) / 10) for y in range(2005, 2010)] + [("new", dt.date(2009, 7, 1), "06:00:00", -30.0)]
    members = spark.createDataFrame([("R", s) for s in ("valley", "mountain", "new", "new")] + [("S", "new")], "region_name string, station string")
    (found,) = profiles.regional_temperature_trend(spark.createDataFrame(rows, READING), members).collect()
    assert tuple(found)[:4] == ("R", 3, 2000, 2009) and found.trend_per_decade == pytest.approx(1.0)
