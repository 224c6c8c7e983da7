"""Reporting gaps, revised months, samples and layout checks on small built tables with expected rows worked out by hand."""

import datetime as dt

import pytest
from stationwise.plans import quality
from stationwise.sources.tables import read_stations

T_SCHEMA = "station string, obs_date date, obs_time string, temp double, quality string, ingested_at timestamp_ntz"


def day(n, month=1):
    return dt.date(2000, month, n)


def reading(station, date, temp, landed, time="06:00:00"):
    return station, date, time, temp, "G", landed


def test_station_reporting_gaps(spark):
    at = dt.datetime(2000, 3, 1)
    temps = spark.createDataFrame(
        [reading("a", day(1), 1.0, at), reading("a", day(9), 1.0, at), reading("a", day(18), 1.0, at), reading("a", day(5), None, at),
         reading("b", day(10), 2.0, at), reading("b", day(10), 2.0, at), reading("x", day(31), 0.0, at)], T_SCHEMA)
    stations = spark.createDataFrame(
        [("a", day(1), day(26)), ("a", day(1), day(26)), ("b", day(2), None), ("c", day(1), day(7)), ("d", day(1), day(8)),
         ("e", day(3, 3), day(1))], "station string, active_from date, active_to date")
    found = {tuple(r) for r in quality.station_reporting_gaps(temps, stations).collect()}
    # From the 2nd to the 8th are seven days, which is tolerated.
    assert found == {("a", day(10), 8), ("a", day(19), 8), ("b", day(2), 8), ("b", day(11), 21), ("d", day(1), 8)}


def test_monthly_mean_revisions(spark):
    early, on_time, late = dt.datetime(2000, 1, 20), dt.datetime(2000, 2, 7, 23, 59), dt.datetime(2000, 2, 8)
    temps = spark.createDataFrame(
        [reading("a", day(1), 1.0, early), reading("a", day(2), 3.0, late),
         reading("b", day(1), 1.0, early), reading("b", day(1), 5.0, late), reading("b", day(2), 2.0, on_time), reading("b", day(2), None, late),
         reading("c", day(1), 1.0, early), reading("c", day(1), 1.0, early), reading("c", day(1), 1.0, late),
         reading("d", day(1), 4.0, late)], T_SCHEMA)
    found = {tuple(r) for r in quality.monthly_mean_revisions(temps).collect()}
    assert found == {("a", 2000, 1, 1.0, 2.0, 1, 0, 0), ("b", 2000, 1, 1.5, 5.0, 0, 1, 1), ("d", 2000, 1, None, 4.0, 1, 0, 0)}


def test_missing_column_raises(spark, scratch):
    spark.createDataFrame([("a", 1.0)], "station string, latitude double").write.parquet(f"{scratch}/stations.parquet")
    with pytest.raises(ValueError, match="no column .*lat"):
        read_stations(spark, scratch)
