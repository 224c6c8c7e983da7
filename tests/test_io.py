import datetime as dt
import os

import pytest

from stationwise.__main__ import available_jobs
from stationwise.sources import sinks, text
from stationwise.sources.tables import read_temperature, register_views

from helpers import tables_dir


def test_write_text_round_trip_and_refuses_existing(spark, scratch):
    df = spark.createDataFrame([(1950, "04210", 25.5), (1951, None, -3.0)], "year int, station string, temp double")
    out = f"{scratch}/report"
    sinks.write_text(df.orderBy("year"), out)
    assert [r.value for r in spark.read.text(out).collect()] == ["1950;04210;25.5", "1951;;-3.0"]
    with pytest.raises(Exception):
        sinks.write_text(df, out)


def test_single_file_is_ordered(spark, scratch):
    df = spark.range(0, 50).selectExpr("id % 5 AS target_id", "CAST(id AS INT) AS hour")
    out = f"{scratch}/one"
    sinks.write_single_file(df, out, ["target_id", df.hour.desc()])
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    lines = [r.value for r in spark.read.text(out).collect()]
    pairs = [tuple(int(x) for x in line.split(";")) for line in lines]
    assert pairs == sorted(pairs, key=lambda p: (p[0], -p[1]))


def test_publish_skips_finished_folder(spark, scratch):
    target = f"{scratch}/pub"
    calls = []

    def write(path):
        calls.append(path)
        spark.range(3).write.parquet(path)

    assert sinks.publish(spark, target, write) is True
    assert sinks.publish(spark, target, write) is False
    assert len(calls) == 1 and spark.read.parquet(target).count() == 3


def test_text_readers(spark, scratch):
    # Invented text lines in the landed layout, one of them malformed.
    path = f"{scratch}/temps.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("007;2000-01-02;06:00:00;1.5;G\n100;1999-12-31;23:10:00;-4.0;Y;extra\n")
    rows = text.read_temperature_text(spark, path).orderBy("station").collect()
    assert [(r.station, r.obs_date, r.obs_hour, r.temp) for r in rows] == [
        ("007", dt.date(2000, 1, 2), 6, 1.5), ("100", dt.date(1999, 12, 31), 23, -4.0)]
    bad = f"{scratch}/bad.csv"
    with open(bad, "w", encoding="utf-8") as f:
        f.write("007;2000-01-02;06:00:00;abc\n")
    with pytest.raises(Exception, match="malformed line"):
        text.read_temperature_text(spark, bad).collect()
    assert text.read_temperature_text(spark, bad, strict=False).count() == 0
    regions = f"{scratch}/regions.csv"
    with open(regions, "w", encoding="utf-8") as f:
        f.write("10;Östmark\n11\n")
    assert sorted((r.station, r.region_name) for r in text.read_region_text(spark, regions).collect()) == [
        ("10", "Östmark"), ("11", None)]


def test_views_and_schema(spark):
    names = register_views(spark, tables_dir("sf0.001"))
    assert "temperature_readings" in names
    n = spark.sql("SELECT count(*) FROM temperature_readings").first()[0]
    assert n == read_temperature(spark, tables_dir("sf0.001")).count() > 0
    assert str(read_temperature(spark, tables_dir("sf0.001")).schema["ingested_at"].dataType) == "TimestampNTZType()"


def test_command_line_lists_every_job():
    jobs = available_jobs()
    assert "yearly_max_temperature" in jobs and "forecast_kernel_sum" in jobs and len(jobs) > 50


def test_staging_folders_stay_out_of_tables(spark, scratch):
    # A leftover staging folder, as an interrupted run would leave, is never read as table data.
    table = f"{scratch}/log"
    sinks.publish(spark, f"{table}/batch_id=0", lambda p: spark.range(2).write.parquet(p))
    spark.range(5).write.parquet(f"{table}/_staging-batch_id-1-deadbeef")
    df = spark.read.parquet(table)
    assert df.count() == 2 and str(df.schema["batch_id"].dataType) == "IntegerType()"
