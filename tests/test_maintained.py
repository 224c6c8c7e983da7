import datetime as dt

from stationwise import jobs
from stationwise.plans import merge, quality, reports
from stationwise.sources.tables import read_precipitation, read_region_stations, read_temperature

from helpers import assert_rows_equal, tables_dir

T_SCHEMA = "station string, obs_date date, obs_time string, temp double, quality string, ingested_at timestamp_ntz"


def test_merge_equals_latest_and_resumes(spark, scratch):
    # Invented readings: a correction landing later, a same-time tie and an exact repeat.
    d = dt.date(2000, 1, 1)
    rows = [
        ("1", d, "06:00:00", 1.0, "G", dt.datetime(2000, 1, 2, 6)),
        ("1", d, "06:00:00", 1.5, "G", dt.datetime(2000, 3, 1, 6)),
        ("1", d, "12:00:00", 2.0, "Y", dt.datetime(2000, 1, 2, 6)),
        ("1", d, "12:00:00", 2.0, None, dt.datetime(2000, 1, 2, 6)),
        ("2", d, "06:00:00", None, "G", dt.datetime(2000, 1, 3, 6)),
        ("2", d, "06:00:00", -1.0, "G", dt.datetime(2000, 1, 3, 6)),
        ("2", d, "06:00:00", -1.0, "G", dt.datetime(2000, 1, 3, 6)),
        ("3", dt.date(2000, 2, 1), "00:00:00", 5.0, "G", dt.datetime(2000, 2, 2, 6)),
    ]
    readings = spark.createDataFrame(rows, T_SCHEMA)
    table = f"{scratch}/current"
    merge.merge_landing_days(spark, readings, table, days_per_commit=1, max_commits=2)
    assert merge.last_commit(spark, table)["last_day"] == "2000-01-03"
    merge.merge_landing_days(spark, readings, table)
    merge.merge_landing_days(spark, readings, table)
    got = merge.read_current_table(spark, table).collect()
    assert_rows_equal(got, quality.latest_readings(readings).collect())
    assert {(r.station, r.obs_time): (r.temp, r.quality) for r in got} == {
        ("1", "06:00:00"): (1.5, "G"), ("1", "12:00:00"): (2.0, None),
        ("2", "06:00:00"): (-1.0, "G"), ("3", "00:00:00"): (5.0, "G")}
    # However many days a commit merges, the table can be read as after each of them.
    merge.merge_landing_days(spark, readings, f"{scratch}/at_once")
    for day in ("2000-01-01", "2000-01-02", "2000-01-03", "2000-02-15", "2000-03-01"):
        landed = quality.latest_readings(readings.where(f"CAST(ingested_at AS DATE) <= '{day}'")).collect()
        for folder in (table, f"{scratch}/at_once"):
            assert_rows_equal(merge.read_current_table(spark, folder, dt.date.fromisoformat(day)).collect(), landed)


def test_merge_of_table_history(spark, scratch):
    data = tables_dir("odd")
    got = jobs.incremental_merge_temperature(spark, data, f"{scratch}/t", days_per_commit=4000, max_commits=3)
    got = jobs.incremental_merge_temperature(spark, data, f"{scratch}/t", days_per_commit=4000)
    assert_rows_equal(got.collect(), jobs.latest_temperature_readings(spark, data).collect())


def test_reports_resume(spark, scratch):
    data = tables_dir("sf0.01")
    temps, precip = read_temperature(spark, data), read_precipitation(spark, data)
    regions = read_region_stations(spark, data)
    root = f"{scratch}/reports"
    partial = reports.run_climate_reports(spark, temps, precip, regions, root, only=["stations_in_bands"])
    assert [r.report for r in partial.collect()] == ["stations_in_bands"]
    full = {r.report: r.n_rows for r in reports.run_climate_reports(spark, temps, precip, regions, root).collect()}
    again = {r.report: r.n_rows for r in jobs.run_climate_reports(spark, data, root).collect()}
    assert full == again and len(full) == 7
    assert full["yearly_max_temperature"] == jobs.yearly_max_temperature(spark, data).count()
    assert full["regional_monthly_precipitation"] == jobs.regional_monthly_precipitation(spark, data).count()
    lines = spark.read.text(f"{root}/monthly_warm_readings").collect()
    first = jobs.monthly_warm_readings(spark, data).first()
    assert lines[0].value == f"{first.year};{first.month};{first.n_readings}"


def test_merge_ignores_unrecorded_versions(spark, scratch):
    data = tables_dir("odd")
    table = f"{scratch}/cur"
    readings = read_temperature(spark, data)
    merge.merge_landing_days(spark, readings, table, days_per_commit=5000, max_commits=1)
    # A version written by a run that stopped before its commit record; it must never be read.
    readings.limit(10).withColumn("month", readings.obs_date.cast("string").substr(1, 7)) \
        .write.partitionBy("month").parquet(f"{table}/v9999999999-stray")
    merge.merge_landing_days(spark, readings, table, days_per_commit=5000)
    assert_rows_equal(merge.read_current_table(spark, table).collect(), quality.latest_readings(readings).collect())


def test_reports_ignore_leftover_staging(spark, scratch):
    data = tables_dir("sf0.001")
    root = f"{scratch}/reports"
    # A half-written staging folder, as a stop during a write would leave.
    spark.range(3).selectExpr("CAST(id AS STRING) AS value").write.text(f"{root}/_staging-yearly_max_temperature-0000")
    got = {r.report: r.n_rows for r in jobs.run_climate_reports(spark, data, root).collect()}
    assert got["yearly_max_temperature"] == jobs.yearly_max_temperature(spark, data).count()
    assert len(got) == 7
