import datetime as dt
import math

import pytest

from stationwise import jobs

from helpers import assert_rows_equal, duck_rows, tables_dir


T_SCHEMA = "station string, obs_date date, obs_time string, temp double, quality string, ingested_at timestamp_ntz"


def _fixture(spark):
    # Invented readings: one on the target day (excluded), one at midnight wrap-around.
    at = dt.datetime(2020, 1, 1)
    temps = spark.createDataFrame([(s, d, t, v, "G", at) for s, d, t, v in [
        ("100", dt.date(2013, 7, 3), "02:00:00", 14.0), ("100", dt.date(2013, 7, 3), "12:00:00", 27.0),
        ("200", dt.date(2013, 7, 4), "01:00:00", 15.0), ("200", dt.date(1953, 7, 4), "22:30:00", 12.0),
        ("300", dt.date(2000, 1, 1), "00:10:00", -5.0), ("300", dt.date(2000, 1, 1), "00:50:00", None)]], T_SCHEMA)
    stations = spark.createDataFrame([
        ("100", "a", None, 59.4113, 18.0578, dt.date(1900, 1, 1), None, None),
        ("200", "b", None, 58.4113, 18.0578, dt.date(1900, 1, 1), None, None),
        ("200", "b", None, 58.4113, 18.0578, dt.date(1900, 1, 1), None, None),
        ("300", "c", None, 67.0, 20.0, dt.date(1900, 1, 1), None, None)],
        "station string, name string, height double, lat double, lon double, active_from date, "
        "active_to date, elevation double")
    targets = spark.createDataFrame([(1, "p", 59.4113, 18.0578, dt.date(2013, 7, 4)),
                                     (2, "q", 57.0, 29.5, dt.date(2013, 7, 4))],
                                    "target_id long, place string, lat double, lon double, target_date date")
    return temps, stations, targets


def test_holdout_models_beat_the_mean(spark):
    rows = {r.method: r for r in jobs.forecast_holdout_error(spark, tables_dir("sf0.01")).collect()}
    n_train, n_test = duck_rows(
        "SELECT count(*) FILTER (WHERE obs_date < DATE '2013-01-01'), "
        "count(*) FILTER (WHERE obs_date >= DATE '2013-01-01' AND obs_date < DATE '2014-01-01') "
        "FROM temperature_readings WHERE temp IS NOT NULL", "sf0.01")[0]
    assert rows["mean"].n_train == n_train and rows["mean"].n_test == n_test
    assert rows["decision_tree"].rmse < rows["mean"].rmse
    assert rows["random_forest"].rmse < rows["mean"].rmse


def test_all_methods_rows(spark):
    df = jobs.forecast_all_methods(spark, tables_dir("sf0.001"))
    rows = df.collect()
    by_method = {}
    for r in rows:
        by_method.setdefault(r.method, set()).add((r.target_id, r.hour))
    assert set(by_method) == {"kernel_sum", "kernel_product", "decision_tree", "random_forest"}
    ks = {(r.target_id, r.hour) for r in jobs.forecast_kernel_sum(spark, tables_dir("sf0.001")).collect()}
    assert by_method["kernel_sum"] == ks
    assert_rows_equal([(r.method,) for r in rows], sorted((r.method,) for r in rows), ordered=True)


def test_salted_lookup_join_equals_plain_join(spark):
    from stationwise.operators.joins import lookup_join
    # Invented rows: one hot key holding most facts, one key missing from the dimension.
    facts = spark.createDataFrame([("hot", i) for i in range(500)] + [("cold", 1), ("none", 2)],
                                  "station string, v int")
    dim = spark.createDataFrame([("hot", 1.0), ("cold", 2.0)], "station string, lat double")
    plain = sorted(tuple(r) for r in facts.join(dim, "station", "left").collect())
    salted = sorted(tuple(r) for r in lookup_join(facts, dim, "station", "left", max_broadcast_rows=1).collect())
    assert salted == plain
    inner = lookup_join(facts, dim, "station", "inner", salts=8, max_broadcast_rows=0)
    assert inner.count() == 501 and "__salt" not in inner.columns
