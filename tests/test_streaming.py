import datetime as dt
import os

from stationwise.streaming import jobs as stream

from helpers import assert_rows_equal

P_SCHEMA = "station string, obs_date date, obs_time string, prec double, quality string, ingested_at timestamp_ntz"
T_SCHEMA = "station string, obs_date date, obs_time string, temp double, quality string, ingested_at timestamp_ntz"


def _land(spark, folder, batches, schema):
    """Write each batch of rows as its own landed file in ``folder``, oldest first."""
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        tmp = f"{folder}/_tmp-{i:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        os.rename(f"{tmp}/{part}", f"{folder}/landing-{i:03d}.parquet")
    return folder


def _ts(day, hour=6):
    return dt.datetime.combine(day, dt.time(hour))


def test_daily_totals_close_days_and_divert_late_rows(spark, scratch):
    # Invented precipitation rows landing over three weeks.
    d1, d2, d3 = dt.date(2000, 1, 1), dt.date(2000, 1, 5), dt.date(2000, 1, 20)
    batches = [
        [("A", d1, "06:00:00", 1.5, "G", _ts(dt.date(2000, 1, 2))),
         ("A", d1, "07:00:00", 2.0, "G", _ts(dt.date(2000, 1, 2))),
         ("A", d1, "07:00:00", 2.0, "G", _ts(dt.date(2000, 1, 2)))],
        [("B", d2, "06:00:00", 0.3, "G", _ts(dt.date(2000, 1, 6))),
         ("A", d1, "08:00:00", None, "G", _ts(dt.date(2000, 1, 6)))],
        [("A", d1, "09:00:00", 9.9, "G", dt.datetime(2000, 1, 9, 0, 0)),     # exactly at the deadline: late
         ("A", d1, "10:00:00", 0.1, "G", dt.datetime(2000, 1, 8, 23, 59)),   # just before it: counts
         ("B", d3, "06:00:00", 4.0, "G", _ts(dt.date(2000, 1, 21)))],
    ]
    src = _land(spark, f"{scratch}/landing", batches, P_SCHEMA)
    state = f"{scratch}/state"
    stream.run_to_end(stream.start_daily_precipitation_totals(spark, src, state))
    got = stream.read_daily_precipitation_totals(spark, state).collect()
    assert_rows_equal(got, [("A", d1, 5.6, 4), ("B", d2, 0.3, 1), ("B", d3, 4.0, 1)])
    closed = {(r.station, r.obs_date) for r in stream.read_daily_precipitation_totals(spark, state, True).collect()}
    assert closed == {("A", d1), ("B", d2)}
    late = stream.read_late_precipitation(spark, state).collect()
    assert [(r.station, r.prec) for r in late] == [("A", 9.9)]
    # A second run with nothing new changes nothing.
    stream.run_to_end(stream.start_daily_precipitation_totals(spark, src, state))
    assert_rows_equal(stream.read_daily_precipitation_totals(spark, state).collect(), got)


def test_distinct_rows_and_latest_reading(spark, scratch):
    d = dt.date(2001, 3, 1)
    prec = [[("A", d, "06:00:00", 1.0, "G", _ts(d)), ("A", d, "06:00:00", 1.0, "G", _ts(d))],
            [("A", d, "06:00:00", 1.0, "G", _ts(d)), ("A", d, "06:00:00", None, None, _ts(d)),
             ("A", d, "06:00:00", None, None, _ts(d))]]
    src = _land(spark, f"{scratch}/p", prec, P_SCHEMA)
    stream.run_to_end(stream.start_distinct_precipitation(spark, src, f"{scratch}/ps"))
    rows = stream.read_distinct_precipitation(spark, f"{scratch}/ps").collect()
    assert sorted((r.prec is None, r.quality) for r in rows) == [(False, "G"), (True, None)]
    temps = [[("S", dt.date(2001, 3, 2), "12:00:00", 5.0, "G", _ts(dt.date(2001, 3, 3)))],
             [("S", dt.date(2001, 3, 1), "23:00:00", 9.0, "G", _ts(dt.date(2001, 3, 9))),   # late, older
              ("S", dt.date(2001, 3, 2), "12:00:00", None, "G", _ts(dt.date(2001, 3, 9)))]]
    tsrc = _land(spark, f"{scratch}/t", temps, T_SCHEMA)
    stream.run_to_end(stream.start_station_latest_reading(spark, tsrc, f"{scratch}/ts"))
    latest = stream.read_station_latest_reading(spark, f"{scratch}/ts").collect()
    assert [(r.station, r.obs_date, r.temp) for r in latest] == [("S", dt.date(2001, 3, 2), 5.0)]


def test_compacted_changelog_reads_the_same(spark, scratch):
    d = dt.date(1999, 7, 1)
    batches = [[("A", d, "12:00:00", 20.0, "G", _ts(d))],
               [("B", d, "12:00:00", 25.0, "G", _ts(d)), ("A", d, "13:00:00", 25.0, "G", _ts(d))],
               [("C", dt.date(1998, 7, 1), "12:00:00", 30.0, "G", _ts(d))]]
    src = _land(spark, f"{scratch}/t", batches[:2], T_SCHEMA)
    state = f"{scratch}/state"
    stream.run_to_end(stream.start_yearly_max_temperature(spark, src, state))
    before = stream.read_yearly_max_temperature(spark, state).collect()
    assert stream.compact_changelog(spark, state, "yearly_max_temperature") == 1
    assert_rows_equal(stream.read_yearly_max_temperature(spark, state).collect(), before)
    assert [(r.max_temp, r.n_at_max, r.station) for r in before] == [(25.0, 2, "A")]
    # Rows landing after the snapshot are read on top of it.
    spark.createDataFrame(batches[2], T_SCHEMA).coalesce(1).write.parquet(f"{scratch}/tmp-late")
    part = next(f for f in os.listdir(f"{scratch}/tmp-late") if f.endswith(".parquet"))
    os.rename(f"{scratch}/tmp-late/{part}", f"{src}/landing-009.parquet")
    stream.run_to_end(stream.start_yearly_max_temperature(spark, src, state))
    got = {r.year: (r.max_temp, r.n_at_max, r.station) for r in stream.read_yearly_max_temperature(spark, state).collect()}
    assert got == {1999: (25.0, 2, "A"), 1998: (30.0, 1, "C")}


def test_silent_stations_are_reported_before_they_are_heard_again(spark, scratch):
    # Invented readings around 1960: landing times before 1970 are the usual case for old stations.
    def row(station, landed, observed=None, value=1.0):
        return (station, observed or landed.date(), "06:00:00", value, "G", landed)

    start = _ts(dt.date(1960, 3, 1))
    week, second = dt.timedelta(days=7), dt.timedelta(seconds=1)
    temperatures = [[row("A", start), row("B", start), row("B", start), row("C", start)],
                    [row("B", start + week, value=None),                          # exactly seven days later: no silence
                     row("A", start + week + second, dt.date(1960, 2, 1)),        # old data are no sign of life
                     row(None, start + week + second)]]
    precipitation = [[row("C", start + week / 2)], [row("D", start + week + second)]]
    t_dir, p_dir = f"{scratch}/t", f"{scratch}/p"
    _land(spark, t_dir, temperatures, T_SCHEMA)
    _land(spark, p_dir, precipitation, P_SCHEMA)
    state = f"{scratch}/state"
    stream.run_to_end(stream.start_silent_stations(spark, t_dir, p_dir, state))
    assert_rows_equal(stream.read_silent_stations(spark, state).collect(), [("A", start, None)])
    written = spark.read.parquet(f"{state}/rows").where("current").collect()
    assert [(r.station, r.last_heard_at) for r in written] == [("A", start)]

    # The next run goes on from there: A is back at once, the others have fallen silent since.
    back = start + 3 * week
    for folder, schema in ((t_dir, T_SCHEMA), (p_dir, P_SCHEMA)):
        _land(spark, f"{folder}-more", [[row("A", back)]], schema)
        os.rename(f"{folder}-more/landing-000.parquet", f"{folder}/landing-009.parquet")
    for _ in range(2):  # a run without new files changes nothing
        stream.run_to_end(stream.start_silent_stations(spark, t_dir, p_dir, state))
        assert_rows_equal(stream.read_silent_stations(spark, state).collect(),
                          [("A", start, back), ("B", start + week, None), ("C", start + week / 2, None),
                           ("D", start + week + second, None)])
