import pytest

from stationwise import jobs
from stationwise.plans import ingest
from stationwise.sources import landed

from helpers import assert_matches_sql, duck_rows, tables_dir

CASES = [
    (jobs.parse_temperature_lines, landed.PARSE_TEMPERATURE_LINES_SQL),
    (jobs.parse_precipitation_lines, landed.PARSE_PRECIPITATION_LINES_SQL),
    (jobs.parse_station_lines, landed.PARSE_STATION_LINES_SQL),
    (jobs.parse_region_lines, landed.PARSE_REGION_LINES_SQL),
    (jobs.quarantine_malformed_lines, landed.QUARANTINE_MALFORMED_LINES_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data):
    assert_matches_sql(job(spark, tables_dir(data)), sql, data)


def _raw(spark, lines):
    return spark.createDataFrame([(i, f, t) for i, (f, t) in enumerate(lines)],
                                 "line_id long, source_file string, line string")


T, P, S, R = "temperature-readings.csv", "precipitation-readings.csv", "stations.csv", "stations-region.csv"


def test_rules_on_edge_lines(spark):
    # Invented landed lines covering each rule.
    lines = [
        (T, "﻿007;2000-01-02;06:00:00;1.5;G;x\r"),   # valid: BOM, CR and an extra field
        (T, "007;2000-01-02;06:00:00"),                   # too few fields
        (T, "007;2013-02-30;06:00:00;1.5;G"),             # impossible date
        (T, "007;2013/02/03;06:00:00;1.5;G"),             # other date format
        (T, "007;2013-02-03;24:00:00;1.5;G"),             # hour out of range
        (T, "007;2013-02-03;06:00:00;12,5;G"),            # decimal comma
        (T, "007;2013-02-03;06:00:00; -3.0 ;G"),          # surrounding spaces are fine
        (T, "007;2013-02-03;06:00:00;NaN;G"),
        (T, "007;2013-02-03;06:00:00;;G"),
        (T, "007;2013-02-03;06:00:00;1.5\r\r"),           # only one CR is dropped
        (T, ""),
        (P, "99;1999-12-31;xx;0.4"),                      # time is never checked
        (S, "10;name;2.0;59.1;18.2;1950-01-01;;3"),
        (S, "10;name;2.0;59.1"),
        (S, "10;name;2.0;59.1;east"),
        (R, "10 ;Östmark"),
        (R, ";Östmark"),
        (R, "11"),
        (R, "\r"),
    ]
    raw = _raw(spark, lines)
    reasons = {r.line_id: r.reason for r in landed.quarantine(raw).collect()}
    assert reasons == {1: "too_few_fields", 2: "bad_date", 3: "bad_date", 4: "bad_hour", 5: "bad_number",
                       7: "bad_number", 8: "bad_number", 9: "bad_number", 10: "empty", 13: "too_few_fields",
                       14: "bad_number", 16: "empty", 18: "empty"}
    temps = {r.line_id: r for r in landed.parse_lines(raw, "temperature").collect()}
    assert set(temps) == {0, 6}
    assert (temps[0].station, str(temps[0].obs_date), temps[0].obs_hour, temps[0].temp) == ("007", "2000-01-02", 6, 1.5)
    assert temps[6].temp == -3.0
    assert [r.line_id for r in landed.parse_lines(raw, "precipitation").collect()] == [11]
    assert [(r.station, r.lat, r.lon) for r in landed.parse_lines(raw, "stations").collect()] == [("10", 59.1, 18.2)]
    regions = {r.line_id: (r.station, r.region_name) for r in landed.parse_lines(raw, "regions").collect()}
    assert regions == {15: ("10 ", "Östmark"), 17: ("11", None)}
    with pytest.raises(Exception, match="malformed line"):
        landed.parse_lines(raw, "temperature", strict=True).collect()


def test_ingest_is_idempotent(spark, scratch):
    data = tables_dir("odd")
    root = f"{scratch}/landed"
    first = {r.source_file: r for r in jobs.ingest_landed_lines(spark, data, root).collect()}
    again = {r.source_file: r for r in jobs.ingest_landed_lines(spark, data, root).collect()}
    assert first == again
    expected = dict((f, n) for f, n in duck_rows("SELECT source_file, count(*) FROM raw_lines GROUP BY 1", "odd"))
    assert {f: r.n_lines for f, r in first.items()} == expected
    assert all(r.n_valid + r.n_quarantined == r.n_lines for r in first.values())
    counts = {r.table: r for r in ingest.stored_line_counts(spark, root).collect()}
    assert all(r.n_rows == r.n_line_ids for r in counts.values())
    assert sum(r.n_rows for r in counts.values()) == sum(expected.values())
    assert counts["temperature"].n_rows == first[landed.KIND_FILES["temperature"]].n_valid


def test_ingest_resumes_after_partial_run(spark, scratch):
    from pyspark.sql import functions as F
    data = tables_dir("sf0.01")
    raw = spark.read.parquet(f"{data}/raw_lines.parquet")
    root = f"{scratch}/partial"
    classified = landed.classify_lines(raw)
    bounds = raw.agg(F.min("line_id"), F.max("line_id")).first()
    # A run that stopped after storing only the temperature table.
    ingest._append_new(spark, root, "temperature", landed.parse_lines(classified, "temperature", classified=True),
                       bounds[0], bounds[1])
    report = {r.source_file: r for r in ingest.ingest_lines(spark, raw, root).collect()}
    counts = {r.table: r for r in ingest.stored_line_counts(spark, root).collect()}
    assert all(r.n_rows == r.n_line_ids for r in counts.values())
    assert counts["temperature"].n_rows == report[landed.KIND_FILES["temperature"]].n_valid
    assert sum(r.n_rows for r in counts.values()) == raw.count()
