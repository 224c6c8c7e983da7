"""Written reports and forecasts, job parameters and the command line."""

import inspect
import os

import pytest

from stationwise import jobs
from stationwise.__main__ import available_jobs, main, parameter

from helpers import assert_rows_equal, tables_dir

REPORTS = sorted(name for name, fn in available_jobs().items()
                 if "output" in inspect.signature(fn).parameters and not name.endswith("_from_text") and "tree" not in name
                 and name not in ("forecast_random_forest", "forecast_all_methods"))


def lines_of(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [line for f in parts for line in open(os.path.join(folder, f), encoding="utf-8").read().splitlines()]


def parsed(line, row):
    return tuple(None if text == "" else type(value)(text) for text, value in zip(line.split(";"), row, strict=True))


@pytest.mark.parametrize("name", REPORTS)
def test_output_holds_the_rows_in_order(spark, scratch, name):
    folder, data = f"{scratch}/{name}", tables_dir("sf0.01")
    rows = [tuple(r) for r in getattr(jobs, name)(spark, data, output=folder).collect()]
    lines = lines_of(folder)
    # A forecast's sums may differ in the last digit from run to run.
    assert_rows_equal([parsed(*pair) for pair in zip(lines, rows, strict=True)], rows, ordered=True, rel=1e-12)
    if name.startswith("forecast"):
        assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1
    with pytest.raises(Exception, match="already exists"):
        getattr(jobs, name)(spark, data, output=folder)


def test_reports_take_parameters(spark):
    data = tables_dir("sf0.01")
    years = {r.year for r in jobs.monthly_warm_readings(spark, data, years=(2000, 2001), threshold=5.0).collect()}
    assert years == {2000, 2001}
    rows = [(r.station, r.temp) for r in jobs.yearly_max_temperature_one(spark, data, order="station").collect()]
    assert rows == sorted(rows, reverse=True)
    found = jobs.forecast_kernel_sum(spark, data, place=(59.0, 18.0, "2010-05-01"), bandwidths=(200, 20, 4)).collect()
    assert [(r.target_id, r.hour) for r in found] == [(1, h) for h in range(24, 2, -2)]


def test_command_line_parameters(capsys):
    assert parameter("years=1990,2014") == ("years", (1990, 2014))
    assert parameter("region_name=Ådalsrike") == ("region_name", "Ådalsrike")
    with pytest.raises(SystemExit):
        main(["run", "monthly_warm_readings", "--tables", "x", "--set", "years"])
    assert main(["list"]) == 0 and "yearly_max_temperature: " in capsys.readouterr().out
