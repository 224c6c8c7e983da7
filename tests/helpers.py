"""What the tests share: the given data sets, SQL run on them, and comparison of rows."""

import math
import os

import duckdb

from stationwise.schemas import TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """Folder of one test data set: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA_ROOT, name)


def duck_rows(sql: str, data: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir(data), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _same_value(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_rows_equal(actual, expected, ordered=False, rel=1e-9):
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_same_value(x, y, rel) for x, y in zip(a, e)), f"{a} != {e}"


def assert_matches_sql(df, sql, data, ordered=False, rel=1e-9):
    assert_rows_equal(df.collect(), duck_rows(sql, data), ordered=ordered, rel=rel)
