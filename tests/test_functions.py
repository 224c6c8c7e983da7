import datetime as dt
import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from stationwise.functions import (
     exact_mean, exact_sum,
)

tenths = st.integers(min_value=-999_999, max_value=999_999)
groups = st.lists(st.lists(tenths, min_size=1, max_size=30), min_size=1, max_size=20)


@settings(max_examples=10, deadline=None)
@given(groups)
def test_exact_sums_equal_decimal_arithmetic(spark, values):
    rows = [(g, t / 10) for g, group in enumerate(values) for t in group]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.s, r.m) for r in df.groupBy("g").agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).collect()}
    for g, group in enumerate(values):
        total = sum(Decimal(t) / 10 for t in group)
        assert got[g][0] == float(total)
        assert got[g][1] == float(total) / len(group)


points = st.tuples(st.floats(min_value=-89.0, max_value=89.0), st.floats(min_value=-179.0, max_value=179.0))
