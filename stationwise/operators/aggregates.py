"""Grouped aggregates over readings.

All are built-in aggregate functions, so Spark splits them into a partial
aggregation before the shuffle and a final one after it: a station holding a
third of all rows is reduced to one partial row per task before any data
moves, and no group is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.functions.calendar import month, year
from stationwise.functions.exact import MEASUREMENT_SCALE, exact_sum, exact_unit_sum, units_to_value


# Rows that a task holds at a time where groups are nearly as many as rows.
PART_ROWS = 1_000_000


def deal_groups(df: DataFrame, keys: list[str], rows: DataFrame) -> DataFrame:
    """``df`` dealt to tasks by ``keys``, about ``PART_ROWS`` rows to each, so that a task's memory doesn't grow with the table.

    For groupings by ``keys`` and more of tables with few rows to a group: partial sums begun where the
    rows lie would spare no shuffling and hold a group for each row of a large file. ``rows`` is the
    stored table with at least as many rows, which is quick to count.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // PART_ROWS))
    return df.repartition(parts, *keys)


def group_count(df: DataFrame, keys: list[str], alias: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def group_count_distinct(df: DataFrame, keys: list[str], col: str, alias: str) -> DataFrame:
    """Exact number of distinct ``col`` values per key.

    Spark plans this as de-duplication on (keys, col) followed by a count, both
    with partial aggregation, so repeated readings of one station collapse
    before the shuffle.
    """
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(alias))


def daily_totals(precip: DataFrame, value: str = "prec", out: str = "daily_prec",
                 scale: int = MEASUREMENT_SCALE, with_count: bool = True) -> DataFrame:
    """Exact precipitation total per station and day over non-NULL values.

    Repeated rows add again, as every landed line is a reading. Days whose rows
    are all NULL get no total.
    """
    aggs = [exact_sum(value, scale).alias(out)]
    if with_count:
        aggs.append(F.count(value).alias("n_rows"))
    return precip.where(F.col(value).isNotNull()).groupBy("station", "obs_date").agg(*aggs)


def max_daily_total(precip: DataFrame, value: str = "prec", out: str = "max_daily_prec",
                    scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Largest daily total of each station."""
    daily = daily_totals(precip, value, "daily_total", scale, with_count=False)
    return daily.groupBy("station").agg(F.max("daily_total").alias(out))


def monthly_totals(precip: DataFrame, value: str = "prec", out: str = "monthly_prec",
                   scale: int = MEASUREMENT_SCALE, with_days: bool = False,
                   in_units: bool = False) -> DataFrame:
    """Exact total per station and calendar month over non-NULL values.

    One aggregation straight from the readings: summing daily totals first
    gives the same exact result with an extra shuffle. With ``in_units`` the
    total stays an exact count of 10^-scale units, so later means over
    stations remain exact (see :func:`mean_of_station_totals`).
    """
    total = exact_unit_sum(value, scale)
    aggs = [(total if in_units else units_to_value(total, scale)).alias(out)]
    if with_days:
        aggs.append(F.count_distinct("obs_date").alias("n_days"))
    return (precip.where(F.col(value).isNotNull())
            .groupBy("station", year().alias("year"), month().alias("month"))
            .agg(*aggs))


def mean_of_station_totals(totals: DataFrame, keys: list[str], value: str, out: str,
                           weight: str | None = None, with_count: str | None = None,
                           unit_scale: int | None = None) -> DataFrame:
    """Unweighted mean of per-station totals per key: stations without a total are left out.

    With ``weight``, each station's total enters ``weight`` times. With
    ``unit_scale``, totals are exact counts of 10^-unit_scale units and are
    summed exactly before the one division.
    """
    v = F.col(value)

    def as_value(total):
        return units_to_value(total, unit_scale) if unit_scale is not None else total.cast("double")

    if weight is None:
        mean = F.try_divide(as_value(F.sum(v)), F.count(v).cast("double"))
    else:
        w = F.col(weight)
        mean = F.try_divide(as_value(F.sum(v * w)), F.sum(w).cast("double"))
    aggs = [mean.alias(out)]
    if with_count:
        aggs.append(F.count(v).alias(with_count))
    return totals.groupBy(*keys).agg(*aggs)
