"""Global orderings of report rows.

A global sort is a range-partitioned shuffle; reports sort only their final,
aggregated rows, never raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_measure(df: DataFrame, col: str, tie_break: list[str] | None = None) -> DataFrame:
    """Largest ``col`` first; ties ordered by ``tie_break`` so the order is reproducible."""
    return df.orderBy(F.desc(col), *(tie_break or []))


def sort_by_station_and_value(df: DataFrame, col: str, tie_break: list[str] | None = None) -> DataFrame:
    """Station text descending, then ``col`` descending: the order of the (station, value) pairs."""
    return df.orderBy(F.desc("station"), F.desc(col), *(tie_break or []))
