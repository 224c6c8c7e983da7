"""Row filters: year ranges, thresholds, bands and history cut-offs.

Each filter is a plain predicate on a stored column, so Catalyst pushes it into
the Parquet scan where the column allows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.functions.calendar import in_years


def filter_years(df: DataFrame, years: tuple[int, int] | None, col: str = "obs_date") -> DataFrame:
    """Keep rows whose date lies in the inclusive year range; all rows when ``years`` is None."""
    return df if years is None else df.where(in_years(years, col))


def filter_threshold(df: DataFrame, col: str, threshold: float, inclusive: bool = False) -> DataFrame:
    """Keep rows above ``threshold`` (``>=`` when inclusive). NULL never passes."""
    c = F.col(col)
    return df.where(c >= threshold if inclusive else c > threshold)


def filter_band(df: DataFrame, col: str, low: float, high: float, inclusive: bool = True) -> DataFrame:
    """Keep rows whose value lies in the band, bounds included unless ``inclusive`` is False."""
    c = F.col(col)
    return df.where(c.between(low, high) if inclusive else (c > low) & (c < high))


def history_before(df: DataFrame, cutoff, col: str = "obs_date") -> DataFrame:
    """Keep rows dated strictly before ``cutoff`` (a date, ISO text or column name)."""
    if isinstance(cutoff, str) and len(cutoff) == 10 and cutoff[4] == "-":
        cutoff = _dt.date.fromisoformat(cutoff)
    bound = F.lit(cutoff) if isinstance(cutoff, _dt.date) else F.col(cutoff)
    return df.where(F.col(col) < bound)


def with_value(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose measurement is missing."""
    return df.where(F.col(col).isNotNull())
