"""Calendar columns derived from an observation date and time.

All of them are built-in expressions, so they stay inside whole-stage codegen.
Year ranges compare the date column itself, which Parquet can prune on, rather
than ``year(obs_date)``, which it cannot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year(col: str = "obs_date") -> Column:
    return F.year(col).cast("int")


def month(col: str = "obs_date") -> Column:
    return F.month(col).cast("int")


def day(col: str = "obs_date") -> Column:
    return F.dayofmonth(col).cast("int")


def year_month(col: str = "obs_date") -> Column:
    return F.date_format(col, "yyyy-MM")


def obs_hour(col: str = "obs_time") -> Column:
    """Hour of day from a ``HH:MM:SS`` text: the integer in its first two characters."""
    return F.substring(col, 1, 2).cast("int")


def hour_of_reading(readings: DataFrame) -> Column:
    """Hour of day of each reading: its ``obs_hour`` where the table has one, as text readers give, else from ``obs_time``."""
    return F.col("obs_hour") if "obs_hour" in readings.columns else obs_hour()


def add_calendar_columns(df: DataFrame, date_col: str = "obs_date",
                         time_col: str | None = "obs_time") -> DataFrame:
    """Add ``year``, ``month``, ``day``, ``year_month`` and, with a time column, ``obs_hour``."""
    cols = {
        "year": year(date_col),
        "month": month(date_col),
        "day": day(date_col),
        "year_month": year_month(date_col),
    }
    if time_col is not None:
        cols["obs_hour"] = obs_hour(time_col)
    return df.withColumns(cols)


def in_years(years: tuple[int, int] | None, col: str = "obs_date") -> Column:
    """Predicate keeping dates whose year lies in ``years`` (inclusive); all when None."""
    if years is None:
        return F.lit(True)
    first, last = years
    return (F.col(col) >= F.lit(_dt.date(first, 1, 1))) & (F.col(col) <= F.lit(_dt.date(last, 12, 31)))


def midnight_after(col: str, days: int) -> Column:
    """Midnight starting the day ``days`` after the date in ``col``, as a timestamp without zone."""
    return F.date_add(F.col(col), days).cast("timestamp_ntz")


def observed_at(date: str = "obs_date", time: str = "obs_time") -> Column:
    """The moment of an observation, from its date and ``HH:MM:SS`` text."""
    return F.concat_ws(" ", F.col(date).cast("string"), F.col(time)).cast("timestamp_ntz")
