"""Exact sums and means of decimal measurements.

Readings are stored as doubles with a few decimals. Summing them as
doubles makes the result depend on the order of addition, which varies with
partitioning. Instead each value is turned into an integer count of small
units (thousandths of a degree or millimetre), summed exactly
as a long, and divided once at the end. The double returned is the correctly
rounded value of the exact decimal sum, identical to summing ``DECIMAL``
values and converting, but the aggregation runs on primitive longs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places that sums keep. Stations report one or two (12.3 degrees, 0.25 mm).
MEASUREMENT_SCALE = 3


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_units(col: str | Column, scale: int = MEASUREMENT_SCALE) -> Column:
    """The value as a whole number of units of 10^-scale (exact for values with ``scale`` decimals)."""
    return F.round(_c(col) * F.lit(10 ** scale)).cast("long")


def units_to_value(units: str | Column, scale: int = MEASUREMENT_SCALE) -> Column:
    """A count of 10^-scale units back as a double, correctly rounded."""
    return _c(units) / F.lit(float(10 ** scale))


def as_decimal(col: str | Column, scale: int = MEASUREMENT_SCALE) -> Column:
    return _c(col).cast(f"decimal(18,{scale})")


def exact_unit_sum(col: str | Column, scale: int = MEASUREMENT_SCALE) -> Column:
    """Exact sum of the non-NULL values in units of 10^-scale (a long; NULL when none)."""
    return F.sum(as_units(col, scale))


def exact_sum(col: str | Column, scale: int = MEASUREMENT_SCALE) -> Column:
    """Exact sum of the non-NULL values, returned as double (NULL when none)."""
    return units_to_value(exact_unit_sum(col, scale), scale)


def exact_mean(col: str | Column, scale: int = MEASUREMENT_SCALE) -> Column:
    """Mean of the non-NULL values: one exact sum divided once by their count."""
    return F.try_divide(exact_sum(col, scale), F.count(_c(col)).cast("double"))
