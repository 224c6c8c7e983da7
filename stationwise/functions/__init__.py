"""Column expressions: calendar parts, exact decimal sums, distances and kernels."""

from stationwise.functions.calendar import (
    add_calendar_columns, day, in_years, midnight_after, month, obs_hour, year, year_month,
)
from stationwise.functions.exact import as_decimal, as_units, exact_mean, exact_sum, exact_unit_sum

__all__ = [
    "add_calendar_columns", "day", "in_years", "midnight_after", "month", "obs_hour", "year",
    "year_month", "as_decimal", "as_units", "exact_mean", "exact_sum", "exact_unit_sum",
    
]
