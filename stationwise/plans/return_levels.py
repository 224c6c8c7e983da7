"""Daily precipitation to expect once in so many years, for designing drains and dams."""

from __future__ import annotations

from math import log, log1p, pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.calendar import year
from stationwise.functions.exact import MEASUREMENT_SCALE, as_units
from stationwise.operators.aggregates import daily_totals

LEAST_YEARS = 10
HALVINGS = 60
STEEPEST = 60.0  # shape at which the distribution's skewness has practically reached its lower limit


def log_gamma(z: Column) -> Column:
    """Logarithm of the gamma function for z > 0, by Stirling's series at z + 8."""
    x = z + 8
    series = (x - 0.5) * F.log(x) - x + 0.5 * log(2 * pi) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5)))
    steps = F.lit(1.0)
    for i in range(8):
        steps = steps * (z + i)
    return series - F.log(steps)


def shape_of(skewness: Column) -> Column:
    """Shape of the extreme value distribution with the given L-skewness, found by halving an interval."""

    def skewness_at(k: Column) -> Column:
        # Near a shape of 0 this is a quotient of tiny numbers, so it is written with expm1.
        return 2 * F.expm1(-k * log(3)) / F.expm1(-k * log(2)) - 3

    def halve(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        middle = F.when(middle == 0, F.lit(1e-12)).otherwise(middle)
        less = skewness_at(middle) > skewness
        return F.struct(F.when(less, middle).otherwise(ends["low"]).alias("low"), F.when(less, ends["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(-1.0).alias("low"), F.lit(STEEPEST).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda ends: (ends["low"] + ends["high"]) / 2)


def precipitation_return_levels(precip: DataFrame, return_years: tuple[int, ...] = (10, 50, 100), least_years: int = LEAST_YEARS,
                                scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """The daily amount that a station exceeds in one of ``return_years`` years on average.

    The generalised extreme value distribution is fitted to each station's
    yearly maxima by L-moments, which a single cloudburst hardly moves. The
    moments are whole numbers up to a common factor, so it is known exactly when
    no distribution has them; ``level`` is NULL then. Stations with fewer than
    ``least_years`` maxima are left out.
    """
    maxima = (daily_totals(precip, scale=scale, with_count=False).groupBy("station", year().alias("year"))
              .agg(as_units(F.max("daily_prec"), scale).alias("x")))
    earlier = F.row_number().over(Window.partitionBy("station").orderBy("x", "year")).cast("long") - 1
    n = F.col("n_years")
    sums = (maxima.withColumn("i", earlier).groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_years"), F.sum("x").alias("s0"), F.sum(F.col("i") * F.col("x")).alias("s1"),
                 F.sum(F.col("i") * (F.col("i") - 1) * F.col("x")).alias("s2"))
            .where(n >= least_years))
    # The second and third L-moment, both times n (n - 1) (n - 2).
    spread = 2 * (n - 2) * F.col("s1") - (n - 1) * (n - 2) * F.col("s0")
    lean = 6 * F.col("s2") - 6 * (n - 2) * F.col("s1") + (n - 1) * (n - 2) * F.col("s0")
    fits = (F.col("spread") > 0) & (F.abs("lean") < F.col("spread"))
    shapes = (sums.withColumns({"spread": spread, "lean": lean})
              .withColumn("k", F.when(fits, shape_of(F.col("lean") / F.col("spread")))))
    k = F.when(F.abs("k") < 1e-7, 1e-7).otherwise(F.col("k"))
    mean, l2 = F.col("s0") / n, F.col("spread") / (n * (n - 1) * (n - 2))
    years = F.array(*[F.struct(F.lit(int(t)).alias("return_years"), F.lit(log(-log1p(-1 / t))).alias("y")) for t in return_years])
    above = F.expm1(k * F.col("t.y") - log_gamma(1 + k)) / F.expm1(-k * log(2))
    return (shapes.withColumn("t", F.explode(years))
            .select("station", "t.return_years", "n_years", ((mean + l2 * above) / 10 ** scale).alias("level")))
