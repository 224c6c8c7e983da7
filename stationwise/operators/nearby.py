"""Pairs of places within a distance of each other, without comparing all places."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.geo import EARTH_RADIUS_KM, haversine_km


def _cell(km: float) -> list[Column]:
    """Cube with edges of ``km`` that holds a point of the globe, numbered along its three axes."""
    phi, lmb = F.radians("lat"), F.radians("lon")
    axes = F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)
    # A hair wider than asked for, so that rounding can't part a pair at exactly that distance.
    return [F.floor(axis * (EARTH_RADIUS_KM / km * (1 - 1e-9))) for axis in axes]


def _around() -> Column:
    """The steps from a cube to itself and to the 26 around it."""
    return F.array(*[F.struct(*[F.lit(d).alias(a) for d, a in zip(offsets, "xyz")]) for offsets in product((-1, 0, 1), repeat=3)])


def blocks_within(places: DataFrame, km: float, key: str, rows: int = 2000) -> tuple[DataFrame, DataFrame]:
    """``places`` dealt twice to pairs of blocks, such that every two rows at most ``km`` apart meet in one of them.

    A block holds about ``rows`` rows of a cube at most. Both results have the columns of ``places`` and
    ``pair``, which names the pair of blocks: the first has its left block, the second its right one. Pairs
    within ``km`` and others are still to be told apart.
    """
    cube = Window.partitionBy("x", "y", "z")
    placed = (places.select("*", *[c.alias(a) for c, a in zip(_cell(km), "xyz")])
              .withColumn("part", F.pmod(F.xxhash64(key), F.ceil(F.count(F.lit(1)).over(cube) / rows))))
    block = ["x", "y", "z", "part"]
    blocks = placed.select(*block).distinct()
    to = (blocks.withColumn("to", F.explode(_around()))
          .select(F.struct(*block).alias("left"), *[(F.col(a) + F.col(f"to.{a}")).alias(a) for a in "xyz"]))
    pairs = to.join(blocks, ["x", "y", "z"]).select("left", F.struct(*block).alias("right"))
    pairs = pairs.withColumn("pair", F.concat_ws(" ", *[F.col(f"{side}.{c}") for side in ("left", "right") for c in block]))
    placed = placed.withColumn("block", F.struct(*block)).drop(*block)
    left, right = [placed.join(pairs.select(F.col(side).alias("block"), "pair"), "block").drop("block") for side in ("left", "right")]
    return left, right.toDF(*right.columns)  # renamed, so that Spark can tell the sides apart


def near_readings(asked: DataFrame, readings: DataFrame, day: str, km: float) -> DataFrame:
    """Every row of ``asked`` with those of ``readings`` on the same ``day`` from its own station or one at most ``km`` away.

    Both have ``station``, ``lat`` and ``lon``. Rows meet by day and cube, so what is compared grows with the
    readings of a day nearby, not with all stations that ever were. The result has the structs ``asked`` and
    ``reading`` and their ``distance_km``; a station without a place is near itself alone.
    """
    # In place of a cube, stations without a place have one of their own.
    nowhere = [F.xxhash64("station"), F.lit(0).cast("long"), F.lit(1 << 40)]
    cell = [F.coalesce(c, n).alias(a) for c, n, a in zip(_cell(km), nowhere, "xyz")]
    here = F.array(F.struct(*[F.lit(0).alias(a) for a in "xyz"]))
    left = (asked.select(F.struct("*").alias("asked"), F.col(day).alias("day"), *cell,
                         F.explode(F.when(F.col("lat").isNull() | F.col("lon").isNull(), here).otherwise(_around())).alias("to"))
            .select("asked", "day", *[(F.col(a) + F.col(f"to.{a}")).alias(a) for a in "xyz"]))
    right = readings.select(F.struct("*").alias("reading"), F.col(day).alias("day"), *cell)
    same = F.col("asked.station") == F.col("reading.station")
    apart = haversine_km("asked.lat", "asked.lon", "reading.lat", "reading.lon")
    return (left.join(right, ["day", "x", "y", "z"])
            .select("asked", "reading", F.when(same, 0.0).otherwise(apart).alias("distance_km")).where(F.col("distance_km") <= km))


def pairs_within(left: DataFrame, right: DataFrame, km: float) -> DataFrame:
    """Every pair of rows at most ``km`` apart, as structs ``left`` and ``right`` with their ``distance_km``.

    Both sides have ``lat`` and ``lon`` in degrees. Points so near to each other
    lie in the same cube of that size or in neighbouring ones, so only those
    meet, also across the date line and at the poles.
    """
    spread = (left.select(F.struct("*").alias("left"), *[c.alias(f"c{a}") for c, a in zip(_cell(km), "xyz")], F.explode(_around()).alias("to"))
              .select("left", *[(F.col(f"c{a}") + F.col(f"to.{a}")).alias(a) for a in "xyz"]))
    placed = right.select(F.struct("*").alias("right"), *[c.alias(a) for c, a in zip(_cell(km), "xyz")])
    return (spread.join(placed, ["x", "y", "z"])
            .select("left", "right", haversine_km("left.lat", "left.lon", "right.lat", "right.lon").alias("distance_km"))
            .where(F.col("distance_km") <= km))
