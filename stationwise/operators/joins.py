"""Joins with the station register and region lists.

Dimension tables grow with the data (each new batch of readings brings its own
stations), so none is broadcast blindly: a dimension is broadcast only after a
bounded row check. Above the bound, a lookup join salts the fact rows with a
deterministic hash and replicates each dimension row once per salt, so a
station holding a third of all readings is spread over many tasks instead of
one. The salt is a hash of the row, never a random number, so a task re-run
after a lost executor produces exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.config import MAX_BROADCAST_ROWS, fits_broadcast


def station_coordinates(stations: DataFrame, on_conflict: str = "raise") -> DataFrame:
    """One (station, lat, lon) row per station id.

    Identical repeated rows collapse. Copies that disagree on the coordinates
    raise an error with ``on_conflict="raise"`` (a forecast must not guess),
    so a later join on station can never fan out.
    """
    agg = stations.groupBy("station").agg(
        F.min("lat").alias("lat"), F.max("lat").alias("__lat_hi"),
        F.min("lon").alias("lon"), F.max("lon").alias("__lon_hi"))
    if on_conflict == "raise":
        conflict = ~(F.col("lat").eqNullSafe(F.col("__lat_hi")) & F.col("lon").eqNullSafe(F.col("__lon_hi")))
        agg = agg.withColumn(
            "lat", F.when(conflict, F.raise_error(F.concat(
                F.lit("station register lists conflicting coordinates for "), F.col("station"))))
            .otherwise(F.col("lat")))
    elif on_conflict != "first":
        raise ValueError("on_conflict must be 'raise' or 'first'")
    return agg.select("station", "lat", "lon")


# Salts per key for lookup joins that cannot broadcast their dimension.
LOOKUP_SALTS = 64


def lookup_join(facts: DataFrame, dim: DataFrame, key: str = "station", how: str = "inner",
                salts: int = LOOKUP_SALTS, max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                bound: DataFrame | None = None) -> DataFrame:
    """Many-to-one join of fact rows to a dimension holding one row per ``key``.

    Broadcast when the dimension has a checked size; otherwise a salted shuffle
    join whose hot keys are split ``salts`` ways. ``bound`` is a table with at
    least as many rows as the dimension (such as the raw table it was
    de-duplicated from), checked instead of the dimension when that is cheaper.
    """
    if fits_broadcast(dim if bound is None else bound, max_broadcast_rows):
        return facts.join(F.broadcast(dim), key, how)
    salted_facts = facts.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]),
                                                     F.lit(salts)))
    salted_dim = dim.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return salted_facts.join(salted_dim, [key, "__salt"], how).drop("__salt")


def attach_coordinates(df: DataFrame, coords: DataFrame, strict: bool = True,
                       bound: DataFrame | None = None) -> DataFrame:
    """Add the station's ``lat`` and ``lon`` to every row.

    Strict mode keeps every row and raises when a station has no coordinates;
    otherwise rows of unknown stations are dropped (inner join). ``bound`` is
    passed on to :func:`lookup_join` (the station register the coordinates
    came from).
    """
    if not strict:
        return lookup_join(df, coords, "station", "inner", bound=bound)
    joined = lookup_join(df, coords.withColumn("__known", F.lit(True)), "station", "left", bound=bound)
    return joined.withColumn(
        "lat", F.when(F.col("__known").isNull(), F.raise_error(F.concat(
            F.lit("no station register row for station "), F.col("station"))))
        .otherwise(F.col("lat"))).drop("__known")


def region_members(region_stations: DataFrame, region_name: str | None = None) -> DataFrame:
    """Distinct (region_name, station) memberships, optionally for one region.

    Names and ids are matched exactly as stored: case, accents and spaces count.
    """
    members = region_stations
    if region_name is not None:
        members = members.where(F.col("region_name") == region_name)
    return members.select("region_name", "station").distinct()


def region_listing_counts(region_stations: DataFrame, region_name: str) -> DataFrame:
    """(station, n_listed) for one region: how many times each id is listed."""
    return (region_stations.where(F.col("region_name") == region_name)
            .groupBy("station").agg(F.count(F.lit(1)).alias("n_listed")))


def aggregate_members(readings: DataFrame, members: DataFrame, aggregate,
                      max_broadcast_rows: int = MAX_BROADCAST_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """``aggregate`` applied to the members' readings, keyed by station.

    A member list of checked size is broadcast and applied before aggregating,
    so non-members are dropped in the scan tasks. A larger list is applied after
    aggregating, so the join sees one row per station and period, never the raw
    readings of a hot station. ``bound`` is a table with at least as many rows
    as the member list, checked instead of it when cheaper.
    """
    ids = members.select("station").distinct()
    if fits_broadcast(ids if bound is None else bound, max_broadcast_rows):
        return aggregate(readings.join(F.broadcast(ids), "station", "left_semi"))
    return aggregate(readings).join(ids, "station", "left_semi")


def join_station_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join of two per-station tables on the station id."""
    return left.join(right, "station", "inner")
