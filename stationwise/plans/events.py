"""Precipitation as it fell: rain or snow, and the events that its readings make up.

Both jobs follow a station through time. A station may hold a large share of
all readings, so each first looks at single days of a station; what reaches over
midnight is carried on in rows whose number the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.calendar import observed_at
from stationwise.functions.exact import MEASUREMENT_SCALE, exact_unit_sum, units_to_value
from stationwise.operators.filters import with_value


def rain_or_snow(precip: DataFrame, temps: DataFrame, snow_up_to: float = 1.0, within_hours: int = 3) -> DataFrame:
    """Each reading with precipitation, judged by the latest temperature at its station.

    The temperature must have been observed at the same moment or up to
    ``within_hours`` earlier. Of several at one moment, the last to land counts,
    then the highest. ``kind`` is ``snow`` up to ``snow_up_to`` degrees, else
    ``rain``, and ``unknown`` without a temperature.

    A temperature is listed under every day on which it can still decide, so the
    latest one is found within one day of a station.
    """
    within = F.expr(f"INTERVAL '{int(within_hours)}' HOUR")
    wet = precip.where(F.col("prec") > 0).select("station", "obs_date", observed_at().alias("at"), F.lit(True).alias("wet"), "obs_time", "prec")
    known = with_value(temps, "temp").select("station", "obs_date", observed_at().alias("at"), "ingested_at", "temp")
    days = F.explode(F.sequence("obs_date", (F.col("at") + within).cast("date")))
    known = known.withColumn("obs_date", days).withColumn("wet", F.lit(False))
    earlier = Window.partitionBy("station", "obs_date").orderBy("at", "wet", "ingested_at", "temp").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(~F.col("wet"), F.struct("at", "temp")), ignorenulls=True).over(earlier)
    judged = (wet.unionByName(known, allowMissingColumns=True).withColumn("latest", latest).where("wet")
              .withColumn("latest", F.when(F.col("latest.at") + within >= F.col("at"), F.col("latest"))))
    kind = F.when(F.col("latest").isNull(), "unknown").when(F.col("latest.temp") <= snow_up_to, "snow").otherwise("rain")
    return judged.select("station", "obs_date", "obs_time", "prec", F.col("latest.temp").alias("temp"),
                         F.col("latest.at").alias("temp_observed_at"), kind.alias("kind"))


def rain_events(precip: DataFrame, dry_hours: int = 6, scale: int = MEASUREMENT_SCALE) -> DataFrame:
    """Spells of precipitation per station, parted by at least ``dry_hours`` without any.

    Each day's readings are put together first. A day has few spells of its own,
    so joining them over midnight takes a small number of rows per station.
    """
    wet = precip.where(F.col("prec") > 0).select("station", "obs_date", observed_at().alias("at"), "prec")
    # Session windows that touch are joined, but readings a full dry spell apart belong to two events.
    almost = f"{int(dry_hours) * 3_600_000_000 - 1} microseconds"
    parts = (wet.groupBy("station", "obs_date", F.session_window("at", almost))
             .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), exact_unit_sum("prec", scale).alias("total"),
                  F.max("prec").alias("peak_prec"), F.count(F.lit(1)).alias("n_readings")))
    order = Window.partitionBy("station").orderBy("started_at")
    dry = F.col("started_at") - F.lag("ended_at").over(order)
    fresh = F.when(dry < F.expr(f"INTERVAL '{int(dry_hours)}' HOUR"), 0).otherwise(1)
    return (parts.withColumn("fresh", fresh).withColumn("event", F.sum("fresh").over(order)).groupBy("station", "event")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 units_to_value(F.sum("total"), scale).alias("total_prec"), F.max("peak_prec").alias("peak_prec"),
                 F.sum("n_readings").alias("n_readings"))
            .drop("event"))


RAIN_OR_SNOW_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS id, CAST(CAST(obs_date AS VARCHAR) || ' ' || obs_time AS TIMESTAMP) AS at
           FROM precipitation_readings WHERE prec > 0),
t AS (SELECT station, CAST(CAST(obs_date AS VARCHAR) || ' ' || obs_time AS TIMESTAMP) AS at, ingested_at, temp
      FROM temperature_readings WHERE temp IS NOT NULL),
r AS (SELECT p.station, p.obs_date, p.obs_time, p.prec, t.temp, t.at AS temp_observed_at,
             row_number() OVER (PARTITION BY p.id ORDER BY t.at DESC NULLS LAST, t.ingested_at DESC, t.temp DESC) AS n
      FROM p LEFT JOIN t ON p.station = t.station AND t.at <= p.at AND t.at >= p.at - INTERVAL 3 HOUR)
SELECT station, obs_date, obs_time, prec, temp, temp_observed_at,
       CASE WHEN temp IS NULL THEN 'unknown' WHEN temp <= 1.0 THEN 'snow' ELSE 'rain' END AS kind
FROM r WHERE n = 1
"""

RAIN_EVENTS_SQL = """
WITH p AS (SELECT station, prec, CAST(CAST(obs_date AS VARCHAR) || ' ' || obs_time AS TIMESTAMP) AS moment
           FROM precipitation_readings WHERE prec > 0),
g AS (SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY station ORDER BY moment) < INTERVAL 6 HOUR THEN 0 ELSE 1 END AS fresh FROM p),
e AS (SELECT *, sum(fresh) OVER (PARTITION BY station ORDER BY moment ROWS UNBOUNDED PRECEDING) AS event FROM g)
SELECT station, min(moment) AS started_at, max(moment) AS ended_at, CAST(sum(CAST(prec AS DECIMAL(18,1))) AS DOUBLE) AS total_prec,
       max(prec) AS peak_prec, count(*) AS n_readings
FROM e GROUP BY station, event
"""
