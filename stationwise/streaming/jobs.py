"""Streaming jobs over readings that land as Parquet files.

Each job reads a folder where landed reading files arrive (in landing order),
keeps its state in a checkpoint under ``state_dir`` and writes its results
under ``state_dir`` as well. ``start_*`` starts the query and returns the
``StreamingQuery``; by default it processes every file available and stops,
so a scheduler can run it repeatedly, and each run resumes from the
checkpoint without losing or double counting a row. ``read_*`` returns the
job's current result as a batch DataFrame.

State stays bounded: aggregations are keyed by small domains (year and
temperature value, month and station, station), closed days are evicted by a
watermark, de-duplication forgets rows once the landing clock has passed
them, and of each station's active periods only the open one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationwise import schemas
from stationwise.config import fits_broadcast
from stationwise.functions.calendar import in_years, midnight_after, month, year
from stationwise.functions.exact import MEASUREMENT_SCALE, exact_unit_sum, units_to_value
from stationwise.operators.joins import region_members
from stationwise.plans.quality import LATE_AFTER_DAYS
from stationwise.sources.sinks import list_names
from stationwise.streaming.changelog import batch_writer, compact, read_current

AVAILABLE_NOW = {"availableNow": True}


def read_landed(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream of readings from Parquet files arriving in ``source_dir``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _paths(state_dir: str) -> dict[str, str]:
    root = state_dir.rstrip("/")
    return {"checkpoint": f"{root}/checkpoint", "changes": f"{root}/changes", "late": f"{root}/late",
            "late_checkpoint": f"{root}/late_checkpoint", "rows": f"{root}/rows"}


def _start_changelog(agg: DataFrame, state_dir: str, name: str, trigger) -> StreamingQuery:
    p = _paths(state_dir)
    return (agg.writeStream.queryName(name).outputMode("update")
            .option("checkpointLocation", p["checkpoint"])
            .foreachBatch(batch_writer(p["changes"]))
            .trigger(**(trigger or AVAILABLE_NOW)).start())


# Yearly maximum temperature

def start_yearly_max_temperature(spark: SparkSession, source_dir: str, state_dir: str,
                                 years=(1950, 2014), files_per_batch: int = 1, trigger=None) -> StreamingQuery:
    """Keep, per year and temperature value, the count of readings and the smallest station.

    The year's maximum and the station reading it follow from that state, and a
    late reading from an old year still updates its year.
    """
    rows = read_landed(spark, source_dir, schemas.TEMPERATURE, files_per_batch)
    agg = (rows.where(in_years(years) & F.col("temp").isNotNull())
           .groupBy(year().alias("year"), "temp")
           .agg(F.count(F.lit(1)).alias("n"), F.min("station").alias("station")))
    return _start_changelog(agg, state_dir, "yearly_max_temperature", trigger)


def read_yearly_max_temperature(spark: SparkSession, state_dir: str) -> DataFrame:
    cur = read_current(spark, _paths(state_dir)["changes"], ["year", "temp"],
                       "year int, temp double, n bigint, station string")
    top = cur.groupBy(F.col("year").alias("top_year")).agg(F.max("temp").alias("max_temp"))
    return (cur.join(top, (F.col("year") == F.col("top_year")) & (F.col("temp") == F.col("max_temp")))
            .select("year", "max_temp", F.col("n").alias("n_at_max"), "station"))


# Monthly warm readings and stations

def start_monthly_warm_counts(spark: SparkSession, source_dir: str, state_dir: str, threshold: float = 10.0,
                              years=(1950, 2014), files_per_batch: int = 1, trigger=None) -> StreamingQuery:
    """Keep warm-reading counts per month and station; months sum them and count the stations."""
    rows = read_landed(spark, source_dir, schemas.TEMPERATURE, files_per_batch)
    agg = (rows.where(in_years(years) & (F.col("temp") > threshold))
           .groupBy(year().alias("year"), month().alias("month"), "station")
           .agg(F.count(F.lit(1)).alias("n")))
    return _start_changelog(agg, state_dir, "monthly_warm_counts", trigger)


def read_monthly_warm_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    cur = read_current(spark, _paths(state_dir)["changes"], ["year", "month", "station"],
                       "year int, month int, station string, n bigint")
    return (cur.groupBy("year", "month")
            .agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_stations")))


# Regional monthly precipitation

def start_regional_monthly_precipitation(spark: SparkSession, source_dir: str, state_dir: str,
                                         region_stations: DataFrame, region_name: str = "Ådalsrike",
                                         years=(1993, 2016), files_per_batch: int = 1,
                                         trigger=None) -> StreamingQuery:
    """Keep each member station's exact monthly total; the region mean follows from them."""
    rows = read_landed(spark, source_dir, schemas.PRECIPITATION, files_per_batch)
    members = region_members(region_stations, region_name).select("station")
    if fits_broadcast(members):
        members = F.broadcast(members)
    agg = (rows.where(in_years(years) & F.col("prec").isNotNull())
           .join(members, "station", "left_semi")
           .groupBy("station", year().alias("year"), month().alias("month"))
           .agg(exact_unit_sum("prec", MEASUREMENT_SCALE).alias("total")))
    return _start_changelog(agg, state_dir, "regional_monthly_precipitation", trigger)


def read_regional_monthly_precipitation(spark: SparkSession, state_dir: str) -> DataFrame:
    cur = read_current(spark, _paths(state_dir)["changes"], ["station", "year", "month"],
                       "station string, year int, month int, total bigint")
    return (cur.groupBy("year", "month")
            .agg(F.try_divide(units_to_value(F.sum("total"), MEASUREMENT_SCALE),
                              F.count(F.lit(1)).cast("double")).alias("avg_prec")))


# Latest reading per station

def start_station_latest_reading(spark: SparkSession, source_dir: str, state_dir: str,
                                 files_per_batch: int = 1, trigger=None) -> StreamingQuery:
    """Keep each station's newest observation; a late row with an older observation never wins."""
    rows = read_landed(spark, source_dir, schemas.TEMPERATURE, files_per_batch)
    agg = (rows.where(F.col("temp").isNotNull()).groupBy("station")
           .agg(F.max(F.struct("obs_date", "obs_time", "ingested_at", "temp")).alias("latest")))
    return _start_changelog(agg, state_dir, "station_latest_reading", trigger)


def read_station_latest_reading(spark: SparkSession, state_dir: str) -> DataFrame:
    cur = read_current(spark, _paths(state_dir)["changes"], ["station"],
                       "station string, latest struct<obs_date: date, obs_time: string, "
                       "ingested_at: timestamp_ntz, temp: double>")
    return cur.select("station", "latest.obs_date", "latest.obs_time", "latest.temp", "latest.ingested_at")


# Daily precipitation totals with late rows diverted

def start_daily_precipitation_totals(spark: SparkSession, source_dir: str, state_dir: str,
                                     late_after_days: int = LATE_AFTER_DAYS, files_per_batch: int = 1,
                                     trigger=None) -> list[StreamingQuery]:
    """Daily totals of on-time rows, each day emitted once when it closes; rows landing at
    or after midnight starting the eighth day after their observation day are late and
    go, unchanged, to a side table.

    Lateness is decided per row from its own timestamps, so it does not depend
    on how the stream is split into batches. Days are kept in the aggregation's
    checkpointed state until the watermark passes their deadline, then written
    once to the closed-days table (an exactly-once file sink) and dropped from
    state. The watermark runs on ``emit_at = least(deadline, landing day + 8
    days)``, whose maximum never runs ahead of the landing clock, so no on-time
    row can fall behind it. Returns the totals query and the late-rows query.
    """
    p = _paths(state_dir)
    rows = read_landed(spark, source_dir, schemas.PRECIPITATION, files_per_batch)
    deadline = midnight_after("obs_date", late_after_days)
    late = F.col("ingested_at") >= deadline
    late_q = (rows.where(late).writeStream.queryName("late_precipitation").format("parquet")
              .option("path", p["late"]).option("checkpointLocation", p["late_checkpoint"])
              .outputMode("append").trigger(**(trigger or AVAILABLE_NOW)).start())
    # Watermarks run on zoned timestamps; the conversion keeps the order of landing times.
    emit_at = F.least(deadline, F.date_add(F.to_date("ingested_at"), late_after_days).cast("timestamp_ntz"))
    on_time = (rows.where(~late & F.col("prec").isNotNull())
               .withColumn("emit_at", emit_at.cast("timestamp"))
               .withWatermark("emit_at", f"{late_after_days} days"))
    agg = (on_time.groupBy("station", "obs_date", "emit_at")
           .agg(exact_unit_sum("prec", MEASUREMENT_SCALE).alias("total"), F.count(F.lit(1)).alias("n_rows")))
    totals_q = (agg.writeStream.queryName("daily_precipitation_totals").format("parquet")
                .option("path", p["rows"]).option("checkpointLocation", p["checkpoint"])
                .outputMode("append").trigger(**(trigger or AVAILABLE_NOW)).start())
    return [totals_q, late_q]


def read_closed_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """Totals of the days already closed and emitted by the stream."""
    schema = "station string, obs_date date, emit_at timestamp, total bigint, n_rows bigint"
    path = _paths(state_dir)["rows"]
    if not list_names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_open_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """Totals of the days still open, read from the aggregation's checkpointed state."""
    checkpoint = _paths(state_dir)["checkpoint"]
    if not list_names(spark, f"{checkpoint}/commits"):
        return spark.createDataFrame(
            [], "station string, obs_date date, emit_at timestamp, total bigint, n_rows bigint")
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.station", "key.obs_date", "key.emit_at", F.col("value.sum").alias("total"),
                        F.col("value.count").alias("n_rows"))


def read_daily_precipitation_totals(spark: SparkSession, state_dir: str, closed_only: bool = False) -> DataFrame:
    """Current daily totals: closed days, plus (unless ``closed_only``) the days still open.

    A day emitted as closed while the state was being read may still show in
    the state; the closed total is final, so that open copy is dropped.
    """
    parts = read_closed_days(spark, state_dir)
    if not closed_only:
        keys = ["station", "obs_date", "emit_at"]
        parts = parts.unionByName(read_open_days(spark, state_dir).join(parts.select(*keys), keys, "left_anti"))
    return (parts.groupBy("station", "obs_date")
            .agg(units_to_value(F.sum("total"), MEASUREMENT_SCALE).alias("daily_prec"),
                 F.sum("n_rows").alias("n_rows")))


def read_late_precipitation(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PRECIPITATION).parquet(_paths(state_dir)["late"])


# De-duplicated precipitation rows

def start_distinct_precipitation(spark: SparkSession, source_dir: str, state_dir: str,
                                 disorder: str = "1 day", files_per_batch: int = 1,
                                 trigger=None) -> StreamingQuery:
    """Emit each distinct row the first time it is seen; exact repeats are dropped.

    Repeats share their landing time, so remembering rows for ``disorder``
    behind the newest landing time is enough; older state is forgotten.
    """
    p = _paths(state_dir)
    rows = read_landed(spark, source_dir, schemas.PRECIPITATION, files_per_batch)
    # The watermark runs on a zoned copy of the landing time, which keeps its order.
    distinct = (rows.withColumn("__landed", F.col("ingested_at").cast("timestamp"))
                .withWatermark("__landed", disorder)
                .dropDuplicates(["station", "obs_date", "obs_time", "prec", "quality", "ingested_at", "__landed"])
                .drop("__landed"))
    return (distinct.writeStream.queryName("distinct_precipitation").format("parquet")
            .option("path", p["rows"]).option("checkpointLocation", p["checkpoint"])
            .outputMode("append").trigger(**(trigger or AVAILABLE_NOW)).start())


def read_distinct_precipitation(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PRECIPITATION).parquet(_paths(state_dir)["rows"])


# Stations that fell silent

_CALENDAR_CYCLE_MICROS = 146_097 * 24 * 3600 * 1_000_000  # 400 years


def _instant(column: str) -> F.Column:
    """A landing time for watermarks, which need zoned times and start in 1970.

    Times are read as UTC, so their distances don't depend on the session's time
    zone, and moved by 400 years, so rows from before 1970 don't count as late.
    """
    utc = F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp")
    return F.timestamp_micros(F.unix_micros(utc) + F.lit(_CALENDAR_CYCLE_MICROS))


def start_silent_stations(spark: SparkSession, temperature_dir: str, precipitation_dir: str, state_dir: str,
                          silent_after_days: int = 7, late_after_days: int = LATE_AFTER_DAYS,
                          disorder: str = "1 millisecond", files_per_batch: int = 1, trigger=None) -> StreamingQuery:
    """Report a station once nothing current has landed from it for ``silent_after_days``.

    A reading of either kind is a sign of life if it lands before midnight
    starting the eighth day after its observation day, whether or not it has a
    value. Signs of life no further apart than the allowed silence make one
    active period: a session window on landing time. A period closes, and is
    written once, when the landing clock has passed its end, so no later row of
    the station is needed. State holds each station's open period alone.

    Each input has a clock of its own and the slower one counts, as signs of
    life may still be on their way there. ``disorder`` is how far a file may
    reach back behind earlier files of its input. Old data, rows without a
    station or observation date included, move the clocks and nothing else.
    """
    def landed(source_dir, schema):
        return (read_landed(spark, source_dir, schema, files_per_batch)
                .select("station", "ingested_at", _instant("ingested_at").alias("landed"),
                        F.coalesce(F.col("station").isNotNull()
                                   & (F.col("ingested_at") < midnight_after("obs_date", late_after_days)),
                                   F.lit(False)).alias("current"))
                .withWatermark("landed", disorder))

    rows = landed(temperature_dir, schemas.TEMPERATURE).union(landed(precipitation_dir, schemas.PRECIPITATION))
    # Hours, as a day of a session window has 23 or 25 of them when clocks change.
    periods = (rows.groupBy(F.session_window("landed", f"{24 * silent_after_days} hours"), "station", "current")
               .agg(F.min("ingested_at").alias("first_heard_at"), F.max("ingested_at").alias("last_heard_at"))
               .select("station", "current", "first_heard_at", "last_heard_at",
                       F.col("session_window.end").alias("silent_at")))
    p = _paths(state_dir)
    # A busy station's rows become one period per task before they are shuffled.
    merge_early = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(merge_early)
    spark.conf.set(merge_early, "true")
    try:
        return (periods.writeStream.queryName("silent_stations").format("parquet")
                .option("path", p["rows"]).option("checkpointLocation", p["checkpoint"])
                .outputMode("append").trigger(**(trigger or AVAILABLE_NOW)).start())
    finally:
        spark.conf.set(merge_early, before)


def _active_periods(spark: SparkSession, state_dir: str) -> DataFrame:
    """Closed and open active periods; one that closes during the read counts as closed."""
    p = _paths(state_dir)
    schema = ("station string, current boolean, first_heard_at timestamp_ntz, last_heard_at timestamp_ntz, "
              "silent_at timestamp")
    none = spark.createDataFrame([], schema)
    still_open = none
    if list_names(spark, f"{p['checkpoint']}/commits"):
        state = spark.read.format("statestore").load(p["checkpoint"])
        still_open = state.select("key.station", "key.current", F.col("value.min").alias("first_heard_at"),
                                  F.col("value.max").alias("last_heard_at"),
                                  F.col("value.session_window.end").alias("silent_at"))
    closed = spark.read.schema(schema).parquet(p["rows"]) if list_names(spark, p["rows"]) else none
    same = (still_open["station"].eqNullSafe(closed["station"]) & (still_open["current"] == closed["current"])
            & (still_open["first_heard_at"] == closed["first_heard_at"]))
    return closed.unionByName(still_open.join(closed, same, "left_anti"))


def read_silent_stations(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every silence so far: since when, and when the station was heard again (null: not yet)."""
    periods = _active_periods(spark, state_dir)
    clock = periods.agg(F.max(_instant("last_heard_at"))).scalar()
    following = Window.partitionBy("station").orderBy("first_heard_at")
    return (periods.where("current")
            .withColumn("back_at", F.lead("first_heard_at").over(following))
            .where(F.col("back_at").isNotNull() | (F.col("silent_at") < clock))
            .select("station", "last_heard_at", "back_at"))


# Changelog keys and schemas of the update-mode jobs, for reading and compaction.
CHANGELOGS = {
    "yearly_max_temperature": (["year", "temp"], "year int, temp double, n bigint, station string"),
    "monthly_warm_counts": (["year", "month", "station"], "year int, month int, station string, n bigint"),
    "regional_monthly_precipitation": (["station", "year", "month"],
                                       "station string, year int, month int, total bigint"),
    "station_latest_reading": (["station"], "station string, latest struct<obs_date: date, obs_time: string, "
                                            "ingested_at: timestamp_ntz, temp: double>"),
}


def compact_changelog(spark: SparkSession, state_dir: str, job: str) -> int | None:
    """Snapshot the current result of an update-mode job (a key of ``CHANGELOGS``) so later
    reads start from it; returns the last batch id covered."""
    keys, schema = CHANGELOGS[job]
    return compact(spark, _paths(state_dir)["changes"], keys, schema)


def run_to_end(queries) -> None:
    """Wait for queries started with the default trigger to process all available files."""
    for q in (queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
