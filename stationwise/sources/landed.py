"""Parsing landed text lines into typed rows, with a reason for every rejected line.

Each landed line is headerless ``;``-separated text with no quoting. Before
splitting, one leading byte-order mark and one trailing carriage return are
dropped. Fields are addressed by position (numbered from 1 below); fields after
the last one a file uses are ignored. Validation is a set of column
predicates, so a batch of any size is checked in one pass with no Python.

Rules, tested in this order (the first failure is the line's reason):

* ``empty``: nothing left of the line, or (region lists) an empty field 1;
* ``too_few_fields``: fewer than 4 fields (readings), 5 (stations) or 1 (regions);
* ``bad_date``: readings field 2 is not ``YYYY-MM-DD`` naming a real calendar day;
* ``bad_hour``: temperature field 3 does not start with an hour 00-23;
* ``bad_number``: readings field 4, or stations field 4 or 5, ignoring
  surrounding spaces, is not a plain decimal (optional sign, digits, optional
  point followed by digits), so ``12,5``, ``abc``, ``NaN`` and an empty field fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Landed file names and the kind of line each carries.
SOURCE_FILES = {
    "temperature-readings.csv": "temperature",
    "precipitation-readings.csv": "precipitation",
    "stations.csv": "stations",
    "stations-region.csv": "regions",
}
KIND_FILES = {kind: name for name, kind in SOURCE_FILES.items()}

# Anchored with \z, the true end of text: Java's $ would also match before a final line break.
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_HOUR = r"^([01][0-9]|2[0-3])"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _strip_bom(c: Column) -> Column:
    return F.when(c.startswith("\ufeff"), c.substr(F.lit(2), F.length(c))).otherwise(c)


def _strip_cr(c: Column) -> Column:
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def clean_line(col: str = "line") -> Column:
    """The line without one leading U+FEFF and one trailing carriage return."""
    return _strip_cr(_strip_bom(F.col(col)))


def _field(i: int) -> Column:
    """Field ``i`` (1-based) of the split line, NULL when absent."""
    return F.get(F.col("__fields"), i - 1)


def _is_number(c: Column) -> Column:
    return F.coalesce(F.trim(c).rlike(_NUMBER), F.lit(False))


def _is_date(c: Column) -> Column:
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.coalesce(c.rlike(_DATE) & parsed.isNotNull(), F.lit(False))


def _reason(kind: str) -> Column:
    text, n = F.col("__text"), F.size(F.col("__fields"))
    checks: list[tuple[Column, str]] = [(F.length(text) == 0, "empty")]
    if kind in ("temperature", "precipitation"):
        checks += [(n < 4, "too_few_fields"), (~_is_date(_field(2)), "bad_date")]
        if kind == "temperature":
            checks.append((~F.coalesce(_field(3).rlike(_HOUR), F.lit(False)), "bad_hour"))
        checks.append((~_is_number(_field(4)), "bad_number"))
    elif kind == "stations":
        checks += [(n < 5, "too_few_fields"), (~(_is_number(_field(4)) & _is_number(_field(5))), "bad_number")]
    elif kind == "regions":
        checks = [((F.length(text) == 0) | (F.length(_field(1)) == 0), "empty"), (n < 1, "too_few_fields")]
    else:
        raise ValueError(f"unknown line kind {kind!r}")
    reason = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def classify_lines(raw: DataFrame) -> DataFrame:
    """Every landed line with its cleaned fields and the reason it fails (NULL when valid).

    Lines of a file name outside the four known ones get the reason ``unknown_file``.
    """
    df = raw.withColumn("__text", clean_line("line"))
    df = df.withColumn("__fields", F.split(F.col("__text"), ";", -1))
    reason = F.lit("unknown_file")
    for name, kind in SOURCE_FILES.items():
        reason = F.when(F.col("source_file") == name, _reason(kind)).otherwise(reason)
    return df.withColumn("reason", reason)


def _strict(df: DataFrame) -> DataFrame:
    fail = F.raise_error(F.concat(F.lit("malformed line "), F.col("line_id").cast("string"),
                                  F.lit(" ("), F.col("reason"), F.lit(")")))
    # A filter, not a projected column, so no later column pruning can skip the check.
    return df.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(fail))


def parse_lines(raw: DataFrame, kind: str, strict: bool = False, classified: bool = False) -> DataFrame:
    """Typed rows of one kind of landed line: ``temperature``, ``precipitation``, ``stations`` or ``regions``.

    Invalid lines give no row; with ``strict`` the first invalid line raises
    instead. Pass an already classified DataFrame with ``classified=True``.
    """
    df = raw if classified else classify_lines(raw)
    df = df.where(F.col("source_file") == KIND_FILES[kind])
    df = _strict(df) if strict else df.where(F.col("reason").isNull())
    f = _field

    def date(i):
        return F.try_to_date(f(i), "yyyy-MM-dd").alias("obs_date")

    def number(i, name):
        return F.trim(f(i)).try_cast("double").alias(name)

    if kind == "temperature":
        return df.select("line_id", f(1).alias("station"), date(2),
                         F.substring(f(3), 1, 2).try_cast("int").alias("obs_hour"), number(4, "temp"))
    if kind == "precipitation":
        return df.select("line_id", f(1).alias("station"), date(2), number(4, "prec"))
    if kind == "stations":
        return df.select("line_id", f(1).alias("station"), number(4, "lat"), number(5, "lon"))
    return df.select("line_id", f(1).alias("station"), f(2).alias("region_name"))


def parse_rows(raw: DataFrame, kind: str, schema: StructType) -> DataFrame:
    """The valid lines of one kind as rows of the stored table with ``schema``, whose columns come in the order of the fields.

    Readings have five fields; when they landed is unknown (NULL). A field
    that is absent or not of its column's type is NULL too.
    """
    lines = classify_lines(raw).where((F.col("source_file") == KIND_FILES[kind]) & F.col("reason").isNull())
    fields = 5 if kind in ("temperature", "precipitation") else len(schema)
    return lines.select(*[
        (F.lit(None).cast(c.dataType) if i > fields else _field(i) if c.dataType == StringType()
         else F.trim(_field(i)).try_cast(c.dataType)).alias(c.name) for i, c in enumerate(schema, 1)])


def quarantine(raw: DataFrame, classified: bool = False) -> DataFrame:
    """Every line that fails its file's format, with the first failing rule and the line as stored."""
    df = raw if classified else classify_lines(raw)
    return df.where(F.col("reason").isNotNull()).select("line_id", "source_file", "reason", "line")


# The same result in plain SQL: the same rules over the raw_lines table.
CLASSIFIED_LINES_SQL = r"""
WITH b AS (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS b0
           FROM raw_lines),
c AS (SELECT *, string_split(text, ';') AS f, len(string_split(text, ';')) AS n
      FROM (SELECT *, CASE WHEN ends_with(b0, chr(13)) THEN substr(b0, 1, length(b0) - 1) ELSE b0 END AS text
            FROM b)),
r AS (SELECT *, CASE
  WHEN source_file IN ('temperature-readings.csv', 'precipitation-readings.csv') THEN CASE
    WHEN length(text) = 0 THEN 'empty'
    WHEN n < 4 THEN 'too_few_fields'
    WHEN NOT coalesce(regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
    WHEN source_file = 'temperature-readings.csv'
         AND NOT coalesce(regexp_matches(f[3], '^([01][0-9]|2[0-3])'), false) THEN 'bad_hour'
    WHEN NOT coalesce(regexp_full_match(trim(f[4]), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_number'
    END
  WHEN source_file = 'stations.csv' THEN CASE
    WHEN length(text) = 0 THEN 'empty'
    WHEN n < 5 THEN 'too_few_fields'
    WHEN NOT (coalesce(regexp_full_match(trim(f[4]), '[+-]?[0-9]+(\.[0-9]+)?'), false)
              AND coalesce(regexp_full_match(trim(f[5]), '[+-]?[0-9]+(\.[0-9]+)?'), false)) THEN 'bad_number'
    END
  WHEN source_file = 'stations-region.csv' THEN CASE WHEN length(text) = 0 OR length(f[1]) = 0 THEN 'empty' END
  ELSE 'unknown_file' END AS reason
  FROM c)"""

PARSE_TEMPERATURE_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, f[1] AS station, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS obs_date,
       CAST(substr(f[3], 1, 2) AS INTEGER) AS obs_hour, CAST(trim(f[4]) AS DOUBLE) AS temp
FROM r WHERE source_file = 'temperature-readings.csv' AND reason IS NULL
"""

PARSE_PRECIPITATION_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, f[1] AS station, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS obs_date,
       CAST(trim(f[4]) AS DOUBLE) AS prec
FROM r WHERE source_file = 'precipitation-readings.csv' AND reason IS NULL
"""

PARSE_STATION_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, f[1] AS station, CAST(trim(f[4]) AS DOUBLE) AS lat, CAST(trim(f[5]) AS DOUBLE) AS lon
FROM r WHERE source_file = 'stations.csv' AND reason IS NULL
"""

PARSE_REGION_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, f[1] AS station, f[2] AS region_name
FROM r WHERE source_file = 'stations-region.csv' AND reason IS NULL
"""

QUARANTINE_MALFORMED_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, source_file, reason, line FROM r WHERE reason IS NOT NULL
"""
