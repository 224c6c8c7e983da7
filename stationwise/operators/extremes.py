"""The rows at a group's extreme value.

All rows at an extreme are found by reducing the readings to one value per group
with a partial hash aggregation and joining that small table back to them. The join
side has one row per group. It is broadcast when the caller proves a bound on
the number of groups (a year range of N years has at most N); otherwise
adaptive execution measures it and picks a broadcast or a shuffle join. No
group's rows are ever gathered into one task, so a hot year or station does
not overload it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.config import MAX_BROADCAST_ROWS


def _extreme(col: str, which: str):
    if which == "max":
        return F.max(col)
    if which == "min":
        return F.min(col)
    raise ValueError(f"which must be 'max' or 'min', not {which!r}")


def rows_at_extreme(df: DataFrame, keys: list[str], col: str, which: str = "max",
                    max_groups: int | None = None) -> DataFrame:
    """Every row whose ``col`` equals its group's extreme; ties and repeats each give a row.

    ``max_groups`` is a proven upper bound on the number of groups, if known.
    """
    renamed = [f"__key{i}" for i in range(len(keys))]
    best = (df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)])
              .agg(_extreme(col, which).alias("__extreme")))
    if max_groups is not None and max_groups <= MAX_BROADCAST_ROWS:
        best = F.broadcast(best)
    cond = [F.col(k) == F.col(r) for k, r in zip(keys, renamed)] + [F.col(col) == F.col("__extreme")]
    return df.join(best, cond, "left_semi")


def extremes_with_tie(df: DataFrame, keys: list[str], col: str, tie_col: str = "station") -> DataFrame:
    """Per group ``max_<col>`` and ``min_<col>``, each with the smallest ``tie_col`` that reached it.

    The rows are read once: they shrink to a highest and a lowest value per
    group and ``tie_col``, which holds all that the answer needs. Text is
    compared in binary (code point) order, as Spark orders strings.
    """
    each = df.groupBy(*keys, tie_col).agg(F.max(col).alias("__max"), F.min(col).alias("__min"))
    best = each.groupBy(*keys).agg(F.min(F.struct((-F.col("__max")).alias("__negated"), F.col(tie_col).alias("tie"))).alias("__high"),
                                   F.min(F.struct("__min", F.col(tie_col).alias("tie"))).alias("__low"))
    # Subtracting from zero keeps a highest value of 0.0 from turning into -0.0.
    return best.select(*keys, (F.lit(0.0) - F.col("__high.__negated")).alias(f"max_{col}"), F.col("__high.tie").alias(f"max_{tie_col}"),
                       F.col("__low.__min").alias(f"min_{col}"), F.col("__low.tie").alias(f"min_{tie_col}"))
