"""A text quality score: kernel ridge regression on document statistics, calibrated to a probability."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.common import fold, read_table, staged, texts

WINDOW = 1024
STRETCH = 1 << 20
CLASSES = ("lower", "upper", "digit", "blank", "line", "stop", "mark", "symbol", "other")
MAX_LABELLED = 50_000


@cache
def _classes() -> np.ndarray:
    """The class of every character of the basic plane; the rest are 'other'."""
    kinds = {"Ll": 0, "Lo": 0, "Lm": 0, "Mn": 0, "Mc": 0, "Lu": 1, "Lt": 1, "Nd": 2, "Nl": 2, "No": 2, "Zs": 3,
             "Sm": 7, "Sc": 7, "Sk": 7, "So": 7}
    table = np.array([kinds.get(k := unicodedata.category(chr(c)), 6 if k[0] == "P" else 8) for c in range(1 << 16)], np.uint8)
    table[[ord(c) for c in "\n\r"]] = 4
    table[[ord(c) for c in "\t\v\f"]] = 3
    table[[ord(c) for c in ".,"]] = 5
    table[[ord(c) for c in "#%&*@|<>{}[]_~^/\\"]] = 7
    return table


def _window_statistics(text: str) -> np.ndarray:
    """Statistics of each stretch of ``WINDOW`` characters, one row per stretch."""
    letters = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 0xFFFF)
    kind = _classes()[letters]
    window = np.arange(len(letters)) // WINDOW
    n = int(window[-1]) + 1
    chars = np.bincount(window)
    shares = np.bincount(window * len(CLASSES) + kind, minlength=n * len(CLASSES)).reshape(n, -1) / chars[:, None]
    inside = np.flatnonzero((kind != 3) & (kind != 4))
    if not len(inside):
        return np.column_stack([shares, np.zeros((n, 5)), chars])
    starts = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    codes = (letters[inside].astype(np.uint64) + np.uint64(17)) * (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
    words = np.add.reduceat(codes, starts)
    home = window[inside[starts]]
    count = np.maximum(np.bincount(home, minlength=n), 1)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    distinct = np.unique(words + home.astype(np.uint64) * np.uint64(0xD1342543DE82EF95), return_index=True)[1]
    capital = np.isin(kind[inside[starts]], 1)
    endings = kind[inside[np.append(starts[1:], len(inside)) - 1]] >= 6
    means = [np.bincount(home, v, n) / count for v in (lengths, again, capital, endings)]
    return np.column_stack([shares, *means, np.bincount(home[distinct], minlength=n) / count, chars])


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text: the mean over its stretches, and its strangest stretches.

    Long texts are read in pieces, so memory stays bounded. An empty or missing
    text has zeros.
    """
    if not text:
        return np.zeros(3 * (len(CLASSES) + 5) + 1)
    found = np.vstack([_window_statistics(text[i:i + STRETCH]) for i in range(0, len(text), STRETCH)])
    chars, found = found[:, -1], found[:, :-1]
    full = found[chars >= min(WINDOW // 4, chars.max())]
    return np.concatenate([chars @ found / chars.sum(), full.max(0), full.min(0), [np.log1p(chars.sum())]])


@dataclass
class QualityModel:
    """Standardised statistics, random Fourier features, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    bounds: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approximate a Gaussian kernel, and a constant."""
        waves = np.cos(np.clip((statistics - self.mean) / self.scale, -8, 8) @ self.frequencies + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(statistics))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.bounds, self.levels), 0, 1)


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``statistics`` and ``label`` of about ``max_labelled`` labelled documents, chosen by a hash of their id."""
    total = labels.count()
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * max_labelled / max(1, total))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.float64()))], ["label", "statistics"])

    return (texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "label")
            .mapInArrow(measure, "label double, statistics array<double>"))


def fit_quality(docs: DataFrame, labels: DataFrame, n_features: int = 384, width: float = 6.0, ridge: float = 1e-3,
                max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit to ``labels`` (``doc_id``, ``label`` 0 or 1), of which about ``max_labelled`` are used.

    Every partition adds up its share of the normal equations, whose size
    depends on ``n_features`` alone. ``width`` is the kernel's, in standard
    deviations. Raises ValueError if no labelled document is found.
    """
    rows = staged(labelled_statistics(docs, labels, max_labelled), "labelled_statistics").coalesce(32)
    n = len(text_statistics(""))
    sums = rows.select(F.count(F.lit(1)), *[f(F.col("statistics")[i]) for i in range(n) for f in (F.avg, F.stddev_pop)]).first()
    if not sums[0]:
        raise ValueError("no labelled document to learn from")
    draw = np.random.default_rng(7)
    model = QualityModel(np.array(sums[1::2]), np.maximum(np.array(sums[2::2]), 1e-3),
                         draw.normal(0, 1 / width, (n, n_features)), draw.uniform(0, 2 * np.pi, n_features))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            x = model.features(np.array(batch.column("statistics").to_pylist()).reshape(-1, n))
            squares += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([squares.tobytes()], pa.binary())], ["squares"])

    parts = rows.mapInArrow(add_up, "squares binary").collect()
    total = sum(np.frombuffer(p["squares"]) for p in parts).reshape(n_features + 1, n_features + 2)
    penalty = np.diag(np.append(np.full(n_features, ridge * sums[0]), 0))
    model.weights = np.linalg.lstsq(total[:, :-1] + penalty, total[:, -1], rcond=None)[0]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(np.array(batch.column("statistics").to_pylist()).reshape(-1, n))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(raw)], ["label", "features"])

    steps = IsotonicRegression().fit(rows.mapInArrow(rate, "label double, features double"))
    model.bounds, model.levels = steps.boundaries.toArray(), steps.predictions.toArray()
    return model


def quality_score(docs: DataFrame, model: QualityModel):
    """Column with the probability that ``docs.text`` is good, from its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [text_statistics(t) for t in batch]
            yield pd.Series(shared.value.score(np.array(found)) if found else [], dtype=float)

    return score(F.col("text"))


def learned_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learned from all folds but the first, which stays for evaluation."""
    return fit_quality(docs, labels.filter((fold() != 0) & F.col("quality").isNotNull())
                       .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label")))


def rated(docs: DataFrame, labels: DataFrame):
    """Column with the quality score of ``docs``, learned from ``labels``; an empty table needs no labels."""
    return F.lit(None).cast("double") if docs.isEmpty() else quality_score(docs, learned_quality(docs, labels))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with all their columns.

    A missing text scores like an empty one, and repeated rows score alike.
    """
    return docs.filter(rated(docs, labels) >= least)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones outside the held-out fold.

    A missing text scores like an empty one, and repeated rows score alike. An
    empty table gives an empty result; documents without any labels to learn
    from are an error.
    """
    docs = read_table(spark, tables_dir, "documents")
    score = rated(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", (fold() == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
