"""A toxicity score that does not change when one social group is named in place of another.

A logistic model on letter groups within words is trained on labelled texts.
Each of their sentences that names a group is paired with the same sentence
naming another one, and a difference between the two scores is penalised.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.common import fold, read_table, staged, texts

# Names of groups that can stand in for each other within a line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "locals"), ("blind", "deaf", "disabled"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)
WORDS = re.compile(r"\w+")
SENTENCES = re.compile(r"[^.!?\n]+")
MAX_LABELLED = 20_000
MAX_GROUPS = 2_000
REMEMBER = 400_000


def letter_groups(word: str) -> set[str]:
    """All runs of four letters of a word with its ends marked, and the whole word."""
    marked = f"<{word}>"
    return {marked, *(marked[i:i + 4] for i in range(len(marked) - 3))}


@dataclass
class Vocabulary:
    """Numbers of the letter groups that the model looks at."""

    numbers: dict[str, int]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def features(self, text: str) -> list[int]:
        """The letter groups that occur anywhere in the text."""
        found: set[int] = set()
        for word in set(WORDS.findall(text.lower())):
            groups = self.known.get(word)
            if groups is None:
                if len(self.known) >= REMEMBER:
                    self.known = {}
                groups = self.known[word] = tuple(self.numbers[g] for g in letter_groups(word) if g in self.numbers)
            if groups:
                found.update(groups)
        return sorted(found)


def swapped_sentences(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Iterator[tuple[str, str]]:
    """Each sentence that names a group, with the same sentence naming the next group of its line."""
    following = {a: b for line in terms for a, b in zip(line, line[1:] + line[:1])}
    for sentence in SENTENCES.findall(text.lower()):
        if not following.keys().isdisjoint(WORDS.findall(sentence)):
            yield sentence, WORDS.sub(lambda m: following.get(m[0], m[0]), sentence)


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    constant: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; an empty or missing one has the constant's."""
        logit = self.constant + self.weights[self.vocabulary.features(text or "")].sum()
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def choose_groups(labelled: DataFrame, most: int = MAX_GROUPS) -> list[str]:
    """The letter groups whose occurrence tells most about the label, by the chi-squared statistic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                groups: set[str] = set()
                for word in set(WORDS.findall(text.as_py().lower())):
                    groups |= letter_groups(word)
                seen[int(label)].update(groups)
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([s[n] for n in names], pa.int64()) for s in seen)],
                                         ["letters", "clean", "toxic"])

    total = labelled.agg(F.sum(1 - F.col("label")), F.sum("label")).first()
    counts = (labelled.select("text", "label").mapInArrow(count, "letters string, clean long, toxic long")
              .groupBy("letters").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    everyone, seen = total[0] + total[1], F.col("clean") + F.col("toxic")
    expected = seen * total[1] / everyone
    telling = (F.col("toxic") - expected) ** 2 / (expected * (1 - seen / (everyone + 1)))
    return [r["letters"] for r in counts.filter(seen > 2).orderBy(telling.desc(), "letters").limit(most).collect()]


def fit_weights(column: np.ndarray, counts: np.ndarray, labels: np.ndarray, touched: np.ndarray, swaps: np.ndarray, n_swaps: int,
                n: int, fairness: float, ridge: float = 2e-4, steps: int = 600) -> tuple[np.ndarray, float]:
    """Minimise the log loss, in which both labels weigh the same, plus ``fairness`` times the swaps' mean squared difference.

    ``column`` holds the features of one text after the other, ``counts`` of
    each. ``swaps`` adds up the products of what changes in the ``touched``
    features when a sentence names another group.
    """
    row = np.repeat(np.arange(len(counts)), counts)
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    weights, constant, m, v = np.zeros(n), 0.0, np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        logits = constant + np.bincount(row, weights[column], len(labels))
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) * share
        slope = np.bincount(column, error[row], n) + ridge * weights
        slope[touched] += 2 * fairness / max(1, n_swaps) * (swaps @ weights[touched])
        slope = np.append(slope, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2  # Adam
        change = 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        weights, constant = weights - change[:-1], constant - change[-1]
    return weights, constant


def swap_products(labelled: DataFrame, vocabulary: Vocabulary, touched: np.ndarray) -> tuple[np.ndarray, int]:
    """How the ``touched`` features change together over all swapped sentences, and how many of these change at all.

    Each partition adds up its sentences, so what is sent depends on the list of
    groups alone, not on the texts.
    """
    place = {number: i for i, number in enumerate(touched.tolist())}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, n = np.zeros((len(place), len(place))), 0
        for batch in batches:
            for text in batch.column("text"):
                changes = [(set(vocabulary.features(a)), set(vocabulary.features(b))) for a, b in swapped_sentences(text.as_py())]
                for before, after in changes:
                    here = [place[f] for f in (*(before - after), *(after - before))]
                    signs = np.repeat([1.0, -1.0], [len(before - after), len(after - before)])
                    products[np.ix_(here, here)] += np.outer(signs, signs)
                    n += bool(here)
        yield pa.RecordBatch.from_arrays([pa.array([products.tobytes()], pa.binary()), pa.array([n], pa.int64())], ["products", "n"])

    parts = labelled.select("text").coalesce(32).mapInArrow(add_up, "products binary, n long").collect()
    total = sum((np.frombuffer(p["products"]) for p in parts), np.zeros(len(place) ** 2))
    return total.reshape(len(place), -1), sum(p["n"] for p in parts)


def fit_toxicity(docs: DataFrame, labels: DataFrame, fairness: float = 1.0, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit to ``labels`` (``doc_id``, ``label`` 0 or 1), of which about ``max_labelled`` are used, chosen by a hash.

    What reaches the driver is at most ``MAX_GROUPS`` small numbers for each of
    those texts, and sums of fixed size for the sentences that name groups.
    Raises ValueError unless both labels occur.
    """
    total = labels.count()
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * max_labelled / max(1, total))
    labelled = staged(texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled_texts")
    if labelled.agg(F.countDistinct("label")).first()[0] < 2:
        raise ValueError("the labelled documents need to show both labels")
    vocabulary = Vocabulary({g: i for i, g in enumerate(choose_groups(labelled))})
    named = {group for line in IDENTITY_TERMS for term in line for group in letter_groups(term)}
    touched = np.array(sorted(vocabulary.numbers[g] for g in named if g in vocabulary.numbers), int)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(vocabulary.features(t.as_py()), np.uint16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "features"])

    rows = labelled.mapInArrow(encode, "label double, features binary").toArrow()
    features = rows.column("features").to_pylist()
    swaps, n_swaps = swap_products(labelled, vocabulary, touched)
    weights, constant = fit_weights(np.frombuffer(b"".join(features), np.uint16).astype(int), np.array([len(f) // 2 for f in features]),
                                    rows.column("label").to_numpy(), touched, swaps, n_swaps, len(vocabulary.numbers), fairness)
    return ToxicityModel(vocabulary, weights, constant)


def toxicity_score(docs: DataFrame, model: ToxicityModel):
    """Column with the probability that ``docs.text`` is toxic, from its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype=float)

    return score(F.col("text"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labelled ones outside the held-out fold.

    A missing text scores like an empty one, and repeated rows score alike. An
    empty table gives an empty result; documents without any labels to learn
    from are an error.
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = (read_table(spark, tables_dir, "labels").filter((fold() != 0) & F.col("toxic").isNotNull())
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("label")))
    score = F.lit(None).cast("double") if docs.isEmpty() else toxicity_score(docs, fit_toxicity(docs, labels))
    return (docs.select("doc_id", (fold() == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
