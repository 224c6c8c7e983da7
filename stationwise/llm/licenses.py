"""Licence notices in documents: templates retrieved by MinHash bands, verified by exact containment.

Words are compared by their letters and digits alone, so punctuation and the
marks of source comments don't matter. A text is read in overlapping windows, a
little longer than the templates to leave room for added words. A window and a
template meet if they agree in one of ``BANDS`` minima of random hashes over
their word shingles. Windows that hold at least three quarters of a template
agree in each minimum with a chance of 0.55 or more, so fewer than one in 10**6
is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stationwise.llm.common import read_table, texts
from stationwise.llm.license_texts import NOTICES, Notice
from stationwise.llm.shingles import scramble, shingle_hashes, word_hashes

BANDS = 18
WIDTH = 5
PERCENT = 75
STRETCH_WORDS = 100_000  # texts are scanned together up to about so many words
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
WIDE_MARKS = re.compile(rb"\xe2\x80[\x90-\xbf]|\xc2[\xa9\xab\xb7\xbb]")  # dashes, quotes, bullets and the copyright sign in UTF-8
WORDS = re.compile(rb"[^ \t-\r]+")
FOUND = "doc_id long, license string, first_word long, words long, containment double"


def without_marks(text: bytes) -> bytes:
    return WIDE_MARKS.sub(b"", text.translate(None, MARKS))


def places(text: bytes) -> np.ndarray:
    """Which words of a text, counted by white space, have letters or digits."""
    return np.fromiter((i for i, w in enumerate(WORDS.finditer(text)) if without_marks(w[0])), np.int64)


@dataclass
class Template:
    name: str | None
    words: int
    shingles: np.ndarray
    telling: np.ndarray

    @property
    def window(self) -> int:
        return self.words + self.words // 10

    @classmethod
    def of(cls, notice: Notice) -> Template:
        words, telling = (word_hashes(without_marks(text.encode())) for text in (notice.text, notice.telling))
        return cls(notice.name, len(words), np.unique(shingle_hashes(words, WIDTH)), telling)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, by doubling the reach."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def candidate_windows(words: np.ndarray, templates: list[Template]) -> Iterator[tuple[Template, np.ndarray]]:
    """Starts of a template's windows that agree with it in at least one band."""
    for template in (t for t in templates if t.words <= WIDTH):
        # A single shingle agrees or doesn't; there is nothing to take a minimum of.
        yield template, np.flatnonzero(shingle_hashes(words, template.words) == template.shingles[0])
    longer = [t for t in templates if t.words > WIDTH]
    shingles, starts = shingle_hashes(words, WIDTH), [[] for _ in longer]
    for salt in scramble(np.arange(1, BANDS + 1, dtype=np.uint64)):
        salted = scramble(shingles ^ salt)
        minima = {n: _sliding_minimum(salted, n - WIDTH + 1) for n in {t.window for t in longer} if len(words) >= n}
        for template, found in zip(longer, starts):
            if template.window in minima:
                found.append(np.flatnonzero(minima[template.window] == scramble(template.shingles ^ salt).min()))
    for template, found in zip(longer, starts):
        if found:
            yield template, np.unique(np.concatenate(found))


def notices_in(documents: list[np.ndarray], templates: list[Template]) -> list[tuple[int, str, int, int, float]]:
    """Number of the document, name, first word, words and containment of each notice in texts given by their word hashes.

    Where windows overlap, also those of different licences, the one that shares most with its template stays, then
    the longest, then the first. So a text is named after its own licence, not after one that reads much like it.
    """
    # Windows may begin anywhere in the last text, too.
    words = np.concatenate([*documents, np.zeros(max((t.window for t in templates), default=0), np.uint64)])
    ends = np.cumsum([len(d) for d in documents])
    found = set()
    for template, starts in candidate_windows(words, templates):
        home = np.searchsorted(ends, starts, "right")
        inside = home < len(ends)
        for document, start in zip(home[inside].tolist(), starts[inside].tolist()):
            end, width = int(ends[document]), min(WIDTH, template.words)
            window = shingle_hashes(words[start:min(start + template.window, end)], width)
            held = np.isin(window, template.shingles)
            shared = len(np.unique(window[held]))
            if 100 * shared >= PERCENT * len(template.shingles):
                # The notice goes from the first to the last shingle that is the template's.
                first, last = np.flatnonzero(held)[[0, -1]].tolist()
                if np.isin(template.telling, words[start + first:start + last + width]).all():
                    found.add((-shared, -(last - first + width), start + first - end + len(documents[document]), document,
                               template.name or "", shared / len(template.shingles)))
    kept: dict[int, list[tuple[int, str, int, int, float]]] = {}
    for _, length, first, document, name, share in sorted(found):
        others = kept.setdefault(document, [])
        if all(first >= k[2] + k[3] or k[2] >= first - length for k in others):
            others.append((document, name, first, -length, share))
    return sorted(n for notices in kept.values() for n in notices if n[1])


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, its place in words and how much of the template it holds.

    ``notices`` are few enough to be in every task.
    A notice of at most five words must occur word for word. Letter case of A to
    Z, punctuation and white space don't matter. Places and lengths count all
    words between white space, so a word broken at the end of a line is two. A
    missing or empty text has no notices.
    """
    templates = [t for t in map(Template.of, notices) if t.words]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, documents = batch.column("doc_id").to_pylist(), [], []
            for number, text in enumerate(batch.column("text")):
                documents.append(word_hashes(without_marks(text.as_py())))
                if number + 1 == len(ids) or sum(map(len, documents)) >= STRETCH_WORDS:
                    first = number + 1 - len(documents)
                    for n, notices in groupby(notices_in(documents, templates), itemgetter(0)):
                        at = places(batch.column("text")[first + n].as_py())
                        rows += [(ids[first + n], name, int(at[start]), int(at[start + words - 1] - at[start]) + 1, share)
                                 for _, name, start, words, share in notices]
                    documents = []
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in
                 enumerate((pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()))],
                ["doc_id", "license", "first_word", "words", "containment"])

    docs = texts(docs)
    return docs.withColumn("text", docs["text"].cast("binary")).mapInArrow(scan, FOUND)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return license_notices(read_table(spark, tables_dir, "documents"))
