"""Token counts of the sections of documents, from one encoding of each whole document."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stationwise.llm.common import read_table, texts
from stationwise.llm.tokens import shared_encoder

COLUMNS = "doc_id long, section int, start long, end long, tokens double"


def lines(text: str) -> np.ndarray:
    """Start and end of each line of a text that isn't blank; a line's break is outside of it."""
    ends = np.array([i for i, c in enumerate(text) if c == "\n"] + [len(text)]) if "\n" in text else np.array([len(text)])
    starts = np.append(0, ends[:-1] + 1)
    return np.column_stack([starts, ends])[ends > starts]


def attribute(tokens: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, from the character spans of both (``start``, ``end``; sorted and apart).

    A token within a section counts there, one outside of all counts nowhere.
    What crosses a boundary follows ``rule``:

    - ``first``: it belongs to the first section it touches;
    - ``largest``: to the section that holds most of its characters, the first of several;
    - ``share``: to each section by the share of its characters that lie there.
    """
    counts = np.zeros(len(sections))
    if not len(sections) or not len(tokens):
        return counts
    # The sections from low up to high overlap a token.
    low = np.searchsorted(sections[:, 1], tokens[:, 0], "right")
    high = np.searchsorted(sections[:, 0], tokens[:, 1], "left")
    width = np.maximum(high - low, 0)
    owner = np.repeat(np.arange(len(tokens)), width)
    section = np.arange(len(owner)) - np.repeat(np.cumsum(width) - width, width) + low[owner]
    if rule == "first":
        return counts + np.bincount(low[width > 0], minlength=len(counts))
    overlap = np.minimum(tokens[owner, 1], sections[section, 1]) - np.maximum(tokens[owner, 0], sections[section, 0])
    if rule == "share":
        return counts + np.bincount(section, overlap / (tokens[owner, 1] - tokens[owner, 0]), len(counts))
    if rule == "largest":
        order = np.lexsort((section, -overlap, owner))
        best = order[np.unique(owner[order], return_index=True)[1]]
        return counts + np.bincount(section[best], minlength=len(counts))
    raise ValueError(f"unknown rule {rule!r}")


def section_tokens(docs: DataFrame, tokenizer_file: str, sections: Callable[[str], np.ndarray] = lines,
                   rule: str = "first") -> DataFrame:
    """One row per section with its number, character span and tokens.

    ``sections`` finds the spans in a text, sorted and without overlap. Each
    text is encoded whole, once, so its tokens are those that a model sees. A
    missing or empty text has no sections; a repeated row is counted again;
    other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            spans, counts = [], []
            for text in batch.column("text"):
                text = text.as_py()
                spans.append(sections(text).reshape(-1, 2))
                counts.append(attribute(encoder.spans(text), spans[-1], rule))
            sizes = [len(s) for s in spans]
            if not sum(sizes):
                continue
            numbers = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
            start, end = np.concatenate(spans).astype(np.int64).T
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (numbers, start, end, np.concatenate(counts)))],
                                             ["doc_id", "section", "start", "end", "tokens"])

    return texts(docs).mapInArrow(count, COLUMNS)


def count_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every line of every document under the byte-level vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return section_tokens(read_table(spark, tables_dir, "documents"), tokenizer)
