"""Prepare a text corpus: good documents, without copies, mixed by source and packed for training.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, and returns a DataFrame. :func:`run` writes every stage's
documents to the shared checkpoint folder and reads them back for the next one.

Every stage keeps the columns of the documents. Missing values, blank and
repeated rows are treated as the operators say; of rows with one text a single
one comes through, and blank texts leave with the mix. An empty table gives no
pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.llm import exact_dedup, mixing, packing, quality, similarity_join
from stationwise.llm.common import read_table, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest original of each text."""
    return exact_dedup.keep_distinct(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by shingle similarity."""
    return similarity_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for, repeating documents where it asks for more."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and give every piece its place in a training sequence.

    A piece is named by its ``sequence_id`` and ``offset``; ``ids`` are its
    tokens, and :func:`stationwise.llm.packing.sequence_ids` joins them to whole
    sequences. ``doc_id`` tells whose words they are.
    """
    return packing.pack(packing.token_pieces(docs, packing.word_tokenizer(), keep_ids=True))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate groups", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table to packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
