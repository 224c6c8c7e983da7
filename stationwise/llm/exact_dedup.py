"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of
documents is reduced to one candidate per distinct text, the candidates whose
digest the index lacks are found with a sort-merge anti-join that reads the
index bucket by bucket without shuffling it, and only those are appended.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.config import fresh_folder
from stationwise.llm.common import SPACES, read_table, staged

INDEX_COLUMNS = "text_sha256 STRING, keep_id BIGINT"


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text without its white space; a missing text counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), SPACES, "").cast("binary"), 256)


def index_buckets(spark: SparkSession, folder: str, buckets: int | None = None) -> int:
    """How many buckets the index in ``folder`` has; a new one gets ``buckets``, or the session's shuffle partitions.

    The number is kept with the index, since with another one digests would be
    looked for in the wrong files. Raises ValueError if the index has another
    number than asked for, or holds digests but no number and none is given.
    """
    kept = f"{folder}/_buckets"  # Spark passes over names like this when it reads the index
    try:
        stored = spark.read.schema("buckets int").parquet(kept).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored:
        if buckets not in (None, stored.buckets):
            raise ValueError(f"the index in {folder} has {stored.buckets} buckets, not {buckets}")
        return stored.buckets
    if buckets is None:
        if _holds_digests(spark, folder):
            raise ValueError(f"the index in {folder} does not say how many buckets it has; pass the number it was written with")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.mode("append").parquet(kept)
    return buckets


def _holds_digests(spark: SparkSession, folder: str) -> bool:
    try:
        return not spark.read.schema(INDEX_COLUMNS).parquet(folder).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def open_index(spark: SparkSession, folder: str, buckets: int) -> str:
    """Name under which this session reads and appends to the digest index in ``folder``.

    The folder may hold an index from an earlier session; ``buckets`` is what
    :func:`index_buckets` says.
    """
    name = f"digest_index_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({INDEX_COLUMNS}) USING parquet "
              f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
              f"LOCATION '{folder}'")
    return name


def add_new_texts(docs: DataFrame, index: str, buckets: int) -> DataFrame:
    """Append the batch's unseen texts to the index and return one row per document.

    Of equal texts the longest original (in code points) stays, then the
    smallest doc_id. A text that the index already holds keeps its earlier
    document, so a batch that is run again changes nothing. ``group_size``
    counts the batch's copies. Missing and blank texts are one group; a missing
    doc_id stays only if no copy has an id; rows that repeat both doc_id and
    text share their result. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              F.length(F.coalesce("text", F.lit(""))).alias("n_points"),
                              text_digest(F.col("text")).alias("text_sha256")), "digests")
    best = F.min(F.struct(F.col("doc_id").isNull(), -F.col("n_points"), F.col("doc_id"))).alias("best")
    batch = staged(rows.groupBy("text_sha256").agg(best, F.count(F.lit(1)).alias("group_size"))
                   .select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"))
                   .repartition(buckets, "text_sha256"), "batch_texts")
    unseen = (batch.select("text_sha256", "keep_id").hint("merge")
              .join(spark.table(index).select("text_sha256"), "text_sha256", "left_anti"))
    unseen.repartition(buckets, "text_sha256").write.insertInto(index)
    decided = staged(batch.drop("keep_id").hint("merge").join(spark.table(index), "text_sha256"), "decided_texts")
    return rows.join(decided, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def deduplicate(docs: DataFrame, index_folder: str | None = None, buckets: int | None = None) -> DataFrame:
    """Decide for every document whether it stays; see :func:`add_new_texts`.

    ``index_folder`` is a shared folder whose index persists between batches;
    without it the batch is compared with itself only. ``buckets`` is for a new
    index; see :func:`index_buckets`.
    """
    spark = docs.sparkSession
    folder = index_folder or fresh_folder(spark, "digest_index")
    buckets = index_buckets(spark, folder, buckets)
    index = open_index(spark, folder, buckets)
    decided = add_new_texts(docs, index, buckets)
    # All that the result needs is written down. The index stays in its folder; only its name goes.
    spark.sql(f"DROP TABLE {index}")
    return decided


def keep_distinct(docs: DataFrame, index_folder: str | None = None) -> DataFrame:
    """The documents that stay, with all their columns: one row for each text.

    Of rows with the same ``doc_id`` whose texts differ in white space only, the longest stays.
    """
    kept = deduplicate(docs, index_folder).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text")).distinct()
    # Within a struct, the documents' columns can't clash with those of the decision.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("text_sha256"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_sha256") == F.col("kept_text"))
    text = F.coalesce("row.text", F.lit(""))
    longest = F.min_by("row", F.struct(-F.length(text), F.xxhash64(text))).alias("row")
    return rows.join(kept, same, "left_semi").groupBy("text_sha256").agg(longest).select("row.*")


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the copy that stays, how many copies there are, and the text's digest."""
    return deduplicate(read_table(spark, tables_dir, "documents"))
