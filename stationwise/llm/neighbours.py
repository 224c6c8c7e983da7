"""Approximate nearest neighbours by inner product, from one small-world graph per shard of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.llm.common import read_table, staged
from stationwise.llm.small_world import SmallWorld

SHARD_VECTORS = 8192
BEAM = 128
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part.

    Missing and zero vectors, and those with a missing or infinite component or
    NaN, do not, nor do rows without an id. A repeated row counts once.
    """
    numbers = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (numbers.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .filter(finite & F.exists("embedding", lambda x: x != 0)).distinct())


def _matrix(lists: pa.Array) -> np.ndarray:
    return np.stack([row.values.to_numpy(zero_copy_only=False) for row in lists]).astype(np.float32)


def search_shards(rows: DataFrame, shards: int, k: int, beam: int) -> DataFrame:
    """Search every shard's graph for the shard's queries.

    ``rows`` holds ``shard`` and its ``number``, ``embedding``, ``ids`` (the vectors that are equal
    to it) and ``query_id``, missing for the vectors to search. A task builds a
    shard's graph from its vectors, then answers the queries batch by batch.
    """

    class Shard:
        def __init__(self, ids: list[list[int]], vectors: np.ndarray):
            self.ids, self.vectors = ids, vectors
            self.graph = SmallWorld(vectors)

        def answer(self, query_ids: list[int], queries: np.ndarray) -> Iterator[tuple[int, int, float]]:
            for query_id, query, found in zip(query_ids, queries.astype(float), self.graph.search(queries, max(beam, k + 1))):
                found = found[found >= 0]
                scores = self.vectors[found].astype(float) @ query
                best = sorted((-s, i) for s, v in zip(scores.tolist(), found) for i in self.ids[v] if i != query_id)
                yield from ((query_id, i, -s) for s, i in best[:k])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, graph, ids, vectors = None, None, [], []
        for batch in batches:
            found: list[tuple[int, int, float]] = []
            shards, queries = batch.column("shard").to_numpy(), np.asarray(batch.column("query_id").is_valid())
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(queries.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(shards)]):
                part = batch.slice(start, end - start)
                if shards[start] != name:
                    name, graph, ids, vectors = shards[start], None, [], []
                if not queries[start]:
                    ids += part.column("ids").to_pylist()
                    vectors.append(_matrix(part.column("embedding")))
                elif ids:
                    graph = graph or Shard(ids, np.vstack(vectors))
                    found += graph.answer(part.column("query_id").to_pylist(), _matrix(part.column("embedding")))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                ["query_id", "vec_id", "score"])

    # By number, no task gets two large graphs while another has none.
    return (rows.repartitionById(shards, F.col("number").cast("int")).drop("number")
            .sortWithinPartitions("shard", F.col("query_id").asc_nulls_first()).mapInArrow(search, FOUND))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; a query never finds its own
    id. Nearest is the largest inner product, ties go to the smaller id. Vectors
    are compared with those of the same length only. Equal vectors stand in the
    graph once, with as many ids as an answer can need, so a vector that fills
    much of the table costs no more than any other.
    """
    usable = usable_vectors(vectors)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = staged(usable.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
                      .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct_vectors")
    sizes = (distinct.groupBy(F.size("embedding").alias("width")).agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).alias("shards")))
    width = F.size("embedding").alias("width")
    base = (distinct.select("*", width).join(F.broadcast(sizes), "width").withColumn("number", F.pmod(F.xxhash64("ids"), F.col("shards")))
            .select(F.xxhash64("width", "number").alias("shard"), "number", "embedding", "ids", F.lit(None).cast("long").alias("query_id")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    asked = (usable_vectors(queries).select("*", width).join(F.broadcast(sizes), "width").withColumn("number", every)
             .select(F.xxhash64("width", "number").alias("shard"), "number", "embedding",
                     F.lit(None).cast("array<long>").alias("ids"), F.col("vec_id").alias("query_id")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    total = sizes.agg(F.sum("shards")).first()[0] or 1
    return (search_shards(base.union(asked), total, k, beam).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
