"""Hard negatives for contrastive training: rows of another label that score nearly as well as an anchor's positives.

Anchors are joined in a spanning tree of short edges. A row's score at an anchor
lies within the length of the edge times the row's own length of its score at
the parent anchor. So a row is scored exactly only where these bounds leave room
for a score that is still wanted; where they don't, the bounds go on to the next
anchors. The bounds skip work, never results.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.llm.common import staged

GROUP_ANCHORS = 4096
SHARD_ROWS = 4096, 1 << 20  # at least, where there are tasks enough, and at most
BOUNDS = 1 << 21  # anchors times rows whose bounds are held at a time
VECTOR = "vec_id long, label long, vector array<double>"
TREE = f"group long, step int, parent int, edge double, {VECTOR}"
FOUND = "anchor_id long, wanted long, vec_id long, score long"


def in_steps(vectors: DataFrame, scale: int) -> DataFrame:
    """The rows that take part, with components in whole steps of 1 / ``scale``, so that scores are exact integers."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    steps = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector")
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), steps).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The points in the order in which a tree of least total length reaches them from the first; with parents and edges."""
    nearest, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    order, at = [0], 0
    outside = np.ones(len(points), bool)
    while len(order) < len(points):
        outside[at] = False
        gap = np.linalg.norm(points - points[at], axis=1)
        closer = outside & (gap < nearest)
        nearest[closer], parent[closer] = gap[closer], at
        at = int(np.argmin(np.where(outside, nearest, np.inf)))
        order.append(at)
    return order, parent, np.where(parent < 0, 0.0, nearest)


def anchor_trees(anchors: DataFrame, groups: int) -> DataFrame:
    """Deal anchors to groups, each of them a spanning tree: ``parent`` is the step at which an anchor's parent comes."""

    def grow(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        order, parent, edge = spanning_tree(_matrix(group.column("vector").combine_chunks()))
        step = np.empty(len(order), np.int32)
        step[order] = np.arange(len(order))
        parents = np.where(parent < 0, -1, step[parent])[order].astype(np.int32)
        group = group.take(order)
        return pa.table([group.column("group"), np.arange(len(order), dtype=np.int32), parents, edge[order],
                         *map(group.column, ("vec_id", "label", "vector"))],
                        ["group", "step", "parent", "edge", "vec_id", "label", "vector"])

    # Vectors of different lengths have no score together, so they are in different groups.
    group = F.size("vector").cast("long") * groups + F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    return anchors.withColumn("group", group).groupBy("group").applyInArrow(grow, TREE)


class Wanted:
    """The best ``most`` rows found so far for each window of scores of one anchor."""

    def __init__(self, windows: list[tuple[int, float, float]], most: int):
        self.most = most
        self.windows = windows
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        self._narrow()

    def _narrow(self) -> None:
        self.lows = [max(low, scores[-1]) if len(scores) == self.most else low
                     for (_, low, _), (scores, _) in zip(self.windows, self.found)]
        self.low = min(self.lows, default=np.inf)
        self.high = max((high for _, _, high in self.windows), default=-np.inf)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for w, (_, _, high) in enumerate(self.windows):
            fits = (scores >= self.lows[w]) & (scores <= high)
            if fits.any():
                all_scores = np.concatenate([self.found[w][0], scores[fits]])
                all_ids = np.concatenate([self.found[w][1], ids[fits]])
                best = np.lexsort((all_ids, -all_scores))[:self.most]
                self.found[w] = all_scores[best], all_ids[best]
        self._narrow()


class Tree:
    """A group of anchors in tree order, and what each still looks for."""

    def __init__(self, anchors: pa.Table, same_label: bool, most: int, low: int, high: int):
        self.ids, self.labels, self.parent, self.edge = (anchors.column(c).to_numpy() for c in ("vec_id", "label", "parent", "edge"))
        self.vectors = _matrix(anchors.column("vector").combine_chunks())
        self.length = np.linalg.norm(self.vectors, axis=1).max()
        self.same_label = same_label
        self.wanted = [Wanted([(0, -np.inf, np.inf)] if same_label else
                              [(p, -(-low * p // 100), high * p // 100) for p in scores or () if p >= 0], most)
                       for scores in anchors.column("positives").to_pylist()]

    def score(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        block = max(1, BOUNDS // len(self.ids))
        for i in range(0, len(ids), block):
            self._score(ids[i:i + block], labels[i:i + block], vectors[i:i + block])

    def _score(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        length = np.linalg.norm(vectors, axis=1)
        exact = float if self.length * length.max() < 2 ** 53 else np.int64
        vectors, anchors = vectors.astype(exact, copy=False), self.vectors.astype(exact, copy=False)
        low, high = (np.empty((len(self.ids), len(ids))) for _ in range(2))
        for a, (parent, edge, wanted) in enumerate(zip(self.parent, self.edge, self.wanted)):
            if parent < 0:
                scores = vectors @ anchors[a]
                low[a] = high[a] = scores
            else:
                # A little more than the bound, for the rounding of lengths.
                reach = edge * length * (1 + 1e-9) + 1e-3
                np.subtract(low[parent], reach, out=low[a])
                np.add(high[parent], reach, out=high[a])
            fits = ((labels == self.labels[a]) == self.same_label) & (high[a] >= wanted.low) & (low[a] <= wanted.high)
            rows = np.flatnonzero(fits & (ids != self.ids[a]))
            if len(rows):
                scores = vectors[rows] @ anchors[a]
                low[a, rows] = high[a, rows] = scores
                wanted.add(scores.astype(np.int64), ids[rows])

    def found(self) -> Iterator[tuple[int, int, int, int]]:
        for anchor, wanted in zip(self.ids.tolist(), self.wanted):
            for (positive, _, _), (scores, ids) in zip(wanted.windows, wanted.found):
                yield from ((anchor, positive, i, s) for s, i in zip(scores.tolist(), ids.tolist()))


def search(rows: DataFrame, trees: DataFrame, groups: int, same_label: bool, most: int, low: int = 0, high: int = 0) -> DataFrame:
    """The best ``most`` rows per anchor and window: of the anchor's label, or of others between two shares of a positive's score.

    Every group of anchors meets every shard of rows in a task of its own, which
    reads the rows once, batch by batch, and keeps only the best. ``trees`` have the
    scores of their ``positives`` where other labels are searched.
    """
    tasks, (least, most_rows) = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), SHARD_ROWS
    count = max(1, rows.count())
    shards = max(min(ceil(tasks / groups), ceil(count / least)), ceil(count / most_rows))
    width, every = F.size("vector").cast("long") * groups, lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    anchors = trees.withColumn("shard", every(shards)).select("group", "shard", "step", "parent", "edge", "positives", "vec_id", "label", "vector")
    dealt = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("number", every(groups))
             .select((width + F.col("number")).alias("group"), "shard", *(F.lit(None).cast(trees.schema[c].dataType).alias(c) for c in
                     ("step", "parent", "edge", "positives")), "vec_id", "label", "vector"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tree, anchors_read = None, None, []

        def results() -> pa.RecordBatch:
            found = list(tree.found()) if tree else []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)],
                                              ["anchor_id", "wanted", "vec_id", "score"])

        for batch in batches:
            names = np.stack([batch.column("group").to_numpy(), batch.column("shard").to_numpy()], 1)
            is_anchor = np.asarray(batch.column("step").is_valid())
            cuts = np.flatnonzero((np.diff(names, axis=0) != 0).any(1) | (np.diff(is_anchor.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(names)]):
                part = batch.slice(start, end - start)
                if tuple(names[start]) != task:
                    yield results()
                    task, tree, anchors_read = tuple(names[start]), None, []
                if is_anchor[start]:
                    anchors_read.append(part)
                elif anchors_read:
                    tree = tree or Tree(pa.Table.from_batches(anchors_read), same_label, most, low, high)
                    tree.score(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector")))
        yield results()

    dealt = (anchors.unionByName(dealt).repartition(groups * shards, "group", "shard")
             .sortWithinPartitions("group", "shard", F.col("step").asc_nulls_last()))
    best = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return (dealt.mapInArrow(scan, FOUND).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
         high: int = 90, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its ``positives`` nearest rows of its own label.

    ``vectors`` have ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. A row's score at an anchor is the inner product of both, with
    components rounded down to steps of 1 / ``scale``. Rows with higher scores
    come first, ties by smaller ``vec_id``. A negative's score lies between
    ``low`` and ``high`` percent of the positive's, bounds included.

    Rows without id, label or vector, or with a missing or non-finite component,
    take no part. Of rows that share an id, one does: that with the smallest
    label, then vector. Vectors are compared with those of the same length only.
    """
    rows = staged(in_steps(vectors, scale), "stepped_vectors")
    anchors = rows.filter(is_anchor)
    groups = max(1, ceil(anchors.count() / GROUP_ANCHORS))
    trees = staged(anchor_trees(anchors, groups), "anchor_trees")
    unknown = trees.withColumn("positives", F.lit(None).cast("array<long>"))
    near = staged(search(rows, unknown, groups, True, positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("positives"))
    trees = trees.join(scores, F.col("vec_id") == F.col("anchor_id"), "left").drop("anchor_id")
    far = search(rows, trees, groups, False, negatives, low, high)
    return (near.join(far.withColumnRenamed("wanted", "positive_score"), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
