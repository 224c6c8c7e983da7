"""Documents linked by the Jaccard similarity of their word shingles.

Copies with the same shingles are handled once. Sketches of the smallest
shingle hashes tell which documents can be similar at all and gather them in
families; the exact join then runs on whole shingle sets in prefix trees, one
for each family or part of a large family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.common import read_table, staged, texts
from stationwise.llm.components import connected_components
from stationwise.llm.shingles import scramble, shingle_set
from stationwise.llm.trie import join_groups

SKETCH = 64
# Of two sketches of similar sets, about three quarters agree. Fewer than three
# tenths would be as likely as 1 in 10**13, and is impossible below 150 shingles.
SKETCH_SHARE = 0.3
TREE_SHINGLES = 4_000_000
MARKS = 1 << 20


def shingle_sketches(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per document: number of distinct shingles, a 128-bit key of the whole set and its smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column("text")]
            keys = [np.array([s.sum(), scramble(s ^ np.uint64(width)).sum()], np.uint64).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                 pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "key_a", "key_b", "sketch"])

    return (texts(docs).withColumn("text", F.col("text").cast("binary"))
            .mapInArrow(sketch, "doc_id long, n_shingles long, key_a long, key_b long, sketch array<long>"))


def candidate_links(distinct: DataFrame) -> DataFrame:
    """Links that join all documents which may be similar, by the rare hashes of their sketches.

    A similar pair agrees in a least number of hashes. So a document whose
    sketch shares fewer with all others is out, and of the rest only the rarest
    need a partner: enough that those left aside can't hold all that is shared.
    """
    hashes = distinct.select("doc_id", F.explode("sketch").alias("hash"))
    shared = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("documents")).filter("documents > 1")
    least = F.greatest(F.lit(1), F.floor(F.least(F.lit(SKETCH), F.first("n_shingles")) * SKETCH_SHARE)).cast("int")
    rare = (hashes.join(shared, "hash").join(distinct.select("doc_id", "n_shingles"), "doc_id")
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("documents", "hash"))).alias("found"),
                                   least.alias("least"))
            .filter(F.size("found") >= F.col("least"))
            .select("doc_id", F.explode(F.slice("found", F.lit(1), F.size("found") - F.col("least") + 1)).alias("found"))
            .select("doc_id", "found.hash"))
    rare = staged(rare, "rare_hashes")
    first = rare.groupBy("hash").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return rare.join(first, "hash").select("doc_id", "first").filter("doc_id != first").distinct()


def join_in_trees(blocks: DataFrame, width: int, percent: int) -> DataFrame:
    """Link similar documents of each block: ``doc_id`` and the smallest id of its group there.

    ``blocks`` holds ``family``, ``part``, ``doc_id``, ``joined`` (a group the
    document is known to be in) and ``text``.
    """

    def finish(rows: list[tuple[int, int, bytes]]) -> list[tuple[int, int]]:
        ids = np.array([r[0] for r in rows])
        groups = join_groups([shingle_set(r[2], width) for r in rows], np.array([r[1] for r in rows]), percent)
        smallest = np.full(groups.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, groups, ids)
        return [(i, r) for i, r in zip(ids.tolist(), smallest[groups].tolist()) if i != r]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            found = []
            for family, part, doc_id, joined, text in zip(*(batch.column(c).to_pylist() for c in range(4)), batch.column(4)):
                if (family, part) != block:
                    found += finish(rows) if len(rows) > 1 else []
                    block, rows = (family, part), []
                rows.append((doc_id, joined, text.as_py()))
            yield _links(found)
        yield _links(finish(rows) if len(rows) > 1 else [])

    return (blocks.select("family", "part", "doc_id", "joined", F.col("text").cast("binary").alias("text"))
            .repartition("family", "part").sortWithinPartitions("family", "part")
            .mapInArrow(join, "doc_id long, root long"))


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["doc_id", "root"])


def dealt(members: DataFrame, turn: int) -> DataFrame:
    """Deal each family to its parts at random; another ``turn`` deals anew."""
    return members.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.col("parts")))


def rare_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``hash``: the shingles by which each text can meet every similar one.

    Of two similar sets, each shares at least ``percent`` of its own elements.
    So a set that shares fewer with all others is out, and two similar ones have
    a shingle in common even when each leaves aside the most frequent ones, up
    to one fewer than it has to share.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.sum() for s in sets], pa.uint64()).view(pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "set_key", "hashes"])

    sets = staged(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                  .mapInArrow(hashed, "doc_id long, set_key long, hashes array<long>"), "family_shingles")
    hashes = sets.select("doc_id", "set_key", F.size("hashes").alias("n_shingles"), F.explode("hashes").alias("hash"))
    shared = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("documents")).filter("documents > 1")
    least = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    return (hashes.join(shared, "hash").groupBy("doc_id", "set_key", "n_shingles")
            .agg(F.array_sort(F.collect_set(F.struct("documents", "hash"))).alias("found"))
            .filter(F.size("found") >= least)
            .select("doc_id", "n_shingles", F.explode(F.slice("found", F.lit(1), F.size("found") - least + 1)).alias("found"))
            .select("doc_id", "n_shingles", "found.hash").distinct())


def remaining_visits(docs: DataFrame, large: DataFrame, width: int, percent: int) -> DataFrame:
    """Trees of bounded size in which all links between the known groups of large families can be found.

    ``large`` holds ``family``, ``doc_id`` and ``joined``; the result adds
    ``part`` and has a row per visit. Documents meet by their rare shingles. Those
    that few have are dealt to trees by hash. Documents with one that fills more
    than a tree are dealt to piles, and each two piles share a tree, except two
    from the family's largest group: a missing link has an end outside of it.
    """
    rare = staged(rare_shingles(docs.join(large.select("doc_id"), "doc_id", "left_semi"), width, percent)
                  .join(large.select("doc_id", "family", "joined"), "doc_id"), "rare_shingles")
    meeting = (rare.groupBy("family", "hash")
               .agg(F.sum("n_shingles").alias("held"), F.min("joined").alias("low"), F.max("joined").alias("high"))
               .filter("low != high").select("family", "hash", "held"))
    met = staged(rare.join(meeting, ["family", "hash"]), "shared_shingles")
    few, many = met.filter(F.col("held") <= TREE_SHINGLES), met.filter(F.col("held") > TREE_SHINGLES)
    trees = max(1, -(-(few.agg(F.sum("n_shingles")).first()[0] or 0) // TREE_SHINGLES))
    # These trees take documents of all families.
    by_hash = few.select(F.lit(None).cast("long").alias("family"), F.pmod("hash", F.lit(trees)).alias("part"), "doc_id", "joined")

    members = many.groupBy("family", "doc_id", "joined").agg(F.max("n_shingles").alias("n_shingles"))
    groups = large.groupBy("family", "joined").count()
    largest = groups.groupBy("family").agg(F.max(F.struct("count", "joined"))["joined"].alias("largest"))
    members = staged(members.join(largest, "family").withColumn("inside", F.col("joined") == F.col("largest")), "frequent_members")
    # Two piles fill a tree.
    inner, outer = (F.ceil(2 * F.sum(F.when(where, F.col("n_shingles")).otherwise(0)) / TREE_SHINGLES)
                    for where in (F.col("inside"), ~F.col("inside")))
    piles = members.groupBy("family").agg(inner.alias("inner"), outer.alias("outer"))
    turn = F.xxhash64("doc_id", F.lit(2))
    own = F.when(F.col("inside"), F.col("outer") + F.pmod(turn, F.col("inner"))).otherwise(F.pmod(turn, F.col("outer")))
    last = F.when(F.col("inside"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    pairs = (members.join(piles, "family").withColumn("own", own)
             .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), last)))
             # A pile meets itself in the trees that it shares with others.
             .filter("own != met OR outer + inner = 1"))
    part = F.least("own", "met") * (F.col("outer") + F.col("inner")) + F.greatest("own", "met")
    return by_hash.union(pairs.select("family", part.alias("part"), "doc_id", "joined")).distinct()


def join_families(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``component`` for the members that are linked, except for components' smallest ids.

    A family that fits one tree is joined there completely. A larger one is
    dealt to several trees twice, which joins most of its near copies. What is
    still missing are links between the groups known then, and those are looked
    for where documents share a rare shingle.
    """

    # Most documents are in no family. A table of at most MARKS remainders, small
    # enough for every task, keeps their texts from being shuffled.
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("mark")
    docs = docs.withColumn("mark", mark).join(F.broadcast(members.select(mark).distinct()), "mark", "left_semi").drop("mark")

    def join(placed: DataFrame, purpose: str) -> DataFrame:
        return staged(join_in_trees(docs.join(placed, "doc_id"), width, percent), purpose)

    links = join(dealt(members, 0).withColumn("joined", F.col("doc_id")), "tree_links")
    large = members.filter("parts > 1")
    if large.isEmpty():
        return links.select(F.col("doc_id").alias("node"), F.col("root").alias("component"))
    links = links.union(join(dealt(large, 1).withColumn("joined", F.col("doc_id")), "tree_links"))
    known = connected_components(links).withColumnRenamed("node", "doc_id")
    large = staged(large.join(known, "doc_id", "left")
                   .withColumn("joined", F.coalesce("component", "doc_id")).drop("component"), "known_groups")
    visits = staged(remaining_visits(docs, large, width, percent), "tree_visits")
    return connected_components(links.union(join(visits, "tree_links"))).filter("node != component")


def similarity_components(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have at least ``percent`` Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id
    that links lead to. A document with fewer words than ``width`` has all of
    them as its one shingle. One without words, or a missing text, is linked
    with nothing; one without doc_id has no component. Rows that share a doc_id
    are one document of several texts. Other columns are ignored.
    """
    sets = staged(shingle_sketches(docs, width), "shingle_sketches")
    filled = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct = staged(filled.groupBy("key_a", "key_b").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("kept"))
                      .select("key_a", "key_b", "kept.*"), "distinct_sets")
    families = connected_components(candidate_links(distinct)).withColumnsRenamed({"node": "doc_id", "component": "family"})
    members = families.join(distinct.select("doc_id", "n_shingles"), "doc_id")
    parts = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / TREE_SHINGLES).alias("parts"))
    members = staged(members.select("doc_id", "family").distinct().join(parts, "family"), "families")
    components = join_families(texts(docs), members, width, percent)
    labels = staged(distinct.join(components, F.col("doc_id") == F.col("node"), "left")
                    .select("key_a", "key_b", F.coalesce("component", "doc_id").alias("component_id")), "set_components")
    return (sets.drop("sketch").join(labels, ["key_a", "key_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with the smallest id of their group, with all their columns.

    Documents without an id stay; of fully repeated rows one stays.
    """
    others = similarity_components(docs).filter("component_id != doc_id").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    return rows.join(others, "doc_id", "left_anti").select("row.*").dropDuplicates(["doc_id", "text"])


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of five-word shingles and the group of documents it is similar to."""
    return similarity_components(read_table(spark, tables_dir, "documents"))
