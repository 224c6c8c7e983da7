"""A Merkle tree over the rows of a dataset, with the proof of every row.

Rows are leaves, ordered within groups such as languages; each group has a tree
and the groups' roots have one above them. Whoever knows the root can check any
row with its proof alone: the hashes beside its path up to the root.

The leaves of a group are dealt to blocks that each hold a whole subtree. The
blocks then work their way up together: in every round those under one parent
node exchange the hashes of its children, and each of them computes the parent
for itself. So when the root is reached, every block already has its proof.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import numbered, staged

FANOUT = 8
BLOCK_LEVELS = 4
PROOF = "array<struct<left:string,right:string>>"
_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: per column its length in UTF-8 bytes, a colon and its text, or ``-`` if it is missing."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def climb(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(
        F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all hashes in a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda b: F.concat(b["left"], b["right"])), "").cast("binary"), 256)


def _levels(leaves: list[str], whole: bool, fanout: int, levels: int) -> list[list[str]]:
    """The nodes of a block from the leaves to its top; a block that is a ``whole`` tree stops at its root."""
    found = [leaves]
    while len(found) <= levels and not (whole and len(found[-1]) == 1):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return found


def _block_proofs(found: list[list[str]], fanout: int) -> list[list[dict[str, str]]]:
    """What lies beside the path of each leaf up to the top of its block."""
    paths: list[list[dict[str, str]]] = [[] for _ in found[0]]
    width = 1
    for nodes in found[:-1]:
        beside = []
        for i in range(len(nodes)):
            run = i - i % fanout
            beside.append({"left": "".join(nodes[run:i]), "right": "".join(nodes[i + 1:run + fanout])})
        for leaf, path in enumerate(paths):
            path.append(beside[leaf // width])
        width *= fanout
    return paths


def block_tops(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``tree``, ``node`` and ``hash`` of the top of every block of ``leaves``."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        hashes = _levels(block.column("leaf").to_pylist(), block.column("whole")[0].as_py(), fanout, levels)[-1]
        return block.select(["tree", "node"]).slice(0, 1).append_column("hash", pa.array(hashes))

    return (leaves.select("tree", "node", "place", "leaf", "whole").groupBy("tree", "node")
            .applyInArrow(top, "tree long, node long, hash string"))


def exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """One round: blocks learn the hashes beside their node, and move up to its parent.

    ``blocks`` have a ``tree``, their current ``node`` in it with its ``hash``,
    their ``seat`` among the blocks below that node, and the ``proof`` so far.
    Blocks in the same seat of sibling nodes meet. Where a node has fewer blocks
    than its siblings, they send its hash to the seats that are left over too,
    so at most ``fanout`` rows meet and every block hears of all siblings.
    """
    parent = F.floor(F.col("node") / fanout).alias("parent")
    widths = blocks.groupBy("tree", parent, "node").agg(F.count(F.lit(1)).alias("width"))
    seats = widths.groupBy("tree", "parent").agg(F.max("width").alias("seats"))
    known = blocks.select("*", parent).join(widths, ["tree", "parent", "node"]).join(seats, ["tree", "parent"])
    sent = known.withColumn("to", F.explode(F.sequence("seat", F.col("seats") - 1, "width")))
    heard = sent.groupBy("tree", "parent", "to").agg(
        F.sort_array(F.collect_list(F.struct("node", "hash", "width"))).alias("children"),
        F.collect_list(F.when(F.col("to") == F.col("seat"), F.struct("block", "subroot", "node", "proof"))).alias("here"))

    def beside(side) -> Column:
        return F.array_join(F.filter("children", side)["hash"], "")

    own = F.col("row.node")
    level = F.struct(beside(lambda c: c["node"] < own).alias("left"), beside(lambda c: c["node"] > own).alias("right"))
    before = F.aggregate(F.filter("children", lambda c: c["node"] < own), F.lit(0).cast("long"), lambda n, c: n + c["width"])
    return heard.withColumn("row", F.explode("here")).select(
        "row.block", "row.subroot", "tree", F.col("parent").alias("node"),
        F.sha2(F.array_join("children.hash", "").cast("binary"), 256).alias("hash"),
        (before + F.col("to")).alias("seat"), F.concat("row.proof", F.array(level)).cast(PROOF).alias("proof"))


def climb_together(blocks: DataFrame, fanout: int) -> DataFrame:
    """Exchange until every tree has one node left; a tree that has it rests while others go on."""
    columns = blocks.columns
    while True:
        blocks = staged(blocks.select(*columns), "tree_round")
        growing = blocks.filter("node > 0").select("tree").distinct()
        if growing.isEmpty():
            return blocks
        blocks = (exchange(blocks.join(growing, "tree", "left_semi"), fanout).select(*columns)
                  .union(blocks.join(growing, "tree", "left_anti").select(*columns)))


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = FANOUT,
                block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with their group's ``subroot``, the ``root`` of all and their ``proof``.

    ``leaf`` is a column with each row's digest in hex. The rows of a ``group``
    follow each other by ``order``, then by digest; missing values come first
    and form a group like others. ``fanout`` neighbouring nodes (the last ones
    of a level may be fewer, or one) have the SHA-256 of their joined hashes
    above them, until one is left; a group of one row has its digest as its
    subroot. Groups follow each other in the order of their UTF-8 bytes.

    Repeated rows are leaves of their own. An empty table has no rows here and
    no root. All other columns are kept, but for those named like the new ones.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(F.struct(*map(F.col, kept)).alias("row"), F.col(group).alias("of"), F.col(order).alias("by"), F.col(leaf).alias("leaf"))
    leaves = numbered(staged(leaves, "leaves"), F.col("of").asc_nulls_first(), F.col("by").asc_nulls_first(), F.col("leaf"))
    trees = leaves.groupBy("of").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size"))
    trees = numbered(trees, F.col("start"), name="tree").withColumnRenamed("of", "named")
    size = fanout ** block_levels
    at = F.col("place") - F.col("start")
    leaves = staged(leaves.join(trees, F.col("of").eqNullSafe(F.col("named"))).select(
        "row", "leaf", "tree", F.floor(at / size).alias("node"), at.alias("place"), (F.col("size") <= size).alias("whole")), "placed_leaves")
    tops = block_tops(leaves, fanout, block_levels).select(
        F.struct("tree", "node").alias("block"), F.lit("").alias("subroot"), "tree", "node", "hash",
        F.lit(0).cast("long").alias("seat"), F.array().cast(PROOF).alias("proof"))
    subroots = climb_together(tops, fanout)
    # The groups' trees are the nodes of one more tree, and the blocks go on from where they stand.
    roots = climb_together(subroots.select(
        "block", F.col("hash").alias("subroot"), F.lit(0).cast("long").alias("tree"), F.col("tree").alias("node"), "hash", "seat", "proof"), fanout)
    roots = roots.select("block.tree", "block.node", "subroot", F.col("hash").alias("root"), F.col("proof").alias("above"))

    def prove(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        hashes = _levels(block.column("leaf").to_pylist(), block.column("whole")[0].as_py(), fanout, block_levels)
        subroot, root, above = (top.column(c)[0].as_py() for c in ("subroot", "root", "above"))
        proofs = [below + above for below in _block_proofs(hashes, fanout)]
        return pa.table({"row": block.column("row"), "subroot": pa.array([subroot] * len(block)),
                         "root": pa.array([root] * len(block)), "proof": pa.array(proofs, _PROOF)})

    kind = leaves.schema["row"].dataType.simpleString()
    proven = (leaves.groupBy("tree", "node").cogroup(roots.groupBy("tree", "node"))
              .applyInArrow(prove, f"row {kind}, subroot string, root string, proof {PROOF}"))
    return proven.select("row.*", "subroot", "root", "proof")
