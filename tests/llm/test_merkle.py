import hashlib

from pyspark.sql import functions as F

from stationwise.llm.merkle import climb, proof_digest, row_digest, with_proofs

COLUMNS = "doc_id long, text string, lang string, tree int, place int, row string, proof string"


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_with_proofs(nodes, fanout):
    """Root and, per leaf, the hashes beside its path, from a plain list of leaves."""
    at, beside = list(range(len(nodes))), ["" for _ in nodes]
    while len(nodes) > 1:
        for leaf, node in enumerate(at):
            run = node - node % fanout
            beside[leaf] += "".join(nodes[run:node] + nodes[node + 1:run + fanout])
            at[leaf] = node // fanout
        nodes = [joined(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], beside


def expected(rows, fanout):
    by_lang = {}
    for doc_id, text, lang in rows:
        leaf = joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))
        by_lang.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree_with_proofs([leaf for _, _, leaf in sorted(by_lang[lang])], fanout) for lang in langs]
    root, above = tree_with_proofs([t[0] for t in trees], fanout)
    return sorted((leaf[2], subroot, root, hashlib.sha256((beside + top).encode()).hexdigest())
                  for lang, (subroot, proofs), top in zip(langs, trees, above)
                  for leaf, beside in zip(sorted(by_lang[lang]), proofs))


def proven(spark, rows, **options):
    table = spark.createDataFrame([(*r, 1, 2, "r", "p") for r in rows], COLUMNS).repartition(3)
    return with_proofs(table.withColumn("leaf", row_digest("doc_id", "text")), "lang", "doc_id", **options)


def test_equals_plain_trees_over_many_blocks(spark):
    """Groups of 1 to 100 leaves in blocks of 3, so that nodes have all numbers of blocks below them."""
    rows = [(i, f"text {i}", f"lang{n}") for n, size in enumerate([1, 100, 3, 28, 10, 2, 81]) for i in range(size)]
    found = proven(spark, rows, fanout=3, block_levels=1)
    digests = found.select("leaf", "subroot", "root", proof_digest(F.col("proof")), climb(F.col("leaf"), F.col("proof")).alias("folded"))
    digests = digests.collect()
    assert sorted(tuple(r)[:4] for r in digests) == expected(rows, 3)
    assert all(r.folded == r.root for r in digests)


def test_odd_rows(spark, odd_rows):
    rows = [(r[0], r[1], r[2] if len(r) > 2 else "en") for r in odd_rows]
    found = proven(spark, rows)
    assert found.columns == ["doc_id", "text", "lang", "tree", "place", "row", "leaf", "subroot", "root", "proof"]
    digests = found.select("leaf", "subroot", "root", proof_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, digests)) == expected(rows, 8)


def test_empty_table_and_single_row(spark):
    assert proven(spark, []).isEmpty()
    only = proven(spark, [(1, "a", None)]).first()
    assert only.leaf == only.subroot == only.root and only.proof == []


def test_changed_rows_are_found_out(spark):
    rows = [(i, f"Text {i}", "en") for i in range(30)]
    found = proven(spark, rows).withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    changed = found.filter(climb(row_digest("doc_id", "text"), F.col("proof")) != F.col("root"))
    assert sorted(r.doc_id for r in changed.collect()) == [0, 7, 14, 21, 28]


def test_lengths_keep_neighbouring_columns_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("-", None), (None, "-")], "a string, b string")
    assert rows.select(row_digest("a", "b")).distinct().count() == 4
