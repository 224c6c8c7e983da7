import numpy as np
import pytest
from pyspark.sql import functions as F

from stationwise.llm import hard_negatives
from stationwise.llm.hard_negatives import Tree, Wanted, mine, spanning_tree

COLUMNS = "vec_id long, label int, embedding array<float>, rank int, score double"


def every_pair(rows, every=4, positives=2, negatives=3):
    """The same result from all pairs of rows."""
    rows = sorted(rows)
    steps = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, _, v in rows}
    found = []
    for anchor, label, _ in rows:
        if anchor % every:
            continue
        scored = sorted((-int(steps[anchor] @ steps[i]), i, other) for i, other, _ in rows
                        if i != anchor and len(steps[i]) == len(steps[anchor]))
        for positive in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -30 * positive[0] <= -100 * s[0] <= -90 * positive[0]]
            found += [(anchor, positive[1], rank, s[1], -positive[0], -s[0]) for rank, s in enumerate(fits[:negatives], 1)]
    return sorted(found)


def test_equals_all_pairs_over_several_groups_and_shards(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", (10, 90))
    monkeypatch.setattr(hard_negatives, "BOUNDS", 200)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(5, 6))
    rows = [(i, i % 5, (centres[(i // 3) % 5] + draw.normal(size=6) * 0.3).round(1).tolist()) for i in range(300)]
    rows += [(i, i % 3, rows[7][2]) for i in range(300, 340)]  # many equal vectors, so many ties
    rows += [(i, i % 2, [1.0, 0.5 + i % 7]) for i in range(340, 370)]  # vectors of another length
    table = spark.createDataFrame([(*r, 1, 0.5) for r in rows], COLUMNS).repartition(5)
    found = mine(table, F.col("vec_id") % 4 == 0, positives=2, negatives=3)
    assert sorted(map(tuple, found.collect())) == every_pair(rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_rows_without_id_label_or_finite_vector_take_no_part(spark):
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.1]), (2, 2, [0.5, 0.0]), (2, 2, [0.5, 0.0])]
    odd = [(None, 1, [1.0, 0.0]), (3, None, [1.0, 0.0]), (4, 1, None), (5, 2, [float("nan"), 1.0]),
           (6, 2, [float("inf"), 1.0]), (7, 2, [None, 1.0]), (8, 2, [0.0, 0.0]), (9, 1, [])]
    table = spark.createDataFrame([(*r, 1, 0.5) for r in good + odd], COLUMNS)
    assert [tuple(r) for r in mine(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 256 * 256, 128 * 256)]
    assert mine(table.limit(0), F.col("vec_id") == 0).isEmpty()
    assert mine(table, F.col("vec_id") == 77).isEmpty()


def test_tree_joins_near_anchors():
    order, parent, edge = spanning_tree(np.array([[0.0], [10.0], [1.0], [11.0], [3.0]]))
    assert order == [0, 2, 4, 1, 3] and parent.tolist() == [-1, 4, 0, 1, 2] and edge.tolist() == [0, 7, 1, 1, 2]


def test_bounds_spare_scores(monkeypatch):
    """Far fewer rows are scored than there are pairs when anchors lie close together."""
    import pyarrow as pa

    scored = []
    add = Wanted.add
    monkeypatch.setattr(Wanted, "add", lambda self, scores, ids: scored.append(len(ids)) or add(self, scores, ids))
    draw = np.random.default_rng(4)
    anchors = np.round(draw.normal(size=6) * 200 + draw.normal(size=(50, 6)) * 3)
    order, parent, edge = spanning_tree(anchors)
    step = np.argsort(order)
    table = pa.table({"vec_id": order, "label": [1] * 50, "parent": np.where(parent < 0, -1, step[parent])[order], "edge": edge[order],
                      "vector": anchors[order].tolist(), "positives": [[90_000]] * 50})
    tree = Tree(table, False, 10, 30, 90)
    rows = np.round(draw.normal(size=(4000, 6)) * 200)
    tree.score(np.arange(100, 4100), np.full(4000, 2), rows)
    assert sum(scored) < 0.5 * 50 * 4000
    exact = anchors[order[0]] @ rows.T
    wanted = np.sort(exact[(exact >= 27_000) & (exact <= 81_000)])[::-1][:10]
    assert [s for a, _, _, s in tree.found() if a == order[0]] == pytest.approx(wanted)
