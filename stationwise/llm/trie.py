"""Similarity join of sets in a prefix tree.

The sets are written in one global order of their elements, frequent ones
first, and stored in a tree in which common beginnings share a node. A probe
walks down the tree once for all sets: what it shares with a node counts for
every set below, and a subtree is left as soon as the elements that remain on
either side can't bring any of its sets to the required similarity.
"""

from __future__ import annotations

import numpy as np


class PrefixTree:
    """A compressed prefix tree over sets of 64-bit elements, with nodes as flat arrays by level."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.lexsort((values, -counts))] = np.arange(len(values))
        self.n_shared = int((counts > 1).sum())
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        ranks = rank[place.ravel()]
        # An element of one set only is never shared; it counts in the set's size alone.
        owner, ranks = owner[ranks < self.n_shared], ranks[ranks < self.n_shared]
        ranks = ranks[np.lexsort((ranks, owner))]
        ends = np.cumsum(np.bincount(owner, minlength=len(sets)))
        self.paths = np.split(ranks, ends[:-1])
        self._build()

    def _build(self) -> None:
        keys = [p.astype(">u4").tobytes() for p in self.paths]
        start, end, owner, parent = [0], [0], [0], [0]
        self.node = np.zeros(len(self.paths), np.int64)
        stack, before = [0], None

        def add(*row: int) -> None:
            for column, value in zip((start, end, owner, parent), row):
                column.append(value)
            stack.append(len(start) - 1)

        for i in sorted(range(len(keys)), key=keys.__getitem__):
            path = self.paths[i]
            common = 0
            if before is not None:
                n = min(len(path), len(before))
                differ = np.flatnonzero(path[:n] != before[:n])
                common = int(differ[0]) if len(differ) else n
            below = 0
            while end[stack[-1]] > common:
                below = stack.pop()
            if end[stack[-1]] < common:  # the common beginning ends inside a node, which is split there
                top = stack[-1]
                add(end[top], common, owner[below], top)
                start[below], parent[below] = common, stack[-1]
            if len(path) > common:
                add(common, len(path), i, stack[-1])
            self.node[i] = stack[-1]
            before = path
        self.parent, self.end = np.array(parent), np.array(end)
        first = np.array(start)
        order = np.argsort(first[1:], kind="stable") + 1
        level = np.zeros(len(first), np.int64)
        for v in order:
            level[v] = level[parent[v]] + 1
        self.longest, self.smallest = self.end.copy(), np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(self.smallest, self.node, self.sizes)
        for v in order[::-1]:
            p = parent[v]
            self.longest[p] = max(self.longest[p], self.longest[v])
            self.smallest[p] = min(self.smallest[p], self.smallest[v])
        self.last = np.array([self.paths[o][e - 1] if e else -1 for o, e in zip(owner, end)])
        self.levels = []
        for k in range(1, level.max() + 1):
            nodes = np.flatnonzero(level == k)
            runs = [self.paths[owner[v]][first[v]:end[v]] for v in nodes]
            self.levels.append((nodes, np.concatenate(runs), np.cumsum([0, *map(len, runs)])[:-1]))

    def similar(self, i: int) -> np.ndarray:
        """The sets whose Jaccard similarity with set ``i`` is at least the required percentage."""
        path, size = self.paths[i], self.sizes[i]
        holds = np.zeros(self.n_shared, np.int64)
        holds[path] = 1
        overlap = np.full(len(self.parent), -1)
        overlap[0] = 0
        for nodes, elements, starts in self.levels:
            above = overlap[self.parent[nodes]]
            if above.max() < 0:
                break
            shared = above + np.add.reduceat(holds[elements], starts)
            rest = np.minimum(self.longest[nodes] - self.end[nodes],
                              len(path) - np.searchsorted(path, self.last[nodes], "right"))
            enough = (100 + self.percent) * (shared + rest) >= self.percent * (size + self.smallest[nodes])
            overlap[nodes] = np.where((above >= 0) & enough, shared, -1)
        shared = overlap[self.node]
        return np.flatnonzero((shared >= 0) & ((100 + self.percent) * shared >= self.percent * (size + self.sizes)))


def meeting_blocks(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Numbers of the sets that may be similar to others, in blocks between which no two sets can be.

    A set shares at least ``percent`` of its elements with any similar one. So
    one that shares fewer with all others is out, and similar sets have an
    element in common even when each leaves aside its most frequent ones, up to
    one fewer than it has to share.
    """
    sizes = np.array([len(s) for s in sets])
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    element, owner = element.ravel(), np.repeat(np.arange(len(sets)), sizes)
    shared = counts[element] > 1
    element, owner = element[shared], owner[shared]
    order = np.lexsort((element, counts[element], owner))
    element, owner = element[order], owner[order]
    held = np.bincount(owner, minlength=len(sets))
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(held) - held, held)
    meets = turn <= (held + sizes * percent // -100)[owner]  # the rarest ones: held - least + 1, none if that is not positive
    element, owner = element[meets], owner[meets]
    block, before = np.arange(len(sets)), None
    while before is None or (block != before).any():
        before = block
        lowest = np.full(len(counts), len(sets))
        np.minimum.at(lowest, element, block[owner])
        block = block.copy()
        np.minimum.at(block, owner, lowest[element])
        block = block[block]
    order = np.argsort(block, kind="stable")
    blocks = np.split(order, np.flatnonzero(np.diff(block[order])) + 1)
    return [b for b in blocks if len(b) > 1]


def join_groups(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """Merge ``groups`` (a label per set) wherever two of their sets are similar; returns the new labels.

    Each block of sets that may be similar has a tree of its own, so texts that
    are merely chained by common phrases don't all search each other.
    """
    groups = np.unique(groups, return_inverse=True)[1]
    leader = np.arange(groups.max() + 1)

    def lead(group: int) -> int:
        while leader[group] != group:
            leader[group] = group = leader[leader[group]]
        return group

    for block in meeting_blocks(sets, percent):
        for old, new in set(zip(groups[block].tolist(), _join_block([sets[i] for i in block], groups[block], percent).tolist())):
            leader[lead(old)] = lead(new)
    return np.unique([lead(g) for g in groups.tolist()], return_inverse=True)[1]


def _join_block(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """The groups of a block's sets after one search of its tree.

    Only sets outside the largest group are probed, as a link between two groups
    always has an end in one of those; near copies thus join after few probes.
    """
    groups, probed, tree = groups.copy(), np.zeros(len(sets), bool), None
    while True:
        waiting = np.flatnonzero(~probed & (groups != np.bincount(groups).argmax()))
        if not len(waiting):
            return groups
        tree = tree or PrefixTree(sets, percent)
        probe = waiting[0]
        probed[probe] = True
        joined = np.unique(groups[np.append(tree.similar(probe), probe)])
        if len(joined) > 1:
            groups[np.isin(groups, joined)] = joined[0]
