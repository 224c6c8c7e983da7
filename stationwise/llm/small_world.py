"""A hierarchical navigable small-world graph over one shard of vectors, as flat neighbour arrays.

Everything works on many vectors at once: a beam search moves all its queries
a step at a time, and vectors enter a layer in batches that double its size at most.
"""

from __future__ import annotations

import numpy as np

FOLLOWED = 4  # vectors whose neighbours a search looks at in one step


class SmallWorld:
    """Layers of links between vectors of equal length, nearest by inner product.

    A vector reaches each higher layer with a chance of 1 in ``links``. In a
    layer it keeps at most twice ``links`` neighbours, chosen so that none is
    nearer to another neighbour than to the vector itself. Groups of vectors
    whose products with each other are zero get no links between them, so what
    no path from the first vector leads to is compared with every query.
    """

    def __init__(self, vectors: np.ndarray, links: int = 16, beam: int = 96, seed: int = 5):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.links, self.beam = links, beam
        draw = np.random.default_rng(seed).random(len(vectors))
        height = np.floor(-np.log(np.maximum(draw, 1e-12)) / np.log(links)).astype(int)
        self.order = np.argsort(-height, kind="stable")  # the highest vectors enter every layer first
        self.layers: list[np.ndarray] = []  # top layer first
        for level in range(height.max(), -1, -1):
            self._add_layer(self.order[:int((height >= level).sum())])
        self.apart = self._unreached()

    def _unreached(self) -> np.ndarray:
        """The vectors to which no links of the bottom layer lead from the first vector."""
        reached = np.zeros(len(self.vectors) + 1, bool)
        reached[-1] = True  # stands for empty places
        fresh = self.order[:1]
        while len(fresh):
            reached[fresh] = True
            near = np.unique(self.layers[-1][fresh])
            fresh = near[~reached[near]]
        return np.flatnonzero(~reached)

    def _add_layer(self, members: np.ndarray) -> None:
        neighbours = np.full((len(self.vectors), 2 * self.links), -1, np.int32)
        at = min(len(members), 4 * self.links)
        self._link(neighbours, members[:at], np.tile(members[:at], (at, 1)))
        self.layers.append(neighbours)
        while at < len(members):
            new = members[at:at + min(at, 1024)]
            near = self._search(self.vectors[new], self.beam)[0]
            peers = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(peers, -np.inf)
            few = min(self.links, len(new) - 1)
            closest = new[np.argpartition(-peers, few - 1, axis=1)[:, :few]] if few else np.empty((len(new), 0), int)
            self._link(neighbours, new, np.hstack([near, closest]))
            at += len(new)

    def _choose(self, nodes: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of the ``found`` per node (-1: none), near ones first, each nearer to the node than to those before it."""
        found = np.where(found == nodes[:, None], -1, found)
        near = np.where(found >= 0, np.einsum("nd,ncd->nc", self.vectors[nodes], self.vectors[found]), -np.inf)
        order = np.argsort(-near, axis=1, kind="stable")
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        among = np.einsum("ncd,ned->nce", self.vectors[found], self.vectors[found])
        taken = np.zeros(found.shape, bool)
        for c in range(found.shape[1]):
            nearest = np.where(taken, among[:, c], -np.inf).max(1)
            fresh = ~((found == found[:, c:c + 1]) & taken).any(1)
            taken[:, c] = (found[:, c] >= 0) & (near[:, c] > nearest) & fresh & (taken.sum(1) < most)
        first = np.argsort(~taken, axis=1, kind="stable")[:, :most]
        chosen = np.where(np.take_along_axis(taken, first, 1), np.take_along_axis(found, first, 1), -1)
        return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)

    def _link(self, neighbours: np.ndarray, new: np.ndarray, found: np.ndarray) -> None:
        """Link new vectors to what was found near them, and those back to them."""
        width = neighbours.shape[1]
        for i in range(0, len(new), 256):
            part = slice(i, i + 256)
            neighbours[new[part], :self.links] = self._choose(new[part], found[part], self.links)
        chosen = neighbours[new, :self.links]
        source, target = np.repeat(new, self.links), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), counts.max(initial=0)), -1)
        back[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(starts, counts)] = source
        for i in range(0, len(nodes), 128):
            part = slice(i, i + 128)
            neighbours[nodes[part]] = self._choose(nodes[part], np.hstack([neighbours[nodes[part]], back[part]]), width)

    def _walk(self, neighbours: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search in one layer from ``start``; ids (-1: none) and inner products, best first."""
        n = len(queries)
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        seen[:, -1] = True
        rows = np.arange(n)[:, None]
        ids = np.full((n, beam), -1)
        near = np.full((n, beam), -np.inf, np.float32)
        open_ = np.zeros((n, beam), bool)
        fresh, active = start, np.arange(n)
        while len(active):
            # Of a vector found twice in this step, one stays.
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh = np.where(seen[active[:, None], fresh], -1, fresh)
            seen[active[:, None], fresh] = True
            score = np.where(fresh >= 0, np.einsum("nd,ncd->nc", queries[active], self.vectors[fresh]), -np.inf)
            all_ids, all_near = np.hstack([ids[active], fresh]), np.hstack([near[active], score])
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            is_open = np.hstack([open_[active], fresh >= 0])
            take = rows[:len(active)]
            ids[active], near[active], now_open = all_ids[take, best], all_near[take, best], is_open[take, best]
            # The best few that were not followed yet; their neighbours come next.
            follow = np.argsort(~now_open, axis=1, kind="stable")[:, :FOLLOWED]
            valid = now_open[take, follow]
            now_open[take, follow] = False
            open_[active] = now_open
            going = valid.any(1)
            at = np.where(valid, ids[active[:, None], follow], -1)[going]
            fresh = np.where(at[:, :, None] >= 0, neighbours[at], -1).reshape(len(at), FOLLOWED * neighbours.shape[1])
            active = active[going]
        return ids, near

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        start = np.tile(self.order[:1], (len(queries), 1))
        for neighbours in self.layers[:-1]:
            start = np.hstack([self._walk(neighbours, queries, start[:, :4], 4)[0], start[:, -1:]])
        return self._walk(self.layers[-1], queries, start, beam)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Ids of the ``beam`` vectors found nearest to each query, best first, -1 where there are fewer."""
        queries = np.asarray(queries, np.float32)
        return np.vstack([np.empty((0, beam), int)] + [self._nearest(queries[i:i + 256], beam) for i in range(0, len(queries), 256)])

    def _nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        if len(self.vectors) <= beam:  # all of them are asked for
            ids, near, apart = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf), np.arange(len(self.vectors))
        else:
            (ids, near), apart = self._search(queries, beam), self.apart
        if not len(apart):
            return ids
        twice = np.isin(ids, apart)  # a higher layer may have led to some of them
        ids, near = np.where(twice, -1, ids), np.where(twice, -np.inf, near)
        ids = np.hstack([ids, np.tile(apart, (len(queries), 1))])
        near = np.hstack([near, queries @ self.vectors[apart].T])
        return np.take_along_axis(ids, np.argsort(-near, axis=1, kind="stable")[:, :beam], 1)
