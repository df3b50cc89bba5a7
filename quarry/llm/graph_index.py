"""A hierarchical navigable small-world graph over unit vectors, in NumPy.

Vectors are inserted and searched in batches: one step of the beam search
expands the best open candidate of every query of a batch at once. Level 0
holds all vectors, each higher level about one in ``DEGREE`` of the one below;
a search enters at the top and carries its best hits down.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

DEGREE = 16
BATCH = 512
BUILD_BEAM = 24


class GraphIndex:
    def __init__(self, vectors: np.ndarray, seed: int = 7):
        """Index the rows of ``vectors`` (unit length, float32)."""
        self.x = vectors
        n = len(vectors)
        draw = np.random.default_rng(seed).random(n)
        self.level = level = np.minimum((-np.log(np.maximum(draw, 1e-12)) / np.log(DEGREE)).astype(int), 4)
        order = np.argsort(-level, kind="stable")
        self.links = [np.full((n, DEGREE), -1, np.int32) for _ in range(int(level.max(initial=0)) + 1)]
        self.entry = order[:1]
        done = 0
        while done < n:
            # Early batches are small, so that later ones find a connected graph.
            batch = order[done:done + min(BATCH, max(1, done))]
            for depth in range(len(self.links)):
                members = batch[level[batch] >= depth]
                if len(members):
                    self._insert(members, depth, empty=done == 0)
            done += len(batch)

    def neighbours(self) -> pa.ListArray:
        """The links of every vector as one list: ``DEGREE`` places for each of its levels, from 0 up."""
        starts = np.concatenate([[0], np.cumsum((self.level + 1) * DEGREE)])
        flat = np.empty(starts[-1], np.int32)
        for depth, links in enumerate(self.links):
            rows = np.flatnonzero(self.level >= depth)
            flat[starts[rows][:, None] + depth * DEGREE + np.arange(DEGREE)] = links[rows]
        return pa.ListArray.from_arrays(starts.astype(np.int32), flat)

    @classmethod
    def restored(cls, vectors: np.ndarray, neighbours: pa.ListArray) -> GraphIndex:
        """The index of ``vectors`` that gave ``neighbours``."""
        index = cls.__new__(cls)
        starts, flat = neighbours.offsets.to_numpy(), neighbours.values.to_numpy()
        index.x, index.level, index.links = vectors, np.diff(starts) // DEGREE - 1, []
        for depth in range(int(index.level.max()) + 1):
            rows = np.flatnonzero(index.level >= depth)
            links = np.full((len(vectors), DEGREE), -1, np.int32)
            links[rows] = flat[starts[rows][:, None] + depth * DEGREE + np.arange(DEGREE)]
            index.links.append(links)
        index.entry = np.flatnonzero(index.level == index.level.max())[:1]
        return index

    def _insert(self, batch: np.ndarray, depth: int, empty: bool) -> None:
        q = self.x[batch]
        near = q @ q.T
        np.fill_diagonal(near, -2)
        k = min(DEGREE, len(batch))
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        ids, sims = batch[top], np.take_along_axis(near, top, 1)
        if not empty:
            found, score = self.search(q, BUILD_BEAM, depth)
            ids, sims = np.hstack([found, ids]), np.hstack([score, sims])
        self.links[depth][batch] = self._diverse(batch, ids, sims)
        # Links back: each named node chooses again among its old and new neighbours.
        source = np.repeat(batch, DEGREE)
        target = self.links[depth][batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        turn = np.argsort(target, kind="stable")
        source, target = source[turn], target[turn]
        named, start, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(start, count)
        for low in range(0, int(count.max(initial=0)), DEGREE):
            part = (place >= low) & (place < low + DEGREE)
            some = np.flatnonzero(count > low)
            fresh = np.full((len(named), DEGREE), -1, np.int64)
            fresh[np.repeat(np.arange(len(named)), count)[part], place[part] - low] = source[part]
            rows = named[some]
            ids = np.hstack([self.links[depth][rows], fresh[some]])
            sims = np.einsum("bmd,bd->bm", self.x[ids], self.x[rows])
            sims[ids < 0] = -2
            self.links[depth][rows] = self._diverse(rows, ids, sims)

    def _diverse(self, rows: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Up to DEGREE neighbours per row, nearest first, skipping those nearer to a chosen one.

        Without the skipping, a vector with many near copies would only link to
        them, and the copies would form an island that no search enters.
        """
        order = np.argsort(-sims, axis=1, kind="stable")
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        out = np.full((len(rows), DEGREE), -1, np.int32)
        chosen = np.zeros((len(rows), DEGREE, self.x.shape[1]), np.float32)
        used = np.zeros(len(rows), int)
        for k in range(ids.shape[1]):
            c = self.x[ids[:, k]]
            close = np.einsum("bmd,bd->bm", chosen, c)
            close[np.arange(DEGREE)[None, :] >= used[:, None]] = -2
            take = np.flatnonzero((sims[:, k] > -1.5) & (ids[:, k] != rows) & (used < DEGREE)
                                  & (close.max(axis=1) < sims[:, k]))
            out[take, used[take]] = ids[take, k]
            chosen[take, used[take]] = c[take]
            used[take] += 1
        return out

    def search(self, queries: np.ndarray, beam: int, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of about the ``beam`` nearest vectors on a level; unused places hold cosine -2."""
        ids = np.repeat(self.entry[None, :], len(queries), axis=0)
        for level in range(len(self.links) - 1, depth - 1, -1):
            width = beam if level == depth else 4
            ids, sims = self._beam(queries, ids, width, self.links[level])
        return ids, sims

    def _beam(self, q: np.ndarray, start: np.ndarray, width: int, links: np.ndarray):
        n = len(q)
        ids = np.full((n, width), -1, np.int64)
        k = min(width, start.shape[1])
        ids[:, :k] = start[:, :k]
        sims = np.einsum("bmd,bd->bm", self.x[ids], q)
        sims[ids < 0] = -2
        closed = ids < 0
        seen = np.zeros((n, len(self.x) + 1), bool)
        seen[np.repeat(np.arange(n), width)[~closed.ravel()], ids[~closed]] = True
        live = np.arange(n)
        while True:
            score = np.where(closed[live], -3, sims[live])
            best = score.argmax(axis=1)
            more = score[np.arange(len(live)), best] > -3
            live, best = live[more], best[more]
            if not len(live):
                break
            closed[live, best] = True
            near = links[ids[live, best]]
            known = (near < 0) | seen[live[:, None], near]
            seen[live[:, None], near] = True
            reach = np.einsum("bmd,bd->bm", self.x[near], q[live])
            reach[known] = -2
            all_sims = np.hstack([sims[live], reach])
            top = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
            r = np.arange(len(live))[:, None]
            ids[live] = np.hstack([ids[live], near])[r, top]
            sims[live] = all_sims[r, top]
            closed[live] = np.hstack([closed[live], known])[r, top]
        return ids, sims
