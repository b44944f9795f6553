"""A cover tree for inner products with bounded scores.

Every vector gets one more component, so that all have the length of the longest.
They then lie on a sphere, where the angle to a node's centre and the angle that
its members spread over bound the inner product of a query with any of them, from
above and from below.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

from marquee.llm.search import EXACT, best, inner_products

#: Members that a node must have; smaller groups stay with the node above.
LEAST = 16


class CoverTree:
    """Over ``vectors`` of whole numbers with their ``ids`` and ``labels``.

    Level by level, the reach of a node halves: its members are dealt to centres
    within reach, taken in turn from those that no centre covers yet. ``bucket``
    holds the rows that a node compares itself, as a range; children have the rest."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = (vectors**2).sum(axis=1)
        self.length = np.sqrt(squares.max())
        lifted = np.column_stack([vectors, np.sqrt(squares.max() - squares)]) / (self.length or 1.0)
        near = lifted.astype(np.float32)
        near = near @ near.T
        rows, self.children, self.bucket, centres, spread = [], [], [], [], []
        stack = [(np.arange(len(ids)), 2.0, None)]
        while stack:
            members, reach, parent = stack.pop()
            if parent is not None:
                self.children[parent].append(len(centres))
            at, groups = len(centres), [members]
            while len(groups) == 1 and reach > 1e-3:  # else all members are alike
                reach /= 2
                groups = _cover(near, members, 1 - reach**2 / 2)
            large = [g for g in groups if len(g) >= LEAST] if len(groups) > 1 else []
            own = np.concatenate([np.empty(0, np.int64), *(g for g in groups if len(g) < LEAST or not large)])
            centres.append(members[0])
            # An angle from the chord, which unlike the cosine is exact for small ones.
            chord = np.sqrt(((lifted[members] - lifted[members[0]]) ** 2).sum(axis=1).max())
            spread.append(2 * np.arcsin(min(chord / 2, 1.0)))
            start = sum(map(len, rows))
            rows.append(own)
            self.bucket.append((start, start + len(own)))
            self.children.append([])
            stack += [(g, reach, at) for g in large]
        order = np.concatenate(rows)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.centres, self.spread = lifted[centres, :-1], np.array(spread)
        self.largest = np.abs(vectors).max()

    def scores(self, query: np.ndarray, start: int, end: int) -> np.ndarray:
        if np.abs(query).max() * self.largest * len(query) < EXACT:
            return (self.vectors[start:end] @ query).astype(np.int64)
        return inner_products(query[None], self.vectors[start:end])[0]

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner product that any member of each node can have."""
        most = np.linalg.norm(query) * self.length
        angle = np.arccos(np.clip(self.centres @ query / (np.linalg.norm(query) or 1.0), -1, 1))
        slack = 0.5 + 1e-7 * most
        return (most * np.cos(np.minimum(angle + self.spread, np.pi)) - slack,
                most * np.cos(np.maximum(angle - self.spread, 0)) + slack)

    def search(self, query: np.ndarray, wanted: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """For each window from ``lows`` to ``highs``, the k ``wanted`` rows with the
        highest scores inside it, as (-score, id), ties to smaller ids.

        Nodes come in order of the highest score they can have. One is skipped when
        it lies outside every window or below what the window already has."""
        found: list[list[tuple[int, int]]] = [[] for _ in lows]
        least, (lower, upper) = lows.copy(), self.bounds(query)
        queue = [(-upper[0], 0)]
        while queue and -queue[0][0] >= least.min(initial=np.inf):
            top, node = heappop(queue)
            inside = np.flatnonzero((-top >= least) & (lower[node] <= highs))
            if not len(inside):
                continue
            start, end = self.bucket[node]
            if start < end:
                scores = self.scores(query, start, end)
                for w in inside:
                    at = np.flatnonzero(wanted[start:end] & (scores >= least[w]) & (scores <= highs[w]))
                    if len(at):
                        at = at[best(scores[at], self.ids[start + at], k)]
                        found[w] = sorted([*found[w], *zip((-scores[at]).tolist(), self.ids[start + at].tolist())])[:k]
                        if len(found[w]) == k:
                            least[w] = max(least[w], -found[w][-1][0])
            for child in self.children[node]:
                heappush(queue, (-upper[child], child))
        return found


def _cover(near: np.ndarray, members: np.ndarray, least: float) -> list[np.ndarray]:
    """Groups of members whose cosine with the group's first is at least ``least``."""
    groups = []
    while len(members):
        close = near[members[0], members] >= least
        close[0] = True
        groups.append(members[close])
        members = members[~close]
    return groups
