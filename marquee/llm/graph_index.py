"""A hierarchical navigable small-world graph over the rows of a matrix.

Every vector is linked to near but mutually distant neighbours. Each layer
holds a random fraction of the one below, so a search first takes long steps
among few vectors and ends with short steps among all.
"""

from __future__ import annotations

import heapq

import numpy as np

NEIGHBOURS = 12


class GraphIndex:
    """Index of unit vectors by inner product. Equal input gives equal graphs."""

    def __init__(self, data: np.ndarray, beam: int = 48, seed: int = 7):
        self.data = data
        draws = np.random.default_rng(seed).random(len(data))
        self.levels = np.floor(-np.log(np.maximum(draws, 1e-12)) / np.log(NEIGHBOURS)).astype(int)
        self.layers: list[dict[int, np.ndarray]] = []
        self.entry = 0
        for i in range(len(data)):
            self._add(i, beam)

    def _add(self, i: int, beam: int) -> None:
        start, top = [self.entry], len(self.layers) - 1
        for layer in range(top, -1, -1):
            if layer > self.levels[i]:
                start = [self._beam(self.data[i], start, layer, 1)[0][1]]
                continue
            found = self._beam(self.data[i], start, layer, beam)
            links = self.layers[layer]
            links[i] = near = self._spread(np.array([j for _, j in found]), np.array([s for s, _ in found]), NEIGHBOURS)
            most = NEIGHBOURS * (2 if layer == 0 else 1)
            for j in near:
                own = np.append(links[j], i)
                links[j] = own if len(own) <= most else self._spread(own, self.data[own] @ self.data[j], most)
            start = [j for _, j in found]
        while len(self.layers) <= self.levels[i]:
            self.layers.append({i: np.empty(0, np.int64)})
            self.entry = i

    def _spread(self, ids: np.ndarray, nearness: np.ndarray, most: int) -> np.ndarray:
        """The nearest ``most`` ids, first those nearer to the vector than to
        any id already chosen, so that links lead in all directions."""
        order = np.argsort(-nearness, kind="stable")
        ids, nearness = ids[order], nearness[order]
        if len(ids) <= most:
            return ids
        between = self.data[ids] @ self.data[ids].T
        closest, chosen = np.full(len(ids), -np.inf), []
        for k in range(len(ids)):
            if closest[k] < nearness[k]:
                chosen.append(k)
                if len(chosen) == most:
                    break
                np.maximum(closest, between[k], out=closest)
        rest = [k for k in range(len(ids)) if k not in set(chosen)]
        return ids[(chosen + rest)[:most]]

    def _beam(self, query: np.ndarray, start: list[int], layer: int, beam: int, within: float = np.inf) -> list[tuple[float, int]]:
        """(nearness, id) of the ``beam`` nearest vectors found, and of all found
        that are at least ``within`` near, nearest first."""
        links, seen = self.layers[layer], set(start)
        first = list(zip((self.data[start] @ query).tolist(), start))
        ahead, kept, found = [(-s, j) for s, j in first], first[:], first[:]
        heapq.heapify(ahead)
        heapq.heapify(kept)
        while ahead:
            nearness, i = heapq.heappop(ahead)
            if len(kept) >= beam and -nearness < min(kept[0][0], within):
                break
            new = [j for j in links[i].tolist() if j not in seen]
            if not new:
                continue
            seen.update(new)
            for s, j in zip((self.data[new] @ query).tolist(), new):
                if len(kept) < beam or s > kept[0][0] or s >= within:
                    heapq.heappush(ahead, (-s, j))
                    found.append((s, j))
                    (heapq.heappush if len(kept) < beam else heapq.heappushpop)(kept, (s, j))
        least = min(kept[0][0], within)
        return sorted((x for x in found if x[0] >= least), reverse=True)

    def search(self, query: np.ndarray, beam: int, within: float) -> np.ndarray:
        """Ids of the vectors found at least ``within`` near, and the nearest."""
        start = [self.entry]
        for layer in range(len(self.layers) - 1, 0, -1):
            start = [self._beam(query, start, layer, 1)[0][1]]
        found = self._beam(query, start, 0, beam, within)
        return np.array([j for k, (s, j) in enumerate(found) if s >= within or k == 0])
