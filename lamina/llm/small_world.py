"""A hierarchical navigable small-world graph over unit vectors."""

from __future__ import annotations

import heapq
import math

import numpy as np


class SmallWorld:
    """Layered proximity graph. ``near`` returns all vectors it finds above a similarity."""

    def __init__(self, vectors: np.ndarray, links: int = 12, width: int = 48, seed: int = 5) -> None:
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.links = links
        n = len(vectors)
        heights = (-np.log(1 - np.random.default_rng(seed).random(n)) / math.log(links)).astype(int)
        self.layers: list[dict[int, list[int]]] = []
        # Links between each vector and the most similar one before it. They are
        # never dropped, so every vector can be reached, in dense groups too.
        self.tree: list[list[int]] = [[] for _ in range(n)]
        self.entry = 0
        for i in range(n):
            self._insert(i, int(heights[i]), width)

    def _search(self, query: np.ndarray, starts: list[int], layer: int, width: int,
                least: float = 2.0) -> list[tuple[float, int]]:
        """The ``width`` most similar vectors found, and all others found of ``least`` or more."""
        graph = self.layers[layer]
        seen = set(starts)
        scores = (self.vectors[starts] @ query).tolist()
        todo = [(-s, i) for s, i in zip(scores, starts)]
        heapq.heapify(todo)
        best = sorted(zip(scores, starts))[-width:]
        heapq.heapify(best)
        more: list[tuple[float, int]] = []
        while todo:
            score, i = heapq.heappop(todo)
            if -score < best[0][0] and len(best) >= width and -score < least:
                break
            fresh = [j for j in (graph[i] if layer else {*graph[i], *self.tree[i]}) if j not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for s, j in zip((self.vectors[fresh] @ query).tolist(), fresh):
                if len(best) < width:
                    heapq.heappush(best, (s, j))
                elif s > best[0][0]:
                    out = heapq.heapreplace(best, (s, j))
                    if out[0] >= least:
                        more.append(out)
                elif s >= least:
                    more.append((s, j))
                else:
                    continue
                heapq.heappush(todo, (-s, j))
        return sorted(best + more, reverse=True)

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` neighbours, those first that aren't closer to one already taken."""
        ids = [i for _, i in found]
        own = self.vectors[ids]
        between = own @ own.T
        taken: list[int] = []
        for k, (score, _) in enumerate(found):
            if len(taken) == most:
                break
            if not taken or between[k, taken].max() < score:
                taken.append(k)
        held = set(taken)
        taken += [k for k in range(len(found)) if k not in held][:most - len(taken)]
        return [ids[k] for k in taken]

    def _insert(self, i: int, height: int, width: int) -> None:
        query, start = self.vectors[i], [self.entry]
        top = len(self.layers) - 1
        for layer in range(top, height, -1):
            start = [self._search(query, start, layer, 1)[0][1]]
        for layer in range(min(top, height), -1, -1):
            found = self._search(query, start, layer, width)
            graph, most = self.layers[layer], self.links * (2 if layer == 0 else 1)
            graph[i] = self._spread(found, self.links)
            for j in graph[i]:
                graph[j].append(i)
                if len(graph[j]) > most:
                    scores = self.vectors[graph[j]] @ self.vectors[j]
                    graph[j] = self._spread(sorted(zip(scores.tolist(), graph[j]), reverse=True), most)
            start = [j for _, j in found]
        if top >= 0:
            self.tree[i].append(start[0])
            self.tree[start[0]].append(i)
        while len(self.layers) <= height:
            self.layers.append({i: []})
            self.entry = i

    def near(self, query: np.ndarray, least: float, width: int) -> list[int]:
        """Vectors of similarity ``least`` or more that a search with this beam width finds."""
        start = [self.entry]
        for layer in range(len(self.layers) - 1, 0, -1):
            start = [self._search(query, start, layer, 1)[0][1]]
        return [i for s, i in self._search(query, start, 0, width, least) if s >= least]
