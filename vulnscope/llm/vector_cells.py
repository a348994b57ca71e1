"""An inverted multi-index: vectors in cells made by two codebooks, one for each half.

A query visits cells from the best upper bound of their scores downwards and stops when no cell
left can change its answer, so answers are exact whatever the codebooks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

EXACT_LENGTH = 4096  # sums of products of two such vectors stay below 2 ** 24


def train_codebooks(vectors: np.ndarray, centres: int, rounds: int = 8) -> list[np.ndarray]:
    """K-means centres of the left and right halves of some sample vectors."""
    half = (vectors.shape[1] + 1) // 2
    return [_centres(part.astype(np.float64), centres, rounds) for part in (vectors[:, :half], vectors[:, half:])]


def _centres(points: np.ndarray, centres: int, rounds: int) -> np.ndarray:
    different = np.unique(points, axis=0)
    found = different[np.linspace(0, len(different) - 1, min(centres, len(different))).astype(int)] if len(different) else np.zeros((1, points.shape[1]))
    for _ in range(rounds if len(points) else 0):
        own = nearest(points, found)
        sums = np.zeros_like(found)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(found))[:, None]
        found = np.where(sizes > 0, sums / np.maximum(sizes, 1), found)
    return found


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """Vectors of whole numbers with ids and labels, sorted by cell. Ids ascend within a cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.half = codebooks[0].shape[1]
        vectors = vectors.astype(np.float64)
        self.codebooks, self.radii, own = codebooks, [], []
        for part, centres in zip((vectors[:, :self.half], vectors[:, self.half:]), codebooks):
            near = nearest(part, centres)
            far = np.zeros(len(centres))
            np.maximum.at(far, near, np.sqrt(((part - centres[near]) ** 2).sum(1)))
            self.radii.append(far)
            own.append(near)
        cell = own[0] * len(codebooks[1]) + own[1]
        order = np.lexsort((ids, cell))
        # Short vectors have scores that single precision holds exactly, in half the time.
        self.longest = float(np.sqrt((vectors ** 2).sum(1).max(initial=0)))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.slim = self.vectors.astype(np.float32) if self.longest < EXACT_LENGTH else None
        self.cuts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Filled cells as (upper bound of their scores, first row, last row), best bound first.

        A half's score is at most the centre's plus the query's length times the cell's radius.
        Both halves are sorted by that bound; a heap holds the next pairs, and taking one adds its
        neighbours."""
        bounds = []
        for part, centres, far in zip((query[:self.half], query[self.half:]), self.codebooks, self.radii):
            most = centres @ part + np.linalg.norm(part) * far
            bounds.append((most + 1e-9 * (1 + np.abs(most)), np.argsort(-most, kind="stable").tolist()))
        (left, first), (right, second) = bounds
        heap = [(-left[first[0]] - right[second[0]], 0, 0)]
        while heap:
            bound, a, b = heapq.heappop(heap)
            cell = first[a] * len(second) + second[b]
            if self.cuts[cell] < self.cuts[cell + 1]:
                yield -bound, self.cuts[cell], self.cuts[cell + 1]
            if b + 1 < len(second):
                heapq.heappush(heap, (-left[first[a]] - right[second[b + 1]], a, b + 1))
            if b == 0 and a + 1 < len(first):
                heapq.heappush(heap, (-left[first[a + 1]] - right[second[0]], a + 1, 0))

    def search(self, query: np.ndarray, label: int, same: bool, windows: list[tuple[float, float]], k: int,
               but: int | None = None) -> list[list[tuple[int, int]]]:
        """For each window of scores (least, most), its ``k`` best rows as (score, id): higher
        scores first, then smaller ids. Rows have the ``label`` (``same``) or another one, and
        not the id ``but``. Visiting stops when every window is certain: it is full and its last
        score is above the next bound, or the bound is below the window."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        floor = [least for least, _ in windows]  # scores below can't enter any more
        slim = self.slim is not None and np.linalg.norm(query) < EXACT_LENGTH
        vectors, factor = (self.slim, query.astype(np.float32)) if slim else (self.vectors, query)
        for bound, a, b in self.cells(query):
            if bound < min(floor):
                break
            scores = vectors[a:b] @ factor
            fits = (self.labels[a:b] == label) == same
            if but is not None:
                fits &= self.ids[a:b] != but
            for w, (_, most) in enumerate(windows):
                at = np.flatnonzero(fits & (scores >= floor[w]) & (scores <= most))
                if not len(at):
                    continue
                if len(at) > k:
                    at = at[np.lexsort((self.ids[a:b][at], -scores[at]))[:k]]
                merged = found[w] + [(-int(s), int(i)) for s, i in zip(scores[at], self.ids[a:b][at])]
                found[w] = sorted(merged)[:k]
                if len(found[w]) == k:
                    floor[w] = -found[w][-1][0]
        return [[(-s, i) for s, i in best] for best in found]
