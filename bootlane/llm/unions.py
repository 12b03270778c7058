"""Sets of linked numbers, merged in memory within one task."""

from __future__ import annotations

from collections.abc import Iterable


class Unions:
    """Disjoint sets over 0 to n - 1; a set is known by its smallest number."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def link(self, pairs: Iterable[tuple[int, int]]) -> None:
        for a, b in pairs:
            a, b = self.find(a), self.find(b)
            if a != b:
                self.parent[max(a, b)] = min(a, b)

    def roots(self) -> list[int]:
        return [self.find(x) for x in range(len(self.parent))]
