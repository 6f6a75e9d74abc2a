"""Sorted runs of suffixes, front-coded, and their merge by a loser tree.

A run lists suffixes in order; each is stored as the length of the prefix it shares with
the one before, and the rest.  The merge keeps, for every suffix in the tree, the prefix
known to be shared with the last winner.  The suffix that shares more comes first; only
where both share the same length are bytes compared, and only those after it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Run = tuple[bytes, bytes]  # shared lengths, one byte each; the rests, one after the other


def front_code(suffixes: np.ndarray) -> Run:
    """Code the rows of a sorted byte matrix (at most 255 wide)."""
    width = suffixes.shape[1]
    shared = np.zeros(len(suffixes), np.int64)
    differ = suffixes[1:] != suffixes[:-1]
    shared[1:] = np.where(differ.any(1), differ.argmax(1), width)
    rest = suffixes[np.arange(width) >= shared[:, None]]
    return shared.astype(np.uint8).tobytes(), rest.tobytes()


def _first_difference(a: bytes, b: bytes, known: int) -> tuple[int, bool]:
    """Where a and b first differ after their known common prefix, and whether a is smaller."""
    x, y = int.from_bytes(a[known:], "big"), int.from_bytes(b[known:], "big")
    return len(a) - ((x ^ y).bit_length() + 7) // 8, x <= y


class LoserTree:
    """Merges runs of equally long suffixes."""

    def __init__(self, runs: Sequence[Run], width: int):
        self.width = width
        self.shared = [r[0] for r in runs]
        self.rest = [r[1] for r in runs]
        self.next = [0] * len(runs)
        self.at = [0] * len(runs)
        self.size = 1 << max(0, len(runs) - 1).bit_length()
        self.current: list[bytes | None] = [None] * self.size
        self.common = [0] * self.size  # prefix shared with the last winner on the way up
        for r in range(len(runs)):
            self._advance(r)
            self.common[r] = 0
        self.losers = [0] * self.size
        self.winner = self._build(1)

    def _advance(self, r: int) -> None:
        k = self.next[r]
        if k >= len(self.shared[r]):
            self.current[r] = None
            return
        shared, at = self.shared[r][k], self.at[r]
        end = at + self.width - shared
        before = self.current[r]
        self.current[r] = (before[:shared] if before else b"") + self.rest[r][at:end]
        self.common[r] = shared
        self.next[r], self.at[r] = k + 1, end

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser learns what it shares with the winner."""
        x, y = self.current[a], self.current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if self.common[a] != self.common[b]:
            return (a, b) if self.common[a] > self.common[b] else (b, a)
        shared, first = _first_difference(x, y, self.common[a])
        winner, loser = (a, b) if first else (b, a)
        self.common[loser] = shared
        return winner, loser

    def _build(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        winner, self.losers[node] = self._play(self._build(2 * node), self._build(2 * node + 1))
        return winner

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """For every suffix in order: its run, and what it shares with the one before."""
        runs, common = [], []
        r = self.winner
        while self.current[r] is not None:
            runs.append(r)
            common.append(self.common[r])
            self._advance(r)
            node = (r + self.size) >> 1
            while node:
                r, self.losers[node] = self._play(r, self.losers[node])
                node >>= 1
        return np.array(runs, np.int64), np.array(common, np.int64)
