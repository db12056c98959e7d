"""A logarithmic family of suffix arrays for finding long strings that occurred before."""

from __future__ import annotations

import numpy as np


class SuffixIndex:
    """Suffixes of earlier batches, sorted by their first ``length`` bytes, in levels of growing size.

    A new batch gets a suffix array of its own, is scanned against every level, and joins the family
    as the smallest level; while the two smallest levels are of similar size they merge, so each
    suffix moves a logarithmic number of times.
    """

    def __init__(self, length: int):
        self.length = length
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []  # ascending strings, their smallest owner

    def add(self, texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
        """Index ``texts`` and tell for each where strings start that a smaller owner also holds.

        Texts must have at least ``length`` bytes.
        """
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        counts = sizes - self.length + 1
        ends = np.cumsum(counts)
        places = np.arange(ends[-1]) + np.repeat(np.cumsum(sizes) - sizes - ends + counts, counts)
        suffixes = np.lib.stride_tricks.sliding_window_view(data, self.length)[places].view(f"S{self.length}").ravel()
        owner = np.repeat(owners, counts)

        order = np.argsort(suffixes, kind="stable")
        level, least, at = self._smallest(suffixes[order], owner[order])
        earliest = least.copy()
        for strings, held_by in self._levels:
            where = np.minimum(np.searchsorted(strings, level), len(strings) - 1)
            same = strings[where] == level
            earliest[same] = np.minimum(earliest[same], held_by[where[same]])
        found = np.empty(len(suffixes), dtype=bool)
        found[order] = earliest[at] < owner[order]

        self._levels.append((level, least))
        while len(self._levels) > 1 and len(self._levels[-2][0]) <= 2 * len(self._levels[-1][0]):
            (a, a_owner), (b, b_owner) = self._levels.pop(), self._levels.pop()
            both, owner = np.concatenate([b, a]), np.concatenate([b_owner, a_owner])
            order = np.argsort(both, kind="stable")  # two ascending runs merge in linear time
            self._levels.append(self._smallest(both[order], owner[order])[:2])
        return np.split(found, ends[:-1])

    @staticmethod
    def _smallest(strings: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        new = np.concatenate(([True], strings[1:] != strings[:-1]))
        starts = np.flatnonzero(new)
        return strings[starts], np.minimum.reduceat(owner, starts), np.cumsum(new) - 1
