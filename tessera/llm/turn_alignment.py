"""The cheapest edits that make a conversation alternate between user and assistant.

A conversation may open with a system turn; then user and assistant turns follow in pairs.  Its rows are
aligned with the target string of every feasible length.  Read from their ends, all targets are one
string, so a single Wagner-Fischer matrix, filled from the last row to the first, serves them all.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

#: What edits cost; a truncated row that stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_NEVER = 1 << 29


def _keep_cost(row: str) -> int:
    return _NEVER if row == "x" else TRUNCATED if row.isupper() or row == "_" else 0


def _some_repair(rows: str) -> int:
    """The cost of one valid repair: no cheapest one costs more."""
    cost, turns, system = 0, 0, False
    for row in rows:
        if _keep_cost(row):
            cost += DELETE
        elif row == "s" and not turns and not system:
            system = True
        else:
            cost += REROLE * (row != "ua"[turns % 2])
            turns += 1
    return min(cost + (INSERT if turns % 2 else DELETE * system if not turns else 0), DELETE * len(rows))


class _Matrix:
    """Costs to finish from row ``i`` with ``r`` turns of the target left, in a band around the diagonal.

    A cell ``d`` off the diagonal takes ``d`` insertions or deletions, so cells whose least cost exceeds
    that of a known repair are left out (Ukkonen).  Long conversations keep some rows of the matrix and
    fill in the others again when the edits are traced.
    """

    def __init__(self, rows: str, limit: int):
        self.rows, self.n = rows, len(rows)
        self.below = limit // DELETE + 1  # a system turn takes a row, but is not counted as left
        self.offsets = np.arange(self.below + limit // INSERT + 1)
        self.step = max(64, math.isqrt(self.n))
        left = self.offsets - self.below
        last = (np.where(left >= 0, INSERT * left, _NEVER), np.full(len(left), _NEVER))
        self.kept = {self.n: last}
        for i in range(self.n - 1, -1, -1):
            last = self._fill(i, *last)
            if i % self.step == 0:
                self.kept[i] = last
        self.block: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _fill(self, i: int, turns: np.ndarray, system: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ``i`` from row ``i + 1``: costs within the turns, and costs before a system turn."""
        row, left = self.rows[i], self.n - i + self.offsets - self.below
        keep = _keep_cost(row)
        # One row further the band has moved by one, so a deletion looks one cell ahead.
        deleted = np.append(turns[1:], _NEVER) + DELETE
        match = keep + np.where(left % 2 == 0, row.lower() != "u", row.lower() != "a") * REROLE + turns
        cost = np.minimum(deleted, np.where(left > 0, match, _NEVER))
        cost = np.minimum.accumulate(cost - INSERT * self.offsets) + INSERT * self.offsets
        before = np.append(system[1:], _NEVER) + DELETE
        if row in "sS":
            before = np.minimum(before, np.append(turns[1:], _NEVER) + keep)
        return np.where(left >= 0, np.minimum(cost, _NEVER), _NEVER), np.minimum(before, _NEVER)

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in self.kept and i not in self.block:
            top = min((i // self.step + 1) * self.step, self.n)
            last, self.block = self.kept[top], {}
            for j in range(top - 1, i - 1, -1):
                last = self.block[j] = self._fill(j, *last)
        return self.kept.get(i) or self.block[i]

    def trace(self, turns: np.ndarray, system: np.ndarray, cost: int) -> str:
        """Of all edits of this cost from the marked cells of the first row, the first in ASCII order.

        Equal edits lead from every cell to the same row, so the cells that allow them stay one set.
        """
        i, out = 0, []
        while cost or i < self.n:
            left = self.n - i + self.offsets - self.below
            row = self.rows[i] if i < self.n else "x"
            keep = _keep_cost(row)
            after, after_system = self.row(i + 1) if i < self.n else (np.full(len(left), _NEVER),) * 2
            ahead = np.append(after[1:], _NEVER)
            needed = np.where(left % 2 == 0, row.lower() == "u", row.lower() == "a")
            deleted = turns & (ahead + DELETE == cost), system & (np.append(after_system[1:], _NEVER) + DELETE == cost)
            inserted = turns & (left > 0) & (np.insert(self.row(i)[0][:-1], 0, _NEVER) + INSERT == cost)
            kept = turns & (left > 0) & needed & (after + keep == cost), system & (row in "sS") & (ahead + keep == cost)
            if deleted[0].any() or deleted[1].any():
                edit, cost, i = "D", cost - DELETE, i + 1
                turns, system = (np.insert(cells[:-1], 0, False) for cells in deleted)
            elif inserted.any():
                edit, cost, turns, system = "I", cost - INSERT, np.append(inserted[1:], False), system & False
            elif kept[0].any() or kept[1].any():
                edit, cost, i = "K", cost - keep, i + 1
                turns, system = kept[0] | np.insert(kept[1][:-1], 0, False), system & False
            else:
                turns = turns & (left > 0) & ~needed & (after + keep + REROLE == cost)
                edit, cost, i, system = "R", cost - keep - REROLE, i + 1, system & False
            out.append(edit)
        return "".join(out)


def align(rows: str) -> tuple[int, str]:
    """The least cost and its edits: Keep, Rerole, Delete and Insert by their initials, in order.

    ``rows`` has a character for each turn: the role's initial ``s``, ``u`` or ``a``, else ``-``; in upper
    case (``_`` for other roles) if its text is truncated; ``x`` if the turn has to go.  Of several
    cheapest edits the first in ASCII order counts.
    """
    matrix = _Matrix(rows, _some_repair(rows))
    turns = len(rows) + matrix.offsets - matrix.below
    plain, system = matrix.kept[0]
    plain = np.where((turns >= 0) & (turns % 2 == 0), plain, _NEVER)
    system = np.where((turns > 0) & (turns % 2 == 0), system, _NEVER)
    least = int(min(plain.min(), system.min()))
    return least, matrix.trace(plain == least, system == least, least)


@lru_cache(maxsize=100_000)
def _align_short(rows: str) -> tuple[int, str]:
    return align(rows)


def cheapest_edits(rows: str) -> tuple[int, str]:
    """``align``, with a memory for short conversations, which repeat a lot."""
    return _align_short(rows) if len(rows) <= 40 else align(rows)
