"""Plan how piece lengths share sequences, from the number of pieces of each length alone.

Linear grouping: large lengths are split into groups of equal cardinality and rounded up to the
largest of their group; a small linear program finds the best mix of configurations of these few
sizes; actual pieces replace the rounded ones; and everything left is added best-fit, longest
first.  The plan's size depends on the capacity, never on the number of pieces.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

#: A length counts as large above a share of the capacity; the best plan of these shares is kept.
LARGE_SHARES = (1 / 2, 2 / 5)
#: Large lengths are rounded up within so many groups.
GROUPS = 32


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of sizes that fits the capacity, as a count per size."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = int(np.searchsorted(sizes, room, side="right"))
        gains = best[room - sizes[:fits]] + values[:fits]
        k = int(gains.argmax())
        best[room], last[room] = (gains[k], k) if gains[k] > best[room - 1] + 1e-12 else (best[room - 1], -1)
    counts, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room >= sizes[0]:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= int(sizes[last[room]])
    return counts


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, rounded down, to serve ``demand`` in few sequences.

    ``sizes`` ascend.  Solved by generating configurations for the linear program as they pay off.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        inverse = np.linalg.inv(basis)
        amounts, prices = inverse @ demand, inverse.sum(axis=0)
        entering = _best_configuration(sizes, np.maximum(prices, 0), capacity)
        if prices @ entering <= 1 + 1e-7:
            break
        direction = inverse @ entering
        ratios = np.full(len(sizes), np.inf)
        up = direction > 1e-9
        ratios[up] = np.maximum(amounts[up], 0) / direction[up]
        basis[:, int(ratios.argmin())] = entering
    amounts = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(np.int64)
    return [(column.astype(np.int64), int(n)) for column, n in zip(basis.T, amounts) if n > 0]


def plan_packing(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Slots for ``counts[length]`` pieces of every length from 1 to ``capacity``.

    The plan with the fewest sequences over ``LARGE_SHARES`` is returned.  A slot serves the pieces of one ``length`` whose rank among equals starts at ``rank``: ``each``
    of them per sequence, one after the other from ``offset``, in sequences from ``sequence`` on.
    """
    return min((_plan(counts, capacity, share) for share in LARGE_SHARES), key=lambda plan: plan[0])[1]


def _plan(counts: np.ndarray, capacity: int, large_share: float) -> tuple[int, dict[str, np.ndarray]]:
    left = counts.astype(np.int64).copy()
    used = np.zeros(capacity + 1, dtype=np.int64)  # pieces of each length placed so far
    slots: list[tuple[int, int, int, int, int]] = []  # length, rank, each, sequence, offset
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> runs (first sequence, number)
    total = 0

    def place(length: int, each: int, first: int, number: int, room: int, pieces: int) -> None:
        slots.append((length, int(used[length]), each, first, capacity - room))
        used[length] += pieces
        left[length] -= pieces

    # Groups of equal cardinality over the large pieces, longest first; a length may span two groups.
    large = np.arange(capacity, int(capacity * large_share), -1)
    queue = [[int(length), int(left[length])] for length in large if left[length]]
    number = sum(n for _, n in queue)
    groups: list[list[list[int]]] = []
    share = max(1, -(-number // GROUPS))
    while queue:
        group, room = [], share
        while queue and room:
            n = min(room, queue[0][1])
            group.append([queue[0][0], n])
            queue[0][1] -= n
            room -= n
            if not queue[0][1]:
                queue.pop(0)
        groups.append(group)
    merged: dict[int, list[list[int]]] = {}
    for group in groups:  # groups with the same largest length are one size
        merged.setdefault(group[0][0], []).extend(group)
    sizes = np.array(sorted(merged), dtype=np.int64)
    if len(sizes):
        demand = np.array([sum(n for _, n in merged[s]) for s in sizes.tolist()], dtype=float)
        for configuration, times in best_configurations(sizes, demand, capacity):
            runs = [(total, times, capacity)]
            total += times
            for size, n in reversed(list(zip(sizes.tolist(), configuration.tolist()))):
                stock = merged[size]
                for _ in range(n):
                    after = []
                    for first, many, room in runs:
                        while many and stock:
                            length, have = stock[0]
                            take = min(many, have)
                            place(length, 1, first, take, room, take)
                            after.append((first, take, room - length))
                            first, many = first + take, many - take
                            stock[0][1] -= take
                            if not stock[0][1]:
                                stock.pop(0)
                        if many:
                            after.append((first, many, room))
                    runs = after
            for first, many, room in runs:
                free[room].append((first, many))
    # Best fit for the rest, longest first: the tightest run of sequences takes as many as it can.
    for length in range(capacity, 0, -1):
        while left[length]:
            room = next((r for r in range(length, capacity + 1) if free.get(r)), None)
            if room is None:
                many = -(-int(left[length]) // (capacity // length))
                free[capacity].append((total, many))
                total += many
                continue
            first, many = free[room].pop()
            each = min(room // length, int(left[length]))
            take = min(many, int(left[length]) // each)
            place(length, each, first, take, room, take * each)
            free[room - each * length].append((first, take))
            if many > take:
                free[room].append((first + take, many - take))
    table = np.array(slots, dtype=np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return total, dict(zip(("length", "rank", "each", "sequence", "offset"), table.T))
