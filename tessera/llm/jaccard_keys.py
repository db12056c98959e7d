"""Join keys for sets of shingle hashes such that similar sets always share one.

Two sets are similar if their intersection has at least ``share`` percent of their union.  Small
sets list their fixed-size subsets.  Large sets are cut by hash range into blocks, more blocks than
similar sets can differ in, and enter the inverted list of each block; where blocks would be too small,
they enter those of neighbouring shingles.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

from tessera.llm.shingles import mix

#: Sizes of one class share their block boundaries; classes grow by this factor.
CLASS_GROWTH = 1.5
#: A small set may cost so many subsets per shingle; from there on inverted lists are cheaper.
SUBSETS_PER_SHINGLE = 8
#: Below this share blocks are so small that every set would need pairs of neighbours too, which suffice alone.
BLOCKS_FROM_SHARE = 82


def least_overlap(a: int, b: int, share: int) -> int:
    """The smallest intersection of similar sets of sizes ``a`` and ``b``."""
    return -(-share * (a + b) // (100 + share))


@lru_cache(maxsize=None)
def subset_sizes(n: int, share: int) -> tuple[int, ...]:
    """Sizes of the subsets that a set of ``n`` shares with a similar set, over all partner sizes."""
    partners = range(-(-share * n // 100), 100 * n // share + 1)
    return tuple(sorted({least_overlap(n, m, share) for m in partners if least_overlap(n, m, share) <= min(n, m)}))


@lru_cache(maxsize=None)
def light_limit(share: int) -> int:
    """The largest set size for which listing subsets costs less than inverted lists."""
    n = 1
    while sum(_choose(n + 1, n + 1 - size) for size in subset_sizes(n + 1, share)) <= SUBSETS_PER_SHINGLE * (n + 1):
        n += 1
    return n


def _choose(n: int, k: int) -> int:
    out = 1
    for i in range(k):
        out = out * (n - i) // (i + 1)
    return out


@lru_cache(maxsize=None)
def block_class(number: int, share: int) -> tuple[int, np.ndarray, int]:
    """Upper size, block boundaries and spare blocks of a size class.

    Similar sets up to the upper size differ in at most ``d`` shingles, so of ``d + 1 + spare``
    blocks at least ``spare + 1`` are equal in both.
    """
    upper = int(10 * CLASS_GROWTH ** (number + 1))
    differ = max(m - 2 * -(-share * m // (100 + share)) for m in range(2 * upper - 40, 2 * upper + 1) if m > 0)
    spare = 2 + (differ + 1) // 5
    blocks = differ + 1 + spare
    edges = np.array([(j << 64) // blocks for j in range(1, blocks)], dtype=np.uint64)
    return upper, edges, spare


def size_class(n: int, share: int) -> int:
    number = 0
    while block_class(number, share)[0] < n:
        number += 1
    return number


def set_keys(shingles: np.ndarray, share: int) -> tuple[int, np.ndarray]:
    """The key of the whole set, and the keys by which similar sets find it.

    ``shingles`` ascend and are distinct; there is at least one.
    """
    n = len(shingles)
    # Sums of scrambled hashes stand for sets: adding and taking away shingles is a sum too.
    values = mix(shingles + np.uint64(0x5851F42D4C957F2D))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    keys: list[np.ndarray] = []
    if n <= light_limit(share):
        for size in subset_sizes(n, share):
            out = [sum(map(int, c)) for c in combinations(values, n - size)]
            rest = (np.uint64(sums[n]) - np.array([x % (1 << 64) for x in out], dtype=np.uint64))
            keys.append(mix(rest + np.uint64(size)))
    # Each shingle that differs parts one pair of common neighbours, so similar sets have an equal pair
    # near the start.
    some = slice(0, int(n * (100 / share - share / 100)) + 2)
    pairs = shingles[:-1][some] * np.uint64(3) + shingles[1:][some]
    large = 100 * n > share * light_limit(share)
    if large and share < BLOCKS_FROM_SHARE:
        keys.append(mix(pairs))
    elif large:
        own = size_class(n, share)
        for number in (own, own + 1):
            upper, edges, spare = block_class(number, share)
            if number > own and 100 * n < share * (block_class(own, share)[0] + 1):
                break  # no similar set is large enough for the next class
            bounds = np.concatenate(([0], np.searchsorted(shingles, edges), [n]))
            counts = np.diff(bounds)
            strong = np.flatnonzero(counts > 1)
            block = sums[bounds[1:]][strong] - sums[bounds[:-1]][strong]
            keys.append(mix(block + (strong + (number << 32)).astype(np.uint64)))
            if len(counts) - len(strong) > spare:
                # Equal blocks might all be nearly empty; then both sets list pairs.
                keys.append(mix(pairs))
    return int(mix(sums[n:] + np.uint64(n << 40))[0]), np.concatenate(keys)
