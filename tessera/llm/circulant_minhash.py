"""Near copies of documents by circulant MinHash.

Two permutations give a whole signature.  The first scatters a set's shingles over a ring of places.
The second ranks the places; turned by one place, it serves as the permutation of the next coordinate.
Sets that agree in a band of coordinates are candidates, and full shingle sets confirm each link.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import set_links
from tessera.llm.shingles import mix
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

SHINGLE_WORDS = 3
#: Percent of their union that near copies have in common.
SHARE = 85
#: Sets with 85 percent in common agree in no band once in 170 million pairs.
BANDS, BAND_ROWS = 40, 6
#: Shingles signed at once, so that they stay in the processor's cache.
CHUNK = 1 << 15


def _rank(places: np.ndarray) -> np.ndarray:
    """The second permutation, of the ring of 2**32 places; works in ``places``."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        places ^= places >> np.uint32(shift)
        places *= np.uint32(factor)
    places ^= places >> np.uint32(16)
    return places


def signatures(sets: list[np.ndarray], size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """A row of ``size`` coordinates for each non-empty set of 64-bit hashes."""
    lengths = np.array([len(s) for s in sets])
    out = np.empty((len(sets), size), dtype=np.uint32)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK, side="right")))
        places = (mix(np.concatenate(sets[first:last])) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(lengths[first:last]) - lengths[first:last]
        for turn in range(size):
            out[first:last, turn] = np.minimum.reduceat(_rank(places - np.uint32(turn)), starts)
        first = last
    return out


def band_keys(sets: list[np.ndarray]) -> list[np.ndarray]:
    """A key for every band of each set's signature."""
    rows = signatures(sets).reshape(len(sets), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, row])
    return list(keys)


def near_copies(documents: DataFrame, width: int = SHINGLE_WORDS, share: int = SHARE) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id``, ``text``).

    Documents link when their sets of ``width``-word shingles have at least ``share`` percent of their union
    in common; the component is the smallest id reachable by links, and only that document is kept.  A text
    with fewer words is one shingle.  NULL and empty texts have none and link with nothing.  Rows with one
    id are one document; rows with a NULL id link with nothing, have a NULL component and are kept.  An
    empty table gives an empty one, and other columns are ignored.
    """
    facts = cut_lineage(set_links.describe_sets(documents, width, band_keys))
    nodes = cut_lineage(set_links.distinct_sets(facts))
    candidates = cut_lineage(set_links.meetings(nodes.select("node", F.explode("keys").alias("key"))))
    return set_links.similar_components(documents, facts, nodes, candidates, width, share).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document, and whether the document stays."""
    return near_copies(read_table(spark, folder, "documents", ["doc_id", "text"]))
