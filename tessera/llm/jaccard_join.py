"""Group documents whose sets of word shingles are similar, by a size-aware set join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import set_links
from tessera.llm.components import connected_components
from tessera.llm.jaccard_keys import set_keys
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

SHINGLE_WORDS = 4
#: Percent of their union that similar sets have in common.
SHARE = 85
#: Keys by which sets form provisional families before all their keys are dealt out.
FIRST_KEYS = 8
#: Keys that meet in one bucket, on average.
KEYS_PER_BUCKET = 1 << 20
#: Bytes that tell the keys of one bucket apart; in the rare case of a clash two sets are compared in vain.
KEY_BYTES = 5


def _size_codes(sizes: np.ndarray) -> np.ndarray:
    """Set sizes on a logarithmic scale in one byte; steps of 5 percent."""
    return np.minimum(np.log(np.maximum(sizes, 1)) / np.log(1.05), 255).astype(np.uint8)


def _dealt(buckets: int):
    """Pack the keys of the sets by bucket; the keys of one set share its family and size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["keys"]
            keys = lists.flatten().to_numpy().view(np.uint64)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))[order]
            keys, bucket = keys[order], bucket[order]
            new = np.ones(len(keys), dtype=bool)
            new[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])
            starts = np.flatnonzero(new)
            owner, counts = owner[starts], np.diff(np.append(starts, len(keys))).astype(np.int32)
            families, codes = batch["family"].to_numpy()[owner], _size_codes(batch["n_shingles"].to_numpy())[owner]
            cuts = np.searchsorted(bucket[starts], np.arange(buckets + 1)).tolist()
            ends = np.append(starts, len(keys)).tolist()
            short = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            rows = [(number, short[ends[a] : ends[b]].tobytes(), *(c[a:b].tobytes() for c in (counts, families, codes)))
                    for number, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, (pa.int32(), *[pa.binary()] * 4))],
                names=["bucket", "keys", "counts", "families", "codes"])
    return run


def link_families(keys: np.ndarray, families: np.ndarray, codes: np.ndarray, share: int) -> np.ndarray:
    """Different families that hold sets with a common key whose sizes allow similarity, as distinct pairs."""
    steps = math.ceil(math.log(100 / share) / math.log(1.05)) + 1  # codes of similar sizes lie so close
    order = np.lexsort((codes, keys))
    keys, families, codes = keys[order], families[order], codes[order]
    # Neighbours in order of size hold all sets of a key together whose sizes are close.
    near = np.flatnonzero((keys[1:] == keys[:-1]) & (codes[1:] - codes[:-1] <= steps) & (families[1:] != families[:-1]))
    pairs = np.sort(np.stack([families[near], families[near + 1]], axis=1), axis=1)
    return np.unique(pairs, axis=0)


def _meet(share: int):
    def run(table: pa.Table) -> pa.Table:
        short, counts, families, codes = (
            np.concatenate([np.frombuffer(v, dtype=kind) for v in table[name].to_pylist()])
            for name, kind in (("keys", np.uint8), ("counts", np.int32), ("families", np.int64), ("codes", np.uint8)))
        keys = np.zeros((len(short) // KEY_BYTES, 8), dtype=np.uint8)
        keys[:, :KEY_BYTES] = short.reshape(-1, KEY_BYTES)
        pairs = link_families(keys.view("<u8").ravel(), np.repeat(families, counts), np.repeat(codes, counts), share)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})
    return run


def candidate_links(facts: DataFrame, nodes: DataFrame, share: int, buckets: int | None = None) -> DataFrame:
    """``a, b, weight``: links that hang together wherever sets may be similar.

    ``nodes`` are the distinct sets of ``facts`` with their first keys.  Sets that share one of these form
    families.  All keys are dealt out with the family instead of the set, so that only families that
    have not met yet are linked there.
    """
    first = cut_lineage(set_links.meetings(nodes.select("node", F.explode("keys").alias("key"))))
    families = connected_components(first).withColumnRenamed("component", "family")
    if buckets is None:
        buckets = max(8, math.ceil((facts.agg(F.sum(F.size("keys"))).first()[0] or 0) / KEYS_PER_BUCKET))
    named = nodes.select("node", "digest", "n_shingles").join(families, "node", "left").select(
        F.col("node").alias("doc_id"), "digest", "n_shingles", F.coalesce("family", "node").alias("family"))
    # Only one document of each set sends its keys.
    dealt = facts.join(named, ["doc_id", "digest", "n_shingles"]).select("family", "n_shingles", "keys").mapInArrow(
        _dealt(buckets), "bucket int, keys binary, counts binary, families binary, codes binary")
    others = dealt.groupBy("bucket").applyInArrow(_meet(share), "a long, b long")
    return first.union(others.select("a", "b", F.lit(0).cast("long")))


def similar_groups(documents: DataFrame, width: int = SHINGLE_WORDS, share: int = SHARE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id``, ``text``).

    Documents link when their shingle sets have at least ``share`` percent of their union in common; the
    component is the smallest id reachable by links.  NULL and empty texts have no shingles and link
    with nothing.  Rows with a repeated id count as one document when linking.  Rows with a NULL id
    link with nothing and have a NULL component.
    """
    def keys_of(sets: list[np.ndarray]) -> list[np.ndarray]:
        return [np.unique(set_keys(s, share)[1]) for s in sets]

    # All keys together take more room than the texts, so only the first ones are kept and the rest made again.
    described = set_links.describe_sets(documents, width, keys_of)
    facts = cut_lineage(described.select("doc_id", "n_shingles", "digest", F.slice("keys", 1, FIRST_KEYS).alias("keys"), F.size("keys").alias("n_keys")))
    nodes = cut_lineage(set_links.distinct_sets(facts))
    buckets = max(8, math.ceil((facts.where("digest is not null").agg(F.sum("n_keys")).first()[0] or 0) / KEYS_PER_BUCKET))
    candidates = cut_lineage(candidate_links(described, nodes, share, buckets))
    return set_links.similar_components(documents, facts, nodes, candidates, width, share)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_groups(read_table(spark, folder, "documents", ["doc_id", "text"]))
