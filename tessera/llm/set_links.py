"""Find the groups that similar sets form, given keys by which similar sets meet.

Keys only bring candidates together.  Equal sets count once; every other link is confirmed by the
full intersection.  A family of near copies is first compared with its most central member, since
links within a group that hangs together already add nothing; only sets that stay apart are then
compared with the whole family, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.shingles import shingle_sets, small_batches
from tessera.session import cut_lineage

#: What ``describe_sets`` returns for every row.
FACTS = "doc_id long, n_shingles long, digest long, keys array<long>"
#: Shingles of open sets in one block, and of the sets that pass by one block.
OPEN_SHINGLES, PASSING_SHINGLES = 1 << 18, 1 << 23
_COLUMNS = 1024


def describe_sets(documents: DataFrame, width: int, keys_of: Callable[[list[np.ndarray]], list[np.ndarray]]) -> DataFrame:
    """``FACTS`` of every row: the size of its shingle set, a digest that equal sets share, and join keys.

    ``keys_of`` gives the keys of a list of non-empty sets.  Rows without shingles or id have no
    digest and no keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch["text"], width))
            named = [i for i, s in enumerate(sets) if len(s) and batch["doc_id"][i].is_valid]
            keys: list[np.ndarray | None] = [None] * len(sets)
            digests: list[int | None] = [None] * len(sets)
            for i, own in zip(named, keys_of([sets[i] for i in named]) if named else []):
                keys[i] = own.view(np.int64)
                digests[i] = int(np.bitwise_xor.reduce(sets[i] * np.uint64(0xD6E8FEB86659FD93) ^ (sets[i] >> np.uint64(31))).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "keys"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, FACTS)


def distinct_sets(facts: DataFrame, keys: int | None = None) -> DataFrame:
    """``digest, n_shingles, node, keys`` of every different set; its node is the smallest id that has it.

    With a number only so many of its keys are taken along.
    """
    own = F.slice("keys", 1, keys) if keys else F.col("keys")
    return facts.where("digest is not null").select("doc_id", "digest", "n_shingles", own.alias("keys")).groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.first("keys").alias("keys"))


def meetings(keyed: DataFrame) -> DataFrame:
    """Link the nodes of every key to the smallest of them: ``a, b, weight``.

    ``keyed`` has ``node`` and ``key``; the weight tells how many nodes share the keys of ``a``.
    """
    least = keyed.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(least, "key").groupBy(F.col("node").alias("a"), "b").agg(F.sum("n").alias("weight"))


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The intersection sizes of all sets of ``left`` with all of ``right``."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    flat = [np.concatenate(side) for side in (left, right)]
    shared = np.intersect1d(np.unique(flat[0]), np.unique(flat[1]), assume_unique=True)
    places = []
    for tokens, size in zip(flat, sizes):
        at = np.minimum(np.searchsorted(shared, tokens), max(len(shared) - 1, 0))
        hit = np.flatnonzero(shared[at] == tokens) if len(shared) else np.zeros(0, np.int64)
        order = np.argsort(at[hit], kind="stable")
        places.append((at[hit][order], np.repeat(np.arange(len(size)), size)[hit][order]))
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, len(shared), _COLUMNS):
        parts = []
        for (column, owner), size in zip(places, sizes):
            a, b = np.searchsorted(column, [start, start + _COLUMNS])
            part = np.zeros((len(size), _COLUMNS), dtype=np.float32)
            part[owner[a:b], column[a:b] - start] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    return common.astype(np.int64)


def _portions(ids: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    ends = np.cumsum([len(s) for s in sets])
    start = 0
    while start < len(sets):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + OPEN_SHINGLES, side="right")))
        yield ids[start:end], sets[start:end]
        start = end


def _compare(share: int):
    """Links of each cell's open sets, which come first, with the sets that follow them."""
    def spanning(open_ids: np.ndarray, groups: np.ndarray, ids: np.ndarray, alike: np.ndarray) -> tuple[list[int], list[int]]:
        """One link for each passing set, and those by which open sets come together."""
        a, b = [], []
        for column in np.flatnonzero(alike.any(axis=0)).tolist():
            rows = np.flatnonzero(alike[:, column])
            met = np.unique(groups[rows])
            a.append(int(ids[column]))
            b.append(int(open_ids[met[0]]))
            for other in met[1:].tolist():
                a.append(int(open_ids[other]))
                b.append(int(open_ids[met[0]]))
                groups[groups == other] = met[0]
        return a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, open_ids, open_sets, groups = None, [], [], None
        for batch in batches:
            cells = list(zip(*(batch[c].to_pylist() for c in ("cluster", "i", "j"))))
            nodes = batch["node"].to_numpy()
            first = batch["passing"].to_numpy(zero_copy_only=False)
            values = batch["shingles"]
            tokens, offsets = values.values.to_numpy().view(np.uint64), values.offsets.to_numpy()
            start = 0
            while start < len(cells):
                end = start + 1
                while end < len(cells) and cells[end] == cells[start] and first[end] == first[start]:
                    end += 1
                if cells[start] != cell:
                    cell, open_ids, open_sets, groups = cells[start], [], [], None
                sets = [tokens[a:b] for a, b in zip(offsets[start:end], offsets[start + 1 : end + 1])]
                if not first[start]:
                    open_ids += nodes[start:end].tolist()
                    open_sets += [s.copy() for s in sets]
                elif open_sets:
                    own = np.array(open_ids)
                    groups = np.arange(len(own)) if groups is None else groups
                    sizes = np.array([len(s) for s in open_sets])[:, None]
                    for ids, part in _portions(nodes[start:end], sets):
                        common = common_counts(open_sets, part)
                        alike = 100 * common >= share * (sizes + np.array([len(s) for s in part])[None, :] - common)
                        alike &= own[:, None] != ids[None, :]
                        a, b = spanning(own, groups, ids, alike)
                        if a:
                            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
                start = end

    return run


def _within_reach(sets: DataFrame, share: int) -> DataFrame:
    """``cluster, node`` of the sets that others of their cluster could be similar to.

    A similar set has at least ``share`` percent of this one, so that many of its shingles must occur again.
    Sets that only share a common passage drop out.  A shingle that occurs once names the set that has it, so
    only these are counted, and common shingles are combined before they are shuffled.
    """
    sized = sets.select("cluster", "node", F.size("shingles").alias("n"), "shingles")
    once = sized.select("cluster", "node", "n", F.explode("shingles").alias("token")).groupBy("cluster", "token").agg(
        F.count("*").alias("_sets"), F.min("node").alias("node"), F.min("n").alias("n")).where("_sets = 1").groupBy(
        "cluster", "node", "n").agg(F.count("*").alias("_once"))
    # An id that several rows share counts the shingles of them all.
    rows = sized.groupBy("cluster", "node", "n").agg(F.count("*").alias("_rows"))
    again = F.col("_rows") * F.col("n") - F.coalesce("_once", F.lit(0))
    return rows.join(once, ["cluster", "node", "n"], "left").where(100 * again >= share * F.col("n")).select("cluster", "node").distinct()


def _blocks(checked: DataFrame) -> DataFrame:
    """``cluster, rows, columns``: blocks of open and of passing sets, where a set is not linked to its centre.

    Pairs need no second look.
    """
    return checked.groupBy("cluster").agg(
        F.count("*").alias("_members"), F.count_if(~F.col("linked")).alias("_open"), F.sum("n").alias("_all"),
        F.sum(F.when(~F.col("linked"), F.col("n"))).alias("_apart")).where("_open > 0 and _members > 2").select(
        "cluster", F.ceil(F.col("_apart") / OPEN_SHINGLES).cast("int").alias("rows"),
        F.ceil(F.col("_all") / PASSING_SHINGLES).cast("int").alias("columns"))


def confirmed_links(sets: DataFrame, centers: DataFrame, share: int) -> DataFrame:
    """``a, b``: enough links to hold every group of similar sets of a cluster together.

    ``sets`` has ``cluster, node, shingles``, ``centers`` one ``cluster, node`` per cluster.
    """
    center = sets.join(centers, ["cluster", "node"]).select("cluster", F.col("node").alias("center"), F.col("shingles").alias("_center"))
    both = F.size(F.array_intersect("shingles", "_center"))
    linked = 100 * both >= share * (F.size("shingles") + F.size("_center") - both)
    checked = cut_lineage(sets.join(center, "cluster").select("cluster", "node", "center", linked.alias("linked"), F.size("shingles").alias("n")))
    direct = checked.where("linked and node <> center").select(F.col("node").alias("a"), F.col("center").alias("b"))

    # Where several blocks are open, it pays to leave out first what cannot be similar to anything.
    large = cut_lineage(_blocks(checked).where("rows > 1").select("cluster"))
    reached = _within_reach(sets.join(large, "cluster", "left_semi"), share)
    checked = cut_lineage(checked.join(large, "cluster", "left_anti").union(
        checked.join(reached, ["cluster", "node"], "left_semi").select(*checked.columns)))
    rest = _blocks(checked)
    placed = sets.join(checked.select("cluster", "node", "linked"), ["cluster", "node"]).join(rest, "cluster")
    place = F.xxhash64("node")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    open_side = placed.where("not linked").select(
        "cluster", F.pmod(place, "rows").cast("int").alias("i"), every("columns").alias("j"), F.lit(False).alias("passing"), "node", "shingles")
    passing = placed.select(
        "cluster", every("rows").alias("i"), F.pmod(place, "columns").cast("int").alias("j"), F.lit(True).alias("passing"), "node", "shingles")
    cell = ["cluster", "i", "j"]
    found = open_side.union(passing).repartition(*cell).sortWithinPartitions(*cell, "passing").mapInArrow(_compare(share), "a long, b long")
    return direct.union(found)


def similar_components(documents: DataFrame, facts: DataFrame, nodes: DataFrame, candidates: DataFrame, width: int, share: int) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``facts``.

    ``nodes`` are its distinct sets, ``candidates`` (``a, b, weight``) hang together wherever sets may
    be similar.  Sets with at least ``share`` percent of their union in common are linked.
    """
    clusters = connected_components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    weights = candidates.groupBy(F.col("a").alias("doc_id")).agg(F.sum("weight").alias("weight"))
    members = cut_lineage(clusters.join(weights, "doc_id", "left"))
    centers = members.groupBy("cluster").agg(
        F.max(F.struct(F.coalesce("weight", F.lit(0)).alias("w"), (-F.col("doc_id")).alias("m"))).alias("_best")).select(
        "cluster", (-F.col("_best.m")).alias("node"))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(batch["text"], width)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["cluster"], batch["doc_id"], sets], names=["cluster", "node", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(members, "doc_id")
    sets = cut_lineage(texts.select("cluster", "doc_id", "text").mapInArrow(shingled, "cluster long, node long, shingles array<long>"))
    # An id that several rows share names one document, so its sets belong together.
    ids = facts.where("digest is not null").select("doc_id", "digest", "n_shingles")
    repeated = ids.groupBy("doc_id").agg(F.count_distinct("digest", "n_shingles").alias("n")).where("n > 1")
    same_id = ids.join(repeated, "doc_id", "left_semi").join(nodes.select("digest", "n_shingles", "node"), ["digest", "n_shingles"]).select(
        F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(confirmed_links(sets, centers, share).union(same_id))
    placed = nodes.select("digest", "n_shingles", "node").join(groups, "node", "left").select(
        "digest", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return facts.select("doc_id", "n_shingles", "digest").join(placed, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
