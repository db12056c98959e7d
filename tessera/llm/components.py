"""Connected components of an edge table, by alternating star operations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


#: Edges that one task handles; small edge tables stay in few tasks and files.
EDGES_PER_TASK = 250_000


def _star(edges: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Link neighbours to the smallest node of their neighbourhood.

    ``edges`` hold ``u > v``.  The large star moves a node's larger neighbours, the small star the
    node and its smaller neighbours.  The minimum is an aggregate joined back, so that a node with
    very many neighbours is combined before the shuffle and its join can be split.
    """
    node, other = ("v", "u") if larger else ("u", "v")
    both = edges.select(F.col("u").alias("n"), F.col("v").alias("m")).union(
        edges.select(F.col("v").alias("n"), F.col("u").alias("m"))) if larger else edges.select(
        F.col("u").alias("n"), F.col("v").alias("m"))
    least = both.groupBy("n").agg(F.min("m").alias("least"))
    least = least.select("n", F.least("n", "least").alias("least")).coalesce(tasks)
    around = edges.join(least, edges[node] == least["n"]).select(F.col(other).alias("u"), F.col("least").alias("v"))
    if not larger:
        around = around.union(least.select(F.col("n").alias("u"), F.col("least").alias("v")))
    return around.coalesce(tasks).where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); the component is its smallest node.

    Edges in either direction, repeated edges and loops are fine; NULL ends are ignored.  The number
    of rounds grows with the logarithm of the longest path.
    """
    now = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = None
    while True:
        # The sum of hashes changes whenever an edge does.
        print_of = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if print_of == mark or not print_of[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct())
        mark = print_of
        tasks = math.ceil(print_of[0] / EDGES_PER_TASK)
        now = cut_lineage(_star(_star(now.coalesce(tasks), True, tasks), False, tasks))
