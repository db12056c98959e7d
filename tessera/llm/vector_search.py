"""Exact top-k search by integer inner product: tiled matrix products and merged top lists.

Queries are cut into blocks and vectors into tiles of bounded size.  Every block meets every tile
in one task that multiplies the two matrices and keeps each query's best rows; the short lists are
then merged group by group until one list per query is left.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

QUERIES_PER_BLOCK = 8192
VECTORS_PER_TILE = 8192
#: Lists of one query merged in one step.
FAN_IN = 64
_SLICE = 512


def quantize(vector, scale: int = 64):
    """floor(scale * x) of every component, as whole numbers; NULL for unusable vectors."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    values = column.combine_chunks()
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The k best (query id, vector id, score) rows of each query in one tile, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    size = lambda m: int(max(m.max(initial=0), -int(m.min(initial=0))))
    exact = size(queries) * size(vectors) * max(1, queries.shape[1]) * (len(ids) + 1) < 2**53
    kind = np.float64 if exact else object
    columns, found = vectors.astype(kind).T, []
    # Score and place in one number, so that equal scores rank by id.
    place = np.arange(len(ids))[::-1].astype(kind)
    for start in range(0, len(queries), _SLICE):
        part = slice(start, start + _SLICE)
        keys = (queries[part].astype(kind) @ columns) * len(ids) + place
        own = np.searchsorted(ids, query_ids[part])
        hit = (own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == query_ids[part])
        keys[np.flatnonzero(hit), own[hit]] = -math.inf
        keep = min(k, len(ids))
        top = np.argpartition(-keys, keep - 1, axis=1)[:, :keep]
        best = np.take_along_axis(keys, top, axis=1)
        rows, cols = np.nonzero(best > -math.inf)
        chosen = top[rows, cols]
        scores = (best[rows, cols] - place[chosen]) // len(ids)
        found.append((query_ids[part][rows], ids[chosen], scores.astype(np.int64)))
    return [np.concatenate(c) for c in zip(*found)]


def merge_top_lists(lists: DataFrame, k: int, tiles: int) -> DataFrame:
    """Merge per-tile lists ``query_id, vec_id, score, tile`` into one ranked list per query."""
    order = [F.desc("score"), F.asc("vec_id")]
    while tiles > FAN_IN:
        lists = lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN).cast("int"))
        group = Window.partitionBy("query_id", "tile").orderBy(*order)
        lists = lists.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= k).drop("rank")
        tiles = math.ceil(tiles / FAN_IN)
    final = Window.partitionBy("query_id").orderBy(*order)
    ranked = lists.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_k_neighbours(vectors: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's ``k`` highest integer inner products among all other rows.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.  Rows
    with a NULL id, or a vector that is NULL or holds NULL or non-finite components, take no part.
    If an id repeats, its smallest vector counts.  Vectors meet only those of their own length.
    Ties rank by smaller id; a query with fewer than ``k`` partners gets them all.
    """
    whole = (
        vectors.where("vec_id is not null").select("vec_id", quantize(F.col("embedding"), scale).alias("v"))
        .where("v is not null").groupBy("vec_id").agg(F.min("v").alias("v"))
        .withColumn("dim", F.size("v"))
    )
    rows = vectors.count()
    tiles = max(1, math.ceil(rows / VECTORS_PER_TILE))
    blocks = max(1, math.ceil(vectors.where(is_query).count() / QUERIES_PER_BLOCK))
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = whole.where(is_query).withColumn("block", number(blocks)).withColumn("tile", every(tiles)).select(
        *[F.col(c).alias(f"q_{c}") for c in ("dim", "block", "tile", "vec_id", "v")])
    shards = whole.withColumn("tile", number(tiles)).withColumn("block", every(blocks))

    def multiply(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64()), ("tile", pa.int32())])
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        found = best_of_tile(
            _matrix(left["q_v"], left.num_rows), left["q_vec_id"].to_numpy(),
            _matrix(right["v"], right.num_rows), right["vec_id"].to_numpy(), k)
        tile = np.full(len(found[0]), left["q_tile"][0].as_py(), dtype=np.int32)
        return pa.table([*found, tile], schema=schema)

    lists = queries.groupBy("q_dim", "q_block", "q_tile").cogroup(shards.groupBy("dim", "block", "tile")).applyInArrow(
        multiply, "query_id long, vec_id long, score long, tile int")
    return merge_top_lists(lists, k, tiles)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return top_k_neighbours(vectors, F.col("vec_id") % 20 == 0)


#: The same search by brute force over all pairs; meant for small tables.
NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT)) AS v FROM embeddings
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_sum(list_transform(range(1, len(q.v) + 1), lambda i: q.v[i] * c.v[i])) AS BIGINT) AS score
  FROM whole q JOIN whole c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT * FROM (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
         vec_id, score FROM scored) WHERE rank <= 20
"""
