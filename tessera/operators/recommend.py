"""Recommendation building blocks: time split, per-user top-K, candidate
filtering, hit flags and the offline ranking and rating metrics.

Per-user work is kept bounded: the time split numbers rows with
``positions_within`` (hot users are sliced), per-user top-K uses a rank filter
that Spark pre-limits on the map side, and candidate lists come from a global
top list of fixed length, so no user ever carries more than that many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ratings import ITEM, RATING, TS, USER
from tessera.operators.sequence import positions_within

TRAIN, TEST = "train", "test"


def temporal_split(vr: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Each user's earliest max(floor(share * n), 1) ratings are train, the rest test.

    Rows are ordered by timestamp, then film id, so the split is independent of
    partitioning and input order.
    """
    pos = positions_within(vr, [USER], [TS, ITEM], position_col="_pos", size_col="_n")
    n_train = F.greatest(F.floor(F.col("_n") * F.lit(train_share)), F.lit(1))
    return pos.select(
        USER, ITEM, RATING, TS,
        F.when(F.col("_pos") <= n_train, F.lit(TRAIN)).otherwise(F.lit(TEST)).alias("split"),
    )


def top_k_per_user(vr: DataFrame, k: int = 5) -> DataFrame:
    """Each user's k best-rated films (rating, then newer, then smaller id)."""
    w = Window.partitionBy(USER).orderBy(
        F.col(RATING).desc(), F.col(TS).desc(), F.col(ITEM).asc()
    )
    # A row_number filter with a literal bound becomes a WindowGroupLimit that
    # keeps k rows per user before the shuffle.
    ranked = vr.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        USER, F.col("rank").cast("int").alias("rank"), ITEM, RATING
    )


def popular_films(rows: DataFrame, n: int) -> DataFrame:
    """The n films with most rows (ties: smaller id) with their 1-based position."""
    counts = rows.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_cnt"))
    order = [F.col("_cnt").desc(), F.col(ITEM).asc()]
    return counts.orderBy(*order).limit(n).select(
        ITEM, F.row_number().over(Window.orderBy(*order)).alias("pos")
    )


def short_list(films: DataFrame, max_len: int) -> list[tuple[int, int]]:
    """Collect a ranked film list of at most ``max_len`` rows as (pos, movieId) pairs.

    The bound is checked, so the list is safe to embed in a plan as a literal.
    """
    rows = films.select("pos", ITEM).limit(max_len + 1).collect()
    if len(rows) > max_len:
        raise ValueError(f"film list longer than {max_len} rows")
    return sorted((int(r["pos"]), int(r[ITEM])) for r in rows)


def fan_out(users: DataFrame, films: list[tuple[int, int]]) -> DataFrame:
    """Pair every user with each film of a short (pos, movieId) list.

    The list is a literal array, so each user row expands locally into at most
    ``len(films)`` rows: no join and no shuffle.
    """
    if not films:
        return users.select(USER, F.lit(None).cast("bigint").alias("pos"),
                            F.lit(None).cast("bigint").alias(ITEM)).where(F.lit(False))
    listed = F.array(*(F.struct(F.lit(p).cast("bigint").alias("pos"),
                                F.lit(m).cast("bigint").alias(ITEM)) for p, m in films))
    return users.select(USER, F.inline(listed))


def exclude_seen(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Drop candidates the user has rated; users without any history drop out."""
    rated = history.select(USER, ITEM)
    return candidates.join(rated, [USER, ITEM], "left_anti").join(
        history.select(USER).distinct(), USER, "left_semi"
    )


def split_users(split: DataFrame) -> DataFrame:
    """Users with at least one train and one test row, with their test count."""
    per_user = split.groupBy(USER).agg(
        F.count_if(F.col("split") == TRAIN).alias("_n_train"),
        F.count_if(F.col("split") == TEST).alias("n_relevant"),
    )
    return per_user.where((F.col("_n_train") > 0) & (F.col("n_relevant") > 0)).select(
        USER, "n_relevant"
    )


def popularity_hits(split: DataFrame, k: int = 10, depth: int = 100) -> DataFrame:
    """Each user's first k unseen films of the train popularity list, flagged by test hits.

    The popularity list is the ``depth`` films with most train rows.  A user's
    candidates are that list minus the films they have in train, in list order;
    ``hit`` is true when the user has a test row for the film.

    The list is collected (at most ``depth`` rows) and embedded as literals.
    Per user only the positions of listed films seen in train are gathered
    (at most ``depth`` small integers), and the first k unseen positions are
    picked with array functions, so no user expands to ``depth`` rows.
    """
    train = split.where(F.col("split") == TRAIN).select(USER, ITEM)
    test = split.where(F.col("split") == TEST).select(USER, ITEM)
    popular = short_list(popular_films(train, depth), depth)
    users = split_users(split)
    if not popular:
        return users.select(USER, F.lit(None).cast("int").alias("rank"),
                            F.lit(None).cast("bigint").alias(ITEM), F.lit(None).cast("boolean")
                            .alias("hit"), "n_relevant").where(F.lit(False))
    ids = [m for _, m in popular]
    position = F.create_map(*(x for p, m in popular for x in (F.lit(m).cast("bigint"), F.lit(p))))
    seen = (train.where(F.col(ITEM).isin(ids))
            .groupBy(USER).agg(F.collect_list(F.element_at(position, F.col(ITEM))).alias("_seen")))
    listed = F.array(*(F.lit(m).cast("bigint") for m in ids))
    free = F.filter(F.sequence(F.lit(1), F.lit(len(ids))),
                    lambda p: ~F.array_contains(F.col("_seen"), p))
    picks = users.join(seen, USER, "left").select(
        USER, "n_relevant",
        F.slice(F.coalesce(F.when(F.col("_seen").isNull(), F.sequence(F.lit(1), F.lit(len(ids))))
                           .otherwise(free)), 1, k).alias("_picks"))
    ranked = picks.select(USER, "n_relevant", F.posexplode("_picks").alias("_i", "_p")).select(
        USER, "n_relevant", (F.col("_i") + 1).cast("int").alias("rank"),
        F.element_at(listed, F.col("_p")).alias(ITEM))
    flagged = ranked.join(test.withColumn("_hit", F.lit(True)), [USER, ITEM], "left")
    return flagged.select(
        USER, "rank", ITEM,
        F.coalesce(F.col("_hit"), F.lit(False)).alias("hit"),
        F.col("n_relevant").cast("bigint").alias("n_relevant"),
    )


def precision_at_hits(flags: DataFrame) -> DataFrame:
    """Running precision (hits so far / rank) at every hit of each ranked list."""
    w = Window.partitionBy(USER).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    running = flags.withColumn("_hits", F.sum(F.col("hit").cast("int")).over(w))
    return running.where("hit").select(
        USER, "rank", (F.col("_hits") / F.col("rank")).alias("precision")
    )


def ranking_metrics(
    flags: DataFrame, users: DataFrame, catalog_items, ks: Sequence[int] = (5, 10)
) -> DataFrame:
    """Precision, recall, MAP (two forms), hit rate and coverage at each K.

    ``flags`` holds the users' ranked lists (rank, movieId, hit) at least max(ks) deep; ``users``
    (userId, n_relevant) are those to average over.  A user without a list has no hits.  ``map_at_k`` averages AP over users with a hit (NULL if
    none); ``map_standard`` divides each user's precision sum by min(K,
    relevant) and averages over all users.  ``catalog_items`` is a number or a
    scalar column counting the catalog.
    """
    with_prec = flags.withColumn(
        "_prec",
        F.sum(F.col("hit").cast("int")).over(
            Window.partitionBy(USER).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
        ) / F.col("rank"),
    )
    # One pass over the ranked lists serves every K: conditional sums per user.
    per_user = with_prec.groupBy(USER).agg(
        *(F.count_if(F.col("hit") & (F.col("rank") <= k)).alias(f"_hits{k}") for k in ks),
        *(F.sum(F.when(F.col("hit") & (F.col("rank") <= k), F.col("_prec")).otherwise(0.0))
          .alias(f"_psum{k}") for k in ks),
    )
    per_user = users.select(USER, F.col("n_relevant").alias("_rel")).join(per_user, USER, "left").fillna(0)
    aggs = [F.count(F.lit(1)).alias("n_users")]
    for k in ks:
        hits, psum, rel = F.col(f"_hits{k}"), F.col(f"_psum{k}"), F.col("_rel")
        aggs += [
            F.avg(hits / F.lit(float(k))).alias(f"precision_at_k{k}"),
            F.avg(hits / rel).alias(f"recall_at_k{k}"),
            F.avg(F.when(hits > 0, psum / hits)).alias(f"map_at_k{k}"),
            F.avg(psum / F.least(F.lit(k), rel)).alias(f"map_standard{k}"),
            F.avg((hits > 0).cast("double")).alias(f"hit_rate{k}"),
        ]
    users_agg = per_user.agg(*aggs)
    covered = with_prec.agg(F.struct(*(
        F.count_distinct(F.when(F.col("rank") <= k, F.col(ITEM))).alias(f"c{k}") for k in ks))
    ).scalar()
    rows = F.array(*(
        F.struct(
            F.lit(k).cast("int").alias("k"), F.col("n_users").alias("n_users"),
            *(F.col(f"{m}{k}").alias(m) for m in
              ("precision_at_k", "recall_at_k", "map_at_k", "map_standard", "hit_rate")),
            F.coalesce(F.try_divide(covered[f"c{k}"].cast("double"), F.lit(catalog_items)),
                       F.lit(0.0)).alias("coverage"),
        ) for k in ks))
    return users_agg.select(F.inline(rows))


def regression_metrics(pairs: DataFrame, actual: str = RATING, predicted: str = "prediction"
                       ) -> DataFrame:
    """RMSE, MAE, R-squared (NULL for constant actuals) and count of predictions."""
    pairs = pairs.where(F.col(predicted).isNotNull() & ~F.isnan(F.col(predicted)))
    err = F.col(predicted) - F.col(actual)
    agg = pairs.agg(
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        F.sqrt("_mse").alias("rmse"),
        "mae",
        F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst")).alias("r2"),
        "n",
    )


def film_mean_predictions(split: DataFrame) -> DataFrame:
    """Test rows predicted by their film's mean train rating; films without train drop."""
    means = (
        split.where(F.col("split") == TRAIN)
        .groupBy(ITEM)
        .agg(F.avg(RATING).alias("prediction"))
    )
    test = split.where(F.col("split") == TEST).select(USER, ITEM, RATING)
    return test.join(means, ITEM, "inner")


def requested_users(requests: DataFrame) -> DataFrame:
    return requests.select(USER).distinct()


def user_history(vr: DataFrame, users: DataFrame) -> DataFrame:
    """The ratings of the given users (a semi join: users never multiply rows)."""
    return vr.join(users.select(USER), USER, "left_semi").select(USER, ITEM, RATING, TS)
