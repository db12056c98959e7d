"""How much each user and each film departs from the mean rating.

The effects minimize the squared errors of ``mean + user effect + film effect`` plus a penalty on their
squares.  For given film effects the best user effects are plain averages, which leaves one linear system
over the films.  Conjugate gradients solve it: every step passes a number per film through the ratings to
the users and back.  The ratings are kept together by user for that, so a step moves only sums per film.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ratings import ITEM, RATING, RATING_MAX, RATING_MIN, USER
from tessera.session import cut_lineage, persist_for_reuse

#: Ratings that lie in one partition, on average, once there are enough for all cores.
PARTITION_RATINGS = 4_000_000
#: The numbers of so many films are sent to every executor, some 100 MB; those of more are joined by shuffling.
BROADCAST_FILMS = 4_000_000


@dataclass
class EffectModel:
    mean: float | None
    effects: DataFrame  # side string (user or item), id bigint, effect double

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` within the range of ratings; unknown users and films have no effect."""
        total = F.lit(self.mean).cast("double")
        for side, key in (("user", USER), ("item", ITEM)):
            own = self.effects.where(F.col("side") == side).select(F.col("id").alias(key), F.col("effect").alias(f"_{side}"))
            pairs = pairs.join(own, key, "left")
            total = total + F.coalesce(f"_{side}", F.lit(0.0))
        bounded = F.greatest(F.lit(RATING_MIN), F.least(F.lit(RATING_MAX), total))
        return pairs.withColumn("prediction", bounded).drop("_user", "_item")


def fit_effects(train: DataFrame, penalty: float = 5.0, tolerance: float = 1e-4) -> EffectModel:
    """Fit the effects of all users and films of ``train``, each to within ``tolerance`` stars of the minimum.

    No film effect is further off than the length of the remaining residual divided by ``penalty``.
    """
    mean, rows = train.agg(F.avg(RATING), F.count("*")).first()
    parts = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / PARTITION_RATINGS))
    gaps = persist_for_reuse(train.select(USER, ITEM, (F.col(RATING) - F.lit(mean)).alias("gap"))
                             .repartition(parts, USER).sortWithinPartitions(USER))
    gaps.count()  # only what is stored already counts as dealt out by user
    same_user = Window.partitionBy(USER)

    def per_film(rated: DataFrame, value: str) -> DataFrame:
        """Per film, the sum of its users' effects if ``value`` is what each of their ratings leaves to explain."""
        effect = F.sum(value).over(same_user) / (F.count("*").over(same_user) + penalty)
        # Ratings without a user have no user effect.
        return rated.where(F.col(USER).isNotNull()).select(ITEM, effect.alias("effect")).groupBy(ITEM).agg(F.sum("effect").alias("back"))

    def with_films(values: DataFrame) -> DataFrame:
        return gaps.join(F.broadcast(values) if n_films <= BROADCAST_FILMS else values, ITEM)

    weight = F.col("n") + penalty
    films = gaps.groupBy(ITEM).agg(F.count("*").alias("n"), F.sum("gap").alias("total"))
    state = films.join(per_film(gaps, "gap"), ITEM).select(
        ITEM, "n", F.lit(0.0).alias("x"), (F.col("total") - F.col("back")).alias("r"))
    state = cut_lineage(state.withColumn("p", F.col("r") / weight))
    squares, energy, n_films = state.agg(F.sum(F.col("r") ** 2), F.sum(F.col("r") ** 2 / weight), F.count("*")).first()
    while math.sqrt(squares or 0) > penalty * tolerance:
        back = per_film(with_films(state.select(ITEM, "p")), "p")
        state = cut_lineage(state.join(back, ITEM).select(
            ITEM, "n", "x", "r", "p", (weight * F.col("p") - F.col("back")).alias("q")))
        step = F.lit(energy / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0])
        state = state.select(ITEM, "n", (F.col("x") + step * F.col("p")).alias("x"), (F.col("r") - step * F.col("q")).alias("r"), "p")
        squares, new_energy = state.agg(F.sum(F.col("r") ** 2), F.sum(F.col("r") ** 2 / weight)).first()
        state = state.withColumn("p", F.col("r") / weight + F.lit(new_energy / energy) * F.col("p"))
        energy = new_energy
    item_effects = state.select(ITEM, F.col("x").alias("effect"))
    user_effects = with_films(item_effects).groupBy(USER).agg(
        (F.sum(F.col("gap") - F.col("effect")) / (F.count("*") + penalty)).alias("effect"))
    effects = cut_lineage(user_effects.select(F.lit("user").alias("side"), F.col(USER).alias("id"), "effect").union(
        item_effects.select(F.lit("item"), ITEM, "effect")))
    gaps.unpersist()
    return EffectModel(mean, effects)
