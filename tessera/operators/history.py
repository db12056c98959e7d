"""What was known about a user or a film before each of its ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ratings import ITEM, RATING, TS, USER
from tessera.operators.sequence import HOT_GROUP_ROWS, running_totals, split_by_size


def earlier_ratings(ratings: DataFrame, owner: str) -> DataFrame:
    """``owner, timestamp, n, mean, second``: the owner's ratings before every second in which it has one.

    ``second`` numbers those seconds.  Ratings of one second are summed first and do not count for each
    other.  The running sums go through slices of the time line, so one film may hold any share of the rows.
    """
    seconds = ratings.groupBy(owner, TS).agg(
        F.count("*").alias("_n"), F.sum(RATING).alias("_sum"), F.lit(1).alias("_one"))
    totals = running_totals(seconds, [owner], [TS], ["_n", "_sum", "_one"])
    before = F.col("cum__n") - F.col("_n")
    return totals.select(owner, TS, before.alias("n"), F.when(before > 0, (F.col("cum__sum") - F.col("_sum")) / before).alias("mean"),
                         F.col("cum__one").alias("second"))


def _add_earlier(rows: DataFrame, ratings: DataFrame, owner: str, prefix: str, hot_rows: int) -> DataFrame:
    """Add number, mean and distance of the owner's earlier ratings to ``rows``, which are ``ratings`` with more columns.

    One window per owner gives them; only owners with more than ``hot_rows`` ratings are cut into slices of time.
    """
    n, mean, gap = (f"{prefix}_{c}" for c in ("n", "mean", "gap"))
    ordinary, large = split_by_size(rows, ratings, [owner], hot_rows)
    parts = []
    if ordinary is not None:
        earlier = Window.partitionBy(owner).orderBy(TS).rangeBetween(Window.unboundedPreceding, -1)
        parts.append(ordinary.select("*", F.count("*").over(earlier).alias(n), F.avg(RATING).over(earlier).alias(mean),
                                     (F.col(TS) - F.max(TS).over(earlier)).alias(gap)))
    if large is not None:
        seconds = earlier_ratings(large.select(owner, TS, RATING), owner)
        last = seconds.select(owner, (F.col("second") + 1).alias("second"), F.col(TS).alias("_last"))
        known = seconds.join(last, [owner, "second"], "left").select(
            owner, TS, F.col("n").alias(n), F.col("mean").alias(mean), (F.col(TS) - F.col("_last")).alias(gap))
        parts.append(large.join(known, [owner, TS]))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def rating_features(ratings: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Add number and mean of the earlier ratings of user and film, and the time since the user's last one.

    Earlier means a smaller timestamp.  Without earlier ratings the count is 0 and the rest NULL.  Ratings
    without user, film or timestamp have no features and drop out.
    """
    films = _add_earlier(ratings, ratings, ITEM, "film", hot_rows)
    both = _add_earlier(films, ratings, USER, "user", hot_rows)
    return both.dropna(subset=[USER, ITEM, TS]).select(
        USER, ITEM, RATING, TS, "user_n", "user_mean", "user_gap", "film_n", "film_mean")
