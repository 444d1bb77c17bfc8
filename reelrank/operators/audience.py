"""Who watches what, and when: active users over any period, and ratings by genre and year.

Distinct users of a day are kept as one small sketch a day. Sketches of any days
merge into the sketch of the whole period, so a longer period needs no old ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_usable_rating, rated_at
from reelrank.operators.timeline import dated

# 2^14 registers keep the standard error of a count below one percent.
SKETCH_BITS = 14
PERIOD_DAYS = 28
NO_GENRE = "(no genres listed)"


def daily_users(ratings: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """One row per day with ratings: their number and a sketch of the users who gave them."""
    return dated(ratings).groupBy(F.to_date(rated_at("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.hll_sketch_agg("user_id", F.lit(bits)).alias("users"))


def rolling_users(daily: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Users of each day and of the ``days`` up to it, from stored daily sketches alone."""
    ahead = daily.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"),
                         F.col("users").alias("earlier"))
    period = ahead.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("earlier")).alias("users_period"))
    return daily.join(period, "day").select(
        "day", "n_ratings", F.hll_sketch_estimate("users").alias("users_1d"),
        F.col("users_period").alias(f"users_{days}d"))


def ratings_by_genre_and_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, raters and mean rating per genre and year, with totals (null stands for all).

    A rating counts for every genre of its movie, but once where genre is null.
    """
    rows = dated(ratings).where(F.col("movie_id").isNotNull()).select(
        "user_id", "movie_id", F.year(rated_at("ts")).alias("year"),
        F.when(is_usable_rating("rating"), F.col("rating")).alias("rating"))
    names = F.array_distinct(F.filter(F.split("genres", "[|]"), lambda name: name != ""))
    listed = movies.select("movie_id", names.alias("genres")).where(F.size("genres") > 0)
    per_genre = rows.join(listed, "movie_id", "left").select(
        "user_id", "year", "rating", F.explode(F.coalesce("genres", F.array(F.lit(NO_GENRE)))).alias("genre"))
    measures = [F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                F.avg("rating").alias("avg_rating")]
    # Rows without a genre come from the ratings themselves.
    by_genre = per_genre.rollup("genre", "year").agg(F.grouping("genre").alias("total"), *measures) \
        .where("total = 0").drop("total")
    overall = rows.rollup("year").agg(*measures).select(F.lit(None).cast("string").alias("genre"), "*")
    return by_genre.union(overall)
