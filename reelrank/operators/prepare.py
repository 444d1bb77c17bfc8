"""Preparing raw ratings: activity counts, the cold-start filter, timestamps and the split.

The cold-start filter is the heart of preparation. Counts come from the raw
table in one pass (a user with >= 5 rows, a movie with >= 10 rows), and a row
is kept when both its ids are active. It is not a k-core: a kept user may end
with fewer than 5 kept rows.

Plan shape: the two counts are partial aggregates (map-side combine, so a hot
movie holding a third of all rows costs one row per task before the shuffle).
The active id sets are written once (one row per id) and the kept rows come
from two left-semi joins against them; AQE broadcasts a set only after
measuring it, and otherwise splits the partition of a hot movie or user
across tasks (it can do so because the set is a stored table, not an
aggregate inside the same plan). No window over raw rows is used, because a
window would send every row of a hot movie to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_train, rated_at
from reelrank.sources.tables import materialise

MIN_USER_RATINGS = 5
MIN_MOVIE_RATINGS = 10

# Expected results as DuckDB SQL over views named like the tables, used by the tests.
PREPARED_RATINGS_CTE = """
user_n AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),
movie_n AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
prepared AS (
  SELECT r.* FROM ratings r
  WHERE r.movie_id IS NOT NULL
    AND r.user_id IN (SELECT user_id FROM user_n WHERE n >= 5)
    AND r.movie_id IN (SELECT movie_id FROM movie_n WHERE n >= 10)
)"""

RATING_COUNTS_BY_USER_SQL = "SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id"

RATING_COUNTS_BY_MOVIE_SQL = "SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id"

ACTIVE_USERS_SQL = (
    "SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id HAVING count(*) >= 5"
)

ACTIVE_ITEMS_SQL = (
    "SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL "
    "GROUP BY movie_id HAVING count(*) >= 10"
)

FILTER_COLD_START_SQL = f"WITH {PREPARED_RATINGS_CTE} SELECT * FROM prepared"

WITH_RATED_AT_SQL = (
    "SELECT user_id, movie_id, rating, received_at, to_timestamp(ts) AS rated_at FROM ratings"
)

SEEN_ITEMS_SQL = f"WITH {PREPARED_RATINGS_CTE} SELECT DISTINCT user_id, movie_id FROM prepared"

SPLIT_BUCKET_SQL = "(('0x' || substr(md5('42:' || user_id || ':' || movie_id), 1, 8))::BIGINT % 100)"

SPLIT_COUNTS_SQL = f"""WITH {PREPARED_RATINGS_CTE}
SELECT CASE WHEN {SPLIT_BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END AS side, count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS n_usable
FROM prepared GROUP BY 1"""

SPLIT_RATINGS_SQL = f"""WITH {PREPARED_RATINGS_CTE}
SELECT user_id, movie_id, rating, {SPLIT_BUCKET_SQL} < 80 AS is_train FROM prepared"""


def rating_counts(ratings: DataFrame, by: str) -> DataFrame:
    """Rows per value of ``by`` as ``n``, counting every row (nulls form their own group)."""
    return ratings.groupBy(by).agg(F.count(F.lit(1)).alias("n"))


def active_users(ratings: DataFrame, min_ratings: int = MIN_USER_RATINGS) -> DataFrame:
    """Users with at least ``min_ratings`` rows, with their row count ``n``."""
    return rating_counts(ratings.select("user_id"), "user_id").where(F.col("n") >= min_ratings)


def active_items(ratings: DataFrame, min_ratings: int = MIN_MOVIE_RATINGS) -> DataFrame:
    """Movies with at least ``min_ratings`` rows, with their row count ``n``; null ids excluded."""
    rows = ratings.select("movie_id").where(F.col("movie_id").isNotNull())
    return rating_counts(rows, "movie_id").where(F.col("n") >= min_ratings)


def active_id_sets(ratings: DataFrame, min_user: int = MIN_USER_RATINGS,
                   min_movie: int = MIN_MOVIE_RATINGS, written: bool = True):
    """The active user ids and active movie ids, as two one-column DataFrames.

    ``written`` stores each set once in the checkpoint folder (one row per
    id). Joining the ratings against a stored set, rather than against an
    aggregate inside the same plan, lets AQE split the partition of a hot
    movie or user across tasks; it also spares every later action the counts.
    """
    users = active_users(ratings, min_user).select("user_id")
    movies = active_items(ratings, min_movie).select("movie_id")
    if written:
        users, movies = materialise(users, "active-users"), materialise(movies, "active-movies")
    return users, movies


def filter_cold_start(ratings: DataFrame, min_user: int = MIN_USER_RATINGS,
                      min_movie: int = MIN_MOVIE_RATINGS, written: bool = True) -> DataFrame:
    """Rows whose user and movie are both active, counted over all rows, in one pass.

    Every column of ``ratings`` is kept unchanged and duplicates survive.
    """
    users, movies = active_id_sets(ratings, min_user, min_movie, written)
    return (ratings.where(F.col("movie_id").isNotNull())
            .join(users, "user_id", "left_semi")
            .join(movies, "movie_id", "left_semi")
            .select(*ratings.columns))


def with_rated_at(ratings: DataFrame, ts: str = "ts") -> DataFrame:
    """Replace epoch seconds ``ts`` by the timestamp ``rated_at`` (UTC)."""
    return ratings.withColumn("rated_at", rated_at(ts)).drop(ts)


def split_ratings(prepared: DataFrame, train: float = 0.8, seed: int = 42,
                  method: str = "hash") -> DataFrame:
    """Tag each prepared row with ``is_train``.

    ``hash`` (the default) uses the seeded md5 bucket of the pair: every copy
    of a pair lands on the same side, whatever the row order or partitioning.
    ``random`` draws a seeded uniform number per row, like ``randomSplit``;
    its sides depend on partitioning and copies of a pair may be split.
    """
    if method == "hash":
        flag = is_train("user_id", "movie_id", seed, int(round(train * 100)))
    elif method == "random":
        flag = F.rand(seed) < F.lit(train)
    else:
        raise ValueError(f"unknown split method {method!r}")
    return prepared.select("user_id", "movie_id", "rating", flag.alias("is_train"))


def split_counts(split: DataFrame) -> DataFrame:
    """One row per side ('train', 'test'): rows and rows with a usable rating."""
    usable = F.col("rating").isNotNull() & ~F.isnan("rating")
    side = F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))
    return split.groupBy(side.alias("side")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(usable, F.lit(1))).alias("n_usable"))


def seen_items(prepared: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id) pairs of the prepared ratings."""
    return prepared.select("user_id", "movie_id").distinct()
