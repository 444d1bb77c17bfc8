"""Reports over raw and prepared ratings: counts, per-user statistics, histograms, top lists.

Every report is a ``groupBy().agg()`` that Spark plans as partial plus final
aggregation, so a hot key costs one partial row per task. Top-10 lists use
``orderBy().limit()`` (``TakeOrderedAndProject``: each task keeps its own ten,
one task merges them); positions are numbered only on those ten rows.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelrank.functions.ratings import is_usable_rating
from reelrank.operators.prepare import PREPARED_RATINGS_CTE, active_id_sets
from reelrank.sources.tables import deal_by

TOP_N = 10

# Expected results of the reports as DuckDB SQL, used by the tests.
TABLE_COUNTS_SQL = """
SELECT 'ratings' AS table_name, count(*) AS row_count FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'tags', count(*) FROM tags"""

USER_STATS_SQL = f"""WITH {PREPARED_RATINGS_CTE}
SELECT user_id, count(*) AS total_ratings, avg(rating) AS avg_rating,
       stddev_samp(rating) AS std_rating
FROM prepared GROUP BY user_id"""

TOP_USER_STATS_SQL = f"""WITH {PREPARED_RATINGS_CTE},
stats AS (SELECT user_id, count(*) AS total_ratings, avg(rating) AS avg_rating,
                 stddev_samp(rating) AS std_rating FROM prepared GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY total_ratings DESC, user_id) AS INTEGER) AS position,
       user_id, total_ratings, avg_rating, std_rating
FROM stats ORDER BY total_ratings DESC, user_id LIMIT 10"""

MOST_ACTIVE_USERS_SQL = f"""WITH {PREPARED_RATINGS_CTE},
counts AS (SELECT user_id, count(*) AS n FROM prepared GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS position,
       user_id, n, CAST(user_id AS VARCHAR) AS label
FROM counts ORDER BY n DESC, user_id LIMIT 10"""

ACTIVE_COUNTS_SQL = f"""WITH {PREPARED_RATINGS_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies FROM prepared"""

RATING_DISTRIBUTION_SQL = f"""WITH {PREPARED_RATINGS_CTE},
norm AS (SELECT CASE WHEN isnan(rating) THEN 'NaN'::DOUBLE ELSE rating END AS rating FROM prepared)
SELECT rating, count(*) AS n,
       CASE WHEN rating IS NULL THEN 'null' WHEN isnan(rating) THEN 'NaN'
            ELSE CAST(CAST(round(rating, 1) AS DECIMAL(20, 1)) AS VARCHAR) END AS label
FROM norm GROUP BY rating"""

FILTER_REPORT_SQL = f"""WITH {PREPARED_RATINGS_CTE},
c AS (SELECT (SELECT count(*) FROM ratings) AS rows_before,
             (SELECT count(*) FROM prepared) AS rows_after)
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CASE WHEN rows_before = 0 THEN NULL
            ELSE CAST(round(CAST(100 * (rows_before - rows_after) AS DECIMAL(38, 6))
                            / rows_before, 1) AS DOUBLE) END AS pct_removed
FROM c"""

MOVIE_POPULARITY_SQL = f"""WITH {PREPARED_RATINGS_CTE}
SELECT p.movie_id, count(*) AS n_ratings, count(DISTINCT p.user_id) AS n_users,
       avg(p.rating) FILTER (WHERE p.rating IS NOT NULL AND NOT isnan(p.rating)) AS avg_rating,
       any_value(m.title) AS title
FROM prepared p LEFT JOIN movies m ON p.movie_id = m.movie_id
GROUP BY p.movie_id"""

LANDING_DELAY_PROFILE_SQL = """
WITH timed AS (SELECT floor((epoch(received_at) - ts) / 86400) AS d FROM ratings
               WHERE ts IS NOT NULL AND ts <> 0),
banded AS (SELECT CASE WHEN d < 0 THEN 0 WHEN d < 1 THEN 1 WHEN d < 7 THEN 2 WHEN d < 30 THEN 3
                       WHEN d < 90 THEN 4 ELSE 5 END AS band_order FROM timed)
SELECT CAST(band_order AS INTEGER) AS band_order,
       ['negative', 'same day', '1-6 days', '7-29 days', '30-89 days', '90+ days'][band_order + 1] AS band,
       count(*) AS n_rows, round(count(*) * 100.0 / (SELECT count(*) FROM timed), 3) AS pct_rows
FROM banded GROUP BY band_order"""

UNSEEN_CANDIDATES_SQL = f"""WITH {PREPARED_RATINGS_CTE},
users AS (SELECT DISTINCT user_id FROM prepared),
catalogue AS (SELECT DISTINCT movie_id FROM movies),
seen AS (SELECT p.user_id, count(DISTINCT p.movie_id) AS n_seen
         FROM prepared p JOIN catalogue c ON p.movie_id = c.movie_id GROUP BY p.user_id)
SELECT u.user_id, coalesce(s.n_seen, 0) AS n_seen,
       (SELECT count(*) FROM catalogue) - coalesce(s.n_seen, 0) AS n_unseen
FROM users u LEFT JOIN seen s ON u.user_id = s.user_id"""


def preview(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """A few rows: the first ``n`` by ``order_by`` (a distributed top-k), or any ``n`` without it."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


@F.pandas_udf(StringType())
def normalised_tag(tag: pd.Series) -> pd.Series:
    """The tag without outer white space of any kind, in full Unicode case folding."""
    return tag.str.strip().str.casefold()


def tag_counts(tags: DataFrame) -> DataFrame:
    """Rows and distinct users per movie and normalised tag; null and blank tags are dropped.

    Spark has no full case folding, so a pandas function does it, once per
    distinct spelling of a user on a movie.
    """
    spellings = tags.where("tag IS NOT NULL").groupBy("movie_id", "user_id", "tag").agg(
        F.count(F.lit(1)).alias("n"))
    per_user = (spellings.withColumn("tag", normalised_tag("tag")).where("tag <> ''")
                .groupBy("movie_id", "tag", "user_id").agg(F.sum("n").alias("n")))
    return per_user.groupBy("movie_id", "tag").agg(
        F.sum("n").alias("n_tags"), F.count("user_id").alias("n_users"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: type, rows of the table, and rows where it is null.

    Each table is read once.
    """
    profiles = []
    for name, table in tables.items():
        counts = table.agg(F.count(F.lit(1)).alias("rows"), *[
            F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(table.columns)])
        rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.lit(kind).alias("data_type"), F.col("rows").alias("n_rows"),
                                  F.col(f"nulls_{i}").alias("n_nulls"))
                         for i, (c, kind) in enumerate(table.dtypes)])
        profiles.append(counts.select(F.inline(rows)))
    return reduce(DataFrame.unionByName, profiles)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name``, ``row_count`` (all rows)."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def user_stats(prepared: DataFrame) -> DataFrame:
    """Per user: rows, mean and sample deviation of non-null ratings (NaN propagates)."""
    return prepared.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("std_rating"),
    )


def _numbered_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``position``.

    The limit runs as a distributed top-k; the window then numbers only n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_user_stats(stats: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` users with most prepared rows; ties broken by ascending user_id."""
    top = _numbered_top(stats, [F.desc("total_ratings"), F.asc("user_id")], n)
    return top.select("position", "user_id", "total_ratings", "avg_rating", "std_rating")


def most_active_users(prepared: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` heaviest raters with counts and a text label for charts."""
    counts = prepared.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    top = _numbered_top(counts, [F.desc("n"), F.asc("user_id")], n)
    return top.select("position", "user_id", "n", F.col("user_id").cast("string").alias("label"))


def active_counts(prepared: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct movies of the prepared ratings."""
    return prepared.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


def rating_label(rating: str = "rating"):
    """A rating as text with one decimal (half away from zero); 'null' and 'NaN' spelled out."""
    r = F.col(rating)
    return (F.when(r.isNull(), F.lit("null"))
            .when(F.isnan(r), F.lit("NaN"))
            .otherwise(F.round(r, 1).cast("decimal(20,1)").cast("string")))


def rating_distribution(prepared: DataFrame) -> DataFrame:
    """Count per distinct rating value (null and NaN are one group each), ascending."""
    counts = prepared.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("rating", "n", rating_label("rating").alias("label")).orderBy("rating")


def filter_report(ratings: DataFrame, min_user: int = 5, min_movie: int = 10) -> DataFrame:
    """Rows before and after the cold-start filter, removed rows and their percentage.

    One scan and one aggregate: each raw row is tagged kept or not by joining
    the active id sets, then counted. The percentage rounds half away from
    zero in decimal arithmetic (6.25 gives 6.3) and is null for an empty table.
    """
    rows = ratings.select("user_id", "movie_id")
    user_ids, movie_ids = active_id_sets(rows, min_user, min_movie)
    users = user_ids.withColumn("user_ok", F.lit(True))
    movies = movie_ids.withColumn("movie_ok", F.lit(True))
    tagged = rows.join(users, "user_id", "left").join(movies, "movie_id", "left")
    both = tagged.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count(F.when(F.col("user_ok") & F.col("movie_ok"), F.lit(1))).alias("rows_after"),
    )
    removed = F.col("rows_before") - F.col("rows_after")
    pct = F.when(F.col("rows_before") == 0, F.lit(None)).otherwise(
        F.round((removed * 100).cast("decimal(38,6)") / F.col("rows_before").cast("decimal(38,0)"), 1)
    ).cast("double")
    return both.select("rows_before", "rows_after", removed.alias("rows_removed"),
                       pct.alias("pct_removed"))


def movie_popularity(prepared: DataFrame, movies: DataFrame) -> DataFrame:
    """Per prepared movie: rows, distinct raters, mean usable rating and title."""
    usable = is_usable_rating("rating")
    per_movie = prepared.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(F.when(usable, F.col("rating"))).alias("avg_rating"),
    )
    titles = movies.select("movie_id", "title")
    return per_movie.join(titles, "movie_id", "left").select(
        "movie_id", "n_ratings", "n_users", "avg_rating", "title")


def unseen_candidates(prepared: DataFrame, movies: DataFrame, rows: int = 0) -> DataFrame:
    """Per prepared user: catalogue movies rated (``n_seen``) and not yet rated (``n_unseen``).

    The catalogue size is a scalar subquery, so the plan stays lazy and nothing
    is pulled to the Spark driver; per-user pairs are never expanded. ``rows`` is
    about the number of ratings, by which pairs are dealt to tasks.
    """
    catalogue_size = movies.select(F.count_distinct("movie_id")).scalar()
    pairs = prepared.select("user_id", "movie_id").join(movies.select("movie_id"), "movie_id", "left_semi")
    pairs = deal_by(pairs, ["user_id", "movie_id"], rows)
    seen = pairs.groupBy("user_id").agg(F.count_distinct("movie_id").alias("n_seen"))
    users = prepared.select("user_id").distinct()
    n_seen = F.coalesce(F.col("n_seen"), F.lit(0)).cast("bigint")
    return users.join(seen, "user_id", "left").select(
        "user_id", n_seen.alias("n_seen"), (catalogue_size - n_seen).cast("bigint").alias("n_unseen"))


# Landing-delay bands in days (lower bound inclusive), in order.
DELAY_BANDS = [("negative", None, 0), ("same day", 0, 1), ("1-6 days", 1, 7), ("7-29 days", 7, 30),
               ("30-89 days", 30, 90), ("90+ days", 90, None)]


def landing_delay_profile(ratings: DataFrame) -> DataFrame:
    """How long rows take to land after their event: rows and share per delay band.

    Delay is ``received_at`` minus ``ts`` in whole days (floor); rows without an
    event time (null or 0) are left out. Useful for choosing a stream's
    lateness bound: the share beyond a band is what that bound would drop.
    """
    timed = ratings.where(F.col("ts").isNotNull() & (F.col("ts") != 0))
    days = F.floor((F.unix_seconds(F.col("received_at")) - F.col("ts")) / 86400)
    band = None
    for name, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days < hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    order = F.create_map(*[x for k, (name, _, _) in enumerate(DELAY_BANDS) for x in (F.lit(name), F.lit(k))])
    counts = timed.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = timed.select(F.count(F.lit(1))).scalar()
    return counts.select(order[F.col("band")].cast("int").alias("band_order"), "band", "n_rows",
                         F.round(F.col("n_rows") * 100.0 / total, 3).alias("pct_rows"))


def approx_active_counts(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact prepared rows plus HyperLogLog++ estimates of distinct users and movies.

    ``rsd`` is the relative standard deviation of each estimate; 0.01 keeps the
    estimate within 5% (five standard deviations) of the exact count.
    """
    return prepared.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("movie_id", rsd).alias("approx_movies"),
    )


def approx_rating_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie: usable ratings count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per movie and
    merges partial summaries, so a hot movie never gathers its rows in one
    place; relative rank error is at most 1/accuracy.
    """
    usable = prepared.where(is_usable_rating("rating"))
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return usable.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_valid"), q.alias("q")
    ).select("movie_id", "n_valid", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
