"""Jobs over raw ratings: activity, the cold-start filter, the split and the reports.

Each job takes a session and the folder holding the domain tables and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import prepare, reports
from reelrank.sources.tables import deal_by, load


def prepared_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings after the one-pass cold-start filter (all five columns)."""
    return prepare.filter_cold_start(load(spark, data_dir, "ratings"))


def _dealt_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings for steps that tell all pairs of user and movie apart."""
    return deal_by(prepared_ratings(spark, data_dir), ["user_id", "movie_id"],
                   load(spark, data_dir, "ratings").count())


def rating_counts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per user over all raw ratings."""
    return prepare.rating_counts(load(spark, data_dir, "ratings").select("user_id"), "user_id")


def rating_counts_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per movie id over all raw ratings; null ids form one group."""
    return prepare.rating_counts(load(spark, data_dir, "ratings").select("movie_id"), "movie_id")


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least 5 raw rows, with their count."""
    return prepare.active_users(load(spark, data_dir, "ratings"))


def active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with at least 10 raw rows, with their count."""
    return prepare.active_items(load(spark, data_dir, "ratings"))


def filter_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose user and movie are both active (one pass)."""
    return prepared_ratings(spark, data_dir)


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after the cold-start filter, removed rows and percentage."""
    return reports.filter_report(load(spark, data_dir, "ratings"))


def with_rated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings with the epoch-seconds column replaced by a UTC timestamp."""
    ratings = load(spark, data_dir, "ratings")
    return prepare.with_rated_at(ratings).select(
        "user_id", "movie_id", "rating", "received_at", "rated_at")


def seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, movie) pairs of the prepared ratings."""
    return prepare.seen_items(_dealt_by_pair(spark, data_dir))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows tagged train or test by the seeded md5 bucket of the pair."""
    return prepare.split_ratings(prepared_ratings(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on each side of the hash split of the prepared ratings (usable ratings only)."""
    split = prepare.split_ratings(prepared_ratings(spark, data_dir))
    return prepare.split_counts(split)


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared user: catalogue movies rated and not yet rated."""
    return reports.unseen_candidates(prepared_ratings(spark, data_dir), load(spark, data_dir, "movies"),
                                     load(spark, data_dir, "ratings").count())


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw ratings, movies and tags tables."""
    return reports.table_counts({name: load(spark, data_dir, name)
                                 for name in ("ratings", "movies", "tags")})


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared user: rows, mean and sample deviation of the ratings."""
    return reports.user_stats(prepared_ratings(spark, data_dir))


def top_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 users with the most prepared rows, with their statistics."""
    return reports.top_user_stats(reports.user_stats(prepared_ratings(spark, data_dir)))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 heaviest prepared raters with counts and a chart label."""
    return reports.most_active_users(prepared_ratings(spark, data_dir))


def active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows, distinct users and distinct movies."""
    return reports.active_counts(prepared_ratings(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of prepared rating values, ascending, with text labels."""
    return reports.rating_distribution(prepared_ratings(spark, data_dir))


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared movie: rows, distinct raters, mean usable rating, title."""
    return reports.movie_popularity(_dealt_by_pair(spark, data_dir),
                                    load(spark, data_dir, "movies"))


def landing_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per landing-delay band of the raw ratings."""
    return reports.landing_delay_profile(load(spark, data_dir, "ratings"))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with HyperLogLog estimates of distinct users and movies."""
    return reports.approx_active_counts(prepared_ratings(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared movie: approximate median and 90th percentile rating."""
    return reports.approx_rating_quantiles(prepared_ratings(spark, data_dir))
