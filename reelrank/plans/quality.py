"""Data-quality jobs over landed ratings: quarantine, de-duplication and the latest-rating table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import quality
from reelrank.session import store_folder
from reelrank.sources.tables import TableStore, load

# Rows that landed before this instant form the existing table; the rest arrive as a batch.
UPSERT_CUTOFF = dt.datetime(2026, 1, 1)


def quarantine_bad_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows with their reason; clean rows go on to a side table unchanged."""
    bad, good = quarantine_split(spark, data_dir)
    return bad


def quarantine_split(spark: SparkSession, data_dir: str, store: TableStore | None = None):
    """Tag every row once and write one table partitioned by ``status``.

    One scan and one join produce both outputs; each reader prunes to its
    partition. Returns (quarantined rows with reason, clean rows unchanged).
    """
    store = store or TableStore(spark, store_folder(spark, "quality"))
    tagged = quality.tag_reasons(load(spark, data_dir, "ratings"), load(spark, data_dir, "movies"))
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    checked = store.overwrite("checked_ratings", tagged.withColumn("status", status),
                              partition_by=["status"])
    bad = checked.where(F.col("status") == "quarantined").drop("status")
    good = checked.where(F.col("status") == "clean").drop("status", "reason")
    return bad, good


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw ratings row."""
    return quality.dedupe(load(spark, data_dir, "ratings"))


def latest_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-rating table from early rows, merge the later rows, merge them again.

    The second merge of the same batch is a no-op; the returned table is the merged state.
    """
    ratings = load(spark, data_dir, "ratings")
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp")
    early = ratings.where(F.col("received_at") < cutoff)
    batch = ratings.where(F.col("received_at") >= cutoff)
    table = store_folder(spark, "latest_ratings")
    quality.upsert_latest(spark, table, early)
    quality.upsert_latest(spark, table, batch)
    merged = quality.upsert_latest(spark, table, batch)
    return merged.select("user_id", "movie_id", "rating", "ts", "received_at")


# Expected results as DuckDB SQL, used by the tests.
QUARANTINE_BAD_RATINGS_SQL = """
SELECT * FROM (
  SELECT r.*, CASE
    WHEN r.movie_id IS NULL THEN 'null_movie'
    WHEN r.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) THEN 'unknown_movie'
    WHEN r.rating IS NULL THEN 'null_rating'
    WHEN isnan(r.rating) THEN 'nan_rating'
    WHEN r.rating < 0.5 OR r.rating > 5.0 THEN 'out_of_range'
    WHEN r.rating * 2 <> floor(r.rating * 2) THEN 'off_grid'
    WHEN r.ts IS NULL THEN 'null_ts'
    WHEN r.ts = 0 THEN 'zero_ts' END AS reason
  FROM ratings r)
WHERE reason IS NOT NULL"""

DEDUPE_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id,
       CASE WHEN isnan(rating) THEN 'NaN'::DOUBLE ELSE rating END AS rating, ts, received_at
FROM ratings"""

LATEST_RATING_UPSERT_SQL = """
SELECT user_id, movie_id, rating, ts, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, received_at DESC,
            CASE WHEN rating IS NULL THEN 0 WHEN isnan(rating) THEN 2 ELSE 1 END DESC,
            rating DESC) AS k
  FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL)
WHERE k = 1"""
