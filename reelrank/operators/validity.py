"""Ratings as they stood at any moment: validity periods that grow as rows land.

A period is itself a rating row that began to count at ``valid_from``. The history
of stored periods and new rows together is therefore the merged history, whatever
the batches, and merging a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import quality
from reelrank.sources.tables import path_exists

PAIR = ["user_id", "movie_id"]


def rating_periods(rows: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """The longest periods in which each user's rating of a movie stays the same.

    In force is the row of greatest ``ts``, then ``received_at``, then rating,
    among those received by then. ``valid_to`` is null for the last period. Rows
    that are already dealt to tasks by columns that follow from user and movie
    need no further shuffle; those columns stay.
    """
    keys = [*dealt_by, *PAIR]
    landed = quality.mergeable(rows).where(F.col("user_id").isNotNull()) \
        .groupBy(*keys, "received_at").agg(F.max(quality.order_key()).alias("own"))
    following = Window.partitionBy(*keys).orderBy("received_at")
    known = landed.withColumn("before", F.max("own").over(following.rowsBetween(Window.unboundedPreceding, -1)))
    now, before = F.greatest("own", "before"), F.col("before")
    changed = before.isNull() | (now["ts"] != before["ts"]) | ~now["rating"].eqNullSafe(before["rating"])
    return known.where(changed).select(
        *keys, now["rating"].alias("rating"), now["ts"].alias("ts"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(following).alias("valid_to"))


def merge_history(spark: SparkSession, table_path: str, batch: DataFrame, buckets: int | None = None) -> DataFrame:
    """Merge landed rows into the history at ``table_path`` and return it.

    Rows of a batch are received no earlier than those merged before. Only the
    hash buckets that the batch falls in are read and replaced.
    """
    exists = path_exists(spark, table_path)
    if exists:
        buckets = spark.read.parquet(table_path).select("buckets").first()["buckets"]
    buckets = buckets or spark.sparkContext.defaultParallelism
    rows = quality.mergeable(batch).select(*PAIR, "rating", "ts", "received_at")
    if exists:
        existing = spark.read.parquet(table_path)
        touched = [r[0] for r in rows.select(quality.bucket_of(buckets)).distinct().collect()]
        if not touched:
            return existing
        rows = existing.where(F.col("bucket").isin(touched)).select(
            *PAIR, "rating", "ts", F.col("valid_from").alias("received_at")).unionByName(rows)
    # Rows that the merged history has at most; a stored table is counted by its file footers.
    most = batch.count() + (existing.count() if exists else 0)
    files = quality.files_per_bucket(most, buckets)
    dealt = quality.deal_to_buckets(rows.withColumn("bucket", quality.bucket_of(buckets)), files)
    quality.write_dealt(rating_periods(dealt, ("bucket", "file")), table_path, buckets, dynamic=exists)
    return spark.read.parquet(table_path)
