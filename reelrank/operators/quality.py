"""Data quality for landed ratings: quarantine, exact de-duplication and latest-rating merge.

``quarantine`` tags each row with the first problem that keeps it out of
preparation. ``dedupe`` removes files loaded twice (all five columns equal,
null equal to null and NaN equal to NaN, which is how Spark groups). The
upsert keeps one current row per (user, movie) and merges newly landed rows
into a stored table by rewriting only the hash buckets the batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import MAX_STARS, MIN_STARS
from reelrank.sources.tables import materialise, path_exists

# Reason codes, in the order they are tested; a row gets the first that applies.
REASONS = ["null_movie", "unknown_movie", "null_rating", "nan_rating", "out_of_range",
           "off_grid", "null_ts", "zero_ts"]



def quarantine_reason(known: str = "_known"):
    r = F.col("rating")
    return (F.when(F.col("movie_id").isNull(), F.lit("null_movie"))
            .when(F.col(known).isNull(), F.lit("unknown_movie"))
            .when(r.isNull(), F.lit("null_rating"))
            .when(F.isnan(r), F.lit("nan_rating"))
            .when((r < MIN_STARS) | (r > MAX_STARS), F.lit("out_of_range"))
            .when((r * 2) != F.floor(r * 2), F.lit("off_grid"))
            .when(F.col("ts").isNull(), F.lit("null_ts"))
            .when(F.col("ts") == 0, F.lit("zero_ts")))


def tag_reasons(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """All ratings rows with a ``reason`` column (null for clean rows).

    ``movies`` holds one row per movie id (the catalogue's key). Known ids come
    from a left join with the catalogue scan itself, so AQE can broadcast it
    once measured or split the hot movie's partition of the ratings.
    """
    known = movies.select("movie_id").withColumn("_known", F.lit(True))
    tagged = ratings.join(known, "movie_id", "left")
    return tagged.select(*ratings.columns, quarantine_reason().alias("reason"))


def quarantine(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into (quarantined rows with a reason, clean rows unchanged)."""
    tagged = tag_reasons(ratings, movies)
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def dedupe(ratings: DataFrame) -> DataFrame:
    """One row per distinct ratings row; re-deliveries and re-ratings differ and stay."""
    return ratings.distinct()


def order_key(prefix: str = ""):
    """Struct ordering rows of one pair: ts, then received_at, then rating (NaN high, null low)."""
    r = F.col(f"{prefix}rating")
    rating_rank = F.when(r.isNull(), F.lit(0)).when(F.isnan(r), F.lit(2)).otherwise(F.lit(1))
    return F.struct(F.col(f"{prefix}ts").alias("ts"), F.col(f"{prefix}received_at").alias("received_at"),
                    rating_rank.alias("rr"),
                    F.coalesce(F.when(~F.isnan(r), r), F.lit(0.0)).alias("rv"), r.alias("rating"))


def current_per_pair(rows: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (user_id, movie_id): greatest ts, then received_at, then rating.

    For ratings, NaN ranks above every number and null below; a struct max
    aggregates partially, so a hot pair never gathers in one task. Rows that are
    already dealt to tasks by columns that follow from the pair, ``dealt_by``, stay there.
    """
    best = rows.groupBy(*dealt_by, "user_id", "movie_id").agg(F.max(order_key()).alias("m"))
    return best.select(*dealt_by, "user_id", "movie_id", "m.rating", "m.ts", "m.received_at")


def mergeable(rows: DataFrame) -> DataFrame:
    """Rows that can take part in the merge: movie id and event time present."""
    return rows.where(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())


# Files that a bucket has at least, and the rows of one from which on it has more.
FILES_PER_BUCKET = 4
ROWS_PER_FILE = 2_000_000


def files_per_bucket(rows: int, buckets: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Files to write each bucket of a table into, so that they stay of a bounded size."""
    return max(FILES_PER_BUCKET, -(-rows // (buckets * rows_per_file)))


def bucket_of(buckets: int):
    """The hash bucket of a user and movie."""
    return F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(buckets)).cast("int")


def deal_to_buckets(df: DataFrame, files: int) -> DataFrame:
    """Deal rows to tasks by ``bucket`` and by ``file``, a new column that splits each bucket by user."""
    return df.withColumn("file", F.pmod(F.xxhash64("user_id", F.lit(files)), F.lit(files))) \
        .repartition("bucket", "file")


def write_buckets(df: DataFrame, path: str, buckets: int, files: int) -> None:
    """Write rows partitioned by bucket count and bucket, ``files`` tasks (and files) per bucket."""
    write_dealt(deal_to_buckets(df, files), path, buckets)


def write_dealt(df: DataFrame, path: str, buckets: int, dynamic: bool = False) -> None:
    """Write rows that ``deal_to_buckets`` has dealt, partitioned by bucket count and bucket."""
    writer = df.drop("file").withColumn("buckets", F.lit(buckets)) \
        .write.mode("overwrite").partitionBy("buckets", "bucket")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def upsert_latest(spark: SparkSession, table_path: str, batch: DataFrame,
                  buckets: int | None = None, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge ``batch`` into the latest-rating table at ``table_path`` and return the table.

    The table is partitioned by a hash bucket of the pair. Only the buckets
    the batch falls in are read (partition pruning on a list of at most
    ``buckets`` numbers). A batch row only matters when it beats the stored
    row of its pair (or the pair is new); only the buckets holding such rows
    are rewritten, with a dynamic partition overwrite: Spark stages the new
    partitions and swaps them in one by one at job commit, after every read of
    the old ones. A crash during that last step can leave some buckets merged
    and others not; merging the batch again completes it. Merging a batch twice
    finds nothing to change and writes nothing.

    ``buckets`` counts for a new table only (by default one per core). It is
    stored with the table, as the partition column ``buckets``, and every later
    merge uses the stored number, whatever the cluster's size is by then. As
    the table grows, its buckets are written by more tasks into more files.
    """
    exists = path_exists(spark, table_path)
    if exists:
        buckets = spark.read.parquet(table_path).select("buckets").first()["buckets"]
    buckets = buckets or spark.sparkContext.defaultParallelism
    incoming = current_per_pair(mergeable(batch)).withColumn("bucket", bucket_of(buckets))
    # Rows that the merged table has at most; a stored table is counted by its file footers.
    rows = batch.count() + (spark.read.parquet(table_path).count() if exists else 0)
    files = files_per_bucket(rows, buckets, rows_per_file)
    if not exists:
        write_buckets(incoming, table_path, buckets, files)
        return spark.read.parquet(table_path)
    existing = spark.read.parquet(table_path)
    incoming = materialise(incoming, "upsert-incoming")
    # At most ``buckets`` numbers: the partitions the batch can touch. Filtering
    # on them prunes the stored table at the scan.
    batch_buckets = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
    stored = (existing.where(F.col("bucket").isin(batch_buckets))
              .select("user_id", "movie_id", *[F.col(c).alias(f"old_{c}") for c in ("rating", "ts", "received_at")]))
    # A stored row always has a time.
    changed = (incoming.join(stored, ["user_id", "movie_id"], "left")
               .where(F.col("old_ts").isNull() | (order_key() > order_key("old_")))
               .select("user_id", "movie_id", "rating", "ts", "received_at", "bucket"))
    changed = materialise(changed, "upsert-changes")
    touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
    if not touched:
        return existing
    old = existing.where(F.col("bucket").isin(touched))
    # Dealt as they are written, and merged there: the table is shuffled once.
    dealt = deal_to_buckets(old.drop("buckets").unionByName(changed), files)
    write_dealt(current_per_pair(dealt, ("bucket", "file")), table_path, buckets, dynamic=True)
    return spark.read.parquet(table_path)
