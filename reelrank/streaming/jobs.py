"""Structured Streaming jobs over landing folders.

Every job reads a folder where files land (Parquet, fixed schema, no
inference), keeps its progress in a checkpoint folder and writes to a table
folder. File sinks in append mode are exactly-once across restarts: a stopped
stream restarted on the same checkpoint neither repeats nor loses rows.
Aggregations keep state per key in the state store, fed by partial
aggregates, and write their result table with an idempotent per-batch
overwrite.

``run_until_caught_up`` runs a stream with ``availableNow``: it processes
everything that has landed, in as many micro-batches as the per-trigger file
limit asks for, then stops; scheduling it repeatedly gives incremental runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.ratings import is_valid_rating, rated_at
from reelrank.operators import requests as rq
from reelrank.operators.scoring import Factors
from reelrank.sources.tables import RATINGS_SCHEMA, REQUESTS_SCHEMA

LATENESS = "7 days"


def landing_stream(spark: SparkSession, landing: str, schema,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``landing`` as a stream, read with a fixed schema, oldest first.

    A micro-batch takes all files that have landed, or at most ``files_per_trigger``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` stream to finish; re-raise its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append(df: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append what has landed to a table folder, each row once, then stop."""
    return (df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))


def ingest_ratings(spark: SparkSession, landing: str, table: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> StreamingQuery:
    """Append landed ratings to the raw table with ``rated_at`` in place of epoch ``ts``."""
    rows = landing_stream(spark, landing, RATINGS_SCHEMA, files_per_trigger)
    out = rows.select("user_id", "movie_id", "rating", "received_at", rated_at("ts").alias("rated_at"))
    return append(out, table, checkpoint)


def movie_counts(rows: DataFrame) -> DataFrame:
    """Per non-null movie: all rows, rows with a valid rating and the mean valid rating."""
    valid = is_valid_rating("rating")
    return rows.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.avg(F.when(valid, F.col("rating"))).alias("avg_rating"))


def running_movie_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-movie counts and means as ratings land; the table always holds the latest totals.

    Complete mode emits the whole (one row per movie) result after each
    micro-batch and it replaces the table, so replaying a batch after a
    failure rewrites the same totals.
    """
    rows = landing_stream(spark, landing, RATINGS_SCHEMA, files_per_trigger)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (movie_counts(rows).writeStream.outputMode("complete").foreachBatch(replace)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_counts(rows: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Ratings per event day, a day closing once event time passes it by ``lateness``.

    Event time is ``ts``; rows without one (null or 0) cannot be placed and are left out.
    Rows arriving after their day closed are dropped by the watermark.
    """
    timed = rows.where(F.col("ts") != 0).withColumn("event_time", rated_at("ts"))
    return (timed.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count(F.when(is_valid_rating("rating"), F.lit(1))).alias("n_valid"))
            .select(F.to_date(F.col("day.start")).alias("day"), "n_ratings", "n_valid"))


def daily_counts_watermarked(spark: SparkSession, landing: str, table: str, checkpoint: str,
                             lateness: str = LATENESS,
                             files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one row per closed event day to ``table``."""
    rows = landing_stream(spark, landing, RATINGS_SCHEMA, files_per_trigger)
    return append(daily_counts(rows, lateness), table, checkpoint)


def score_request_stream(spark: SparkSession, landing: str, model: Factors, table: str,
                         invalid_table: str, checkpoint: str, files_per_trigger: int | None = None
                         ) -> tuple[StreamingQuery, StreamingQuery]:
    """Score landed requests, one output row per record; invalid requests go to a side table.

    The model is fixed when the stream starts: its vectors are static
    DataFrames joined to each micro-batch (stream-static left joins, so cold
    records stay with a null prediction). A static side is evaluated again
    for every micro-batch, so pass vectors written once
    (``load_factors(..., written=True)``). Every landed row counts, retries
    included. Returns the scoring and the quarantine queries.
    """
    requests = landing_stream(spark, landing, REQUESTS_SCHEMA, files_per_trigger)
    checked = rq.validate(requests)
    records = rq.explode_records(checked, keep=("request_id", "received_at"))
    scored = rq.score_records(records, model).select(
        "request_id", "received_at", "pos", "user_id", "movie_id", "prediction")
    invalid = checked.where(~F.col("valid")).select("request_id", "received_at", "reason")
    return (append(scored, table, checkpoint + "/scored"),
            append(invalid, invalid_table, checkpoint + "/invalid"))
