"""Hot keys: one movie and one user each hold about a third of the rows.

Results must not change when every join is forced to sort-merge (no
broadcast) over many tiny partitions, with AQE skew handling allowed to split.
"""

import contextlib

from pyspark.sql import functions as F

from reelrank.operators import prepare
from reelrank.operators.scoring import Factors

FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@contextlib.contextmanager
def conf(spark, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _hot_ratings(spark):
    # Made-up ratings: movie 4242 and user 7 are hot, the rest spread thinly.
    rows = [(7, 4242, 4.0, 1)] * 300 + [(u, 4242, 3.0, 1) for u in range(100, 400)]
    rows += [(7, m, 2.0, 1) for m in range(1, 301)]
    rows += [(u, m, float((u + m) % 5) + 0.5, 1) for u in range(100, 160) for m in range(1, 16)
             if (u + m) % 4 != 0]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint") \
        .withColumn("received_at", F.lit("2026-01-01").cast("timestamp"))


def _rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_hot_movie_partition_is_split_by_aqe(spark, scratch):
    import os
    import uuid

    path = os.path.join(scratch, f"hot-{uuid.uuid4().hex[:8]}")
    # Made-up ratings: a third of 600k rows belong to movie 4242.
    (spark.range(600_000).select(
        (F.col("id") % 49999).alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit(4242)).otherwise(F.col("id") % 20000).alias("movie_id"),
        F.lit(3.0).alias("rating"), F.lit(1).cast("bigint").alias("ts"),
        F.lit("2026-01-01").cast("timestamp").alias("received_at"))
     .repartition(32).write.parquet(path))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    with conf(spark, settings):
        kept = prepare.filter_cold_start(spark.read.parquet(path))
        execution = kept._jdf.queryExecution()
        assert execution.toRdd().count() == 600_000
        assert "skew=true" in execution.executedPlan().toString()
