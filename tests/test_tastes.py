"""Rules, near-equal titles and vectors from activity, against brute force and numerical laws."""

import numpy as np

from reelrank.operators import quality
from reelrank.session import store_folder
from reelrank.sources.tables import load


def test_the_latest_rating_table_grows_out_of_its_files(spark):
    rows = spark.range(4000).selectExpr("id % 997 AS user_id", "id % 13 AS movie_id", "4.0D AS rating", "id AS ts",
                                        "timestamp_seconds(id) AS received_at")
    table = store_folder(spark, "growth-test")
    files = []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for n in (100, 4000):
        merged = quality.upsert_latest(spark, table, rows.where(f"ts < {n}"), buckets=2, rows_per_file=200)
        files.append(len(merged.inputFiles()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert files[1] > files[0]
    assert merged.count() == rows.select("user_id", "movie_id").distinct().count()
