"""Streaming units on small landing folders built in the test (made-up rating rows)."""

import datetime as dt
import os
import uuid

from reelrank.sources.tables import RATINGS_SCHEMA
from reelrank.streaming import jobs

DAY = 86400
BASE = int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp())


def _land(spark, folder, name, rows):
    at = dt.datetime(2024, 6, 1)
    df = spark.createDataFrame([(u, m, r, t, at) for u, m, r, t in rows], RATINGS_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder + "_staged", name))
    src = [p for p in os.listdir(os.path.join(folder + "_staged", name)) if p.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.link(os.path.join(folder + "_staged", name, src), os.path.join(folder, name + ".parquet"))


def test_watermark_closes_days_and_drops_late_rows(spark, scratch):
    root = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:8]}")
    landing, table, ckpt = root + "/landing", root + "/table", root + "/ckpt"
    # Day 0 twice, then day 20 (moves the watermark past day 0), then a late day-0 row, then day 40.
    _land(spark, landing, "f0", [(1, 1, 4.0, BASE + 10), (2, 1, 5.5, BASE + 20)])
    jobs.run_until_caught_up(jobs.daily_counts_watermarked(spark, landing, table, ckpt, files_per_trigger=1))
    _land(spark, landing, "f1", [(3, 1, 3.0, BASE + 20 * DAY)])
    jobs.run_until_caught_up(jobs.daily_counts_watermarked(spark, landing, table, ckpt, files_per_trigger=1))
    _land(spark, landing, "f2", [(4, 1, 3.0, BASE + 30)])
    _land(spark, landing, "f3", [(5, 1, 3.0, BASE + 40 * DAY)])
    jobs.run_until_caught_up(jobs.daily_counts_watermarked(spark, landing, table, ckpt, files_per_trigger=1))
    got = {str(r.day): (r.n_ratings, r.n_valid) for r in spark.read.parquet(table).collect()}
    assert got["2024-03-01"] == (2, 1)
    assert got["2024-03-21"] == (1, 1)
    assert "2024-04-10" not in got  # still open: no later event has closed it


def test_running_counts_survive_restart(spark, scratch):
    root = os.path.join(scratch, f"counts-{uuid.uuid4().hex[:8]}")
    landing, table, ckpt = root + "/landing", root + "/table", root + "/ckpt"
    _land(spark, landing, "f0", [(1, 7, 4.0, BASE), (2, 7, float("nan"), BASE), (3, None, 2.0, BASE)])
    jobs.run_until_caught_up(jobs.running_movie_counts(spark, landing, table, ckpt))
    _land(spark, landing, "f1", [(4, 7, 2.0, BASE), (4, 8, 10.0, BASE)])
    jobs.run_until_caught_up(jobs.running_movie_counts(spark, landing, table, ckpt))
    got = {r.movie_id: (r.n_rows, r.n_valid, r.avg_rating) for r in spark.read.parquet(table).collect()}
    assert got == {7: (3, 2, 3.0), 8: (1, 0, None)}


def test_ingest_stopped_mid_run_restarts_without_loss_or_repeats(spark, scratch):
    import time

    root = os.path.join(scratch, f"ingest-{uuid.uuid4().hex[:8]}")
    landing, table, ckpt = root + "/landing", root + "/table", root + "/ckpt"
    expected = []
    for k in range(6):
        rows = [(k * 10 + j, 7, 3.0, BASE + k * DAY) for j in range(5)] + [(k * 10, 7, 3.0, BASE + k * DAY)]
        expected += rows
        _land(spark, landing, f"f{k}", rows)
    query = jobs.ingest_ratings(spark, landing, table, ckpt)
    deadline = time.time() + 60
    while query.isActive and (query.lastProgress is None) and time.time() < deadline:
        time.sleep(0.05)
    query.stop()  # typically after the first of three micro-batches
    jobs.run_until_caught_up(jobs.ingest_ratings(spark, landing, table, ckpt))
    got = sorted((r.user_id, r.movie_id, r.rating, r.rated_at is not None) for r in spark.read.parquet(table).collect())
    assert got == sorted((u, m, r, True) for u, m, r, _ in expected)
