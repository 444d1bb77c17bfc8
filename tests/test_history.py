"""Ratings and requests in time, against expected-result SQL and brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import audience, quality, timeline, validity
from reelrank.plans import history
from reelrank.session import store_folder
from reelrank.sources.tables import RATINGS_SCHEMA, TableStore, load
from reelrank.streaming import followups
from tests.oracle import assert_same, duck


@pytest.fixture
def many_parts(spark):
    """Keeps small tables in many parts, as large ones are."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, "true")


def ratings_of(spark, rows):
    """Ratings from (user, movie, stars, ts); they land when they are given."""
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long") \
        .withColumn("received_at", F.timestamp_seconds("ts")).select(*RATINGS_SCHEMA.fieldNames())


def test_a_hot_movie_is_spread_over_parts(many_parts):
    draw = random.Random(3)
    rows = [(draw.randrange(40), 1 if draw.random() < 0.4 else draw.randrange(2, 60), draw.choice([None, 1.0, 4.5]),
             draw.randrange(1, 900)) for _ in range(3000)]
    steps = many_parts.createDataFrame([(m, t, 1) for m, t in {(r[1], r[3]) for r in rows}], "m long, t long, n long")
    spread = steps.repartitionByRange("m", "t").where("m = 1").select(F.spark_partition_id()).distinct().count()
    assert spread > 1
    found = timeline.features_before_rating(ratings_of(many_parts, rows)).collect()
    assert len(found) == len(rows)
    for row in found[::25]:
        for own, n, mean in ((1, row.movie_n_before, row.movie_avg_before), (0, row.user_n_before, row.user_avg_before)):
            before = [r for r in rows if r[own] == (row.movie_id if own else row.user_id) and r[3] < row.ts]
            stars = [r[2] for r in before if r[2] is not None]
            assert n == len(before)
            assert mean == (pytest.approx(np.mean(stars)) if stars else None)


def test_a_pause_of_exactly_half_an_hour_ends_a_sitting(spark):
    rows = [(1, 5, 4.0, 1000), (1, None, None, 2799), (1, 5, 2.0, 2799), (1, 6, 3.0, 4599), (2, 7, 1.0, 0)]
    found = timeline.rating_sessions(ratings_of(spark, rows)).orderBy("started_at").collect()
    assert [(r.n_ratings, r.n_movies, r.avg_rating) for r in found] == [(3, 1, 3.0), (1, 1, 3.0)]


def test_empty_ratings_give_empty_results(spark):
    none = ratings_of(spark, [])
    for job in (timeline.features_before_rating, timeline.rating_sessions, validity.rating_periods,
                audience.daily_users):
        assert job(none).count() == 0


def test_history_does_not_depend_on_the_batches(spark):
    draw = random.Random(4)
    rows = [(draw.randrange(3), draw.randrange(2), draw.choice([None, float("nan"), 1.0, 2.0]), draw.randrange(1, 9))
            for _ in range(120)]
    landed = spark.createDataFrame([(*r, 100 + i // 2) for i, r in enumerate(rows)],
                                   "user_id long, movie_id long, rating double, ts long, at long") \
        .withColumn("received_at", F.timestamp_seconds("at"))
    whole = {str(r) for r in validity.rating_periods(landed).collect()}
    table = store_folder(spark, "history-test")
    for low, high in ((100, 120), (120, 125), (120, 125), (125, 200)):
        merged = validity.merge_history(spark, table, landed.where(f"at >= {low} AND at < {high}"), buckets=2)
    assert {str(r) for r in merged.drop("buckets", "bucket").collect()} == whole


def test_users_of_a_period_from_stored_sketches(spark, sf001):
    store = TableStore(spark, store_folder(spark, "audience-test"))
    found = {r.day: r for r in history.rolling_active_users(spark, sf001, store).collect()}
    exact = duck(sf001).execute(history.ACTIVE_USERS_BY_DAY_SQL).fetchall()
    assert len(found) == len(exact) == store.read("daily_users").count()
    for day, n, users, period in exact:
        assert found[day].n_ratings == n
        assert abs(found[day].users_1d - users) <= max(1, 0.05 * users)
        assert abs(found[day].users_28d - period) <= max(1, 0.05 * period)


def test_bursts_of_a_run_that_spans_batches():
    hour = 3600
    times = np.array([0, 10, 20, 30, 40, 50, 5000, 5001, 5002, 5003, 5003, 20000])
    want = [(0, 40), (5000, 5003)]
    for cut in range(1, len(times)):
        found, run = [], (0, 0, 0)
        for part in (times[:cut], times[cut:]):
            began, alerted, run = followups.bursts_in(part, *run, hour, 5)
            found += list(zip(began.tolist(), alerted.tolist()))
        assert found == want
    assert run == (20000, 20000, 1)


def test_bursts_of_many_users_are_found_together():
    rng = np.random.default_rng(1)
    users, times = rng.integers(-3, 30, 900), np.sort(rng.integers(0, 400_000, 900))
    runs, found, one_by_one = np.zeros((4, 0), np.int64), [], []
    for part in np.array_split(np.arange(900), 4):
        user, began, reached, runs = followups.bursts_by_user(users[part], times[part], runs, 3600, 3)
        found += list(zip(user.tolist(), began.tolist(), reached.tolist()))
    for user in np.unique(users):
        began, reached, run = followups.bursts_in(times[users == user], 0, 0, 0, 3600, 3)
        one_by_one += [(user, *burst) for burst in zip(began.tolist(), reached.tolist())]
        assert runs[1:, runs[0] == user].ravel().tolist() == list(run)
    assert found and sorted(found) == sorted(one_by_one)


def test_links_of_requests_and_ratings_match_sql(spark, odd_dir):
    links = followups.follow_requests(load(spark, odd_dir, "requests"), load(spark, odd_dir, "ratings"), watched=False)
    assert_same(links, duck(odd_dir), followups.REQUEST_FOLLOWUPS_SQL)


def test_history_of_dealt_rows_needs_no_further_shuffle(spark):
    rows = ratings_of(spark, [(1, 5, 4.0, 1000), (1, 5, 2.0, 2799)]).withColumn("bucket", quality.bucket_of(2))
    periods = validity.rating_periods(quality.deal_to_buckets(rows, 4), ("bucket", "file"))
    assert periods._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_current_ratings_of_dealt_rows_need_no_further_shuffle(spark):
    rows = spark.range(100).selectExpr("id % 9 AS user_id", "id % 7 AS movie_id", "4.0D AS rating", "id AS ts",
                                       "timestamp_seconds(id) AS received_at").withColumn("bucket", quality.bucket_of(3))
    current = quality.current_per_pair(quality.deal_to_buckets(rows, 4), ("bucket", "file"))
    assert current._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    want = {(i % 9, i % 7): i for i in range(100)}
    assert {(r.user_id, r.movie_id): r.ts for r in current.collect()} == want
