"""Preparation and report jobs against their expected-result SQL, on sf0.01 and the odd tables."""

import pytest

from reelrank.operators import prepare, reports
from reelrank.plans import preparation as jobs
from reelrank.sources.tables import deal_by
from tests.oracle import assert_same, duck

CASES = [
    (jobs.rating_counts_by_user, prepare.RATING_COUNTS_BY_USER_SQL),
    (jobs.rating_counts_by_movie, prepare.RATING_COUNTS_BY_MOVIE_SQL),
    (jobs.active_users, prepare.ACTIVE_USERS_SQL),
    (jobs.active_items, prepare.ACTIVE_ITEMS_SQL),
    (jobs.filter_cold_start, prepare.FILTER_COLD_START_SQL),
    (jobs.with_rated_at, prepare.WITH_RATED_AT_SQL),
    (jobs.seen_items, prepare.SEEN_ITEMS_SQL),
    (jobs.split_ratings, prepare.SPLIT_RATINGS_SQL),
    (jobs.split_counts, prepare.SPLIT_COUNTS_SQL),
    (jobs.table_counts, reports.TABLE_COUNTS_SQL),
    (jobs.user_stats, reports.USER_STATS_SQL),
    (jobs.top_user_stats, reports.TOP_USER_STATS_SQL),
    (jobs.most_active_users, reports.MOST_ACTIVE_USERS_SQL),
    (jobs.active_counts, reports.ACTIVE_COUNTS_SQL),
    (jobs.rating_distribution, reports.RATING_DISTRIBUTION_SQL),
    (jobs.filter_report, reports.FILTER_REPORT_SQL),
    (jobs.movie_popularity, reports.MOVIE_POPULARITY_SQL),
    (jobs.unseen_candidates, reports.UNSEEN_CANDIDATES_SQL),
    (jobs.landing_delay_profile, reports.LANDING_DELAY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_split_ignores_partitioning_and_keeps_copies_together(spark, odd_dir):
    prepared = jobs.prepared_ratings(spark, odd_dir)
    a = prepare.split_ratings(prepared.repartition(3)).collect()
    b = prepare.split_ratings(prepared.repartition(17, "movie_id")).collect()
    key = lambda r: (r.user_id, r.movie_id, str(r.rating), r.is_train)
    assert sorted(map(key, a)) == sorted(map(key, b))
    sides = {}
    for r in a:
        sides.setdefault((r.user_id, r.movie_id), set()).add(r.is_train)
    assert all(len(v) == 1 for v in sides.values())
    share = sum(r.is_train for r in a) / len(a)
    assert 0.75 < share < 0.85


def test_random_split_is_disjoint_and_complete(spark, odd_dir):
    prepared = jobs.prepared_ratings(spark, odd_dir)
    split = prepare.split_ratings(prepared, method="random")
    assert split.count() == prepared.count()
    assert split.where("is_train IS NULL").count() == 0


def test_pairs_are_dealt_to_more_tasks_as_rows_grow(spark):
    pairs = spark.range(1000).selectExpr("id % 50 AS user_id", "id % 7 AS movie_id")
    few, many = (deal_by(pairs, ["user_id", "movie_id"], 1000, rows_per_task=n) for n in (1000, 10))
    assert few is pairs
    assert many.rdd.getNumPartitions() == 100
    plan = many.distinct()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert many.distinct().count() == pairs.distinct().count()


def test_users_of_a_hot_movie_are_dealt_over_all_tasks(spark):
    ratings = spark.range(1000).selectExpr("id AS user_id", "4242L AS movie_id", "4.0D AS rating")
    by_movie = ratings.repartition(8, "movie_id")
    dealt = deal_by(by_movie, ["user_id", "movie_id"], 1000, rows_per_task=500)
    assert max(len(part) for part in dealt.rdd.glom().collect()) < 300


def test_seen_items_of_dealt_ratings_need_no_further_shuffle(spark):
    by_movie = spark.range(1000).selectExpr("id % 500 AS user_id", "id - id + 4242 AS movie_id").repartition(8, "movie_id")
    seen = prepare.seen_items(deal_by(by_movie, ["user_id", "movie_id"], 1000, rows_per_task=500))
    assert seen.count() == 500
    assert max(len(part) for part in seen.rdd.glom().collect()) < 150
