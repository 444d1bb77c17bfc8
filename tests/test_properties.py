"""Property tests: random small ratings against brute-force Python versions."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators import prepare, quality, reports

RATING = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.5, 5.0, 6.0, 2.2]))
ROW = st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(1, 5)), RATING,
                st.one_of(st.none(), st.integers(0, 3)))


def _df(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint") \
        .withColumn("received_at", F.lit("2026-01-01").cast("timestamp"))


def _kept(rows, min_user, min_movie):
    users = Counter(r[0] for r in rows)
    movies = Counter(r[1] for r in rows if r[1] is not None)
    return [r for r in rows if r[1] is not None and users[r[0]] >= min_user and movies[r[1]] >= min_movie]


def _key(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=0, max_size=40), min_user=st.integers(1, 4), min_movie=st.integers(1, 4))
def test_filter_and_stats_match_brute_force(spark, rows, min_user, min_movie):
    df = _df(spark, rows)
    got = prepare.filter_cold_start(df, min_user, min_movie).select("user_id", "movie_id", "rating", "ts")
    want = _kept(rows, min_user, min_movie)
    assert sorted(map(_key, got.collect()), key=str) == sorted(map(_key, want), key=str)

    stats = {r.user_id: r for r in reports.user_stats(prepare.filter_cold_start(df, min_user, min_movie)).collect()}
    for user in {r[0] for r in want}:
        vals = [r[2] for r in want if r[0] == user and r[2] is not None]
        s = stats[user]
        assert s.total_ratings == sum(1 for r in want if r[0] == user)
        if not vals:
            assert s.avg_rating is None
        elif any(math.isnan(v) for v in vals):
            assert math.isnan(s.avg_rating)
        else:
            assert abs(s.avg_rating - sum(vals) / len(vals)) < 1e-9


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=0, max_size=40))
def test_latest_per_pair_matches_brute_force(spark, rows):
    got = {(r.user_id, r.movie_id): _key((r.rating, r.ts))
           for r in quality.current_per_pair(quality.mergeable(_df(spark, rows))).collect()}

    def order(r):
        rating = r[2]
        rank = 0 if rating is None else (2 if math.isnan(rating) else 1)
        return (r[3], rank, 0.0 if rating is None or math.isnan(rating) else rating)

    want = {}
    for r in rows:
        if r[1] is None or r[3] is None:
            continue
        k = (r[0], r[1])
        if k not in want or order(r) > order(want[k]):
            want[k] = r
    assert got == {k: _key((r[2], r[3])) for k, r in want.items()}
