"""Small hand-built inputs with odd rows: thresholds, ties, cold ids, caps, empties."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import prepare, registry, reports, scoring
from reelrank.operators.scoring import Factors

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp"


def ratings(spark, rows):
    return spark.createDataFrame(
        [(u, m, r, t, None) for u, m, r, t in rows], RATINGS
    ).withColumn("received_at", F.lit("2026-01-01 00:00:00").cast("timestamp"))


def test_thresholds_are_inclusive(spark):
    rows = [(1, 100 + k, 3.0, 1) for k in range(4)] + [(2, 100 + k, 3.0, 1) for k in range(5)]
    rows += [(10 + k, 7, 4.0, 1) for k in range(9)] + [(30 + k, 8, 4.0, 1) for k in range(10)]
    df = ratings(spark, rows)
    users = {r.user_id for r in prepare.active_users(df).collect()}
    items = {r.movie_id for r in prepare.active_items(df).collect()}
    assert 2 in users and 1 not in users
    assert 8 in items and 7 not in items


def test_filter_is_one_pass(spark):
    df = ratings(spark, [(1, 1, 1.0, 1), (1, 2, 1.0, 1), (2, 1, 1.0, 1), (2, 3, 1.0, 1), (3, 2, 1.0, 1)])
    kept = prepare.filter_cold_start(df, 2, 2).select("user_id", "movie_id").collect()
    assert sorted((r.user_id, r.movie_id) for r in kept) == [(1, 1), (1, 2), (2, 1)]


def test_null_movie_and_duplicates_count(spark):
    rows = [(1, None, 3.0, 1)] * 3 + [(1, 5, None, 1)] * 2
    df = ratings(spark, rows)
    assert prepare.active_users(df).first().n == 5
    assert prepare.filter_cold_start(df, 5, 2).count() == 2


def test_sample_deviation(spark):
    df = ratings(spark, [(1, 1, 3.0, 1), (1, 2, 5.0, 1), (2, 1, 4.0, 1), (3, 1, None, 1),
                         (4, 1, float("nan"), 1), (4, 2, 2.0, 1)])
    got = {r.user_id: r for r in reports.user_stats(df).collect()}
    assert got[1].avg_rating == 4.0 and abs(got[1].std_rating - math.sqrt(2)) < 1e-9
    assert got[2].std_rating is None and got[2].total_ratings == 1
    assert got[3].avg_rating is None and got[3].total_ratings == 1
    assert math.isnan(got[4].avg_rating)


def test_epoch_to_timestamp(spark):
    df = ratings(spark, [(1, 1, 3.0, 964982703), (1, 1, 3.0, 0), (1, 1, 3.0, None)])
    got = [r.rated_at for r in prepare.with_rated_at(df).collect()]
    assert str(got[0]) == "2000-07-30 18:45:03"
    assert str(got[1]) == "1970-01-01 00:00:00" and got[2] is None


def test_filter_report_rounds_half_up_and_handles_empty(spark):
    empty = ratings(spark, [(1, 1, 1.0, 1)]).where("false")
    row = reports.filter_report(empty).first()
    assert (row.rows_before, row.rows_after, row.pct_removed) == (0, 0, None)
    # 16 rows, 1 removed: 6.25 % rounds to 6.3.
    rows = [(u, m, 3.0, 1) for u in range(1, 4) for m in range(1, 6)] + [(9, 1, 3.0, 1)]
    row = reports.filter_report(ratings(spark, rows), 5, 1).first()
    assert (row.rows_before, row.rows_after, row.pct_removed) == (16, 15, 6.3)


def _model(spark):
    return Factors(
        users=spark.createDataFrame([(1, [1.0, 2.0])], "user_id bigint, features array<float>"),
        items=spark.createDataFrame([(10, [2.0, 2.0]), (11, [1.0, 1.0]), (12, [3.0, 0.0])],
                                    "movie_id bigint, features array<float>"))


def test_scores_are_not_clipped(spark):
    pairs = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (1, 13), (2, 10)], "user_id bigint, movie_id bigint")
    got = {r.movie_id: r.prediction for r in scoring.score_pairs(pairs, _model(spark)).collect()}
    assert got == {10: 6.0, 11: 3.0, 12: 3.0}


def test_rmse_drops_cold_rows_and_is_null_when_empty(spark):
    rows = spark.createDataFrame([(1, 10, 5.0), (1, 11, 3.0), (1, 13, 4.0)],
                                 "user_id bigint, movie_id bigint, rating double")
    out = scoring.rmse(scoring.score_pairs(rows, _model(spark))).first()
    assert out.n_scored == 2 and abs(out.rmse - math.sqrt(0.5)) < 1e-9
    out = scoring.rmse(scoring.score_pairs(rows.where("false"), _model(spark))).first()
    assert out.n_scored == 0 and out.rmse is None


def test_tied_runs(spark):
    runs = spark.createDataFrame(
        [("e", f"r{k}", "als_rank10_reg0.1", "FINISHED", k, 10, 0.1, rmse,
          f"2026-01-01 00:0{k}:00") for k, rmse in enumerate([0.9, 0.8, 0.8, float("nan")])],
        "experiment string, run_id string, run_name string, status string, grid_pos int, rank int,"
        " reg_param double, rmse double, start_time string"
    ).withColumn("start_time", F.col("start_time").cast("timestamp"))
    assert registry.best_run(runs).first().run_id == "r1"
    flagged = {r.run_id for r in registry.run_leaderboard(runs).collect() if r.is_best}
    assert flagged == {"r1", "r2"}


def test_version_ten_is_latest(spark):
    versions = spark.createDataFrame(
        [("m", v, "abcdef0123456789", None, None, None, {}) for v in (1, 9, 10)],
        "model string, version int, run_id string, signature string, model_description string,"
        " description string, tags map<string,string>")
    aliases = spark.createDataFrame([("m", "Production", 9, 1)], "model string, alias string, version int, seq bigint")
    got = {r.version: r for r in registry.version_catalog(versions, aliases).collect()}
    assert got[10].is_latest and not got[9].is_latest
    assert got[9].aliases == ["Production"] and got[1].aliases == [] and got[1].run_short == "abcdef01"


def test_approx_counts_and_quantiles_within_bounds(spark, sf01):
    from reelrank.plans import preparation
    prepared = preparation.prepared_ratings(spark, sf01)
    approx = reports.approx_active_counts(prepared).first()
    exact = reports.active_counts(prepared).first()
    assert approx.n_ratings == exact.n_ratings
    assert abs(approx.approx_users - exact.n_users) <= 0.05 * exact.n_users
    assert abs(approx.approx_movies - exact.n_movies) <= 0.05 * exact.n_movies
    q = {r.movie_id: r for r in reports.approx_rating_quantiles(prepared).collect()}
    values = {}
    for r in prepared.where("rating IS NOT NULL AND NOT isnan(rating)").select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    assert set(q) == set(values)
    for movie, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[movie].n_valid == n
        for got, p in ((q[movie].p50, 0.5), (q[movie].p90, 0.9)):
            assert got in vals
            ranks = [k + 1 for k, v in enumerate(vals) if v == got]
            assert min(abs(k - p * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_conform_pairs_adds_placeholder_rating(spark):
    pairs = spark.createDataFrame([(1, 10)], "user_id int, movie_id int")
    row = scoring.conform_pairs(pairs).first()
    assert (row.user_id, row.movie_id, row.rating) == (1, 10, 0.0)
    typed = scoring.conform_pairs(spark.createDataFrame([(1, 10, 4)], "user_id int, movie_id int, rating int"))
    assert typed.schema.simpleString() == "struct<user_id:bigint,movie_id:bigint,rating:double>"
    assert typed.first().rating == 4.0


def test_preview_orders_before_limiting(spark):
    df = spark.createDataFrame([(k, 10 - k) for k in range(10)], "a int, b int")
    assert [r.a for r in reports.preview(df, 3, [F.asc("b")]).collect()] == [9, 8, 7]
    assert reports.preview(df, 4).count() == 4


def test_table_round_trip_in_other_formats(spark, scratch):
    import os
    import uuid

    from reelrank.sources.tables import read_table, write_table
    df = spark.createDataFrame([(1, "a, \"b\""), (2, None)], "k int, v string")
    for fmt in ("parquet", "orc", "json"):
        path = os.path.join(scratch, f"fmt-{fmt}-{uuid.uuid4().hex[:6]}")
        write_table(df, path, format=fmt)
        write_table(df, path, format=fmt)
        back = read_table(spark, path, fmt).selectExpr("CAST(k AS INT) AS k", "v")
        assert sorted(back.collect(), key=lambda r: r.k) == sorted(df.collect(), key=lambda r: r.k)


def test_drop_unscored_removes_null_and_nan(spark):
    df = spark.createDataFrame([(1, 1.5), (2, None), (3, float("nan"))], "k int, prediction float")
    assert [r.k for r in scoring.drop_unscored(df).collect()] == [1]


def test_quarantine_reasons_are_the_documented_codes(spark, odd_dir):
    from reelrank.operators import quality
    from reelrank.sources.tables import load

    bad, good = quality.quarantine(load(spark, odd_dir, "ratings"), load(spark, odd_dir, "movies"))
    seen = {r.reason for r in bad.select("reason").distinct().collect()}
    assert seen <= set(quality.REASONS) and len(seen) >= 6
    assert bad.count() + good.count() == load(spark, odd_dir, "ratings").count()
