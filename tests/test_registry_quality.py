"""Registry and data-quality jobs against their expected-result SQL, plus registry-change laws."""

import math

import pytest
from pyspark.sql import functions as F

from reelrank.operators import quality
from reelrank.plans import quality as qjobs
from reelrank.plans import registry as rjobs
from reelrank.session import store_folder
from tests.oracle import assert_same, duck

CASES = [
    (rjobs.best_run, rjobs.BEST_RUN_SQL),
    (rjobs.run_leaderboard, rjobs.RUN_LEADERBOARD_SQL),
    (rjobs.version_catalog, rjobs.VERSION_CATALOG_SQL),
    (rjobs.resolve_alias, rjobs.RESOLVE_ALIAS_SQL),
    (rjobs.validate_factors, rjobs.VALIDATE_FACTORS_SQL),
    (rjobs.promote_latest_version, rjobs.PROMOTE_LATEST_VERSION_SQL),
    (rjobs.publish_model, rjobs.PUBLISH_MODEL_SQL),
    (qjobs.quarantine_bad_ratings, qjobs.QUARANTINE_BAD_RATINGS_SQL),
    (qjobs.dedupe_ratings, qjobs.DEDUPE_RATINGS_SQL),
    (qjobs.latest_rating_upsert, qjobs.LATEST_RATING_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_record_runs_appends_five_rows(spark, sf01):
    before = {r[0] for r in duck(sf01).execute("SELECT run_id FROM runs").fetchall()}
    after = rjobs.record_runs(spark, sf01)
    rows = after.collect()
    assert len(rows) == len(before) + 5
    new = [r for r in rows if r.run_id not in before]
    assert len(new) == 5 and len({r.run_id for r in new}) == 5
    assert all(len(r.run_id) == 32 and int(r.run_id, 16) >= 0 for r in new)
    grid = sorted((r for r in new if r.run_name != "als_best_model"), key=lambda r: r.grid_pos)
    assert [r.run_name for r in grid] == ["als_rank10_reg0.01", "als_rank10_reg0.1",
                                          "als_rank30_reg0.01", "als_rank30_reg0.1"]
    assert math.isnan(grid[3].rmse) and grid[1].rmse == 0.88
    summary = [r for r in new if r.run_name == "als_best_model"][0]
    assert summary.rmse == 0.88 and summary.dataset == "silver_ratings" and summary.grid_pos is None
    assert all(r.status == "FINISHED" and r.experiment == "als-movies-prod" for r in new)


def test_promotion_appends_alias_rows_above_every_seq(spark, sf01):
    from reelrank.operators import registry as reg
    from reelrank.sources.tables import load
    versions = load(spark, sf01, "model_versions")
    aliases = load(spark, sf01, "model_aliases")
    rows = reg.alias_rows(reg.promotion_rows(versions, aliases)).collect()
    top = aliases.agg(F.max("seq")).first()[0]
    assert sorted(r.seq for r in rows) == list(range(top + 1, top + 1 + len(rows)))


@pytest.mark.parametrize("cutoff", ["2019-01-01", "2023-06-01", "2026-06-01"])
def test_upsert_result_does_not_depend_on_cutoff(spark, odd_dir, cutoff):
    import datetime as dt

    from reelrank.sources.tables import load

    ratings = load(spark, odd_dir, "ratings")
    at = F.lit(dt.datetime.fromisoformat(cutoff)).cast("timestamp")
    table = store_folder(spark, "upsert-law")
    quality.upsert_latest(spark, table, ratings.where(F.col("received_at") < at))
    merged = quality.upsert_latest(spark, table, ratings.where(F.col("received_at") >= at))
    assert_same(merged.select("user_id", "movie_id", "rating", "ts", "received_at"), duck(odd_dir),
                qjobs.LATEST_RATING_UPSERT_SQL)


def test_score_requests_side_tables(spark, sf01):
    import json

    from reelrank.session import store_folder
    from reelrank.sources.tables import TableStore

    store = TableStore(spark, store_folder(spark, "responses-test"))
    from reelrank.plans import requests as req_jobs
    answers = {r.request_id: r for r in req_jobs.score_requests(spark, sf01, store).collect()}
    invalid = {r.request_id: r.reason for r in store.read("invalid_requests").collect()}
    assert set(invalid) == {k for k, r in answers.items() if not r.valid}
    assert set(invalid.values()) <= {"unparsable", "no_records", "bad_record"}
    for row in store.read("responses").collect():
        body = json.loads(row.response)
        want = answers[row.request_id].predictions
        assert len(body["predictions"]) == len(want)
        assert all((a is None and b is None) or abs(a - b) < 1e-4 for a, b in zip(body["predictions"], want))


def test_rewriting_a_version_does_not_duplicate_vectors(spark, sf01):
    from reelrank.plans.registry import Registry
    from reelrank.sources.tables import load

    registry = Registry.from_tables(spark, sf01)
    vectors = load(spark, sf01, "factors").where("model = 'movie_als' AND version = 11").dropDuplicates(
        ["side", "id"]).select(F.lit("movie_als").alias("model"), F.lit(12).alias("version"),
                               "side", "id", "features")
    registry.write_vectors(vectors)
    registry.write_vectors(vectors)  # a rerun after a failure
    registry.write_vectors(vectors.withColumn("version", F.lit(13)))
    assert registry.vectors("movie_als", 12).count() == vectors.count()
    assert registry.vectors("movie_als", 13).count() == vectors.count()


def test_upsert_keeps_the_bucket_count_of_the_table(spark):
    """Merges under other core counts find the stored rows and lose no update."""
    rows = spark.range(200).selectExpr("id user_id", "id % 7 movie_id", "1.0D rating", "100L ts",
                                       "timestamp '2024-01-01' received_at")
    table = store_folder(spark, "upsert-buckets")
    quality.upsert_latest(spark, table, rows, buckets=4)
    for step, users in enumerate(([1, 2], [2, 3, 199])):
        batch = rows.where(F.col("user_id").isin(users)).withColumn("ts", F.lit(200 + step).cast("long"))
        merged = quality.upsert_latest(spark, table, batch, buckets=8)
    assert merged.count() == 200
    found = {r.user_id: r.ts for r in merged.where("ts > 100").collect()}
    assert found == {1: 200, 2: 201, 3: 201, 199: 201}


def test_descriptions_read_back_as_last_changed(spark, sf01):
    registry = rjobs.Registry.from_tables(spark, sf01)
    moved = {r.model: r.latest_version for r in rjobs.promote(registry).collect()}
    registry.describe("movie_als", "Ratings model of the shop")
    before = {(r.model, r.version): r for r in rjobs.version_catalog(spark, sf01).collect()}
    for row in registry.catalog().collect():
        old = before[row.model, row.version]
        if row.version == moved[row.model]:
            assert row.description.startswith("Promoted to Production at ")
            assert "Production" in row.aliases
        else:
            assert row.description == old.description
        assert row.model_description == ("Ratings model of the shop" if row.model == "movie_als"
                                         else old.model_description)
