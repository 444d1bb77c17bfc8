"""Physical-plan checks: pruning and pushdown reach the scan, no cartesian products, no global sorts."""

import contextlib
import io

import pytest

from reelrank.plans import preparation, quality, registry, requests, serving


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_counts_read_only_the_counted_column(spark, sf01):
    text = plan_text(preparation.rating_counts_by_user(spark, sf01))
    assert "ReadSchema: struct<user_id:bigint>" in text
    assert text.count("HashAggregate") >= 2  # partial before the exchange, final after


def test_model_filters_reach_the_factor_scan(spark, sf01):
    text = plan_text(serving.smoke_score_pairs(spark, sf01))
    assert "EqualTo(model,movie_als)" in text
    assert "EqualTo(version," in text and "EqualTo(side,user)" in text


def test_cold_start_filter_has_no_window_over_rows(spark, sf01):
    text = plan_text(preparation.filter_cold_start(spark, sf01))
    assert "Window" not in text
    assert text.count("LeftSemi") >= 2  # against the stored active id sets
    counts = plan_text(preparation.active_items(spark, sf01))
    assert counts.count("HashAggregate") >= 2 and "Window" not in counts


def test_top_lists_are_distributed_top_k(spark, sf01):
    assert "TakeOrderedAndProject" in plan_text(preparation.top_user_stats(spark, sf01))
    assert "TakeOrderedAndProject" in plan_text(preparation.most_active_users(spark, sf01))


def test_recommendation_runs_the_tile_kernel(spark, sf01):
    text = plan_text(serving.recommend_unseen(spark, sf01))
    assert "MapInArrow" in text
    assert "WindowGroupLimit" in text or "Window" in text


JOBS = [
    preparation.filter_cold_start, preparation.filter_report, preparation.unseen_candidates,
    preparation.user_stats, preparation.movie_popularity, preparation.active_counts,
    preparation.landing_delay_profile, serving.score_pairs, serving.rmse_holdout,
    serving.baseline_rmse, serving.rmse_by_version, serving.score_with_version,
    serving.recommend_unseen, serving.recommend_capped, serving.recommend_for_user,
    registry.version_catalog, registry.resolve_alias, registry.validate_factors,
    quality.quarantine_bad_ratings, quality.dedupe_ratings,
    requests.parse_requests, requests.request_coverage, requests.score_requests,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_products(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
