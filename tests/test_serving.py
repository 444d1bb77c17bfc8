"""Scoring and recommendation jobs against their expected-result SQL."""

import numpy as np
import pyarrow as pa
import pytest
from reelrank.plans import serving as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.score_pairs, jobs.SCORE_PAIRS_SQL),
    (jobs.rmse_holdout, jobs.RMSE_HOLDOUT_SQL),
    (jobs.baseline_rmse, jobs.BASELINE_RMSE_SQL),
    (jobs.rmse_by_version, jobs.RMSE_BY_VERSION_SQL),
    (jobs.smoke_score_pairs, jobs.SMOKE_SCORE_PAIRS_SQL),
    (jobs.score_with_version, jobs.SCORE_WITH_VERSION_SQL),
    (jobs.recommend_for_user, jobs.RECOMMEND_FOR_USER_SQL),
    (jobs.recommend_unseen, jobs.RECOMMEND_UNSEEN_SQL),
    (jobs.approx_recommend_all_users, jobs.APPROX_RECOMMEND_ALL_USERS_SQL),
    (jobs.recommend_capped, jobs.RECOMMEND_CAPPED_SQL),
    (jobs.dashboard_top10_titles, jobs.DASHBOARD_TOP10_TITLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
