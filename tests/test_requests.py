"""Request parsing, quarantine, coverage and batch answers against expected-result SQL and small cases."""

import pytest

from reelrank.functions.requests import parsed
from reelrank.operators import requests as rq
from reelrank.operators.scoring import Factors
from reelrank.plans import requests as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.parse_requests, jobs.PARSE_REQUESTS_SQL),
    (jobs.request_errors, jobs.REQUEST_ERRORS_SQL),
    (jobs.request_coverage, jobs.REQUEST_COVERAGE_SQL),
    (jobs.score_requests, jobs.SCORE_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_alignment_and_reasons(spark):
    # Made-up request bodies for the test, covering each failure reason.
    reqs = spark.createDataFrame([
        (1, "2026-01-01 00:00:00", '{"dataframe_records": [{"userId": 1, "movieId": 10},'
                                   ' {"userId": 1, "movieId": 13}, {"userId": 1, "movieId": 11}]}'),
        (1, "2026-01-02 00:00:00", '{"dataframe_records": []}'),
        (2, "2026-01-01 00:00:00", '{"dataframe_records": [{"userId": 1, "movieId": 10'),
        (3, "2026-01-01 00:00:00", '{"instances": [[1, 10]]}'),
        (4, "2026-01-01 00:00:00", '{"dataframe_records": [{"userId": "1", "movieId": 10}]}'),
        (5, "2026-01-01 00:00:00", '{"dataframe_records": [{"movieId": 10}]}'),
        (6, "2026-01-01 00:00:00", '{"dataframe_records": []}'),
    ], "request_id bigint, received_at string, body string").selectExpr(
        "request_id", "CAST(received_at AS TIMESTAMP) AS received_at", "body")
    model = Factors(
        users=spark.createDataFrame([(1, [1.0, 2.0])], "user_id bigint, features array<float>"),
        items=spark.createDataFrame([(10, [2.0, 2.0]), (11, [1.0, 1.0]), (12, [3.0, 0.0])],
                                    "movie_id bigint, features array<float>"))
    got = {r.request_id: (r.valid, r.reason, r.predictions)
           for r in rq.answer_requests(reqs, model).collect()}
    assert got[1] == (True, None, [6.0, None, 3.0])
    assert got[2][:2] == (False, "unparsable")
    assert got[3][:2] == (False, "no_records")
    assert got[4][:2] == (False, "bad_record")
    assert got[5][:2] == (False, "bad_record")
    assert got[6] == (True, None, [])


def test_text_after_the_json_makes_a_body_unparsable(spark):
    """The bodies are made up for the test."""
    good = '{"dataframe_records": []}'
    bodies = {good: True, f" {good}\n": True, "[1, 2]": True, "null": True, f"{good} trailing": False,
              good + good: False, f"{good}, 1": False, f"{good}]": False, good[:-1]: False, "": False}
    found = spark.createDataFrame([(b,) for b in bodies], "body string") \
        .select("body", parsed("body").isNotNull().alias("valid")).collect()
    assert {r.body: r.valid for r in found} == bodies


def test_a_repeated_extra_key_is_ignored(spark):
    """The body is made up for the test."""
    body = '{"dataframe_records": [{"userId": 1, "movieId": 10, "note": "a", "note": "b"}]}'
    requests = spark.createDataFrame([(1, None, body)], "request_id bigint, received_at timestamp, body string")
    assert [tuple(r) for r in rq.parse_requests(requests).collect()] == [(1, 0, 1, 10)]
