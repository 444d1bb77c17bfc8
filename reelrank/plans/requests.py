"""Jobs over the scoring-request log: parse, quarantine, coverage and batch answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import requests as rq
from reelrank.plans.serving import production
from reelrank.session import store_folder
from reelrank.sources.tables import TableStore, load


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of each valid chosen request, with its position."""
    return rq.parse_requests(load(spark, data_dir, "requests"))


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen requests whose body cannot be scored, with the reason."""
    return rq.request_errors(load(spark, data_dir, "requests"))


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request: records, cold users, cold movies and scored records."""
    return rq.request_coverage(load(spark, data_dir, "requests"),
                               production(spark, data_dir, written=True))


def score_requests(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Answer every request with the Production model.

    Writes the answers once, then the invalid requests with their reason and
    the JSON responses as side tables derived from that single write.
    """
    store = store or TableStore(spark, store_folder(spark, "responses"))
    answers = store.overwrite("answers", rq.answer_requests(load(spark, data_dir, "requests"),
                                                           production(spark, data_dir, written=True)))
    store.overwrite("invalid_requests", answers.where("NOT valid").select(
        "request_id", "received_at", "reason"))
    store.overwrite("responses", rq.response_json(answers))
    return answers.select("request_id", "valid", "predictions")


# Expected results as DuckDB SQL, used by the tests.
_CHOSEN = """
chosen AS (SELECT request_id, arg_min(received_at, (received_at, body)) AS received_at,
                  arg_min(body, (received_at, body)) AS body
           FROM requests GROUP BY request_id),
valid_json AS (SELECT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS body
               FROM chosen),
checked AS (
  SELECT request_id, received_at, body,
         CASE WHEN body IS NULL THEN 'unparsable'
              WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.dataframe_records'), '') <> 'ARRAY'
                THEN 'no_records'
              WHEN EXISTS (SELECT 1 FROM unnest(CAST(json_extract(body, '$.dataframe_records[*]') AS JSON[])) AS t(e)
                           WHERE json_type(e) <> 'OBJECT'
                              OR coalesce(json_type(e, '$.userId'), '') NOT IN ('BIGINT', 'UBIGINT')
                              OR coalesce(json_type(e, '$.movieId'), '') NOT IN ('BIGINT', 'UBIGINT'))
                THEN 'bad_record' END AS reason
  FROM valid_json),
recs AS (
  SELECT c.request_id, CAST(t.pos - 1 AS INTEGER) AS pos,
         CAST(json_extract(t.e, '$.userId') AS BIGINT) AS user_id,
         CAST(json_extract(t.e, '$.movieId') AS BIGINT) AS movie_id
  FROM checked c,
       LATERAL (SELECT unnest(CAST(json_extract(c.body, '$.dataframe_records[*]') AS JSON[])) AS e,
                       generate_subscripts(CAST(json_extract(c.body, '$.dataframe_records[*]') AS JSON[]), 1) AS pos) t
  WHERE c.reason IS NULL)"""

_MODEL = """
prod AS (SELECT arg_max(version, seq) AS version FROM model_aliases
         WHERE model = 'movie_als' AND alias = 'Production'),
uf AS (SELECT DISTINCT id AS user_id, features AS uvec FROM factors
       WHERE model = 'movie_als' AND side = 'user' AND version = (SELECT version FROM prod)),
itf AS (SELECT DISTINCT id AS movie_id, features AS ivec FROM factors
        WHERE model = 'movie_als' AND side = 'item' AND version = (SELECT version FROM prod))"""

PARSE_REQUESTS_SQL = f"WITH {_CHOSEN} SELECT request_id, pos, user_id, movie_id FROM recs"

REQUEST_ERRORS_SQL = f"WITH {_CHOSEN} SELECT request_id, received_at, reason FROM checked WHERE reason IS NOT NULL"

REQUEST_COVERAGE_SQL = f"""WITH {_CHOSEN}, {_MODEL},
scored AS (SELECT r.request_id, uf.user_id IS NULL AS cu, itf.movie_id IS NULL AS ci,
                  CAST(list_dot_product(CAST(uvec AS DOUBLE[]), CAST(ivec AS DOUBLE[])) AS FLOAT) AS p
           FROM recs r LEFT JOIN uf ON r.user_id = uf.user_id LEFT JOIN itf ON r.movie_id = itf.movie_id),
agg AS (SELECT request_id, count(*) FILTER (WHERE cu) AS n_cold_user, count(*) FILTER (WHERE ci) AS n_cold_item,
               count(*) FILTER (WHERE p IS NOT NULL AND NOT isnan(p)) AS n_scored
        FROM scored GROUP BY request_id)
SELECT c.request_id, CAST(json_array_length(c.body, '$.dataframe_records') AS INTEGER) AS n_records,
       CAST(coalesce(a.n_cold_user, 0) AS INTEGER) AS n_cold_user,
       CAST(coalesce(a.n_cold_item, 0) AS INTEGER) AS n_cold_item,
       CAST(coalesce(a.n_scored, 0) AS INTEGER) AS n_scored
FROM checked c LEFT JOIN agg a USING (request_id) WHERE c.reason IS NULL"""

SCORE_REQUESTS_SQL = f"""WITH {_CHOSEN}, {_MODEL},
scored AS (SELECT r.request_id, r.pos,
                  CAST(list_dot_product(CAST(uvec AS DOUBLE[]), CAST(ivec AS DOUBLE[])) AS FLOAT) AS p
           FROM recs r LEFT JOIN uf ON r.user_id = uf.user_id LEFT JOIN itf ON r.movie_id = itf.movie_id),
agg AS (SELECT request_id, list(CASE WHEN isnan(p) THEN NULL ELSE p END ORDER BY pos) AS predictions
        FROM scored GROUP BY request_id)
SELECT c.request_id, c.reason IS NULL AS valid,
       CASE WHEN c.reason IS NULL THEN coalesce(a.predictions, []::FLOAT[]) END AS predictions
FROM checked c LEFT JOIN agg a USING (request_id)"""
