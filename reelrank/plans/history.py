"""Jobs that look at ratings and requests in time: features, sittings, versions in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import audience, timeline, validity
from reelrank.operators.scoring import MODEL_NAME, PRODUCTION
from reelrank.plans.quality import UPSERT_CUTOFF
from reelrank.session import store_folder
from reelrank.sources.tables import TableStore, load


def _production_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "model_aliases").where(
        (F.col("model") == MODEL_NAME) & (F.col("alias") == PRODUCTION))


def features_before_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features free of hindsight: counts and means of movie and user just before each rating."""
    return timeline.features_before_rating(load(spark, data_dir, "ratings"))


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sittings of every user, which end with a pause of half an hour."""
    return timeline.rating_sessions(load(spark, data_dir, "ratings"))


def served_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which Production version answered each request, and whether it was outdated by then."""
    versions = load(spark, data_dir, "model_versions").where(F.col("model") == MODEL_NAME)
    return timeline.served_version_audit(load(spark, data_dir, "requests"),
                                         _production_moves(spark, data_dir), versions)


def live_accuracy_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly error of the version that was in Production when each rating was given."""
    factors = load(spark, data_dir, "factors").where(F.col("model") == MODEL_NAME) \
        .dropDuplicates(["version", "side", "id"])
    return timeline.accuracy_by_week(load(spark, data_dir, "ratings"), _production_moves(spark, data_dir),
                                     factors)


def rolling_active_users(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Users of each day and of the 28 days up to it, from stored sketches of each day."""
    store = store or TableStore(spark, store_folder(spark, "audience"))
    return audience.rolling_users(store.overwrite("daily_users", audience.daily_users(
        load(spark, data_dir, "ratings"))))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its validity period: early rows, then later ones merged in, twice."""
    ratings = load(spark, data_dir, "ratings")
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp")
    table = store_folder(spark, "rating_history")
    validity.merge_history(spark, table, ratings.where(F.col("received_at") < cutoff))
    later = ratings.where(F.col("received_at") >= cutoff)
    validity.merge_history(spark, table, later)
    return validity.merge_history(spark, table, later).drop("buckets", "bucket")


# Expected results as DuckDB SQL over views named like the tables, used by the tests.
_STARS = "CASE WHEN NOT isnan(rating) THEN rating END"

FEATURES_BEFORE_RATING_SQL = f"""
SELECT user_id, movie_id, rating, ts,
       count(*) OVER m AS movie_n_before, avg({_STARS}) OVER m AS movie_avg_before,
       count(*) OVER u AS user_n_before, avg({_STARS}) OVER u AS user_avg_before
FROM ratings WHERE movie_id IS NOT NULL AND ts >= 1
WINDOW m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

RATING_SESSIONS_SQL = f"""
WITH steps AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= 1800, true) AS new
               FROM ratings WHERE ts >= 1),
sittings AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY ts) AS k
             FROM steps)
SELECT user_id, to_timestamp(min(ts)) AS started_at, to_timestamp(max(ts)) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg({_STARS}) AS avg_rating
FROM sittings GROUP BY user_id, k"""

_MOVES = "moves AS (SELECT * FROM model_aliases WHERE model = 'movie_als' AND alias = 'Production')"

SERVED_VERSION_AUDIT_SQL = f"""
WITH {_MOVES},
times AS (SELECT DISTINCT received_at FROM requests),
served AS (SELECT t.received_at, max({{'s': set_at, 'q': seq, 'v': version}}) AS m
           FROM times t JOIN moves ON set_at <= t.received_at GROUP BY 1),
newest AS (SELECT t.received_at, max(version) AS v FROM times t JOIN model_versions ON created_at <= t.received_at
           WHERE model = 'movie_als' GROUP BY 1)
SELECT request_id, received_at, m.v AS served_version, m.s AS served_since, n.v AS newest_version,
       n.v > m.v AS is_outdated
FROM requests LEFT JOIN served USING (received_at) LEFT JOIN newest n USING (received_at)"""

LIVE_ACCURACY_BY_WEEK_SQL = f"""
WITH {_MOVES},
spans AS (SELECT version, set_at, lead(set_at) OVER (ORDER BY set_at, seq) AS until FROM moves),
rows AS (SELECT user_id, movie_id, rating, to_timestamp(ts) AS moment FROM ratings
         WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)),
vectors AS (SELECT DISTINCT version, side, id, features FROM factors WHERE model = 'movie_als'),
scored AS (SELECT moment, s.version, rating,
                  list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS p
           FROM rows JOIN spans s ON moment >= set_at AND (until IS NULL OR moment < until)
           LEFT JOIN vectors u ON u.version = s.version AND u.side = 'user' AND u.id = user_id
           LEFT JOIN vectors i ON i.version = s.version AND i.side = 'item' AND i.id = movie_id),
checked AS (SELECT moment, version, rating, CASE WHEN isfinite(p) THEN p END AS p FROM scored)
SELECT CAST(date_trunc('week', moment) AS DATE) AS week, version, count(*) AS n_ratings, count(p) AS n_scored,
       avg(rating) FILTER (WHERE p IS NOT NULL) AS mean_rating, avg(p) AS mean_prediction,
       sqrt(avg((rating - p) ** 2)) AS rmse
FROM checked GROUP BY ALL"""


RATING_HISTORY_SQL = """
WITH rows AS (SELECT *, {'ts': ts, 'at': received_at, 'known': rating IS NOT NULL, 'rating': rating} AS k
              FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL),
steps AS (SELECT user_id, movie_id, received_at, max(k) AS k FROM rows GROUP BY ALL),
force AS (SELECT user_id, movie_id, received_at, max(k) OVER (PARTITION BY user_id, movie_id ORDER BY received_at) AS k
          FROM steps),
marked AS (SELECT *, lag(k) OVER w AS b FROM force WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY received_at)),
begun AS (SELECT * FROM marked WHERE b IS NULL OR k.ts <> b.ts OR k.rating IS DISTINCT FROM b.rating)
SELECT user_id, movie_id, k.rating AS rating, k.ts AS ts, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY user_id, movie_id ORDER BY received_at) AS valid_to FROM begun"""

ACTIVE_USERS_BY_DAY_SQL = """
WITH rows AS (SELECT user_id, CAST(to_timestamp(ts) AS DATE) AS day FROM ratings WHERE ts >= 1),
days AS (SELECT day, count(*) AS n_ratings, count(DISTINCT user_id) AS users_1d FROM rows GROUP BY day)
SELECT d.day, d.n_ratings, d.users_1d, (SELECT count(DISTINCT user_id) FROM rows r
                                        WHERE r.day BETWEEN d.day - 27 AND d.day) AS users_28d FROM days d"""
