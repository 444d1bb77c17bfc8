"""Jobs that score with stored model versions and produce recommendations.

The serving model is ``movie_als`` at the version its ``Production`` alias
names (highest ``seq``; alias case matters). The alias is resolved once per
job (one small registry row); the factor scan is then filtered on model,
version and side, which Parquet turns into pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import evaluation, prepare, recommend, scoring
from reelrank.operators.scoring import MODEL_NAME, PRODUCTION
from reelrank.plans.preparation import prepared_ratings
from reelrank.session import store_folder
from reelrank.sources.tables import TableStore, load, materialise

# The serving smoke check: five fixed (user, movie) pairs scored after every promotion.
SMOKE_PAIRS = [(1, 1), (1, 50), (2, 296), (2, 318), (3, 260)]

# The user whose list the flagship report and dashboard show.
FEATURED_USER = 1

PINNED_VERSION = 10
STAGING = "Staging"
DASHBOARD_TITLE_CHARS = 30
SERVING_CANDIDATE_CAP = 500


def production(spark: SparkSession, data_dir: str, written: bool = False) -> scoring.Factors:
    """The Production model of ``movie_als``; ``written`` stores its vectors for large joins."""
    return scoring.production_factors(load(spark, data_dir, "factors"),
                                      load(spark, data_dir, "model_aliases"), written=written)


def rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user_id, movie_id) pairs of the raw ratings with a movie id."""
    ratings = load(spark, data_dir, "ratings")
    return ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct()


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-split test rows of the prepared ratings with a usable rating."""
    split = prepare.split_ratings(prepared_ratings(spark, data_dir))
    return split.where(~F.col("is_train")).where(
        F.col("rating").isNotNull() & ~F.isnan("rating")).select("user_id", "movie_id", "rating")


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated pair the Production model can score, with its prediction (NaN kept)."""
    return scoring.score_pairs(rated_pairs(spark, data_dir), production(spark, data_dir, written=True))


def rmse_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the Production model on the hash test split, with rows scored."""
    scored = scoring.score_pairs(test_rows(spark, data_dir), production(spark, data_dir, written=True))
    return scoring.rmse(scored)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting the training mean for every test rating: the bar to beat."""
    split = prepare.split_ratings(prepared_ratings(spark, data_dir)).where(
        F.col("rating").isNotNull() & ~F.isnan("rating"))
    return scoring.constant_rmse(split.where(F.col("is_train")), split.where(~F.col("is_train")))


def rmse_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored (model, version) scored on the same test rows.

    The test rows join each version's vectors through the (model, version)
    key, so all versions are scored in one pass over the test rows.
    """
    factors = load(spark, data_dir, "factors")
    versions = factors.select("model", "version").distinct()
    vecs = materialise(factors.dropDuplicates(["model", "version", "side", "id"]), "all-vectors")
    users = vecs.where(F.col("side") == "user").select(
        "model", "version", F.col("id").alias("user_id"), F.col("features").alias("_u"))
    items = vecs.where(F.col("side") == "item").select(
        "model", "version", F.col("id").alias("movie_id"), F.col("features").alias("_i"))
    tests = test_rows(spark, data_dir)
    rank = scoring.vector_rank(vecs.where(F.col("side") == "item"))
    scored = (tests.join(users, "user_id").join(items, ["model", "version", "movie_id"])
              .select("model", "version", "rating",
                      scoring.dot("_u", "_i", rank or None).alias("prediction")))
    ok = ~F.isnan("prediction")
    err = F.when(ok, F.pow(F.col("rating") - F.col("prediction").cast("double"), 2))
    per_version = scored.groupBy("model", "version").agg(
        F.count(err).alias("n_scored"), F.sqrt(F.avg(err)).alias("rmse"))
    return versions.join(per_version, ["model", "version"], "left").select(
        "model", "version", F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"), "rmse")


def smoke_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five fixed check pairs scored with the Production model (null when unscorable)."""
    model = production(spark, data_dir)
    pairs = scoring.literal_pairs(spark, SMOKE_PAIRS)
    scored = scoring.score_pairs(pairs, model, keep_cold=True)
    p = F.col("prediction")
    return scored.select("user_id", "movie_id", F.lit(model.version).cast("int").alias("version"),
                         F.when(~F.isnan(p), p).alias("prediction"))


def score_with_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated pair scored with pinned version 10 and with the Staging alias, side by side.

    Both versions' vectors are first put side by side per id (small tables,
    written once), so the pairs are joined only twice: by user, then by movie.
    """
    factors = load(spark, data_dir, "factors")
    aliases = load(spark, data_dir, "model_aliases")
    staging_version = scoring.resolve_alias(aliases, MODEL_NAME, STAGING)
    pinned = scoring.load_factors(factors, MODEL_NAME, PINNED_VERSION)
    staged = scoring.load_factors(factors, MODEL_NAME, staging_version)

    def both(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
        pair = a.select(key, F.col("features").alias("_p")).join(
            b.select(key, F.col("features").alias("_s")), key, "full")
        return materialise(pair, f"both-{key}")

    users = both(pinned.users, staged.users, "user_id").withColumnsRenamed({"_p": "_pu", "_s": "_su"})
    items = both(pinned.items, staged.items, "movie_id").withColumnsRenamed({"_p": "_pi", "_s": "_si"})
    joined = rated_pairs(spark, data_dir).join(users, "user_id", "left").join(items, "movie_id", "left")
    return joined.select(
        "user_id", "movie_id", F.lit(staging_version).cast("int").alias("staging_version"),
        scoring.dot("_pu", "_pi", pinned.rank).alias("pinned_prediction"),
        scoring.dot("_su", "_si", staged.rank).alias("staging_prediction"))


def _seen(spark: SparkSession, data_dir: str, user: int | None = None, written: bool = False) -> DataFrame:
    """Prepared (user, movie) pairs, optionally of one user.

    ``written`` stores them once when several branches of a job read them;
    a filter on one user reaches the ratings scan and the per-user counts.
    """
    seen = prepare.seen_items(prepared_ratings(spark, data_dir))
    if user is not None:
        seen = seen.where(F.col("user_id") == user)
    return materialise(seen, "seen") if written else seen


def recommend_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """User 1's 10 best unrated catalogue movies under the Production model, with titles."""
    movies = load(spark, data_dir, "movies")
    user = scoring.literal_pairs(spark, [(FEATURED_USER, 0)]).select("user_id")
    recs = recommend.recommend_top_n(production(spark, data_dir), movies,
                                     _seen(spark, data_dir, FEATURED_USER), users=user)
    return recommend.attach_titles(recs, movies).select("position", "movie_id", "title", "prediction")


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best unrated catalogue movies for every user the Production model knows."""
    movies = load(spark, data_dir, "movies")
    recs = recommend.recommend_top_n(production(spark, data_dir), movies, _seen(spark, data_dir))
    return recommend.attach_titles(recs, movies).select(
        "user_id", "position", "movie_id", "title", "prediction")


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """As recommend_unseen, with single-precision candidate retrieval (exact scores)."""
    movies = load(spark, data_dir, "movies")
    return recommend.recommend_top_n(production(spark, data_dir), movies, _seen(spark, data_dir),
                                     precision="float32")


def recommend_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared user, the best 10 among its first 500 unrated catalogue movies."""
    movies = load(spark, data_dir, "movies")
    seen = _seen(spark, data_dir, written=True)
    return recommend.recommend_capped(production(spark, data_dir), movies, seen,
                                      seen.select("user_id"), SERVING_CANDIDATE_CAP)


def dashboard_top10_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """User 1's capped top 10 with titles cut to 30 characters, for the dashboard."""
    movies = load(spark, data_dir, "movies")
    user = scoring.literal_pairs(spark, [(FEATURED_USER, 0)]).select("user_id")
    seen = _seen(spark, data_dir, FEATURED_USER, written=True)
    recs = recommend.recommend_capped(production(spark, data_dir), movies, seen, user,
                                      SERVING_CANDIDATE_CAP)
    return recommend.attach_titles(recs, movies, DASHBOARD_TITLE_CHARS, "short_title").select(
        "position", "movie_id", "short_title", "prediction")


def ranking_quality(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """How well the Production model's top 10 find the held-out movies that users liked.

    Stores the rows per user as ``ranking_quality`` and their means, the figures
    to compare models by, as ``mean_ranking_quality``.
    """
    store = store or TableStore(spark, store_folder(spark, "evaluation"))
    split = materialise(prepare.split_ratings(prepared_ratings(spark, data_dir)), "split")
    model = production(spark, data_dir)
    relevant = materialise(evaluation.liked_movies(split.where(~F.col("is_train")))
                           .join(model.users, "user_id", "left_semi"), "liked")
    lists = recommend.recommend_top_n(model, load(spark, data_dir, "movies"),
                                      prepare.seen_items(split.where("is_train")),
                                      users=relevant, precision="double")
    per_user = store.overwrite("ranking_quality", evaluation.ranking_quality(lists, relevant))
    store.overwrite("mean_ranking_quality", evaluation.mean_quality(per_user))
    return per_user


# Expected results as DuckDB SQL over views named like the tables, used by the tests.
MODEL_CTE = """
prod AS (SELECT arg_max(version, seq) AS version FROM model_aliases
         WHERE model = 'movie_als' AND alias = 'Production'),
uf AS (SELECT DISTINCT id AS user_id, features AS uvec FROM factors
       WHERE model = 'movie_als' AND side = 'user' AND version = (SELECT version FROM prod)),
itf AS (SELECT DISTINCT id AS movie_id, features AS ivec FROM factors
        WHERE model = 'movie_als' AND side = 'item' AND version = (SELECT version FROM prod))"""

_DOT = "CAST(list_dot_product(CAST(uvec AS DOUBLE[]), CAST(ivec AS DOUBLE[])) AS FLOAT)"

_TEST_ROWS = f"""test AS (SELECT user_id, movie_id, rating FROM prepared
  WHERE {prepare.SPLIT_BUCKET_SQL} >= 80 AND rating IS NOT NULL AND NOT isnan(rating))"""

SCORE_PAIRS_SQL = f"""WITH {MODEL_CTE},
pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL)
SELECT p.user_id, p.movie_id, {_DOT} AS prediction
FROM pairs p JOIN uf USING (user_id) JOIN itf USING (movie_id)"""

RMSE_HOLDOUT_SQL = f"""WITH {prepare.PREPARED_RATINGS_CTE}, {MODEL_CTE}, {_TEST_ROWS},
scored AS (SELECT rating, {_DOT} AS prediction FROM test JOIN uf USING (user_id) JOIN itf USING (movie_id))
SELECT count(*) AS n_scored, sqrt(avg(power(rating - CAST(prediction AS DOUBLE), 2))) AS rmse
FROM scored WHERE NOT isnan(prediction)"""

BASELINE_RMSE_SQL = f"""WITH {prepare.PREPARED_RATINGS_CTE},
usable AS (SELECT rating, {prepare.SPLIT_BUCKET_SQL} < 80 AS is_train FROM prepared
           WHERE rating IS NOT NULL AND NOT isnan(rating)),
m AS (SELECT avg(rating) AS train_mean FROM usable WHERE is_train)
SELECT (SELECT train_mean FROM m) AS train_mean, count(*) AS n_test,
       sqrt(avg(power(rating - (SELECT train_mean FROM m), 2))) AS rmse
FROM usable WHERE NOT is_train"""

RMSE_BY_VERSION_SQL = f"""WITH {prepare.PREPARED_RATINGS_CTE}, {_TEST_ROWS},
versions AS (SELECT DISTINCT model, version FROM factors),
u AS (SELECT DISTINCT model, version, id AS user_id, features AS uvec FROM factors WHERE side = 'user'),
i AS (SELECT DISTINCT model, version, id AS movie_id, features AS ivec FROM factors WHERE side = 'item'),
scored AS (SELECT u.model, u.version, t.rating,
                  CAST(list_dot_product(CAST(uvec AS DOUBLE[]), CAST(ivec AS DOUBLE[])) AS FLOAT) AS prediction
           FROM test t JOIN u ON t.user_id = u.user_id
           JOIN i ON t.movie_id = i.movie_id AND u.model = i.model AND u.version = i.version),
agg AS (SELECT model, version, count(*) AS n_scored,
               sqrt(avg(power(rating - CAST(prediction AS DOUBLE), 2))) AS rmse
        FROM scored WHERE NOT isnan(prediction) GROUP BY model, version)
SELECT v.model, v.version, coalesce(a.n_scored, 0) AS n_scored, a.rmse
FROM versions v LEFT JOIN agg a ON v.model = a.model AND v.version = a.version"""

SMOKE_SCORE_PAIRS_SQL = f"""WITH {MODEL_CTE},
pairs AS (SELECT * FROM (VALUES (1, 1), (1, 50), (2, 296), (2, 318), (3, 260)) t(user_id, movie_id)),
scored AS (SELECT CAST(p.user_id AS BIGINT) AS user_id, CAST(p.movie_id AS BIGINT) AS movie_id,
                  {_DOT} AS prediction
           FROM pairs p LEFT JOIN uf ON p.user_id = uf.user_id LEFT JOIN itf ON p.movie_id = itf.movie_id)
SELECT user_id, movie_id, (SELECT version FROM prod) AS version,
       CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction
FROM scored"""

SCORE_WITH_VERSION_SQL = """WITH
stg AS (SELECT arg_max(version, seq) AS version FROM model_aliases
        WHERE model = 'movie_als' AND alias = 'Staging'),
pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL),
f AS (SELECT DISTINCT version, side, id, features FROM factors WHERE model = 'movie_als')
SELECT p.user_id, p.movie_id, (SELECT version FROM stg) AS staging_version,
  CAST(list_dot_product(CAST(pu.features AS DOUBLE[]), CAST(pi.features AS DOUBLE[])) AS FLOAT) AS pinned_prediction,
  CAST(list_dot_product(CAST(su.features AS DOUBLE[]), CAST(si.features AS DOUBLE[])) AS FLOAT) AS staging_prediction
FROM pairs p
LEFT JOIN f pu ON pu.version = 10 AND pu.side = 'user' AND pu.id = p.user_id
LEFT JOIN f pi ON pi.version = 10 AND pi.side = 'item' AND pi.id = p.movie_id
LEFT JOIN f su ON su.version = (SELECT version FROM stg) AND su.side = 'user' AND su.id = p.user_id
LEFT JOIN f si ON si.version = (SELECT version FROM stg) AND si.side = 'item' AND si.id = p.movie_id"""

_UNSEEN_SCORES = f"""{prepare.PREPARED_RATINGS_CTE}, {MODEL_CTE},
seen AS (SELECT DISTINCT user_id, movie_id FROM prepared),
cand AS (SELECT DISTINCT m.movie_id, itf.ivec FROM movies m JOIN itf USING (movie_id)),
scores AS (
  SELECT uf.user_id, cand.movie_id, CAST(list_dot_product(CAST(uvec AS DOUBLE[]), CAST(ivec AS DOUBLE[])) AS FLOAT) AS prediction
  FROM uf CROSS JOIN cand
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = uf.user_id AND s.movie_id = cand.movie_id)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS INTEGER) AS position
           FROM scores WHERE NOT isnan(prediction))"""

RANKING_QUALITY_SQL = f"""WITH {prepare.PREPARED_RATINGS_CTE}, {MODEL_CTE},
sides AS (SELECT user_id, movie_id, rating, {prepare.SPLIT_BUCKET_SQL} < 80 AS is_train FROM prepared),
relevant AS (SELECT DISTINCT user_id, movie_id FROM sides SEMI JOIN uf USING (user_id)
             WHERE NOT is_train AND rating >= 4.0 AND NOT isnan(rating)),
scores AS (SELECT u.user_id, m.movie_id,
                  round(list_dot_product(CAST(uvec AS DOUBLE[]), CAST(ivec AS DOUBLE[])), 12) AS score
           FROM (SELECT * FROM uf SEMI JOIN relevant USING (user_id)) u
           CROSS JOIN (SELECT * FROM itf SEMI JOIN movies USING (movie_id)) m
           ANTI JOIN (SELECT * FROM sides WHERE is_train) t
             ON t.user_id = u.user_id AND t.movie_id = m.movie_id),
top AS (SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS k
        FROM scores WHERE NOT isnan(score)),
per_user AS (SELECT r.user_id, count(*) AS n_relevant, count(k) AS n_hits,
                    coalesce(sum(1 / log2(k + 1)), 0) AS gain
             FROM relevant r LEFT JOIN (SELECT * FROM top WHERE k <= 10) t
               ON t.user_id = r.user_id AND t.movie_id = r.movie_id GROUP BY r.user_id)
SELECT user_id, n_relevant, n_hits, n_hits / n_relevant AS recall,
       gain / list_sum(list_transform(range(1, least(10, n_relevant) + 1), lambda i: 1 / log2(i + 1))) AS ndcg
FROM per_user"""

RECOMMEND_UNSEEN_SQL = f"""WITH {_UNSEEN_SCORES}
SELECT r.user_id, r.position, r.movie_id, m.title, r.prediction
FROM ranked r LEFT JOIN movies m USING (movie_id) WHERE r.position <= 10"""

APPROX_RECOMMEND_ALL_USERS_SQL = f"""WITH {_UNSEEN_SCORES}
SELECT user_id, position, movie_id, prediction FROM ranked WHERE position <= 10"""

RECOMMEND_FOR_USER_SQL = f"""WITH {_UNSEEN_SCORES}
SELECT r.position, r.movie_id, m.title, r.prediction
FROM ranked r LEFT JOIN movies m USING (movie_id) WHERE r.user_id = 1 AND r.position <= 10"""

_CAPPED = f"""{prepare.PREPARED_RATINGS_CTE}, {MODEL_CTE},
seen AS (SELECT DISTINCT user_id, movie_id FROM prepared),
users AS (SELECT DISTINCT user_id FROM prepared),
first_unseen AS (
  SELECT user_id, movie_id FROM (
    SELECT u.user_id, m.movie_id,
           row_number() OVER (PARTITION BY u.user_id ORDER BY m.movie_id) AS k
    FROM users u CROSS JOIN (SELECT DISTINCT movie_id FROM movies) m
    WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.movie_id = m.movie_id))
  WHERE k <= 500),
scored AS (SELECT f.user_id, f.movie_id, {_DOT} AS prediction
           FROM first_unseen f JOIN uf USING (user_id) JOIN itf USING (movie_id)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS INTEGER) AS position
           FROM scored WHERE NOT isnan(prediction))"""

RECOMMEND_CAPPED_SQL = f"""WITH {_CAPPED}
SELECT user_id, position, movie_id, prediction FROM ranked WHERE position <= 10"""

DASHBOARD_TOP10_TITLES_SQL = f"""WITH {_CAPPED.replace("users AS (SELECT DISTINCT user_id FROM prepared)", "users AS (SELECT CAST(1 AS BIGINT) AS user_id)")}
SELECT r.position, r.movie_id, substr(m.title, 1, 30) AS short_title, r.prediction
FROM ranked r LEFT JOIN movies m USING (movie_id) WHERE r.position <= 10"""
