"""Factor models as tables: resolving a version, scoring pairs and measuring error.

A model version is two DataFrames, user vectors and item vectors, read from a
factors table keyed by (model, version, side, id). Scoring a pair is two
equi-joins and a dot product; there is no model object to ship around, so
any number of pairs scores in parallel and the same code serves batch,
request and stream scoring.

Skew: pairs are heavily skewed to a few popular movies. The item-side join
shuffles on the movie id; AQE either broadcasts the item vectors after
measuring them or splits the hot partition of the pairs side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_usable_rating
from reelrank.functions.vectors import dot
from reelrank.sources.tables import materialise

MODEL_NAME = "movie_als"
PRODUCTION = "Production"


@dataclass
class Factors:
    """One model version's vectors: ``users(user_id, features)``, ``items(movie_id, features)``.

    ``rank`` is the vector length, when known; scoring uses it for a
    codegen-friendly dot product.
    """

    users: DataFrame
    items: DataFrame
    version: int | None = None
    rank: int | None = None


def vector_rank(vectors: DataFrame) -> int:
    """The most common vector length (the smaller on a tie); 0 when there are no vectors."""
    row = (vectors.groupBy(F.size("features").alias("len")).agg(F.count(F.lit(1)).alias("c"))
           .orderBy(F.desc("c"), F.asc("len")).first())
    return 0 if row is None else int(row["len"])


def current_aliases(aliases: DataFrame) -> DataFrame:
    """Where each (model, alias) points now: the version and seq of its highest-seq row.

    Alias names are compared exactly, case included.
    """
    return aliases.groupBy("model", "alias").agg(
        F.max_by("version", "seq").alias("version"),
        F.max("seq").alias("seq"),
    )


def resolve_alias(aliases: DataFrame, model: str = MODEL_NAME, alias: str = PRODUCTION) -> int | None:
    """The version an alias names now, or None. Reads one row of a small registry log."""
    row = (current_aliases(aliases.where((F.col("model") == model) & (F.col("alias") == alias)))
           .select("version").first())
    return None if row is None else row["version"]


def side_vectors(factors: DataFrame, model: str, version: int | None, side: str,
                 id_name: str) -> DataFrame:
    """Vectors of one side of a version, one row per id (identical copies collapse)."""
    if version is None:
        return factors.sparkSession.createDataFrame([], f"{id_name} bigint, features array<float>")
    rows = factors.where((F.col("model") == model) & (F.col("version") == version)
                         & (F.col("side") == side))
    return rows.select(F.col("id").alias(id_name), "features").dropDuplicates([id_name])


def load_factors(factors: DataFrame, model: str, version: int | None, written: bool = False) -> Factors:
    """Both sides of (model, version); the filters reach the Parquet scan.

    The rank is measured once on the item side (one small aggregate).
    ``written`` stores the de-duplicated vectors once in the checkpoint
    folder: jobs that join many pairs use it so that AQE can split a hot
    movie's or user's partition against a stored table.
    """
    users = side_vectors(factors, model, version, "user", "user_id")
    items = side_vectors(factors, model, version, "item", "movie_id")
    if written and version is not None:
        users, items = materialise(users, "user-vectors"), materialise(items, "item-vectors")
    return Factors(users=users, items=items, version=version, rank=vector_rank(items) or None)


def production_factors(factors: DataFrame, aliases: DataFrame, model: str = MODEL_NAME,
                       alias: str = PRODUCTION, written: bool = False) -> Factors:
    return load_factors(factors, model, resolve_alias(aliases, model, alias), written)


def score_pairs(pairs: DataFrame, model: Factors, keep_cold: bool = False,
                user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Add ``prediction`` = dot(user vector, item vector) to each pair, unclipped.

    ``keep_cold=False`` drops pairs whose user or item has no vector, like
    a cold-start "drop" strategy; ``keep_cold=True`` keeps them with a null
    prediction so responses stay aligned with their requests. NaN elements give
    a NaN prediction; callers decide whether to drop it.
    """
    how = "left" if keep_cold else "inner"
    users = model.users.select(F.col("user_id").alias(user), F.col("features").alias("_u"))
    items = model.items.select(F.col("movie_id").alias(item), F.col("features").alias("_i"))
    joined = pairs.join(users, user, how).join(items, item, how)
    cols = [c for c in pairs.columns]
    return joined.select(*cols, dot("_u", "_i", model.rank).alias("prediction"))


def conform_pairs(pairs: DataFrame, user: str = "user_id", item: str = "movie_id",
                  rating: str = "rating") -> DataFrame:
    """The model's input: ``user_id``, ``movie_id`` as bigint and ``rating`` as double.

    A missing rating column becomes the placeholder 0.0; scoring never reads it.
    """
    r = F.col(rating).cast("double") if rating in pairs.columns else F.lit(0.0)
    return pairs.select(F.col(user).cast("bigint").alias("user_id"),
                        F.col(item).cast("bigint").alias("movie_id"), r.alias("rating"))


def drop_unscored(scores: DataFrame, col: str = "prediction") -> DataFrame:
    """Remove null and NaN predictions."""
    p = F.col(col)
    return scores.where(p.isNotNull() & ~F.isnan(p))


def rmse(scored: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``n_scored`` and ``rmse`` over rows whose rating and prediction are usable.

    ``rmse`` is null when nothing was scored.
    """
    ok = is_usable_rating(rating) & F.col(prediction).isNotNull() & ~F.isnan(prediction)
    err = F.when(ok, F.pow(F.col(rating) - F.col(prediction).cast("double"), 2))
    return scored.agg(F.count(err).alias("n_scored"), F.sqrt(F.avg(err)).alias("rmse"))


def constant_rmse(train: DataFrame, test: DataFrame, rating: str = "rating") -> DataFrame:
    """Error of predicting the training mean for every test rating.

    One row: ``train_mean``, ``n_test`` and ``rmse`` (null when there are no
    test rows). The mean is a scalar subquery, so the plan stays lazy.
    """
    mean = train.select(F.avg(rating)).scalar()
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col(rating) - mean, 2))).alias("rmse"),
    ).select(mean.alias("train_mean"), "n_test", "rmse")


def literal_pairs(spark: SparkSession, pairs: list[tuple[int, int]]) -> DataFrame:
    """A small DataFrame of fixed (user_id, movie_id) check pairs."""
    return spark.createDataFrame(pairs, "user_id bigint, movie_id bigint")
