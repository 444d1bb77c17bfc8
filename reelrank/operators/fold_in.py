"""Vectors for users a trained model does not know, from their own ratings.

The movies' vectors stay as they are. A new user's vector is the solution of a
small non-negative least-squares problem, the same one that ALS solves for each
user while training. Its matrix and right-hand side are sums over the user's
ratings, so Spark adds them up before the shuffle and even a user with a third of
all ratings costs one row per task; only rank x rank numbers per user reach the
solver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_usable_rating
from reelrank.functions.vectors import has_non_finite
from reelrank.operators.scoring import Factors
from reelrank.sources.tables import materialise

REG = 0.1
# Solving ends when a sweep moves no element by more than this share of the largest.
TOLERANCE = 1e-9


def solve_non_negative(gram: np.ndarray, moment: np.ndarray) -> np.ndarray:
    """For each k, the x >= 0 that minimises x'G_k x / 2 - m_k'x, by coordinate descent.

    ``gram`` (n, r, r) must be positive definite, which regularisation ensures.
    """
    x = np.zeros_like(moment)
    moving = np.arange(len(x))
    while len(moving):
        g, m, now = gram[moving], moment[moving], x[moving]
        before = now.copy()
        for i in range(now.shape[1]):
            rest = np.einsum("kj,kj->k", g[:, i], now) - g[:, i, i] * now[:, i]
            now[:, i] = np.maximum(0.0, (m[:, i] - rest) / g[:, i, i])
        x[moving] = now
        change = np.abs(now - before).max(axis=1)
        # A comparison with NaN is false, so odd input ends the loop too.
        moving = moving[change > TOLERANCE * np.abs(now).max(axis=1)]
    return x


def fold_in_users(ratings: DataFrame, model: Factors, reg: float = REG) -> DataFrame:
    """``user_id, n_ratings, features`` for every user with a usable rating and no vector.

    A usable rating is neither null nor NaN, and its movie has a finite vector of
    the model's rank. Repeated rows each count.
    """
    rank = model.rank
    if not rank:
        return ratings.sparkSession.createDataFrame(
            [], "user_id bigint, n_ratings bigint, features array<float>")
    items = materialise(model.items.where((F.size("features") == rank) & ~has_non_finite("features")),
                        "finite-items")
    rated = (ratings.where(is_usable_rating("rating")).select("user_id", "movie_id", "rating")
             .join(model.users.select("user_id"), "user_id", "left_anti").join(items, "movie_id"))
    v = [F.col("features")[i].cast("double") for i in range(rank)]
    cells = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        *[F.sum(v[i] * v[j]).alias(f"g{i}_{j}") for i, j in cells],
        *[F.sum(v[i] * F.col("rating")).alias(f"m{i}") for i in range(rank)])

    @F.pandas_udf("array<float>")
    def solve(n: pd.Series, upper: pd.Series, moment: pd.Series) -> pd.Series:
        rows, columns = np.triu_indices(rank)
        gram = np.zeros((len(n), rank, rank))
        gram[:, rows, columns] = gram[:, columns, rows] = np.stack(upper)
        gram[:, range(rank), range(rank)] += reg * n.to_numpy()[:, None]
        return pd.Series(list(solve_non_negative(gram, np.stack(moment)).astype(np.float32)))

    return sums.select("user_id", "n_ratings", solve(
        "n_ratings", F.array(*[f"g{i}_{j}" for i, j in cells]),
        F.array(*[f"m{i}" for i in range(rank)])).alias("features"))
