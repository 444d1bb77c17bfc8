"""Meet a set of query vectors with all vectors, block by block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and its length ``dims``, of rows that can take part.

    Rows without an id, without a vector, or with an empty one or one that
    holds a null, NaN or infinite component are left out.
    """
    vector = F.col(f"`{vector}`").cast("array<double>")
    return (
        rows.select(F.col(f"`{id_column}`").cast("long").alias("vec_id"), vector.alias("vector"))
        .filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall(
            "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .withColumn("dims", F.size("vector")))


def one_per_id(queries: DataFrame) -> DataFrame:
    """Of query rows that share an id, the smallest vector in element order."""
    return queries.groupBy("vec_id").agg(F.min("vector").alias("vector")) \
        .withColumn("dims", F.size("vector"))


def block_of(column: str, blocks: Column | int) -> Column:
    """A block number below ``blocks``, hashed from a column."""
    blocks = F.lit(blocks) if isinstance(blocks, int) else blocks
    return F.pmod(F.xxhash64(column), blocks).cast("int")


def best_per_query(found: DataFrame, k: int, nearest_first: bool) -> DataFrame:
    """The ``k`` best rows of each query over all blocks, ranked, ties to the smaller id."""
    score = F.col("score").asc() if nearest_first else F.col("score").desc()
    order = Window.partitionBy("query_id").orderBy(score, "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def matrix(table: pa.Table, column: str, dims: int) -> np.ndarray:
    """An Arrow list column of equal lengths as a two-dimensional array."""
    values = table[column].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def top_positions(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores, in order, ties to the smaller id."""
    if len(scores) > k:
        limit = np.partition(scores, k - 1)[k - 1]
        kept = np.flatnonzero(scores <= limit)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort([ids[kept], scores[kept]])][:k]
