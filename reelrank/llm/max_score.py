"""Exact top-k inner-product search with MaxScore.

Integer vectors are searched as an inverted index: a term is a dimension with
a sign, and its postings are the rows with a value of that sign there. A
query's matching terms add to a score, its opposite terms take away. In each
shard the query's terms are ordered by the most they can add. Terms that
together cannot lift a row to the k-th best score so far are non-essential:
only the postings of the others are traversed. The rows found there are then
probed in the non-essential terms, strongest first, and dropped as soon as
what is left cannot make them competitive. The shards' best rows are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tiles import best_per_query, block_of, matrix, one_per_id, top_positions

SHARD_ROWS = 16_384
# Numbers in the query vectors that meet a shard together (32 MB of them).
QUERY_VALUES = 2 ** 22


class Shard:
    """Postings of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.most = self.columns.max(axis=1)
        self.least = self.columns.min(axis=1)
        # The row with the largest values in each signed term, to start a threshold from.
        self.strong = np.argsort(self.columns, axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the k best rows but the query's own, best first."""
        bound = np.maximum(np.maximum(query * self.most, query * self.least), 0)
        terms = np.argsort(-bound, kind="stable")
        terms = terms[query[terms] != 0]
        left = np.concatenate([np.cumsum(bound[terms][::-1])[::-1], [0]])

        # Any k rows give a threshold that the true k-th best score reaches or beats.
        first = terms[:8]
        seeds = np.unique(np.concatenate(
            [self.strong[d, -2 * k:] if query[d] > 0 else self.strong[d, :2 * k] for d in first]
            or [np.arange(min(2 * k, len(self.ids)))]))
        seeds = seeds[self.ids[seeds] != query_id]
        scores = query @ self.columns[:, seeds]
        threshold = np.partition(scores, len(scores) - k)[len(scores) - k] \
            if len(scores) >= k else None

        # Essential terms: without them no row reaches the threshold.
        essential = len(terms) if threshold is None else int(np.searchsorted(-left, -threshold,
                                                                             side="right"))
        if threshold is None or left[-1] >= threshold:
            rows = np.arange(len(self.ids))  # rows in no posting may compete as well
        else:
            posted = np.zeros(len(self.ids), bool)
            for d in terms[:essential]:
                posted |= self.columns[d] > 0 if query[d] > 0 else self.columns[d] < 0
                if posted.all():
                    break
            rows = np.flatnonzero(posted)
        rows = rows[self.ids[rows] != query_id]

        partial = np.zeros(len(rows), np.int64)
        for start in range(0, len(terms), 8):
            part = terms[start:start + 8]
            partial += query[part] @ self.columns[part][:, rows] if len(rows) < len(self.ids) // 2 \
                else (query[part] @ self.columns[part])[rows]
            if threshold is not None:
                competitive = partial + left[min(start + 8, len(terms))] >= threshold
                rows, partial = rows[competitive], partial[competitive]
        best = top_positions(-partial, self.ids[rows], k)
        return rows[best], partial[best]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` rows of highest inner product: query_id, rank, vec_id, score.

    Both inputs have ``vec_id``, an integer array ``vector`` and its length
    ``dims``. A row is no candidate of a query with its own id or of another
    length. Ties go to the smaller id. Rows that repeat an id are ranked each;
    of queries that do, one is used. A query without candidates has no rows, and
    empty tables give none.
    """
    queries = one_per_id(queries)
    shards = vectors.count() // SHARD_ROWS + 1
    groups = (queries.agg(F.sum("dims")).first()[0] or 0) // QUERY_VALUES + 1
    # Every shard meets every group of queries once, so vectors are copied once for each group.
    left = vectors.withColumn("shard", block_of("vec_id", shards)) \
        .withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = queries.withColumn("batch", block_of("vec_id", groups)) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            dims = vectors["dims"][0].as_py()
            shard = Shard(vectors["vec_id"].to_numpy(), matrix(vectors, "vector", dims))
            for query_id, query in zip(queries["vec_id"].to_numpy(),
                                       matrix(queries, "vector", dims)):
                best, scores = shard.search(query_id, query, k)
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(shard.ids[best])
                found["score"].append(scores)
        return pa.table({name: np.concatenate(parts) if parts else np.empty(0, np.int64)
                         for name, parts in found.items()})

    keys = ["dims", "shard", "batch"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)) \
        .applyInArrow(search, "query_id long, vec_id long, score long")
    return best_per_query(found, k, nearest_first=False)
