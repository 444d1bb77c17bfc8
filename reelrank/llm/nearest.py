"""Approximate nearest neighbours: inverted lists with an adaptive dimension scan.

Rows are dealt to the list of their nearest centroid; a query looks only into
the lists nearest to it. There, vectors lie rotated at random and in blocks of
columns. After each block the distance so far, scaled up to all dimensions, is
tested against the query's k-th best distance: rows that are very likely
farther are abandoned, so most rows cost a few dimensions only. Rows that are
left are measured exactly on the original vectors.

Centroids, the rotation and the number of lists to look into come from a
bounded sample; every row is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.rows import share, shared_value
from reelrank.llm.tiles import best_per_query, block_of, matrix, one_per_id, top_positions
from reelrank.sources.tables import materialise

SAMPLE_ROWS = 16_384
# A smaller table is sampled in this part, so that its answers too come from the lists.
SAMPLED_PART, LEAST_SAMPLE = 8, 256
# Sampled rows that a centroid needs; with the sample, they bound the number of lists.
ROWS_PER_CENTROID = 4
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
COLUMNS_AT_A_TIME = 16
# A row is abandoned when its scaled partial distance is this many deviations too large.
CONFIDENCE = 2.1


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.square(left).sum(1)[:, None] - 2 * left @ right.T + np.square(right).sum(1)


@dataclass
class Index:
    """What is fitted on the sample; its size is bounded by ``SAMPLE_ROWS``."""

    ids: np.ndarray
    sample: np.ndarray
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    def lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each vector, nearest first."""
        parts = [_squared(vectors[i:i + 1024], self.centroids) for i in range(0, max(len(vectors), 1), 1024)]
        return np.concatenate([np.argmin(p, axis=1)[:, None] if count == 1
                               else np.argsort(p, axis=1, kind="stable")[:, :count] for p in parts])


def fit_index(ids: np.ndarray, sample: np.ndarray, lists: int, k: int, recall: float,
              seed: int = 5) -> Index:
    """K-means centroids, and as many probes as find the share ``recall`` of sample neighbours."""
    random = np.random.default_rng(seed)
    centroids = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
    for _ in range(8):
        nearest = Index(ids, sample, centroids, rotation, 1).lists(sample, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    index = Index(ids, sample, centroids, rotation, len(centroids))

    tested = random.choice(len(sample), min(256, len(sample)), replace=False)
    own = index.lists(sample, 1)[:, 0]
    order = np.argsort(index.lists(sample[tested], len(centroids)), axis=1)
    near = np.argsort(_squared(sample[tested], sample), axis=1)[:, 1:k + 1]
    needed = np.take_along_axis(order, own[near], axis=1)
    if needed.size:
        index.probes = int(np.quantile(needed, recall)) + 1
    return index


def scan_list(rotated: np.ndarray, norms: np.ndarray, query: np.ndarray,
              limit: float) -> np.ndarray:
    """Positions of the rows that are not abandoned; ``rotated`` has a row for each dimension.

    ``norms`` are the lengths of the rows. Rotating rounds each vector in
    proportion to its length, so equal vectors may lie a little apart.
    """
    dims = len(rotated)
    rounding = dims ** 2 * np.finfo(np.float64).eps * (norms + np.sqrt(np.square(query).sum()))
    rows, partial = np.arange(rotated.shape[1]), np.zeros(rotated.shape[1])
    for start in range(0, dims, COLUMNS_AT_A_TIME):
        seen = min(start + COLUMNS_AT_A_TIME, dims)
        block = rotated[start:seen]
        block = block[:, rows] if start else block
        partial = partial + np.square(block - query[start:seen, None]).sum(axis=0)
        slack = 1 + CONFIDENCE / np.sqrt(seen) if seen < dims else 1 + 1e-9
        kept = partial * (dims / seen) <= (limit * slack + rounding) ** 2
        rows, partial, rounding = rows[kept], partial[kept], rounding[kept]
    return rows


def _search_one_length(vectors: DataFrame, queries: DataFrame, dims: int, k: int,
                       recall: float, sample_rows: int) -> DataFrame:
    spark = vectors.sparkSession
    rows = vectors.count()
    sample_rows = min(sample_rows, max(rows // SAMPLED_PART, LEAST_SAMPLE))
    # About twice the rows needed pass the filter, so that little is sorted and sent.
    draw, most = F.xxhash64("vec_id", F.lit(17)), min(2 * sample_rows / max(rows, 1), 1.0)
    sample = vectors.filter(draw <= int(-2 ** 63 + most * (2 ** 64 - 2048))) \
        .orderBy(draw, "vec_id").limit(sample_rows).select("vec_id", "vector").toArrow()
    lists = min(int(rows ** 0.5) + 1, max(sample_rows // ROWS_PER_CENTROID, 1))
    index = share(spark, fit_index(
        sample["vec_id"].to_numpy(), matrix(sample, "vector", dims), lists, k, recall))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(pa.Table.from_batches([batch]), "vector", dims)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"],
                 pa.array(shared_value(index).lists(values, 1)[:, 0].astype(np.int32))],
                names=["vec_id", "vector", "list"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A query's lists, and its best sample rows, whose distance limits the scans."""
        fitted = shared_value(index)
        for batch in batches:
            values = matrix(pa.Table.from_batches([batch]), "vector", dims)
            limits, near, scores = [], [], []
            for query_id, query in zip(batch["vec_id"].to_numpy(), values):
                others = fitted.ids != query_id
                found, ids = distances(fitted.sample[others], query), fitted.ids[others]
                best = top_positions(found, ids, k)
                limits.append(found[best[-1]] if len(best) == k else np.inf)
                near.append(ids[best])
                scores.append(found[best])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(limits, pa.float64()),
                 pa.array(near, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64())),
                 pa.array(list(fitted.lists(values, fitted.probes).astype(np.int32)),
                          pa.list_(pa.int32()))],
                names=["vec_id", "vector", "limit", "near", "scores", "lists"])

    listed = vectors.select("vec_id", "vector").mapInArrow(
        assign, "vec_id long, vector array<double>, list int")
    probing = queries.select("vec_id", "vector").mapInArrow(
        probe, "vec_id long, vector array<double>, limit double, near array<long>, "
               "scores array<double>, lists array<int>")
    # One row for each list that queries look into (at most a quarter of the sample's rows):
    # large lists are split into parts, and copied once for every QUERY_ROWS of their queries.
    asked = probing.select("vec_id", "vector", "limit", F.explode("lists").alias("list"))
    sizes = materialise(
        listed.groupBy("list").agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).cast("int").alias("parts"))
        .join(asked.groupBy("list").agg((F.floor(F.count("*") / QUERY_ROWS) + 1).cast("int").alias("batches")),
              "list"), "nearest-lists")
    left = listed.join(F.broadcast(sizes), "list") \
        .withColumn("part", block_of("vec_id", F.col("parts"))) \
        .withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)))
    right = asked.join(F.broadcast(sizes.toDF("list", "n_parts", "n_batches")), "list") \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))) \
        .withColumn("batch", block_of("vec_id", F.col("n_batches")))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(rows) and len(queries):
            ids, values = rows["vec_id"].to_numpy(), matrix(rows, "vector", dims)
            rotation = shared_value(index).rotation
            rotated = np.ascontiguousarray((values @ rotation).T)
            norms = np.sqrt(np.square(values).sum(axis=1))
            wanted = matrix(queries, "vector", dims)
            turned = wanted @ rotation
            for i, (query_id, limit) in enumerate(zip(queries["vec_id"].to_numpy(),
                                                      queries["limit"].to_numpy())):
                kept = scan_list(rotated, norms, turned[i], limit)
                kept = kept[ids[kept] != query_id]
                scores = distances(values[kept], wanted[i])
                best = top_positions(scores, ids[kept], k)
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[kept][best])
                found["score"].append(scores[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate(part) if part else np.empty(0, kinds[name])
                         for name, part in found.items()})

    keys = ["list", "part", "batch"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)) \
        .applyInArrow(search, "query_id long, vec_id long, score double")
    sampled = probing.select(F.col("vec_id").alias("query_id"),
                             F.explode(F.arrays_zip("near", "scores")).alias("hit")) \
        .select("query_id", F.col("hit.near").alias("vec_id"), F.col("hit.scores").alias("score"))
    return found.withColumn("fills", F.lit(False)).union(sampled.withColumn("fills", F.lit(True)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       recall: float = 0.985, sample_rows: int | None = None) -> DataFrame:
    """Each query's ``k`` nearest rows found: query_id, rank, vec_id, score (Euclidean distance).

    Both inputs have ``vec_id``, ``vector`` (doubles) and its length ``dims``.
    Each length has an index of its own. A row is no candidate of a query with
    its own id. Ties go to the smaller id; rows that repeat an id count once,
    by the nearest. A query gets ``k`` rows, or all candidates if there are
    fewer: where the lists looked into hold too few, rows of the sample fill up.
    ``recall`` is the share of neighbours aimed at. Empty tables give no rows.
    """
    queries = one_per_id(queries)
    lengths = [row.dims for row in queries.select("dims").distinct().collect()]
    found = [_search_one_length(vectors.filter(F.col("dims") == n),
                                queries.filter(F.col("dims") == n), n, k, recall, sample_rows or SAMPLE_ROWS)
             for n in sorted(lengths)]
    if not found:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("query_id").orderBy("fills", "score", "vec_id")
    chosen = every.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"), F.min("fills").alias("fills")) \
        .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
    return best_per_query(chosen, k, nearest_first=True)
