"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs say how likely a text
is among the target texts and in the raw corpus. The ratio is the text's
importance weight, and documents are drawn by it without replacement: Gumbel
noise is added to the logarithm and the highest keys win. The noise is hashed
from the document, so a rerun draws the same documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.rows import append_columns
from reelrank.sources.tables import materialise

BUCKETS = 10_000
# Labelled target documents that the target model is fitted on, at most.
TARGET_ROWS = 100_000
# A text's weight is that of a passage with this many features, however long the text is.
PASSAGE = 100
WORDS = re.compile(r"\w+|[^\w\s]+")


class _Hashes(dict):
    """Hashes of words seen so far; forgets them all when there are a million."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh32_intdigest(word.encode())
        return value


def features(text: str, hashes: dict[str, int]) -> np.ndarray:
    """Buckets of a text's words, punctuation runs and pairs of neighbours."""
    words = np.fromiter(map(hashes.__getitem__, WORDS.findall(text.lower())), np.uint64)
    pairs = words[:-1] * np.uint64(2654435761) + words[1:]
    return (np.concatenate([words, pairs ^ (pairs >> np.uint64(29))]) % np.uint64(BUCKETS)) \
        .astype(np.int64)


def log_ratios(docs: DataFrame, target: DataFrame, id_column: str, text: str) -> np.ndarray:
    """Per bucket, the log of its probability in target texts over that in all texts."""
    chosen = F.broadcast(target.select(F.col(f"`{id_column}`").alias("_id")).distinct()
                         .orderBy(F.xxhash64("_id")).limit(TARGET_ROWS).withColumn("_chosen", F.lit(1)))
    marked = docs.select(F.col(f"`{id_column}`").alias("_id"), F.col(f"`{text}`").alias("_text")) \
        .join(chosen, "_id", "left").select("_text", F.col("_chosen").isNotNull().alias("_chosen"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, hashes = np.zeros((2, BUCKETS), np.int64), _Hashes()
        for batch in batches:
            for value, chosen in zip(batch[0], batch[1].to_pylist()):
                found = np.bincount(features(value.as_py() or "", hashes), minlength=BUCKETS)
                counts[0] += found
                if chosen:
                    counts[1] += found
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS)), *map(pa.array, counts)], names=["bucket", "raw", "target"])

    summed = marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket") \
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    counts = np.ones((2, BUCKETS))
    counts[:, summed["bucket"]] += summed[["raw", "target"]].to_numpy().T
    raw, wanted = counts / counts.sum(axis=1, keepdims=True)
    return np.log(wanted / raw)


def highest(rows: DataFrame, key: str, ties: str, k: int) -> DataFrame:
    """The ``k`` rows of highest ``key``, however many, without a global sort.

    A histogram finds the bin in which the k-th row lies; that bin is divided
    again until it is small, and only its rows are sorted.
    """
    taken, inside = [], rows
    while k > 0:
        low, high, n = inside.agg(F.min(key), F.max(key), F.count("*")).first()
        if n <= k:
            return _union(taken + [inside], rows)
        if n <= 50_000 or low == high:
            return _union(taken + [inside.orderBy(F.desc(key), ties).limit(k)], rows)
        place = F.floor((F.col(key) - low) / (high - low) * 1000)
        above = 0
        for row in sorted(inside.groupBy(place.alias("place")).count().collect(), reverse=True):
            if above + row["count"] > k:
                break
            above += row["count"]
        taken.append(inside.filter(place > row["place"]))
        inside, k = inside.filter(place == row["place"]), k - above
    return _union(taken, rows)


def _union(parts: list[DataFrame], rows: DataFrame) -> DataFrame:
    result = rows.limit(0) if not parts else parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def resample(docs: DataFrame, target: DataFrame, share: float = 0.8, id_column: str = "doc_id",
             text: str = "text", seed: int = 11) -> DataFrame:
    """Draw ``share`` of the documents by importance: ``doc_id, log_weight, key``.

    ``target`` lists ids of documents that are as wanted (at most
    ``TARGET_ROWS`` of them shape the model). Null and empty texts have weight
    1. Every row can be drawn once; rows that repeat an id and a text have the
    same key. An empty table gives an empty result.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, target, id_column, text))

    def weigh(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        hashes = _Hashes()
        for batch in batches:
            found = (features(t.as_py() or "", hashes) for t in batch)
            yield [pa.array([PASSAGE * float(ratios.value[f].mean()) if len(f) else 0.0
                             for f in found], pa.float64())]

    named = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text}`").alias("text"),
                        F.xxhash64(f"`{id_column}`", F.xxhash64(f"`{text}`"), F.lit(seed)).alias("noise"))
    uniform = (F.shiftrightunsigned("noise", 11) + 0.5) / F.lit(float(2 ** 53))
    keys = materialise(
        append_columns(named, "text", [T.StructField("log_weight", T.DoubleType())], weigh)
        .select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("key")),
        "resampling-keys")
    return highest(keys, "key", "doc_id", math.ceil(share * keys.count()))
