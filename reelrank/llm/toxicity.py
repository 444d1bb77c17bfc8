"""Toxicity by compression distance.

A text that is like a dictionary compresses well with it. Two zstandard
dictionaries are made from labelled texts, one with words typical of toxic
texts and one with as many ordinary ones; the everyday words in front are the
same in both, so that only what differs between the classes changes a length.
Windows are single words, so a few slurs in a long text still show. How much
shorter the toxic dictionary makes a window says how telling it is; what each
difference is worth and where the limit lies is calibrated on labelled texts
that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.rows import append_columns, share, shared_value
from reelrank.sources.tables import materialise

# Labelled documents used, at most (chosen by a hash of their id).
LABELLED_ROWS = 100_000
EVERYDAY_WORDS = 40_000
TELLING_WORDS = 4_000
# A telling word is in this many toxic documents, and so many times likelier there.
LEAST_DOCUMENTS = 3
LEAST_RATIO = 20
WINDOW_BYTES = 64
# zstd leaves very short inputs alone; with a few copies in a row the first one counts.
COPIES = 4
MOST_DIFFERENCE = 12
REMEMBERED_WINDOWS = 500_000


def windows(text: str) -> list[bytes]:
    """The words of a text in lower case; very long ones in pieces."""
    words = text.lower().encode().split()
    if max(map(len, words), default=0) > WINDOW_BYTES:
        words = [w[i:i + WINDOW_BYTES] for w in words for i in range(0, len(w), WINDOW_BYTES)]
    return words


@dataclass
class Detector:
    """Dictionaries, the worth of each length difference, and the calibration."""

    toxic: bytes
    ordinary: bytes
    worth: np.ndarray | None = None
    curve: np.ndarray | None = None

    def measure(self) -> "_Differences":
        return _Differences(self.toxic, self.ordinary)

    def inputs(self, counts: np.ndarray) -> np.ndarray:
        """What the calibration sees of texts, from how many windows have each difference.

        Evidence is divided by the square root of the text's length, as chance
        matches add up with it.
        """
        root = np.sqrt(np.maximum(counts.sum(axis=1), 1))
        return np.stack([counts @ self.worth / root, root / 10, np.ones(len(counts))], axis=1)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Toxicity from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.inputs(counts) @ self.curve, -50, 50)))


class _Differences(dict):
    """Remembered length differences of windows, from 0 to twice ``MOST_DIFFERENCE``."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.compressors = [zstandard.ZstdCompressor(
            level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for content in (toxic, ordinary)]

    def __missing__(self, window: bytes) -> int:
        if len(self) >= REMEMBERED_WINDOWS:
            self.clear()
        copies = b" %b " % window * COPIES
        toxic, ordinary = (len(c.compress(copies)) for c in self.compressors)
        value = min(max(ordinary - toxic + MOST_DIFFERENCE, 0), 2 * MOST_DIFFERENCE)
        self[window] = value
        return value

    def counts(self, text: str) -> np.ndarray:
        """How many windows of a text have each difference."""
        found = np.fromiter(map(self.__getitem__, windows(text)), np.int64)
        return np.bincount(found, minlength=2 * MOST_DIFFERENCE + 1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many ordinary texts each word is."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch[0], batch[1].to_pylist()):
            counts[1 - toxic].update(set(windows(text.as_py() or "")))
        words = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64())
                                             for c in counts)],
            names=["word", "toxic", "ordinary"])


def _joined(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def make_dictionaries(labelled: DataFrame) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary from ``text`` and ``toxic`` (0 or 1).

    Words are counted on the cluster; only the chosen ones come to the driver.
    """
    sizes = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    words = materialise(labelled.select("text", "toxic").mapInArrow(
        _word_counts, "word binary, toxic long, ordinary long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
        "toxicity-words")
    ratio = (F.col("toxic") / max(sizes.get(1, 0), 1)) \
        / ((F.col("ordinary") + 0.5) / max(sizes.get(0, 0), 1))

    def top(rows: DataFrame, count: str, limit: int) -> list[bytes]:
        return [bytes(r.word) for r in rows.orderBy(F.desc(count), "word").limit(limit)
                .select("word").collect()]

    telling = top(words.filter((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO)),
                  "toxic", TELLING_WORDS)[::-1]
    usual = top(words.filter((F.col("ordinary") > 0) & (ratio < LEAST_RATIO)), "ordinary",
                EVERYDAY_WORDS + len(telling))
    everyday, others = _joined(usual[:EVERYDAY_WORDS][::-1]), _joined(usual[EVERYDAY_WORDS:])
    tail = _joined(telling)
    # Both have the same length, so everyday words lie equally far back.
    return everyday + tail, everyday + others[:len(tail)].rjust(len(tail))


def calibrate(detector: Detector, counts: np.ndarray, toxic: np.ndarray) -> Detector:
    """Set the worth of each difference and a logistic curve through the labelled texts."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    per_class = [shares[toxic == label].sum(axis=0) + 1e-3 for label in (1, 0)]
    detector.worth = np.log(per_class[0] / per_class[0].sum() / (per_class[1] / per_class[1].sum()))
    detector.worth[:MOST_DIFFERENCE + 1] = 0  # windows that are no more like toxic text
    inputs = detector.inputs(counts)
    weights, ridge = np.zeros(3), 1e-3 * np.eye(3)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        gradient = inputs.T @ (toxic - p) - ridge @ weights
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + ridge
        weights += np.clip(np.linalg.solve(curvature, gradient), -20, 20)
    detector.curve = weights
    return detector


def fit_detector(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                 text: str = "text", label: str = "toxic") -> Detector:
    """Fit on labelled documents: two thirds make the dictionaries, one third calibrates.

    ``labels`` has an id and a label, 1 or 0; other labels are left out. With
    only one class or none, every text gets the share of toxic labels as score.
    """
    chosen = labels.select(F.col(f"`{id_column}`").alias("_id"),
                           F.col(f"`{label}`").cast("int").alias("toxic")) \
        .filter("_id is not null and toxic in (0, 1)").groupBy("_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_ROWS)
    labelled = materialise(
        docs.select(F.col(f"`{id_column}`").alias("_id"), F.col(f"`{text}`").alias("text"))
        .join(F.broadcast(chosen), "_id")
        .select("text", "toxic", (F.pmod(F.xxhash64("_id", F.lit(3)), F.lit(3)) == 0)
                .alias("calibrates")), "toxicity-labelled")
    detector = Detector(*make_dictionaries(labelled.filter("not calibrates")))

    def measure(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        differences = detector.measure()
        for batch in batches:
            yield [pa.array([differences.counts(t.as_py() or "") for t in batch],
                            pa.list_(pa.int64()))]

    measured = append_columns(
        labelled.filter("calibrates").select("text", "toxic"), "text",
        [T.StructField("counts", T.ArrayType(T.LongType()))], measure) \
        .select("toxic", "counts").toArrow()
    toxic = measured["toxic"].to_numpy().astype(float)
    if len(set(toxic)) < 2:
        share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-9, 1 - 1e-9))
        detector.worth = np.zeros(2 * MOST_DIFFERENCE + 1)
        detector.curve = np.array([0, 0, np.log(share / (1 - share))])
        return detector
    counts = measured["counts"].combine_chunks().flatten().to_numpy().reshape(len(toxic), -1)
    return calibrate(detector, counts, toxic)


def add_toxicity(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Add ``toxicity``: how likely each whole text is toxic, from 0 to 1.

    Null and empty texts score like texts without any telling word. Other
    columns pass through (one named ``toxicity`` is replaced).
    """
    # At most EVERYDAY_WORDS + 2 * TELLING_WORDS words of 64 bytes.
    shared = share(docs.sparkSession, detector)

    def score(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        fitted = shared_value(shared)
        differences = fitted.measure()
        for batch in batches:
            counts = np.array([differences.counts(t.as_py() or "") for t in batch]) \
                .reshape(len(batch), 2 * MOST_DIFFERENCE + 1)
            yield [pa.array(fitted.score(counts), pa.float64())]

    return append_columns(docs, text, [T.StructField("toxicity", T.DoubleType())], score)
