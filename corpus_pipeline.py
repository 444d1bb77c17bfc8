"""From raw documents to token ids: filter, de-duplicate, mix and encode a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one
works on. ``run`` writes the result of every stage to the checkpoint folder.
Texts are taken whole, however long. Columns beyond those named here come
through all stages but the last, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import byte_bpe, mixing, repeats, simhash, toxicity
from reelrank.llm.jobs import rank_file
from reelrank.llm.rows import unused_name
from reelrank.sources.tables import load, materialise


def _without_added(docs: DataFrame, added: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``change`` leaves of the documents, without the column that it adds.

    A column of the documents that has the same name comes through untouched.
    """
    own = unused_name(docs, f"_{added}")
    return change(docs.withColumnRenamed(added, own)).drop(added).withColumnRenamed(own, added) \
        .select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    Repeated rows are treated alike. All documents stay where the labels do not
    tell toxic texts from others, as when they are of one kind only.
    """
    detector = toxicity.fit_detector(docs, load(spark, data_dir, "labels"))
    if not detector.worth.any():
        return docs
    return _without_added(docs, "toxicity", lambda rows: toxicity.add_toxicity(rows, detector)
                          .filter("toxicity < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Null, empty and blank texts are alike, so one of them stays. Of repeated
    rows one stays; rows without an id yield to those with one.
    """
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3) \
        .select(*[F.col(f"`{c}`") for c in docs.columns])


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that other texts repeat, and count the characters left.

    Every document stays, if with an empty text; a null text stays null and has
    a null count.
    """
    return _without_added(docs, "spans", repeats.cut_repeats) \
        .withColumn("n_chars", F.length("text").cast("long")) \
        .select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents until sources have their target weights, in random order.

    Documents without a source are a source of their own.
    """
    return _without_added(docs, "copy", mixing.mix_sources)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, packed as unsigned 32-bit integers (null and empty texts: none)."""
    tokens = byte_bpe.encode(docs, byte_bpe.share_codec(spark, rank_file()))
    return tokens.select("doc_id", "source", "lang",
                         (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mixing", mix_sources),
    ("byte BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
