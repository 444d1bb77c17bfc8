"""The operations of this package applied to their tables.

Every job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
whole and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (alignment, byte_bpe, chat, credentials, licenses, max_score, mixing,
                          nearest, repeats, resampling, simhash, toxicity)
from reelrank.llm.tiles import usable_vectors
from reelrank.sources.tables import load

CERTAIN_KINDS = [kind for kind, *_ in credentials.CERTAIN]
RANK_FILE = "byte_bpe_50k.tiktoken"
INLINE_TAGS = (r"(?i)</?(?:a|abbr|acronym|b|bdi|bdo|big|cite|code|data|del|dfn|em|font|i|img|ins|kbd|mark"
               r"|q|s|samp|small|span|strong|sub|sup|time|tt|u|var|wbr)(?:\s[^>]*)?/?>")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> str:
    """The default vocabulary of encoding jobs."""
    return tokenizer_file(RANK_FILE)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests of both."""
    codec = byte_bpe.share_codec(spark, rank_file())
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    tokens = byte_bpe.encode(docs, codec).select("doc_id", "ids")
    return byte_bpe.decode(tokens, codec).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in a global random order."""
    return mixing.mix_sources(load(spark, data_dir, "documents"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings of highest integer inner product for every 50th embedding."""
    vectors = usable_vectors(load(spark, data_dir, "embeddings"), "vec_id", "embedding") \
        .withColumn("vector", F.transform("vector", lambda x: F.floor(256 * x)))
    return max_score.exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings found for every 100th embedding."""
    vectors = usable_vectors(load(spark, data_dir, "embeddings"), "vec_id", "embedding") \
        .filter(F.exists("vector", lambda x: x != 0))
    return nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants."""
    return chat.render_perspectives(load(spark, data_dir, "conversations"))


def select_quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four fifths of the documents, drawn by likeness to those labelled as good."""
    good = load(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    return resampling.resample(load(spark, data_dir, "documents"), good)


def scan_page_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every web page, its own or that of the nearest folder above it.

    A page's path is its address without scheme, query and fragment; its text
    is the HTML without tags, a paragraph for each block; tags inside a line of
    text, such as links, leave no gap.
    """
    text = F.regexp_replace("html", INLINE_TAGS, "")
    text = F.regexp_replace(F.regexp_replace(text, r"(?i)<br\b[^>]*>", "\n"), r"<[^>]*>", "\n\n")
    pages = load(spark, data_dir, "pages").select(
        "page_id", F.regexp_replace("url", r"^[a-z]+://|[?#].*$", "").alias("path"),
        text.alias("text"))
    return licenses.scan_licenses(pages, "page_id").withColumnRenamed("id", "page_id")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that repeat, as digests."""
    marked = repeats.mark_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.remaining_bytes(marked).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from the labels learned from."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    detector = toxicity.fit_detector(docs, load(spark, data_dir, "labels").filter(~held_out))
    return toxicity.add_toxicity(docs, detector).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def find_document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the certain kinds, and where all finds stand."""
    found = credentials.find_credentials(load(spark, data_dir, "documents").select("doc_id", "text"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("credentials", lambda c: c["kind"].isin(*kinds))

    def places(finds: Column) -> Column:
        return F.array_join(F.transform(finds, lambda c: F.concat_ws(":", c["kind"], c["start"].cast("string"),
                                                                         c["end"].cast("string"))), ",")

    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN_KINDS],
        F.sha2(places(of_kind(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        places(F.col("credentials")).alias("spans"))


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"),
                                     tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return alignment.score_links(aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times")) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
