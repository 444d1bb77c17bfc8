"""Find the licence of files by likeness to templates, and pass it down directories.

Notices are compared with licence texts, headers and statements by the cosine
of their TF-IDF vectors; a template is only taken if the words that tell it
from others are there. A notice is the whole text of a file that is named like
a licence file, or a passage with one of the usual licence words: a line, a
sentence, a paragraph, or paragraphs in a row, such as the header of a source
file. An SPDX identifier is taken as it stands. Equal notices are compared
once, however many files carry them. A licence file speaks for its directory:
files without a notice of their own take the licence of the nearest directory
above them that has one. Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.license_templates import UNVERSIONED, usual_templates
from reelrank.sources.tables import materialise

NOTICE_WORDS = r"(?i)licen[cs]e|copyright|redistribut|spdx"
LICENCE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"
SPDX = (r"(?i)SPDX-License-Identifier:[ \t]*(\(?[\w.+-]*\w\+?\)?"
        r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+-]*\w\+?\)?)*)")
# Comment marks at the start and the end of a line.
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/|\*+|//+|#+|;+|--+>?|%+|<!--+)[ \t]*|[ \t]*(?:\*+/|--+>)[ \t]*$"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda w: w != "")


def _passages(text: Column) -> Column:
    """Lines, sentences, paragraphs and rows of paragraphs that have a licence word."""
    def telling(parts: Column) -> Column:
        return F.filter(parts, lambda part: part.rlike(NOTICE_WORDS))

    paragraphs = F.split(F.regexp_replace(text, COMMENT_MARKS, ""), r"\n\s*\n")
    rows = F.split(F.array_join(F.transform(paragraphs, lambda p: F.when(p.rlike(NOTICE_WORDS), p)
                                            .otherwise("\u0001")), "\n\n"), "\u0001")
    own = telling(paragraphs)
    smaller = F.flatten(F.transform(own, lambda p: F.concat(
        telling(F.split(p, r"\n")), telling(F.split(p, r"(?<=[.!?;])\s+")))))
    found = F.transform(F.concat(telling(rows), own, smaller), lambda part: F.trim(
        F.regexp_replace(part, r"\s+", " ")))
    return F.when(text.rlike(NOTICE_WORDS), F.array_distinct(found)) \
        .otherwise(F.array().cast("array<string>"))


def _vectors(texts: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """Sparse TF-IDF vectors of length 1: key, word, weight."""
    counts = texts.select(key, F.explode(_words(F.col("text"))).alias("word")) \
        .groupBy(key, "word").count()
    weighted = counts.join(idf, "word", "left").select(
        key, "word", (F.col("count") * F.coalesce("idf", F.lit(0.0))).alias("weight"))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(key)))
    return weighted.select(key, "word", F.try_divide("weight", norm).alias("weight"))


def match_templates(notices: DataFrame, templates: list[tuple[str, str, str]],
                    least: float) -> DataFrame:
    """The best template of each notice ``text``: text, license, score (``least`` or more).

    ``templates`` are licence, wording and the words that a notice must have.
    """
    spark = notices.sparkSession
    counted = materialise(notices.groupBy("text").agg(F.count("*").alias("files"))
                          .withColumn("notice", F.xxhash64("text"))
                          .withColumn("spdx", F.regexp_extract("text", SPDX, 1)), "license-notices")
    patterns = spark.createDataFrame(
        [(i, *template) for i, template in enumerate(templates)],
        "template int, license string, text string, needed string")
    total = counted.agg(F.coalesce(F.sum("files"), F.lit(0)).alias("total"))
    seen = counted.select("files", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    known = patterns.select(F.lit(0).alias("files"), F.explode(_words(F.col("text"))).alias("word"))
    idf = materialise(
        seen.union(known).groupBy("word").agg(F.sum("files").alias("files"))
        .crossJoin(F.broadcast(total))
        .select("word", (F.log((F.col("total") + 1) / (F.col("files") + 1)) + 1).alias("idf")),
        "license-words")
    # Templates have some ten thousand words together, so this side stays small.
    needed = patterns.select("template", "license", F.array_distinct(F.filter(
        F.split("needed", " "), lambda w: w != "")).alias("needed"))
    wanted = F.broadcast(materialise(
        _vectors(patterns, "template", idf).join(needed, "template").select(
            "template", "license", "word", F.col("weight").alias("wanted"),
            F.array_contains("needed", F.col("word")).cast("int").alias("telling"),
            F.size("needed").alias("all_telling")), "license-templates"))
    best = (
        _vectors(counted.filter("spdx = ''"), "notice", idf).join(wanted, "word")
        .groupBy("notice", "template", "license", "all_telling")
        .agg(F.sum(F.col("weight") * F.col("wanted")).alias("score"), F.sum("telling").alias("told"))
        .filter((F.col("score") >= least) & (F.col("told") == F.col("all_telling")))
        .groupBy("notice").agg(F.min(F.struct((-F.col("score")).alias("score"), "license"))
                               .alias("best")))
    return counted.join(best, "notice").select(
        "text", F.col("best.license").alias("license"), (-F.col("best.score")).alias("score")) \
        .union(counted.filter("spdx != ''").select("text", "spdx", F.lit(1.0)))


def scan_licenses(files: DataFrame, id_column: str, path: str = "path", text: str = "text",
                  templates: list[tuple[str, str, str]] | None = None, least: float = 0.6,
                  licence_file: str = LICENCE_FILE) -> DataFrame:
    """The licence of each file: ``id, path, license, score, declared_in``.

    ``declared_in`` is the directory that a licence was taken from, null where
    the file has a notice of its own. With several notices the most alike one
    counts, ties by name; one that leaves the version open counts last, and
    passages of a licence file count if its whole text is like no template. Files without any licence have nulls, as have those
    without text; files without a path inherit nothing. Rows that repeat an id
    are each a file. ``licence_file`` is matched against the last part of a path.
    """
    declares = F.coalesce(F.regexp_extract(F.element_at(F.split(f"`{path}`", "/"), -1),
                                           licence_file, 0) != "", F.lit(False))
    row = materialise(files.select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{path}`").alias("path"),
        F.when(declares, F.array(f"`{text}`")).alias("whole"),
        _passages(F.col(f"`{text}`")).alias("passages"), declares.alias("declares")), "license-files")
    notices = row.select("id", "path", "declares", F.explode("passages").alias("text"),
                         F.lit(True).alias("part")) \
        .union(row.select("id", "path", "declares", F.explode("whole"), F.lit(False))) \
        .filter("text is not null")
    matched = materialise(match_templates(notices, templates or usual_templates(), least),
                          "license-matches")
    own = materialise(
        notices.join(matched, "text").groupBy("id", "path", "declares")
        .agg(F.min(F.struct("part", F.col("license").isin(*UNVERSIONED).alias("open"),
                            (-F.col("score")).alias("score"), "license")).alias("best")),
        "license-own")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    declared = materialise(own.filter("declares").select(folder.alias("folder"), "best")
                           .groupBy("folder").agg(F.min("best").alias("declared")), "license-folders")
    # a/b/c lies in a/b, a and the top folder, whose name is empty.
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)),
                        lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    without = row.filter("path is not null").select("path").distinct()
    inherited = materialise(
        without.select("path", F.explode(F.array_distinct(above)).alias("folder"))
        .join(declared, "folder")
        .groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "declared"))
                             .alias("from")), "license-inherited")
    own = own.select(F.col("id").alias("own_id"), F.col("path").alias("own_path"), "best")
    return (
        row.select("id", "path")
        .join(own, F.col("id").eqNullSafe(F.col("own_id"))
              & F.col("path").eqNullSafe(F.col("own_path")), "left")
        .join(inherited, "path", "left")
        .select("id", "path",
                F.coalesce("best.license", "from.declared.license").alias("license"),
                (-F.coalesce("best.score", "from.declared.score")).alias("score"),
                F.when(F.col("best").isNull(), F.col("from.folder")).alias("declared_in")))
