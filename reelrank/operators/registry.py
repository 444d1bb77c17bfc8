"""Training runs and model versions kept as ordinary tables.

``runs`` is the experiment history, ``model_versions`` the registry,
``model_aliases`` an append-only log of alias moves (the highest ``seq`` per
(model, alias) is current) and ``factors`` the published vectors, one row per
(model, version, side, id). All updates are appends, written in the order
vectors, then version row, then alias row, so a reader never sees an alias
pointing at a version whose vectors are still being written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.vectors import has_negative, has_non_finite
from reelrank.operators.scoring import PRODUCTION, current_aliases
from reelrank.sources.tables import MODEL_ALIASES_SCHEMA, MODEL_VERSIONS_SCHEMA, RUNS_SCHEMA

BEST_RUN_NAME = "als_best_model"
FINISHED = "FINISHED"


def _usable_rmse():
    return F.col("rmse").isNotNull() & ~F.isnan("rmse")


def best_run(runs: DataFrame) -> DataFrame:
    """Per experiment, the finished grid run with the lowest RMSE.

    Ties go to the earlier start, then the smaller run id; NaN never wins.
    """
    eligible = runs.where((F.col("run_name") != BEST_RUN_NAME) & (F.col("status") == FINISHED)
                          & _usable_rmse())
    best = eligible.groupBy("experiment").agg(
        F.min(F.struct("rmse", "start_time", "run_id", "run_name", "grid_pos", "rank",
                       "reg_param")).alias("b"))
    return best.select("experiment", "b.run_id", "b.run_name", "b.grid_pos", "b.rank",
                       "b.reg_param", "b.rmse")


def reg_text(col: str = "reg_param"):
    """A regularisation value as its shortest round-tripping text (0.01 -> '0.01', 0.1 -> '0.1')."""
    return F.col(col).cast("string")


def run_leaderboard(runs: DataFrame) -> DataFrame:
    """Completed grid runs, labelled 'rank=..\\nreg=..', with every per-experiment minimum flagged."""
    kept = runs.where((F.col("run_name") != BEST_RUN_NAME)
                      & F.col("rank").isNotNull()
                      & F.col("reg_param").isNotNull() & ~F.isnan("reg_param")
                      & _usable_rmse())
    label = F.concat(F.lit("rank="), F.col("rank").cast("string"), F.lit("\n"),
                     F.lit("reg="), reg_text("reg_param"))
    low = kept.groupBy("experiment").agg(F.min("rmse").alias("_min"))
    return kept.join(low, "experiment").select(
        "experiment", "run_id", label.alias("label"), "rmse",
        (F.col("rmse") == F.col("_min")).alias("is_best"))


def with_latest_descriptions(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions with the latest text of every changed description; others keep their own.

    ``changes(model, version, description, set_at)`` is the log of changes; rows
    without a version describe the model.
    """
    latest = changes.groupBy("model", "version").agg(F.max_by("description", "set_at").alias("text"))
    of_version = latest.where("version IS NOT NULL").withColumnRenamed("text", "_version_text")
    of_model = latest.where("version IS NULL").select("model", F.col("text").alias("_model_text"))
    return (versions.join(of_version, ["model", "version"], "left").join(of_model, "model", "left")
            .withColumns({"description": F.coalesce("_version_text", "description"),
                          "model_description": F.coalesce("_model_text", "model_description")})
            .select(*versions.columns))


def with_latest_tags(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions with the latest value of every changed tag; other tags stay.

    ``changes(model, version, key, value, set_at)`` is the log of changes.
    """
    latest = (changes.groupBy("model", "version", "key").agg(F.max_by("value", "set_at").alias("value"))
              .groupBy("model", "version")
              .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_new")))
    kept = F.map_filter("tags", lambda key, _: ~F.map_contains_key("_new", key))
    tags = F.when(F.col("_new").isNull(), F.col("tags")).when(F.col("tags").isNull(), F.col("_new")) \
        .otherwise(F.map_concat(kept, "_new"))
    return (versions.join(latest, ["model", "version"], "left").withColumn("tags", tags)
            .select(*versions.columns))


def grid_run_name(rank, reg) -> str:
    return f"als_rank{rank}_reg{reg}"


def new_run_rows(spark: SparkSession, experiment: str, results: list[dict],
                 dataset: str = "silver_ratings", now: dt.datetime | None = None) -> DataFrame:
    """Rows to append for one grid session: one per result plus an ``als_best_model`` summary.

    ``results`` are dicts with rank, reg_param, max_iter, rmse and n_scored, in
    grid order. The summary carries the lowest non-NaN RMSE and the dataset
    name; its grid fields are null.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = []
    for pos, r in enumerate(results):
        rows.append((uuid.uuid4().hex, experiment, grid_run_name(r["rank"], r["reg_param"]), FINISHED,
                     pos, int(r["rank"]), float(r["reg_param"]), int(r["max_iter"]),
                     float(r["rmse"]) if r["rmse"] is not None else None,
                     int(r["n_scored"]) if r.get("n_scored") is not None else None,
                     None, now, now))
    usable = [r["rmse"] for r in results if r["rmse"] is not None and r["rmse"] == r["rmse"]]
    rows.append((uuid.uuid4().hex, experiment, BEST_RUN_NAME, FINISHED, None, None, None, None,
                 min(usable) if usable else None, None, dataset, now, now))
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def version_catalog(versions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every registered version with run, descriptions, tags, current aliases and a latest flag.

    ``is_latest`` compares versions as integers, so 10 beats 9. Aliases that
    point at unregistered versions appear nowhere.
    """
    regs = versions.dropDuplicates(["model", "version"])
    current = current_aliases(aliases).groupBy("model", "version").agg(
        F.array_sort(F.collect_list("alias")).alias("aliases"))
    latest = F.max("version").over(Window.partitionBy("model"))
    return (regs.join(current, ["model", "version"], "left")
            .select("model", "version", "run_id", F.substring("run_id", 1, 8).alias("run_short"),
                    "model_description", "description", "tags",
                    F.coalesce("aliases", F.array().cast("array<string>")).alias("aliases"),
                    (F.col("version") == latest).alias("is_latest")))


def alias_status(aliases: DataFrame, versions: DataFrame, factors: DataFrame) -> DataFrame:
    """Where each alias points and whether that version is registered and has vectors."""
    cur = current_aliases(aliases)
    registered = versions.select("model", "version").distinct().withColumn("registered", F.lit(True))
    stored = factors.select("model", "version").distinct().withColumn("has_vectors", F.lit(True))
    return (cur.join(registered, ["model", "version"], "left")
            .join(stored, ["model", "version"], "left")
            .select("model", "alias", "version", "seq",
                    F.coalesce("registered", F.lit(False)).alias("registered"),
                    F.coalesce("has_vectors", F.lit(False)).alias("has_vectors")))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per model, the numerically largest registered version (``latest_version``)."""
    return versions.groupBy("model").agg(F.max("version").alias("latest_version"))


def promotion_rows(versions: DataFrame, aliases: DataFrame, alias: str = PRODUCTION,
                   now: dt.datetime | None = None) -> DataFrame:
    """Alias rows that point ``alias`` at each model's latest version, plus what they replace.

    Returns ``model, alias, latest_version, previous_version, seq, set_at``;
    ``seq`` numbers the new rows above every existing seq, one per model.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    latest = latest_versions(versions)
    prev = current_aliases(aliases.where(F.col("alias") == alias)).select(
        "model", F.col("version").alias("previous_version"))
    top_seq = aliases.select(F.coalesce(F.max("seq"), F.lit(0)).alias("s")).scalar()
    order = F.row_number().over(Window.orderBy("model"))
    # One row per model: the window numbers a table the size of the model list.
    return (latest.join(prev, "model", "left")
            .select("model", F.lit(alias).alias("alias"), "latest_version", "previous_version",
                    (top_seq + order).cast("bigint").alias("seq"),
                    F.lit(now).cast("timestamp").alias("set_at")))


def alias_rows(promotions: DataFrame) -> DataFrame:
    """The ``model_aliases`` rows of a promotion."""
    return promotions.select("model", "alias", F.col("latest_version").alias("version"), "seq",
                             "set_at").select([F.col(f.name).cast(f.dataType)
                                               for f in MODEL_ALIASES_SCHEMA.fields])


def next_version(versions: DataFrame, model: str) -> int:
    """1 + the largest registered version of ``model`` (1 for a new model)."""
    row = versions.where(F.col("model") == model).agg(F.max("version").alias("v")).first()
    return 1 if row is None or row["v"] is None else int(row["v"]) + 1


def version_row(spark: SparkSession, model: str, version: int, run_id: str, signature: str | None,
                model_description: str | None, description: str | None, tags: dict[str, str],
                now: dt.datetime | None = None) -> DataFrame:
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame(
        [(model, version, run_id, signature, model_description, description, tags, now)],
        MODEL_VERSIONS_SCHEMA)


def validate_factors(factors: DataFrame) -> DataFrame:
    """Health of stored vectors per (model, version, side) before they are served.

    ``rank`` is the most common vector length (the smaller on a tie); the
    other columns count rows of the wrong length, rows with a NaN or infinite
    element, rows with a negative element, and ids stored more than once.
    """
    keys = ["model", "version", "side"]
    base = factors.select(*keys, "id", F.size("features").alias("len"),
                          has_non_finite("features").alias("bad"),
                          has_negative("features").alias("neg"))
    lengths = base.groupBy(*keys, "len").agg(F.count(F.lit(1)).alias("c"))
    mode = lengths.groupBy(*keys).agg(
        F.max(F.struct("c", (-F.col("len")).alias("neg_len"))).alias("m")
    ).select(*keys, (-F.col("m.neg_len")).cast("int").alias("rank"))
    dup = (base.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("c"))
           .groupBy(*keys).agg(F.count(F.when(F.col("c") > 1, F.lit(1))).alias("n_duplicate_ids")))
    joined = base.join(mode, keys)
    stats = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_vectors"),
        F.first("rank").alias("rank"),
        F.count(F.when(F.col("len") != F.col("rank"), F.lit(1))).alias("n_wrong_length"),
        F.count(F.when(F.col("bad"), F.lit(1))).alias("n_non_finite"),
        F.count(F.when(F.col("neg"), F.lit(1))).alias("n_negative"),
    )
    return stats.join(dup, keys).select(*keys, "n_vectors", "rank", "n_wrong_length",
                                        "n_non_finite", "n_negative", "n_duplicate_ids")
