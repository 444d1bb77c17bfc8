"""Jobs over the run history and the model registry.

Read-only jobs (leaderboards, catalogues, alias status, factor health) work
straight on the given tables. Jobs that change the registry (record runs,
promote, publish) append to a ``Registry``: a folder of tables under the
session warehouse. ``Registry.from_tables`` starts a registry from the given
tables so that a run appends to its own copy and never to its inputs.

Registry tables are append-only logs: a description change is a row of
``version_descriptions`` (latest ``set_at`` wins) and a tag change one of
``version_tags``, rather than an in-place edit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import registry as reg
from reelrank.operators.scoring import MODEL_NAME, PRODUCTION
from reelrank.session import store_folder
from reelrank.sources.tables import (FACTORS_SCHEMA, MODEL_ALIASES_SCHEMA, MODEL_VERSIONS_SCHEMA,
                                     RUNS_SCHEMA, TableStore, conform, load)

# The grid session that ``record_runs`` appends: (rank, reg_param, rmse, n_scored), in grid order.
RECORDED_EXPERIMENT = "als-movies-prod"
RECORDED_GRID = [(10, 0.01, 0.91, 20000), (10, 0.1, 0.88, 20000),
                 (30, 0.01, 0.88, 20000), (30, 0.1, float("nan"), 20000)]
RECORDED_MAX_ITER = 10

# Publishing: the version whose vectors stand for a newly trained model.
PUBLISH_SOURCE_VERSION = 11
PUBLISH_MODEL_DESCRIPTION = (
    "Explicit-feedback matrix factorisation of movie ratings, non-negative factors.")
PUBLISH_DESCRIPTION = "Published from the latest training run"
PUBLISH_TAGS = {"algorithm": "ALS", "stage": "production"}

# What describes the latest version of the recommender in the registry.
LATEST_MODEL_DESCRIPTION = "ALS collaborative filtering"
LATEST_DESCRIPTION = "Best model of the grid search"
LATEST_TAGS = {"dataset": "silver_ratings", "algorithm": "ALS"}

REGISTRY_TABLES = {"runs": RUNS_SCHEMA, "model_versions": MODEL_VERSIONS_SCHEMA,
                   "model_aliases": MODEL_ALIASES_SCHEMA}


class Registry:
    """Run history, model versions, alias log and published vectors under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Registry":
        """A new registry holding copies of the given run, version and alias tables."""
        registry = cls(spark, store_folder(spark, "registry"))
        for name in REGISTRY_TABLES:
            registry.store.overwrite(name, load(spark, data_dir, name))
        return registry

    def table(self, name: str) -> DataFrame:
        return conform(self.store.read(name), REGISTRY_TABLES[name])

    def append_runs(self, rows: DataFrame) -> None:
        self.store.append("runs", conform(rows, RUNS_SCHEMA))

    def append_version(self, row: DataFrame) -> None:
        self.store.append("model_versions", conform(row, MODEL_VERSIONS_SCHEMA))

    def append_aliases(self, rows: DataFrame) -> None:
        self.store.append("model_aliases", conform(rows, MODEL_ALIASES_SCHEMA))

    def describe(self, model: str, text: str, version: int | None = None) -> None:
        """Change the description of a model or, with ``version``, of one of its versions."""
        self.store.append("version_descriptions", self.spark.createDataFrame(
            [(model, version, text)], "model string, version int, description string"
        ).withColumn("set_at", F.current_timestamp()))

    def tag(self, model: str, version: int, tags: dict[str, str]) -> None:
        """Set tags of a version; its other tags stay."""
        self.store.append("version_tags", self.spark.createDataFrame(
            [(model, version, key, value) for key, value in tags.items()],
            "model string, version int, key string, value string"
        ).withColumn("set_at", F.current_timestamp()))

    def versions(self) -> DataFrame:
        """The registered versions, with descriptions and tags as last changed."""
        versions = self.table("model_versions")
        if self.store.exists("version_descriptions"):
            versions = reg.with_latest_descriptions(versions, self.store.read("version_descriptions"))
        if self.store.exists("version_tags"):
            versions = reg.with_latest_tags(versions, self.store.read("version_tags"))
        return versions

    def catalog(self) -> DataFrame:
        """Every version as in ``version_catalog``, with descriptions and tags as last changed."""
        return reg.version_catalog(self.versions(), self.table("model_aliases"))

    def write_vectors(self, vectors: DataFrame) -> None:
        """Write one version's vectors into its own (model, version) partition.

        Dynamic partition overwrite replaces only that partition, so a rerun
        after a failure between this write and the registry rows rewrites the
        same vectors instead of adding them twice; readers prune to one version.
        """
        (conform(vectors, FACTORS_SCHEMA).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("model", "version")
         .parquet(self.store.path("factors")))

    def vectors(self, model: str, version: int) -> DataFrame:
        df = conform(self.store.read("factors"), FACTORS_SCHEMA)
        return df.where((F.col("model") == model) & (F.col("version") == version))


def publish(registry: Registry, vectors: DataFrame, model: str, run_id: str,
            signature: str | None, model_description: str | None, description: str | None,
            tags: dict[str, str], alias: str | None = PRODUCTION) -> int:
    """Store vectors as the next version of ``model``, register it and move ``alias`` to it.

    Order matters for readers: vectors first, then the version row, then the
    alias row (none when ``alias`` is None). Returns the new version number.
    """
    version = reg.next_version(registry.table("model_versions"), model)
    registry.write_vectors(vectors.select(F.lit(model).alias("model"),
                                          F.lit(version).cast("int").alias("version"),
                                          "side", "id", "features"))
    registry.append_version(reg.version_row(registry.spark, model, version, run_id, signature,
                                            model_description, description, tags))
    if alias is None:
        return version
    aliases = registry.table("model_aliases")
    top = aliases.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("s")).first()["s"]
    registry.append_aliases(registry.spark.createDataFrame(
        [(model, alias, version, int(top) + 1)], "model string, alias string, version int, seq bigint"
    ).withColumn("set_at", F.current_timestamp()))
    return version


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the finished grid run with the lowest RMSE."""
    return reg.best_run(load(spark, data_dir, "runs"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed grid runs per experiment, labelled, every lowest RMSE flagged."""
    return reg.run_leaderboard(load(spark, data_dir, "runs"))


def version_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version with run, descriptions, tags, current aliases, latest flag."""
    return reg.version_catalog(load(spark, data_dir, "model_versions"),
                               load(spark, data_dir, "model_aliases"))


def resolve_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each alias points now and whether that version is registered and stored."""
    return reg.alias_status(load(spark, data_dir, "model_aliases"),
                            load(spark, data_dir, "model_versions"),
                            load(spark, data_dir, "factors"))


def validate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of stored vectors per model, version and side."""
    return reg.validate_factors(load(spark, data_dir, "factors"))


def record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one grid session and its summary run to the history; return the history."""
    registry = Registry.from_tables(spark, data_dir)
    results = [dict(rank=r, reg_param=g, rmse=e, n_scored=n, max_iter=RECORDED_MAX_ITER)
               for r, g, e, n in RECORDED_GRID]
    registry.append_runs(reg.new_run_rows(spark, RECORDED_EXPERIMENT, results))
    return registry.table("runs")


def promote_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point every model's Production alias at its latest version; report what moved."""
    return promote(Registry.from_tables(spark, data_dir))


def promote(registry: Registry) -> DataFrame:
    """Move every model's Production alias to its latest version and describe that version so."""
    versions = registry.table("model_versions")
    promotions = reg.promotion_rows(versions, registry.table("model_aliases"))
    # Written once, so the alias rows and the report agree on seq and time.
    staged = registry.store.overwrite("promotions", promotions)
    registry.append_aliases(reg.alias_rows(staged))
    registry.store.append("version_descriptions", staged.select(
        "model", F.col("latest_version").alias("version"),
        F.concat(F.lit("Promoted to "), F.col("alias"), F.lit(" at "),
                 F.col("set_at").cast("string")).alias("description"), "set_at"))
    return staged.select("model", "alias", "latest_version", "previous_version")


def describe_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the recommender and its latest version, and read the registry back."""
    return describe_latest(Registry.from_tables(spark, data_dir))


def describe_latest(registry: Registry, model: str = MODEL_NAME) -> DataFrame:
    """Set the model's description, and the description and tags of its latest version.

    The changes are stored, so every later reader of the registry sees them.
    """
    latest = reg.next_version(registry.table("model_versions"), model) - 1
    if latest:
        registry.describe(model, LATEST_MODEL_DESCRIPTION)
        registry.describe(model, LATEST_DESCRIPTION, latest)
        registry.tag(model, latest, LATEST_TAGS)
    return registry.versions().select("model", "version", "run_id", "model_description",
                                      "description", "tags")


def publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish version 11's vectors as the next ``movie_als`` version and read them back."""
    registry = Registry.from_tables(spark, data_dir)
    factors = load(spark, data_dir, "factors")
    source = factors.where((F.col("model") == MODEL_NAME)
                           & (F.col("version") == PUBLISH_SOURCE_VERSION)).dropDuplicates(["side", "id"])
    versions = registry.table("model_versions")
    src = versions.where((F.col("model") == MODEL_NAME)
                         & (F.col("version") == PUBLISH_SOURCE_VERSION)).first()
    version = publish(registry, source.select("side", "id", "features"), MODEL_NAME,
                      src["run_id"] if src else None, src["signature"] if src else None,
                      PUBLISH_MODEL_DESCRIPTION, PUBLISH_DESCRIPTION, PUBLISH_TAGS)
    return registry.vectors(MODEL_NAME, version).select("model", "version", "side", "id", "features")


# Expected results as DuckDB SQL for the registry jobs, used by the tests.
BEST_RUN_SQL = """
SELECT experiment, run_id, run_name, grid_pos, rank, reg_param, rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY rmse, start_time, run_id) AS k
  FROM runs WHERE run_name <> 'als_best_model' AND status = 'FINISHED'
    AND rmse IS NOT NULL AND NOT isnan(rmse))
WHERE k = 1"""

RUN_LEADERBOARD_SQL = """
WITH kept AS (SELECT * FROM runs WHERE run_name <> 'als_best_model' AND rank IS NOT NULL
              AND reg_param IS NOT NULL AND NOT isnan(reg_param)
              AND rmse IS NOT NULL AND NOT isnan(rmse))
SELECT experiment, run_id,
       'rank=' || CAST(rank AS VARCHAR) || chr(10) || 'reg=' || CAST(reg_param AS VARCHAR) AS label,
       rmse, rmse = min(rmse) OVER (PARTITION BY experiment) AS is_best
FROM kept"""

VERSION_CATALOG_SQL = """
WITH cur AS (SELECT model, alias, arg_max(version, seq) AS version FROM model_aliases GROUP BY model, alias),
al AS (SELECT model, version, list_sort(list(alias)) AS aliases FROM cur GROUP BY model, version),
v AS (SELECT DISTINCT model, version, run_id, model_description, description, tags FROM model_versions)
SELECT v.model, v.version, v.run_id, substr(v.run_id, 1, 8) AS run_short, v.model_description,
       v.description, v.tags, coalesce(al.aliases, []::VARCHAR[]) AS aliases,
       v.version = max(v.version) OVER (PARTITION BY v.model) AS is_latest
FROM v LEFT JOIN al ON v.model = al.model AND v.version = al.version"""

RESOLVE_ALIAS_SQL = """
WITH cur AS (SELECT model, alias, arg_max(version, seq) AS version, max(seq) AS seq
             FROM model_aliases GROUP BY model, alias)
SELECT c.model, c.alias, c.version, c.seq,
       EXISTS (SELECT 1 FROM model_versions v WHERE v.model = c.model AND v.version = c.version) AS registered,
       EXISTS (SELECT 1 FROM factors f WHERE f.model = c.model AND f.version = c.version) AS has_vectors
FROM cur c"""

VALIDATE_FACTORS_SQL = """
WITH base AS (SELECT model, version, side, id, len(features) AS n,
                     list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x))) AS bad,
                     list_bool_or(list_transform(features, lambda x: NOT isnan(x) AND x < 0)) AS neg
              FROM factors),
lens AS (SELECT model, version, side, n, count(*) AS c FROM base GROUP BY ALL),
mode AS (SELECT model, version, side, CAST(arg_max(n, (c, -n)) AS INTEGER) AS rank FROM lens GROUP BY ALL),
dup AS (SELECT model, version, side, count(*) FILTER (WHERE c > 1) AS n_duplicate_ids
        FROM (SELECT model, version, side, id, count(*) AS c FROM base GROUP BY ALL) GROUP BY ALL)
SELECT b.model, b.version, b.side, count(*) AS n_vectors, any_value(m.rank) AS rank,
       count(*) FILTER (WHERE b.n <> m.rank) AS n_wrong_length,
       count(*) FILTER (WHERE b.bad) AS n_non_finite,
       count(*) FILTER (WHERE b.neg) AS n_negative,
       any_value(d.n_duplicate_ids) AS n_duplicate_ids
FROM base b JOIN mode m USING (model, version, side) JOIN dup d USING (model, version, side)
GROUP BY b.model, b.version, b.side"""

PROMOTE_LATEST_VERSION_SQL = """
WITH latest AS (SELECT model, max(version) AS latest_version FROM model_versions GROUP BY model),
prev AS (SELECT model, arg_max(version, seq) AS previous_version FROM model_aliases
         WHERE alias = 'Production' GROUP BY model)
SELECT l.model, 'Production' AS alias, l.latest_version, p.previous_version
FROM latest l LEFT JOIN prev p USING (model)"""

DESCRIBE_LATEST_VERSION_SQL = """
WITH latest AS (SELECT max(version) AS version FROM model_versions WHERE model = 'movie_als')
SELECT model, version, run_id,
       CASE WHEN model = 'movie_als' THEN 'ALS collaborative filtering' ELSE model_description END
         AS model_description,
       CASE WHEN model = 'movie_als' AND version = (SELECT version FROM latest)
            THEN 'Best model of the grid search' ELSE description END AS description,
       CASE WHEN model = 'movie_als' AND version = (SELECT version FROM latest)
            THEN map_concat(tags, MAP {'dataset': 'silver_ratings', 'algorithm': 'ALS'})
            ELSE tags END AS tags
FROM model_versions"""

PUBLISH_MODEL_SQL = """
SELECT DISTINCT model,
       (SELECT max(version) + 1 FROM model_versions WHERE model = 'movie_als') AS version,
       side, id, features
FROM factors WHERE model = 'movie_als' AND version = 11"""
