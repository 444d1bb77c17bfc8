"""Tables of the ratings domain and a folder-backed table store.

``load`` reads one of the domain tables (``<data_dir>/<name>.parquet``) with a
fixed column list so that downstream plans never depend on file-level schema
drift. Parquet keeps predicate pushdown and column pruning: every operator
selects only the columns it needs and Catalyst pushes those into the scan.

``TableStore`` keeps produced tables as Parquet folders under one shared root,
the Spark-side stand-in for a catalog: overwrite replaces, append adds files,
reads are plain scans.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.LongType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FACTORS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("side", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("grid_pos", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("n_scored", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
])

MODEL_VERSIONS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("model_description", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("created_at", T.TimestampType()),
])

MODEL_ALIASES_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("set_at", T.TimestampType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "tags": TAGS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "factors": FACTORS_SCHEMA,
    "runs": RUNS_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "model_aliases": MODEL_ALIASES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the schema's columns, in its order."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a domain table from ``data_dir`` with its fixed column list and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def write_table(df: DataFrame, target: str, mode: str = "overwrite", partition_by=None,
                format: str = "parquet") -> None:
    """Write a DataFrame as a table (Parquet by default); ``overwrite`` replaces, never appends.

    ``target`` is a folder or, when it has no slash, the name of a catalog table.
    """
    writer = df.write.mode(mode).format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if "/" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)


def replace_named_table(df: DataFrame, name: str) -> None:
    """Store ``df`` in a new folder under the warehouse and let the catalog name point to it.

    The name moves only once the data is complete. Queries that still read the
    former folder go on undisturbed.
    """
    from reelrank.session import store_folder

    spark = df.sparkSession
    path = store_folder(spark, name)
    write_table(df, path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path, source="parquet")


def read_table(spark: SparkSession, source: str, format: str = "parquet") -> DataFrame:
    """Scan a table folder (Parquet by default) or, without a slash, a named catalog table."""
    return spark.read.format(format).load(source) if "/" in source else spark.table(source)


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint root and scan it back.

    Cuts lineage: later branches and actions read files instead of re-running
    the plan, and a lost executor costs a re-read, not a recomputation.
    """
    from reelrank.session import scratch_folder

    path = scratch_folder(df.sparkSession, prefix)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def written_for_now(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """``df`` as ``materialise`` gives it, with its new folder deleted at the end of the block."""
    from reelrank.session import scratch_folder

    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    try:
        write_table(df, path)
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


# Distinct keys that one task holds in memory at a time, about 100 bytes each.
ROWS_PER_TASK = 1_000_000


def deal_by(df: DataFrame, keys: list[str], rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``df`` to tasks by ``keys``, at most about ``rows_per_task`` of its ``rows`` to each.

    Use it before a grouping with nearly as many groups as rows: the number of
    tasks then grows with the table, and the memory of each does not. Without it
    a grouping by movie and user stays where a join by movie has put the rows, so
    that one task holds all users of the most popular movie.
    """
    if rows <= rows_per_task:
        return df
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-rows // rows_per_task)), *keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


class TableStore:
    """Named Parquet tables under one shared folder (``<root>/<name>``).

    ``overwrite`` replaces a table, so a rerun never doubles rows; ``append``
    adds files. Spark refuses to overwrite a table inside a plan that reads it,
    which is why registry tables in this library are append-only logs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def overwrite(self, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        write_table(df, self.path(name), "overwrite", partition_by)
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        write_table(df, self.path(name), "append", partition_by)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))
