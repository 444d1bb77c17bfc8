"""Session settings and shared folders.

The library never changes global Spark state behind a caller's back. It reads
two settings from the session:

* ``spark.checkpoint.dir`` - the shared folder for checkpoints and written
  intermediate tables that cut lineage (split tables reused by a grid search,
  extracted archive members, streaming checkpoints).
* ``spark.sql.warehouse.dir`` - the shared folder where jobs store the tables
  they produce (raw, prepared, registry and streaming output tables).

``build_session`` is a convenience for scripts and tests; on a cluster the
session comes from the platform with these settings already in place.
"""

from __future__ import annotations

import gc
import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A request that repeats a key it does not need is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "reelrank",
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create or reuse a session with UTC time, AQE and skew-join handling on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that nothing refers to any more.

    It does so only after a garbage collection, which a driver with free memory
    may put off while the disks fill. Python's own comes first: its objects keep
    those of the JVM.
    """
    gc.collect()
    spark.sparkContext._jvm.java.lang.System.gc()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    When the session names none, a ``_checkpoints`` folder inside the table
    warehouse is used (shared storage on a cluster, like every table), and the
    context's checkpoint folder is set to it so ``checkpoint()`` and MLlib's
    periodic checkpoints land there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The session's table warehouse folder (``spark.sql.warehouse.dir``)."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def fresh_folder(root: str, prefix: str) -> str:
    """A new, uniquely named folder path under ``root`` (not yet created)."""
    return os.path.join(root, f"{prefix}-{uuid.uuid4().hex[:12]}")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder path under the checkpoint root, for one run's intermediate files."""
    return fresh_folder(checkpoint_root(spark), prefix)


def store_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder path under the warehouse, for one run's stored tables."""
    return fresh_folder(warehouse_root(spark), prefix)
