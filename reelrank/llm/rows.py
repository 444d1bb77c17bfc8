"""Shared helpers of the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of a class that workers may be unable to import.

    It travels like the functions of a task do, which Spark's own broadcasts of
    objects don't.
    """
    return spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})


def shared_value(shared: Broadcast):
    """The object that ``share`` sent, unpacked once per worker."""
    held = shared.value
    if "value" not in held:
        held["value"] = cloudpickle.loads(held["pickled"])
    return held["value"]


def append_columns(
    df: DataFrame,
    column: str | Column,
    fields: list[T.StructField],
    compute: Callable[[Iterator[pa.Array]], Iterator[list[pa.Array]]],
    rows_at_a_time: int | None = None,
) -> DataFrame:
    """Add columns that Python computes from one column, batch by batch.

    ``compute`` gets an iterator over the batches of ``column`` (a name, or an
    expression such as a struct of several columns) and yields the
    new columns of each. All other columns pass through untouched; an input
    column that has the name of a new one is replaced. Set ``rows_at_a_time`` where
    new columns are much larger than ``column``.
    """
    new = {f.name.lower() for f in fields}
    source = unused_name(df, "_input")
    passed = [c for c in df.columns if c.lower() not in new]
    column = F.col(f"`{column}`") if isinstance(column, str) else column
    df = df.select(column.alias(source), *[F.col(f"`{c}`") for c in passed])
    schema = T.StructType([f for f in df.schema.fields if f.name != source] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def inputs() -> Iterator[pa.Array]:
            for batch in batches:
                step = rows_at_a_time or max(batch.num_rows, 1)
                for start in range(0, batch.num_rows, step):
                    held.append(batch.slice(start, step))
                    yield held[-1].column(0)

        for columns in compute(inputs()):
            batch = held.pop()
            yield pa.RecordBatch.from_arrays(
                batch.columns[1:] + columns, names=[f.name for f in schema.fields])

    return df.mapInArrow(run, schema)
