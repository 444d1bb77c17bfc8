"""Compare a Spark result with a DuckDB expected-result query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ratings", "movies", "tags", "requests", "factors", "runs",
          "model_versions", "model_aliases")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, (float, np.floating)):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return f
        return round(f, digits) + 0.0
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        if len(value) and isinstance(value[0], tuple) and len(value[0]) == 2 and not isinstance(value, np.ndarray):
            return tuple(sorted((k, _norm(v, digits)) for k, v in value))
        return tuple(_norm(v, digits) for v in value)
    if value is pd.NA or value is pd.NaT:
        return None
    return value


def rows_of(records, digits: int) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in rec) for rec in records]


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def spark_rows(df, digits: int = 5):
    records = [tuple(r.asDict(recursive=True).values()) for r in df.collect()]
    return df.columns, rows_of(records, digits)


def assert_same(spark_df, con, sql: str, digits: int = 5, ordered: bool = False):
    columns, got = spark_rows(spark_df, digits)
    cur = con.execute(sql)
    ref_columns = [d[0] for d in cur.description]
    assert ref_columns == columns, (ref_columns, columns)
    want = rows_of(cur.fetchall(), digits)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
