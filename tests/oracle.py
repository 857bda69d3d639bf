"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("sensor_feed", "tag_feed", "counter_feed", "text_lines", "app_log_lines",
          "student_docs", "student_updates", "doc_requests", "tag_requests")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, str) and v[:1] == "{":
        try:
            return ("json", _norm(json.loads(v)))
        except ValueError:
            return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dt.date):
        return (v - dt.date(1970, 1, 1)).days
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_df: DataFrame, con, sql: str, limit: int = 5) -> str:
    """Empty string when both sides hold the same multiset of rows."""
    got = Counter(spark_rows(spark_df))
    want = Counter(duck_rows(con, sql, spark_df.columns))
    if got == want:
        return ""
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
            f"only in spark: {extra}; only in sql: {missing}")
