"""Compare a Spark result with DuckDB's answer to a reference query, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["sensor_messages", "word_messages", "seen_words", "wordcount", "sensor_ct", "sensor_hash"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_answer(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if type(value) is dt.date:
        return dt.datetime.combine(value, dt.time())
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.tz_localize(None) if v.tzinfo else v
                v = v.to_pydatetime()
            elif v is not None and not isinstance(v, str) and pd.isna(v):
                v = None
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(spark_df, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    got = spark_df.toPandas()
    want = duckdb_answer(sql, data_dir)
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    a, b = rows_of(got), rows_of(want)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    extra = [r for r in a if r not in sb][:limit]
    missing = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; extra {extra}; missing {missing}"
