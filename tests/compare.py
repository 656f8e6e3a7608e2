"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["telemetry_lines", "note_files", "statistic_cells", "session_store"]


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def same_rows(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    cols, drows = duck(tables_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return False, f"columns differ: {cols} vs {spark_df.columns}"
    a = sorted(rows_of_spark(spark_df), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in drows), key=repr)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark {x} duckdb {y}"
    return True, f"{len(a)} rows equal"
