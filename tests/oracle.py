"""Compare a Spark job's rows with those of a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("regex_log", "log_files", "engines", "recorded_outcomes", "class_requests",
          "log_pieces", "corpus_runs")


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=9):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def mismatch(spark_df, con, sql: str, digits: int = 9) -> str | None:
    """None when the job and the reference SQL give the same multiset of rows
    over the SQL's columns; otherwise a short description of the difference."""
    cols, ref = duck_rows(con, sql)
    got = [r.asDict() for r in spark_df.select(*cols).collect()]
    a = Counter(tuple(_norm(r[c], digits) for c in cols) for r in got)
    b = Counter(tuple(_norm(r[c], digits) for c in cols) for r in ref)
    if a == b:
        return None
    extra, missing = list((a - b).elements()), list((b - a).elements())
    return (f"{len(got)} rows vs {len(ref)} expected; extra {extra[:3]}; "
            f"missing {missing[:3]}")
