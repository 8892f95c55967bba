"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ["filmwork", "genre", "person", "genre_filmwork", "person_filmwork", "sync_cursors", "filmwork_changes",
          "document_feed", "documents"]


def canon(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: canon(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: canon(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [canon(x) for x in v]
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_key(cols, rows):
    return Counter(json.dumps({c: canon(r[i]) for i, c in enumerate(cols)}, sort_keys=True, ensure_ascii=False)
                   for r in rows)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, root: str, sql: str, limit: int = 3):
    """Empty string when equal, else a short description of the difference."""
    sc, sr = spark_rows(spark_df)
    dc, dr = duckdb_rows(root, sql)
    if list(sc) != list(dc):
        return f"columns differ: {sc} vs {dc}"
    a, b = rows_key(sc, sr), rows_key(dc, dr)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"spark {len(sr)} rows, duckdb {len(dr)}; only spark: {only_s}; only duckdb: {only_d}"
