"""Comparison helpers: results as sorted multisets of canonical JSON rows."""

from __future__ import annotations

import datetime
import decimal
import json
import math

import duckdb

TABLES = ("plan_files", "sheet_rows", "merge_requests", "users", "sessions", "auth_events")


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return {k: canon(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [canon(x) for x in v]
    return v


def as_rows(records, cols):
    return sorted(json.dumps([canon(r[c]) for c in cols], ensure_ascii=False, sort_keys=True) for r in records)


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return as_rows([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_connect(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql):
    table = con.sql(sql).to_arrow_table()
    return as_rows(table.to_pylist(), table.column_names), table.column_names


def diff(a, b, n=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb)[:n], "only_duckdb": sorted(sb - sa)[:n], "sizes": (len(a), len(b))}
