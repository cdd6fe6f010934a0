"""Comparison of query results with DuckDB statements of the same result."""

from __future__ import annotations

import math
import os

import decimal

import duckdb

TABLES = ("weblog_lines", "text_lines", "daily_quotes", "graph_nodes", "graph_links")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def rows(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, folder: str) -> str | None:
    """None when the Spark result equals the DuckDB result as a multiset of rows, else a message."""
    want_cols, want = duckdb_rows(sql, folder)
    if spark_df.columns != want_cols:
        return f"columns differ: {spark_df.columns} vs {want_cols}"
    g, w = rows(tuple(r) for r in spark_df.collect()), rows(want)
    if len(g) != len(w):
        return f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        if not _rows_close(a, b):
            return f"first difference: {a} vs {b}"
    return None


def _rows_close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
