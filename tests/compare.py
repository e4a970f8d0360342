"""Comparison of Spark results with reference SQL run in DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "customers", "customer_applications", "loans", "fraud_decisions", "customer_fraud_reasons",
    "confirmed_fraud_logs", "verification_decisions", "installments", "fraud_reason_types",
)


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row):
    return tuple((v is None, "" if v is None else str(_norm(v))) for v in row)


def diff_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9, ordered: bool = False) -> str | None:
    """None when the row multisets match (floats within ``tol``), else a description."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = list(actual) if ordered else sorted(actual, key=_key)
    e = list(expected) if ordered else sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_same(p, q, tol) for p, q in zip(x, y)):
            return f"row {i}: {tuple(x)} != {tuple(y)}"
    return None
