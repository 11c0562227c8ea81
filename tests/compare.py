"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDING_TABLES = ("firms", "landing_runs", "price_bars", "statement_cells", "metric_lines")


def duckdb_rows(landing_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landing_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return ("nan",)
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    if isinstance(value, dt.date):
        return ("date", value)
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("seq", tuple(_norm(v) for v in value))
    return value


def _key(row):
    return repr(row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-12, abs_tol=1e-12)
    return False


def diff_rows(spark_rows, ref_rows, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists (multisets unless ``ordered``)."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in ref_rows]
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != reference {b}")
            if len(problems) >= limit:
                break
    return problems
