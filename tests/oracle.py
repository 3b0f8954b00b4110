"""Compare a Spark job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("loans_a", "loans_b", "model_nodes", "score_requests", "landing_lines")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2 ** 53 else ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _coarse(v):
    if isinstance(v, tuple) and v and v[0] == "f":
        return ("f", float(f"{v[1]:.5g}"))
    return v


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple) and x and y and x[0] == y[0] == "f":
        return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-12)
    return x == y


def _tolerant_equal(a: Counter, b: Counter) -> bool:
    """Equal as multisets when doubles may differ in their last digits
    (sums taken in another order)."""
    left = sorted(a.elements(), key=lambda r: repr(tuple(_coarse(v) for v in r)))
    right = sorted(b.elements(), key=lambda r: repr(tuple(_coarse(v) for v in r)))
    return len(left) == len(right) and all(
        len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(left, right))


def compare(spark_rows, spark_names, sql_rows, sql_names) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    if [n.lower() for n in spark_names] != [n.lower() for n in sql_names]:
        return f"columns differ: {spark_names} vs {sql_names}"
    a, b = normalize(spark_rows), normalize(sql_rows)
    if a == b or _tolerant_equal(a, b):
        return None
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return (f"{sum(a.values())} vs {sum(b.values())} rows; only in job: {only_a}; "
            f"only in SQL: {only_b}")
