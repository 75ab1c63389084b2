"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["interactions", "interaction_lines", "recipes", "recipe_tokens", "ingredients", "holdout"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm_value(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x, places) for x in v)
    return v


def _split(row, places: int):
    key, nums = [], []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            nums.append(v)
        else:
            key.append(norm_value(v, places))
    return tuple(key), tuple(nums)


def _close(a: tuple, b: tuple, abs_tol: float, rel_tol: float) -> bool:
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol) for x, y in zip(a, b)
    )


def diff(spark_rows, duck_rows, places: int = 6, rel_tol: float = 1e-9) -> str:
    """Empty when both results hold the same rows.

    Non-float values (ids, text, dates, lists) must be equal; float columns of
    rows with the same non-float values must agree to ``10**-places``
    absolutely or ``rel_tol`` relatively (large ratios with tiny denominators
    differ in their last digits between engines).
    """
    abs_tol = 10.0 ** (-places)
    ga: dict = {}
    gb: dict = {}
    for rows, g in ((spark_rows, ga), (duck_rows, gb)):
        for row in rows:
            k, nums = _split(row, places)
            g.setdefault(k, []).append(nums)
    problems = []
    only_a = [k for k in ga if k not in gb]
    only_b = [k for k in gb if k not in ga]
    if only_a or only_b:
        problems.append(f"keys only in spark {only_a[:5]}; keys only in oracle {only_b[:5]}")
    for k in ga.keys() & gb.keys():
        xa, xb = sorted(ga[k]), sorted(gb[k])
        if len(xa) != len(xb) or not all(_close(p, q, abs_tol, rel_tol) for p, q in zip(xa, xb)):
            problems.append(f"at {k}: spark {xa[:3]} oracle {xb[:3]}")
            if len(problems) > 5:
                break
    n_a, n_b = len(spark_rows), len(duck_rows)
    if problems:
        return f"spark rows {n_a}, oracle rows {n_b}; " + " | ".join(problems)
    return ""
