"""Comparing a Spark result with rows from DuckDB, up to float rounding."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["cat_datasets", "cat_masses", "mass_uploads", "trial_runs", "orders", "events", "lineitem",
          "documents", "labels", "customer", "supplier", "nation"]


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def same_rows(spark_rows, duck: list[tuple], cols: list[str]) -> None:
    left = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in row) for row in duck), key=_key)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), f"{c}: {x} != {y} in {a} / {b}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {a} / {b}"
