"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEEDS = ("case_reports", "lab_results", "contacts", "contact_case_links", "jurisdictions")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp(), 3))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", f)
    if v is None:
        return ("z", None)
    return ("s", str(v))


def _sort_key(row):
    out = []
    for kind, val in row:
        if kind == "n" and val != "nan":
            out.append((kind, f"{val:.6e}" if val else "0"))
        else:
            out.append((kind, "" if val is None else str(val)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "n" and a[1] != "nan" and b[1] != "nan":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, data_dir: str, sql: str, check_columns: bool = True) -> list[str]:
    """Problems found (empty when the two results agree)."""
    problems = []
    cols, expected = duckdb_rows(data_dir, sql)
    if check_columns and list(cols) != list(spark_df.columns):
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    got = spark_df.collect()
    if len(got) != len(expected):
        problems.append(f"row count: spark={len(got)} sql={len(expected)}")
    a = sorted(([_norm(v) for v in r] for r in got), key=_sort_key)
    b = sorted(([_norm(v) for v in r] for r in expected), key=_sort_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"first differing row:\n  spark={ra}\n  sql  ={rb}")
            break
    return problems
