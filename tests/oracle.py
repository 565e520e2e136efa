"""Compare a Spark job's rows with the SQL statement of its expected result, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("train_users", "test_users", "web_sessions", "timed_requests", "countries", "age_gender_bkts")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{round(v, 9):.9f}")
    if isinstance(v, int):
        return (2, f"{float(v):.9f}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if hasattr(v, "toArray"):
        return (4, tuple(_norm(float(x)) for x in v.toArray()))
    return (5, str(v))


def normalised(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(df, folder: str, sql: str, max_report: int = 5):
    """Return a list of problems (empty when the job and the SQL agree)."""
    problems = []
    cols, expected = duck_rows(folder, sql)
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
        return problems
    got = normalised([tuple(r) for r in df.collect()])
    want = normalised(expected)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    if got != want:
        gs, ws = set(got), set(want)
        extra = list(gs - ws)[:max_report]
        missing = list(ws - gs)[:max_report]
        problems.append(f"rows differ; spark only {extra}; sql only {missing}")
    return problems
