"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["engine_readings", "holdout_lines", "rul_lines", "score_requests", "window_specs", "stage_profiles",
          "request_log", "score_log", "alert_log", "calibrations", "model_runs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-6) -> list[str]:
    """Differences between the two results as a multiset of rows over the Spark result's columns."""
    cols, rows = run_sql(sql, data_dir)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return [f"columns differ: spark {spark_df.columns} vs sql {cols}"]
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    for g, w in zip(got, want):
        if not _close(g, w, rel):
            problems.append(f"row differs: spark {g} vs sql {w}")
            if len(problems) > 5:
                break
    return problems
