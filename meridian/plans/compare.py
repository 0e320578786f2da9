"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

from pyspark.sql import DataFrame

TABLES = ["datasets", "mapping_entries", "domain_edges", "readings", "upload_lines", "doc_pages",
          "chunk_store", "questions", "answers", "messages"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def duckdb_rows(sql: str, base: str, columns: list[str]):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def compare(df: DataFrame, sql: str, base: str, tol: float = 1e-6) -> list[str]:
    """Differences between ``df`` and ``sql`` run on DuckDB, as messages (empty = equal)."""
    columns = df.columns
    ours = [tuple(_norm(v) for v in r) for r in df.collect()]
    theirs = duckdb_rows(sql, base, columns)
    problems = []
    if len(ours) != len(theirs):
        problems.append(f"row count {len(ours)} != {len(theirs)}")
    a, b = sorted(ours, key=_sort_key), sorted(theirs, key=_sort_key)
    for x, y in zip(a, b):
        if not _close(x, y, tol):
            problems.append(f"row differs:\n  spark : {x}\n  duckdb: {y}")
            if len(problems) > 5:
                break
    return problems
