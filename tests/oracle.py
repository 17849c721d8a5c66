"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def connect(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in os.listdir(tables_dir):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            path = os.path.join(tables_dir, entry)
            pattern = os.path.join(path, "**", "*.parquet") if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    return con


def duck(sql: str, tables_dir: str):
    """Column names and rows of a DuckDB query."""
    cur = connect(tables_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 4)
        out.append((v is None, str(type(v)), repr(v) if v is not None else ""))
    return tuple(out)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_sql: str, tables_dir: str, ordered: bool = False,
                rel: float = 1e-9):
    """Rows of ``spark_df`` equal those of the DuckDB query (floats compared
    with a relative tolerance, as double sums depend on addition order)."""
    cols = spark_df.columns
    left = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    rcols, rrows = duck(duck_sql, tables_dir)
    assert rcols == cols, (rcols, cols)
    right = [tuple(norm(v) for v in r) for r in rrows]
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(left, right):
        assert _close(a, b, rel), (a, b)
