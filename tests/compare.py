"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr(_coarse(r)))


def _coarse(v):
    """Sort key with numbers rounded coarsely, so near-equal values line up."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "n":
        return ("n", None if v[1] is None else round(v[1], 2))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "n" and b[0] == "n":
            if a[1] is None or b[1] is None:
                return a[1] is b[1]
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-5)
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, columns: list[str] | None = None) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    columns = columns or cols
    got = spark_df.select(*columns).collect()
    exp_idx = [cols.index(c) for c in columns]
    exp = [tuple(r[i] for i in exp_idx) for r in expected]
    a, b = normalized(got), normalized(exp)
    if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
        only_spark = [r for r in a if r not in b][:5]
        only_duck = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} duckdb rows\n"
                             f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
