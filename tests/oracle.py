"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "titles",
    "ratings",
    "crew",
    "principals",
    "people",
    "rating_updates",
    "dump_lines",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=None):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, float) and digits:
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        v = tuple(v.values())  # a struct, which Spark returns as a row
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits=None) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def differences(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5, digits: int | None = None) -> list[str]:
    """What differs; with ``digits``, doubles count as equal if so many digits agree."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns {list(spark_cols)} != {list(duck_cols)}")
    a, b = normalize(spark_rows, digits), normalize(duck_rows, digits)
    if a != b:
        only_spark = list((a - b).elements())[:limit]
        only_duck = list((b - a).elements())[:limit]
        problems.append(
            f"{sum(a.values())} spark rows vs {sum(b.values())} duckdb rows; "
            f"only in spark {only_spark}; only in duckdb {only_duck}"
        )
    return problems
