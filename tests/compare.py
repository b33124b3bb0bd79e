"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("archive_games", "live_snapshots", "league_schedules", "club_schedules",
          "period_sides", "teams", "goal_models")


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return [tuple(r[rel.columns.index(c)] for c in columns) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def mismatches(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    left, right = normalised(spark_rows), normalised(duck_rows)
    out = []
    if len(left) != len(right):
        out.append(f"row counts differ: spark {len(left)} duckdb {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
            out.append(f"spark {a} != duckdb {b}")
            if len(out) >= limit:
                break
    return out
