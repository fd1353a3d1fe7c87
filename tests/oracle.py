"""Compare a job's rows with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from tests.conftest import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con, sql: str) -> int:
    got = rows(df.collect())
    want = rows(con.sql(sql).fetchall())
    if got != want:
        only_got = sorted(set(got) - set(want), key=repr)[:5]
        only_want = sorted(set(want) - set(got), key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in job: {only_got}\nonly in SQL: {only_want}"
        )
    return len(got)
