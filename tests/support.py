"""Helpers shared by the tests: table folders, DuckDB checks, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb

INPUT_TABLES = ["deals", "roster", "teams", "board_requests", "slot_map", "build_log"]
PACKAGE = Path(__file__).resolve().parent.parent / "tallyboard"


def data_dir(name: str) -> str:
    """A folder of input tables below ``$TEST_DATA_DIR`` (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def sql_file(relative: str) -> str:
    return (PACKAGE / relative).read_text()


def with_clean(query_sql: str) -> str:
    """A query over ``clean_deals`` made self-contained by inlining the clean-deal SQL."""
    return f"WITH clean_deals AS ({sql_file('operators/clean_deals.sql')}) {query_sql}"


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_bag(df) -> list[tuple]:
    return as_bag(df.collect())


def assert_same_rows(df, expected: list[tuple]) -> None:
    got = spark_bag(df)
    want = as_bag(expected)
    if got != want:
        gs, ws = set(got), set(want)
        missing = sorted(ws - gs, key=repr)[:5]
        extra = sorted(gs - ws, key=repr)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")


def composed_sql(final_file: str, relations: list[str], defs: dict[str, str]) -> str:
    """The SQL of ``final_file`` with the relations it reads inlined as CTEs, in order."""
    ctes = ",\n".join(f"{name} AS (\n{sql_file(defs[name])}\n)" for name in relations)
    final = sql_file(final_file)
    if not ctes:
        return final
    body = "\n".join(line for line in final.splitlines() if not line.startswith("--"))
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"
