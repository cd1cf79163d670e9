"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "eventide" / "plans" / "sql"
TABLES = ("app_events", "app_events_intraday", "label_rules", "upload_receipts")


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, Decimal):
        return ("f", float(value))
    if isinstance(value, dt.datetime):
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return repr(tuple(("f", round(v[1], 6)) if isinstance(v, tuple) and v and v[0] == "f" else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, name: str) -> None:
    columns, expected = duckdb_rows(data_dir, name)
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    got = sorted((_norm(tuple(r)) for r in spark_df.collect()), key=_sort_key)
    want = sorted((_norm(tuple(r)) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{name}: {g} != {w}"
