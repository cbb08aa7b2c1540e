"""Helpers for tests: run expected-result SQL in DuckDB and compare result tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SHOP_AND_LINEAGE = [
    "users",
    "merchants",
    "merchant_feed",
    "products",
    "carts",
    "cart_items",
    "shop_orders",
    "order_items",
    "payments",
    "lineage_nodes",
    "lineage_edges",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(path: str, sql: str, models: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SHOP_AND_LINEAGE:
        file = os.path.join(path, f"{name}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    for name, folder in (models or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return ("str", str(value))


def _sort_key(row):
    return tuple("" if v is None else repr(v) for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if {a[0], b[0]} == {"dec", "num"}:
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=1e-9)
    return False


def diff_tables(left, right, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two (columns, rows) results; empty when equal as multisets."""
    lcols, lrows = left
    rcols, rrows = right
    problems = []
    if list(lcols) != list(rcols):
        problems.append(f"columns differ: {list(lcols)} vs {list(rcols)}")
        return problems
    if len(lrows) != len(rrows):
        problems.append(f"row counts differ: {len(lrows)} vs {len(rrows)}")
    a = sorted(([_norm(v) for v in r] for r in lrows), key=_sort_key)
    b = sorted(([_norm(v) for v in r] for r in rrows), key=_sort_key)
    for ra, rb in zip(a, b):
        if len(problems) >= limit:
            break
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"row differs: {ra} vs {rb}")
    return problems
