"""Helpers shared by the tests: the session, test-data folders and result comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from tripyard.schemas import LANDED_FILES_TABLE, PAYMENT_TABLE, RAW_TABLES, ZONE_TABLE

TABLES = [*RAW_TABLES.values(), ZONE_TABLE, PAYMENT_TABLE, LANDED_FILES_TABLE]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, e.g. 'sf0.01', under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL on DuckDB with each table of the folder registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return ("", None)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        return ("n", Decimal(value).normalize() if isinstance(value, Decimal) else Decimal(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", float(f"{value:.10g}"))
    if isinstance(value, datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, date):
        return ("d", value.isoformat())
    return ("s", str(value))


def normalized_bag(rows) -> Counter:
    """Rows as a multiset of normalized tuples (order-free, float-tolerant)."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def bag_difference(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty text when both row bags agree, else a short description."""
    left, right = normalized_bag(spark_rows), normalized_bag(sql_rows)
    if left == right:
        return ""
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return (
        f"spark {sum(left.values())} rows, sql {sum(right.values())} rows; "
        f"only in spark: {only_left}; only in sql: {only_right}"
    )
