"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("locations", "stores", "store_locations", "item_cards", "item_variants", "sales_prices",
          "item_ledger_entries", "value_entries", "pos_sales_entries", "pos_entry_status",
          "transfer_headers", "transfer_lines", "item_ledger_details", "document_headers", "document_lines")


def duck(staging_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(staging_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(cols, rows, order, places=6):
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i], places) for i in idx) for r in rows)


def diff(spark_cols, spark_rows, duck_cols, duck_rows, places=6, limit=5):
    """Differences between two results over the Spark column order; '' when equal."""
    missing = [c for c in spark_cols if c not in duck_cols]
    if missing:
        return f"oracle lacks columns {missing}"
    a = multiset(spark_cols, spark_rows, spark_cols, places)
    b = multiset(duck_cols, duck_rows, spark_cols, places)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, oracle {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in oracle: {only_b}")
