"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np

SQL_DIR = Path(__file__).resolve().parent.parent / "basketcast" / "plans" / "sql"
TABLES = ("behavior_log", "item_catalog", "log_lines", "user_factors", "item_factors", "category_factors")


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(value, digits: int = 6):
    if isinstance(value, (float, np.floating, decimal.Decimal)):
        f = float(value)
        return round(f, digits) + 0.0 if np.isfinite(f) else f
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def canon_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(canon(v, digits) for v in row) for row in rows)


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.select(*cols).collect()
    a, b = canon_rows(got, digits), canon_rows(expected, digits)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows from Spark, {sum(b.values())} from DuckDB; "
            f"missing {missing}; unexpected {extra}"
        )
