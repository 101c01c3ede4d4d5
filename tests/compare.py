"""Comparing a Spark result with a DuckDB reference statement over the same raw tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

RAW_TABLES = (
    "station_registry",
    "station_products",
    "distributor_registry",
    "tank_snapshots",
    "population_report",
    "station_archive",
    "branch_tanks",
    "fuel_sales",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, source_dir: str, sql: str, digits: int = 6) -> None:
    """Same column names and the same multiset of rows (floats rounded to ``digits``)."""
    cols, expected = duckdb_rows(source_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    want = normalize(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
