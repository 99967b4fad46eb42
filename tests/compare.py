"""Order-insensitive comparison of query results with DuckDB SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["dump_records", "traffic_lines", "cover_lines", "stop_words", "lemma_lexicon"]


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_result, duck_result, digits: int = 9):
    scols, srows = spark_result
    dcols, drows = duck_result
    assert list(scols) == list(dcols), (scols, dcols)
    a, b = normalise(srows, digits), normalise(drows, digits)
    if a != b:
        only_s = list((a - b).items())[:3]
        only_d = list((b - a).items())[:3]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; only spark: {only_s}; only sql: {only_d}")
