"""Comparison of a Spark result with a DuckDB statement over the raw tables."""

import math
import os

import duckdb

RAW_TABLES = (
    "customers", "accounts", "atm_pos", "credit_card", "loans", "kyc",
    "digital_logs", "fraud_events", "market_quotes", "partner_atm_pos", "partner_fraud_events",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        p = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, float) else (False, "f", x) for x in row)


def rows_equal(spark_rows, duck_rows, ordered=False):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    return a, b


def assert_same(df, source_dir, sql, ordered=False):
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(source_dir)
    duck_rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.execute(sql).description]
    assert cols == df.columns, (cols, df.columns)
    a, b = rows_equal(spark_rows, duck_rows, ordered)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
