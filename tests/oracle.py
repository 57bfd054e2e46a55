"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables.

Rows are compared as multisets after normalising values: decimals and
integers compare by numeric value, floats to nine significant digits, lists
become tuples. Order is not compared here; order-sensitive tests assert it
themselves.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

BANK_TABLES = ("branches", "customers", "employees", "accounts", "transactions", "cards", "loans",
               "loan_payments", "loan_rates")


def data_root(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in BANK_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        return d.normalize() if d != 0 else Decimal(0)
    if isinstance(v, float):
        return Decimal(f"{v:.9g}").normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, root: str, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    got = normalise(spark_rows(spark_df))
    con = duck(root)
    want = normalise(con.execute(sql).fetchall())
    if got == want:
        return ""
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"spark rows {sum(got.values())}, sql rows {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}")
