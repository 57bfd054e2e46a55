"""Small typed tables built inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bankscope.sources.contracts import BY_NAME


def table(spark, name: str, rows: list[dict]):
    """A DataFrame with the declared schema of ``name``; columns missing from a row are null."""
    c = BY_NAME[name]
    return spark.createDataFrame([tuple(r.get(col) for col in c.column_names) for r in rows], c.schema)


def D(x) -> Decimal:
    return Decimal(str(x))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
