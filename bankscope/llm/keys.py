"""Keys of rows that do not rely on their ids, which may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_key() -> Column:
    """A key of 62 bits from doc_id and text: equal for repeated rows only, and the same in every run."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).bitwiseAND(F.lit((1 << 62) - 1))
