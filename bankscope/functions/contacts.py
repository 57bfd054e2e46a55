"""Comparison of contact details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_email(email: Column) -> Column:
    """E-mail with all outer white space removed and lower-cased (locale-independent)."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
