"""Helpers for the posting (transactions) and payment tables.

The source sends some rows twice, identically. Rows equal in their id are one
posting, so most operators start from :func:`distinct_postings`. Because the
copies are identical in every column, a plain ``distinct`` over the columns
an operator needs removes them; it runs as a hash aggregate whose map-side
step collapses a heavily repeated row before the shuffle, instead of landing
all copies in one task (``dropDuplicates`` on the id alone would keep the
other columns in ``first()`` buffers and fall back to a sort-based aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_postings(transactions: DataFrame, *columns: str) -> DataFrame:
    """One row per ``transaction_id``: rows equal in the id are identical copies.

    ``columns`` (which must include ``transaction_id``) are kept; by default
    all. Name only what the caller needs: every kept column is part of the
    distinct key, so unnamed columns would be read and shuffled for nothing.
    """
    return (transactions.select(*columns) if columns else transactions).distinct()


def distinct_payments(loan_payments: DataFrame, *columns: str) -> DataFrame:
    """One row per ``payment_id``; rows equal in the id are identical copies. See :func:`distinct_postings`."""
    return (loan_payments.select(*columns) if columns else loan_payments).distinct()


def posting_day(ts: Column) -> Column:
    """Calendar date of a timestamp without time zone (independent of the session zone)."""
    return F.to_date(ts)


def month_start(ts_or_date: Column) -> Column:
    """First day of the calendar month, as a date.

    ``date_trunc`` would turn a timestamp without time zone into a zoned one,
    so this goes through the date.
    """
    return F.trunc(F.to_date(ts_or_date), "month")


def posting_order(prefix: str = "") -> Column:
    """Struct that orders postings within an account: by date, then id."""
    return F.struct(F.col(prefix + "transaction_date"), F.col(prefix + "transaction_id"))
