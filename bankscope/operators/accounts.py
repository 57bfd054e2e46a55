"""Analyses of the accounts table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankscope.functions.money import above_mean
from bankscope.functions.postings import distinct_postings, posting_day


def top_accounts(accounts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest balances of any status; ties go to the lower account id.

    Spark plans this as a per-partition top-n and a merge, never a full sort.
    """
    return (accounts.where(F.col("balance").isNotNull())
            .orderBy(F.col("balance").desc(), F.col("account_id").asc())
            .limit(n)
            .select("account_id", "customer_id", "account_type", "balance"))


TOP_ACCOUNTS_SQL = """
SELECT account_id, customer_id, account_type, balance FROM accounts
WHERE balance IS NOT NULL ORDER BY balance DESC, account_id LIMIT 10
"""


def inactive_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose status is not exactly 'ACTIVE' (case and spaces count); null status is skipped."""
    return (accounts.where(F.col("status") != F.lit("ACTIVE"))
            .select("account_id", "customer_id", "status", "balance"))


INACTIVE_ACCOUNTS_SQL = """
SELECT account_id, customer_id, status, balance FROM accounts WHERE status <> 'ACTIVE'
"""


def above_average_accounts(accounts: DataFrame, ordered: bool = True) -> DataFrame:
    """Accounts with a balance strictly above the exact mean of all non-null balances.

    The mean is a scalar subquery evaluated once; the comparison
    ``balance * count > sum`` avoids rounding the mean.
    """
    stats = accounts.agg(F.sum("balance").alias("s"), F.count("balance").alias("n"))
    total = stats.select("s").scalar()
    count = stats.select("n").scalar()
    out = (accounts.where(above_mean(F.col("balance"), total, count))
           .select("account_id", "customer_id", "balance"))
    return out.orderBy(F.col("balance").desc(), "account_id") if ordered else out


ABOVE_AVERAGE_ACCOUNTS_SQL = """
SELECT account_id, customer_id, balance FROM accounts
WHERE balance * (SELECT count(balance) FROM accounts) > (SELECT sum(balance) FROM accounts)
"""


def top_account_per_customer(accounts: DataFrame, n: int = 10) -> DataFrame:
    """Each customer's richest account (ties to the lower id), then the ``n`` richest of those.

    The per-customer pick is an aggregate (``max_by``) rather than a window,
    so it combines map-side and a customer with many accounts stays cheap.
    """
    best = (accounts.where(F.col("balance").isNotNull())
            .groupBy("customer_id")
            .agg(F.max_by(F.struct("account_id", "account_type", "balance"),
                          F.struct(F.col("balance"), -F.col("account_id"))).alias("a"))
            .select("customer_id", "a.account_id", "a.account_type", "a.balance"))
    return best.orderBy(F.col("balance").desc(), F.col("account_id").asc()).limit(n)


TOP_ACCOUNT_PER_CUSTOMER_SQL = """
SELECT customer_id, account_id, account_type, balance FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY balance DESC, account_id) AS rn
  FROM accounts WHERE balance IS NOT NULL) t
WHERE rn = 1 ORDER BY balance DESC, account_id LIMIT 10
"""


def account_date_anomalies(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts opened before their owner joined the bank, with the number of days early."""
    c = customers.select("customer_id", "join_date")
    return (accounts.select("account_id", "customer_id", "opened_date")
            .join(c, "customer_id", "inner")
            .where(F.col("opened_date") < F.col("join_date"))
            .select("account_id", "customer_id", "opened_date", "join_date",
                    F.datediff("join_date", "opened_date").cast("int").alias("days_early")))


ACCOUNT_DATE_ANOMALIES_SQL = """
SELECT a.account_id, a.customer_id, a.opened_date, c.join_date,
       CAST(c.join_date - a.opened_date AS INTEGER) AS days_early
FROM accounts a JOIN customers c ON c.customer_id = a.customer_id
WHERE a.opened_date < c.join_date
"""


def dormant_accounts(accounts: DataFrame, transactions: DataFrame,
                     as_of: dt.date = dt.date(2025, 12, 31), days: int = 365) -> DataFrame:
    """ACTIVE accounts with no posting in the ``days`` days ending on ``as_of``.

    Postings are reduced to one row per account (latest date up to ``as_of``
    and a flag for the window) before the join, so the join never sees the
    raw posting volume.
    """
    start = as_of - dt.timedelta(days=days - 1)
    day = posting_day(F.col("transaction_date"))
    per_account = (transactions.where(F.col("transaction_date").isNotNull() & (day <= F.lit(as_of)))
                   .groupBy("account_id")
                   .agg(F.max("transaction_date").alias("last_posting"),
                        F.max(F.when(day >= F.lit(start), F.lit(1))).alias("_recent")))
    return (accounts.where(F.col("status") == F.lit("ACTIVE"))
            .select("account_id", "customer_id")
            .join(per_account, "account_id", "left")
            .where(F.col("_recent").isNull())
            .select("account_id", "customer_id", "last_posting"))


DORMANT_ACCOUNTS_SQL = """
SELECT a.account_id, a.customer_id, p.last_posting FROM accounts a
LEFT JOIN (SELECT account_id, max(transaction_date) AS last_posting,
                  max(CASE WHEN CAST(transaction_date AS DATE) >= DATE '2025-01-01' THEN 1 END) AS recent
           FROM transactions
           WHERE transaction_date IS NOT NULL AND CAST(transaction_date AS DATE) <= DATE '2025-12-31'
           GROUP BY account_id) p ON p.account_id = a.account_id
WHERE a.status = 'ACTIVE' AND p.recent IS NULL
"""


def backdated_postings(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Postings dated on a calendar day before their account was opened."""
    a = accounts.select("account_id", "opened_date")
    t = transactions.where(F.col("transaction_date").isNotNull()).select(
        "transaction_id", "account_id", "transaction_date")
    joined = (t.join(a, "account_id", "inner")
              .where(posting_day(F.col("transaction_date")) < F.col("opened_date")))
    # Copies are identical, so de-duplicating after the filter is equivalent and cheaper.
    return (distinct_postings(joined)
            .select("transaction_id", "account_id", "transaction_date", "opened_date"))


BACKDATED_POSTINGS_SQL = """
SELECT DISTINCT t.transaction_id, t.account_id, t.transaction_date, a.opened_date
FROM transactions t JOIN accounts a ON a.account_id = t.account_id
WHERE CAST(t.transaction_date AS DATE) < a.opened_date
"""
