"""Per-account ordered computations over postings.

Postings of an account are ordered by ``transaction_date`` and then ``transaction_id``. Most accounts have few enough
postings for one window. The bank's clearing account does not: it carries a large share of all postings. Accounts with
more than ``SLICE_ROWS`` postings are therefore cut into slices of an hour, and their order is a segmented scan:

1. a window over ``(account_id, _slice)`` does the work inside a slice;
2. of busy accounts, each slice is reduced to what later ones need from it (its last balance, its sum and its lowest
   running sum), and these are combined in the order of slices;
3. that table, with a row for each slice, joins back on the windows' own partitioning.

Postings are shuffled to remove repeats and for the windows, and not again. Results do not depend on the slices.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankscope.functions.codes import TRANSACTION_TYPES, signed_amount
from bankscope.functions.postings import distinct_postings, month_start, posting_day, posting_order

#: Accounts with more postings than this are cut into slices. It also bounds how many such accounts there can be.
SLICE_ROWS = 1_000_000
#: The parts of a busy account's postings in a join.
BUSY_PARTS = 1_000


def busy_accounts(transactions: DataFrame, slice_rows: int = SLICE_ROWS) -> list[int]:
    """The accounts with more than ``slice_rows`` postings; there is at most one for so many rows of the table."""
    counts = transactions.groupBy("account_id").agg(F.count("*").alias("n")).where(F.col("n") > slice_rows)
    return [r.account_id for r in counts.collect() if r.account_id is not None]


def of_accounts(postings: DataFrame, accounts: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The postings of ``accounts``, a table of distinct account ids.

    A join on the account alone would put all postings of a busy one into one task, and leave them there for
    whatever is done by account next. Busy accounts are therefore joined in ``BUSY_PARTS`` parts.
    """
    busy = busy_accounts(postings, slice_rows)
    if not busy:
        return postings.join(accounts, "account_id", "left_semi")
    is_busy, first = F.col("account_id").isin(busy), F.lit(0).cast("long")
    part = F.when(is_busy, F.pmod(F.xxhash64("transaction_id"), F.lit(BUSY_PARTS))).otherwise(first)
    parts = F.when(is_busy, F.sequence(first, F.lit(BUSY_PARTS - 1).cast("long"))).otherwise(F.array(first))
    return postings.withColumn("_part", part).join(accounts.select("account_id", F.explode(parts).alias("_part")),
                                                   ["account_id", "_part"], "left_semi").select(*postings.columns)


def sliced(postings: DataFrame, busy: list[int]) -> DataFrame:
    """Add ``_slice``, the hour of a busy account's posting; it is null for all other accounts."""
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("transaction_date"))
    return postings.withColumn("_slice", F.when(F.col("account_id").isin(busy), hour) if busy else F.lit(None).cast("long"))


def in_slice() -> WindowSpec:
    return Window.partitionBy("account_id", "_slice").orderBy("transaction_date", "transaction_id")


def carried(rows: DataFrame, summary: dict[str, Column], carry: Callable[[DataFrame, WindowSpec], DataFrame]) -> DataFrame:
    """Add to the rows of busy accounts what earlier slices leave to theirs; it is null for all other rows.

    ``summary`` has aggregates over a slice. ``carry`` turns them into the added columns, given the window of an
    account's slices in order.
    """
    slices = rows.where(F.col("_slice").isNotNull()).groupBy(F.col("account_id").alias("_account"), F.col("_slice").alias("_of")) \
        .agg(*(column.alias(name) for name, column in summary.items()))
    slices = carry(slices, Window.partitionBy("_account").orderBy("_of")).drop(*summary)
    return rows.join(slices, (F.col("account_id") == F.col("_account")) & (F.col("_slice") == F.col("_of")), "left").drop("_account", "_of")


def with_previous(postings: DataFrame, value: str, out: str, busy: list[int]) -> DataFrame:
    """Add ``out``, the ``value`` of the account's previous posting, ``_has_prev``, and ``_slice``.

    ``postings`` must be distinct and have non-null dates; ``busy`` comes from :func:`busy_accounts`.
    """
    w = in_slice()
    rows = sliced(postings, busy).withColumn(out, F.lag(value).over(w)).withColumn("_has_prev", F.row_number().over(w) > 1)
    if not busy:
        return rows
    rows = carried(rows, {"_last": F.max_by(F.col(value), posting_order())}, lambda slices, order: slices.withColumns(
        {"_before": F.lag("_last").over(order), "_follows": F.row_number().over(order) > 1}))
    return rows.withColumn(out, F.when(F.col("_has_prev"), F.col(out)).otherwise(F.col("_before"))) \
        .withColumn("_has_prev", F.col("_has_prev") | F.coalesce("_follows", F.lit(False))).drop("_before", "_follows")


def balance_changes(transactions: DataFrame, account_id: int | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """For each posting, ``balance_after`` minus that of the account's previous posting.

    ``account_id=None`` covers every account; a value keeps that one account.
    The first posting of an account has a null change.
    """
    t = transactions.where(F.col("transaction_date").isNotNull())
    if account_id is not None:
        t = t.where(F.col("account_id") == F.lit(account_id))
    t = with_previous(distinct_postings(t, "account_id", "transaction_id", "transaction_date",
                                        "transaction_type", "amount", "balance_after"),
                      "balance_after", "_prev_balance", busy_accounts(t, slice_rows))
    return t.select("account_id", "transaction_id", "transaction_date", "transaction_type", "amount",
                    "balance_after",
                    (F.col("balance_after") - F.col("_prev_balance")).cast("decimal(15,2)")
                    .alias("balance_change"))


BALANCE_CHANGES_SQL = """
SELECT account_id, transaction_id, transaction_date, transaction_type, amount, balance_after,
       balance_after - lag(balance_after) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
         AS balance_change
FROM (SELECT DISTINCT * FROM transactions WHERE transaction_date IS NOT NULL) t
"""


def _replayed(transactions: DataFrame, opening_balances: DataFrame | None, extra_columns: tuple[str, ...],
              slice_rows: int) -> DataFrame:
    """The postings that the replay counts, with ``_sum``, ``_low`` and ``_low_before``.

    ``_sum`` is the opening balance plus the running sum of signed amounts, ``_low`` the lowest it has been, 0 at most,
    and ``_low_before`` the same up to the posting before. The floored balance is ``_sum - _low``, and what a posting
    takes off the lowest sum is the shortfall that the floor forgets.
    """
    t = transactions.where(F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
                           & F.col("transaction_type").isin(*TRANSACTION_TYPES))
    busy = busy_accounts(t, slice_rows)
    t = distinct_postings(t, "transaction_id", "account_id", "transaction_date", "transaction_type", "amount",
                          *[c for c in extra_columns if c != "transaction_date"])
    zero = F.lit(Decimal("0.00"))
    start = zero
    if opening_balances is not None:
        t = t.join(opening_balances.select("account_id", "opening_balance"), "account_id", "left")
        start = F.coalesce("opening_balance", zero)
    so_far, before = (in_slice().rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
    t = sliced(t, busy).withColumn("_x", signed_amount(F.col("transaction_type"), F.col("amount")))
    t = t.withColumn("_sum", F.sum("_x").over(so_far))
    t = t.withColumn("_low", F.min("_sum").over(so_far)).withColumn("_low_before", F.min("_sum").over(before))
    lowest = zero
    if busy:
        def add_up(slices: DataFrame, order: WindowSpec) -> DataFrame:
            earlier = order.rowsBetween(Window.unboundedPreceding, -1)
            slices = slices.withColumn("_from", F.coalesce(F.sum("_total").over(earlier), zero))
            return slices.withColumn("_least", F.min(F.col("_from") + F.col("_lowest")).over(earlier))

        t = carried(t, {"_total": F.sum("_x"), "_lowest": F.min("_sum")}, add_up)
        lowest = F.least(zero, start + F.col("_least"))
        start = start + F.coalesce("_from", zero)
    return t.withColumns({"_sum": start + F.col("_sum"), "_low": F.least(lowest, start + F.col("_low")),
                          "_low_before": F.least(lowest, start + F.col("_low_before"))})


def replay_ledger(transactions: DataFrame, opening_balances: DataFrame | None = None,
                  extra_columns: tuple[str, ...] = (), slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Recompute each account's running balance from its postings, floored at zero.

    ``balance = max(previous + signed amount, 0)``; the shortfall is forgotten. ``opening_balances``
    (account_id, opening_balance) defaults to 0.00. Postings with a null date or amount or a type outside the six
    codes are left out. ``extra_columns`` are passed through from the postings.
    """
    return _replayed(transactions, opening_balances, extra_columns, slice_rows).select(
        "transaction_id", "account_id", *extra_columns,
        (F.col("_sum") - F.col("_low")).cast("decimal(24,2)").alias("replayed_balance"))


def overdraft_pressure(transactions: DataFrame, opening_balances: DataFrame | None = None,
                       slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per account and month: the postings that would have taken the replayed balance below zero, and by how much.

    The balance is that of :func:`replay_ledger`, which forgets each shortfall. Reaching exactly 0 is none.
    """
    shortfall = F.col("_low_before") - F.col("_low")
    return _replayed(transactions, opening_balances, (), slice_rows).where(shortfall > 0).groupBy(
        "account_id", month_start(F.col("transaction_date")).alias("month")).agg(
        F.count("*").alias("floor_hits"), F.sum(shortfall).cast("decimal(24,2)").alias("shortfall_total"))


REPLAY_LEDGER_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, account_id, transaction_date, transaction_type, amount FROM transactions
           WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
             AND transaction_type IN ('DEPOSIT','TRANSFER_IN','INTEREST','WITHDRAWAL','TRANSFER_OUT','FEE')),
     s AS (SELECT *, sum(CASE WHEN transaction_type IN ('DEPOSIT','TRANSFER_IN','INTEREST') THEN amount ELSE -amount END)
                     OVER w AS s
           FROM t WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id
                               ROWS UNBOUNDED PRECEDING))
SELECT transaction_id, account_id, s - least(0, min(s) OVER w) AS replayed_balance
FROM s WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id ROWS UNBOUNDED PRECEDING)
"""


OVERDRAFT_PRESSURE_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, account_id, transaction_date, transaction_type, amount FROM transactions
           WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
             AND transaction_type IN ('DEPOSIT','TRANSFER_IN','INTEREST','WITHDRAWAL','TRANSFER_OUT','FEE')),
     s AS (SELECT *, CASE WHEN transaction_type IN ('DEPOSIT','TRANSFER_IN','INTEREST') THEN amount ELSE -amount END AS x,
                  sum(x) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id ROWS UNBOUNDED PRECEDING) AS s FROM t),
     b AS (SELECT *, s - least(0, min(s) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id
                                               ROWS UNBOUNDED PRECEDING)) AS balance FROM s),
     p AS (SELECT *, coalesce(lag(balance) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id), 0) + x AS reached FROM b)
SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS floor_hits, -sum(reached) AS shortfall_total
FROM p WHERE reached < 0 GROUP BY 1, 2
"""


def ledger_reconciliation(transactions: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Postings whose stored balance does not follow from the previous stored balance.

    ``expected_balance = max(previous balance_after + signed amount, 0)`` for
    every posting after an account's first; it is null for a null amount or
    an unknown type, and such postings are reported too.
    """
    dated = transactions.where(F.col("transaction_date").isNotNull())
    t = distinct_postings(dated, "transaction_id", "account_id", "transaction_date", "transaction_type", "amount", "balance_after")
    t = with_previous(t, "balance_after", "_prev_balance", busy_accounts(dated, slice_rows)).where(F.col("_has_prev"))
    expected = F.greatest(F.col("_prev_balance") + signed_amount(F.col("transaction_type"),
                                                                 F.col("amount")),
                          F.lit(Decimal("0.00"))).cast("decimal(24,2)")
    expected = F.when(F.col("amount").isNotNull()
                      & F.col("transaction_type").isin(*TRANSACTION_TYPES), expected)
    return (t.withColumn("expected_balance", expected)
            .where(F.col("expected_balance").isNull()
                   | (F.col("expected_balance") != F.col("balance_after")))
            .select("transaction_id", "account_id", "expected_balance",
                    F.col("balance_after").alias("stored_balance")))


LEDGER_RECONCILIATION_SQL = """
WITH t AS (SELECT *, lag(balance_after) OVER w AS prev, row_number() OVER w AS rn
           FROM (SELECT DISTINCT * FROM transactions WHERE transaction_date IS NOT NULL) x
           WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)),
     e AS (SELECT *, CASE WHEN amount IS NOT NULL AND transaction_type IN
                    ('DEPOSIT','TRANSFER_IN','INTEREST','WITHDRAWAL','TRANSFER_OUT','FEE') THEN
                    greatest(prev + CASE WHEN transaction_type IN ('DEPOSIT','TRANSFER_IN','INTEREST')
                                         THEN amount ELSE -amount END, 0) END AS expected
           FROM t WHERE rn > 1)
SELECT transaction_id, account_id, expected AS expected_balance, balance_after AS stored_balance
FROM e WHERE expected IS NULL OR expected <> balance_after
"""


def account_balance_check(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accounts whose balance snapshot differs from the stored balance after their latest posting.

    Copies of a posting are identical, so the latest posting can be picked
    with ``max_by`` straight from the raw rows, an aggregate that combines
    map-side; no de-duplication shuffle is needed.
    """
    last = (transactions.where(F.col("transaction_date").isNotNull())
            .groupBy("account_id")
            .agg(F.max_by(F.col("balance_after"), posting_order()).alias("last_balance_after")))
    return (accounts.select("account_id", "balance").join(last, "account_id", "inner")
            .where(F.col("balance").isNull() | (F.col("balance") != F.col("last_balance_after")))
            .select("account_id", "balance", "last_balance_after",
                    (F.col("balance") - F.col("last_balance_after")).cast("decimal(15,2)")
                    .alias("difference")))


ACCOUNT_BALANCE_CHECK_SQL = """
WITH l AS (SELECT account_id, arg_max(balance_after, epoch_us(transaction_date)::HUGEINT * 10000000000000000000 + transaction_id)
                  AS last_balance_after
           FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT a.account_id, a.balance, l.last_balance_after, a.balance - l.last_balance_after AS difference
FROM accounts a JOIN l ON l.account_id = a.account_id
WHERE a.balance IS NULL OR a.balance <> l.last_balance_after
"""


def daily_closing_balances(transactions: DataFrame) -> DataFrame:
    """Per account and day with postings: the posting count and the day's last stored balance."""
    t = distinct_postings(transactions.where(F.col("transaction_date").isNotNull()), "transaction_id",
                          "account_id", "transaction_date", "balance_after")
    return (t.groupBy("account_id", posting_day(F.col("transaction_date")).alias("day"))
            .agg(F.count(F.lit(1)).alias("posting_count"),
                 F.max_by(F.col("balance_after"), posting_order()).alias("closing_balance")))


DAILY_CLOSING_BALANCES_SQL = """
SELECT account_id, CAST(transaction_date AS DATE) AS day, count(*) AS posting_count,
       arg_max(balance_after, epoch_us(transaction_date)::HUGEINT * 10000000000000000000 + transaction_id) AS closing_balance
FROM (SELECT DISTINCT * FROM transactions WHERE transaction_date IS NOT NULL) t GROUP BY 1, 2
"""


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """Monthly statements per account: postings, credits, debits, opening and closing stored balance.

    The opening balance is the previous statement month's closing balance;
    that window runs over one row per account and month.
    """
    from bankscope.functions.codes import CREDIT_TYPES, DEBIT_TYPES

    t = distinct_postings(transactions.where(F.col("transaction_date").isNotNull()), "transaction_id",
                          "account_id", "transaction_date", "transaction_type", "amount", "balance_after")
    ty = F.col("transaction_type")
    m = (t.groupBy("account_id", month_start(F.col("transaction_date")).alias("month"))
         .agg(F.count(F.lit(1)).alias("posting_count"),
              F.sum(F.when(ty.isin(*CREDIT_TYPES), F.col("amount"))).alias("_cr"),
              F.sum(F.when(ty.isin(*DEBIT_TYPES), F.col("amount"))).alias("_db"),
              F.max_by(F.col("balance_after"), posting_order()).alias("closing_balance")))
    w = Window.partitionBy("account_id").orderBy("month")
    zero = F.lit(Decimal("0.00"))
    return m.select("account_id", "month", "posting_count",
                    F.coalesce("_cr", zero).cast("decimal(24,2)").alias("total_credits"),
                    F.coalesce("_db", zero).cast("decimal(24,2)").alias("total_debits"),
                    F.lag("closing_balance").over(w).alias("opening_balance"),
                    "closing_balance")


MONTHLY_STATEMENTS_SQL = """
WITH m AS (SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS posting_count,
                  coalesce(sum(amount) FILTER (WHERE transaction_type IN ('DEPOSIT','TRANSFER_IN','INTEREST')), 0) AS total_credits,
                  coalesce(sum(amount) FILTER (WHERE transaction_type IN ('WITHDRAWAL','TRANSFER_OUT','FEE')), 0) AS total_debits,
                  arg_max(balance_after, epoch_us(transaction_date)::HUGEINT * 10000000000000000000 + transaction_id) AS closing_balance
           FROM (SELECT DISTINCT * FROM transactions WHERE transaction_date IS NOT NULL) t GROUP BY 1, 2)
SELECT account_id, month, posting_count, total_credits, total_debits,
       lag(closing_balance) OVER (PARTITION BY account_id ORDER BY month) AS opening_balance, closing_balance
FROM m
"""
