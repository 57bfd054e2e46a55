"""Account activity patterns over time: sessions and rolling withdrawal windows.

Both are per-account, time-ordered computations, so both avoid a window
partitioned by account alone (the clearing account would be one task):

* sessions use the previous-posting helper of :mod:`bankscope.operators.ledger` to find session starts, then
  carry the latest start across the slices of busy accounts;
* rolling 24-hour windows copy each posting into its own day bucket and,
  as context, into the next day's, so a range window inside one bucket sees
  every posting of the preceding 24 hours. Each posting is copied once; no
  pairs of postings are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankscope.functions.postings import distinct_postings, posting_day
from bankscope.operators.ledger import REPLAY_LEDGER_SQL, SLICE_ROWS, busy_accounts, carried, in_slice, with_previous


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def account_sessions(transactions: DataFrame, gap_minutes: int = 30, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Activity sessions per account: a new session starts after more than ``gap_minutes`` of silence.

    A gap of exactly ``gap_minutes`` continues the session. Returns
    account_id, session_start, session_end, posting_count.
    """
    t = transactions.where(F.col("transaction_date").isNotNull()).select("transaction_id", "account_id", "transaction_date")
    busy = busy_accounts(t, slice_rows)
    t = with_previous(distinct_postings(t), "transaction_date", "_prev_ts", busy)
    gap = micros(F.col("transaction_date")) - micros(F.col("_prev_ts"))
    start = F.when(~F.col("_has_prev") | (gap > F.lit(gap_minutes * 60_000_000)), F.col("transaction_date"))
    so_far = in_slice().rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("session_start", F.max(start).over(so_far))
    if busy:
        t = carried(t, {"_latest": F.max("session_start")}, lambda slices, order: slices.withColumn(
            "_open", F.max("_latest").over(order.rowsBetween(Window.unboundedPreceding, -1)))) \
            .withColumn("session_start", F.coalesce("session_start", "_open"))
    return t.groupBy("account_id", "session_start").agg(F.max("transaction_date").alias("session_end"),
                                                        F.count(F.lit(1)).alias("posting_count"))


ACCOUNT_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, account_id, transaction_date FROM transactions
           WHERE transaction_date IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(transaction_date) OVER w IS NULL
                            OR transaction_date - lag(transaction_date) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
           FROM t WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id
                                  ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT account_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
       count(*) AS posting_count
FROM n GROUP BY account_id, k
"""


def rolling_withdrawals(transactions: DataFrame, hours: int = 24) -> DataFrame:
    """For each WITHDRAWAL posting p: count and total of the account's withdrawals in (p - hours, p].

    Postings at the same instant as p are included. ``hours`` must not
    exceed 24, the width of a day bucket.
    """
    if hours > 24:
        raise ValueError("rolling windows span at most one day bucket")
    t = distinct_postings(transactions.where((F.col("transaction_type") == F.lit("WITHDRAWAL"))
                                             & F.col("transaction_date").isNotNull())
                          .select("transaction_id", "account_id", "transaction_date", "amount"))
    day = posting_day(F.col("transaction_date"))
    copies = t.select("*", F.explode(F.array(
        F.struct(day.alias("_bucket"), F.lit(False).alias("_context")),
        F.struct(F.date_add(day, 1).alias("_bucket"), F.lit(True).alias("_context")))).alias("_b"))
    copies = copies.select("transaction_id", "account_id", "transaction_date", "amount",
                           "_b._bucket", "_b._context", micros(F.col("transaction_date")).alias("_us"))
    w = (Window.partitionBy("account_id", "_bucket").orderBy("_us")
         .rangeBetween(-(hours * 3_600_000_000 - 1), 0))
    return (copies.withColumn("rolling_count", F.count(F.lit(1)).over(w))
            .withColumn("rolling_total", F.sum("amount").over(w).cast("decimal(24,2)"))
            .where(~F.col("_context"))
            .select("transaction_id", "account_id", "transaction_date", "rolling_count",
                    "rolling_total"))


ROLLING_WITHDRAWALS_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, account_id, transaction_date, amount FROM transactions
           WHERE transaction_type = 'WITHDRAWAL' AND transaction_date IS NOT NULL)
SELECT transaction_id, account_id, transaction_date,
       count(*) OVER w AS rolling_count, sum(amount) OVER w AS rolling_total
FROM t WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date
                    RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
"""


def hourly_volume(transactions: DataFrame) -> DataFrame:
    """Posting count and exact amount per tumbling hour of transaction_date and type as stored."""
    t = distinct_postings(transactions.where(F.col("transaction_date").isNotNull()),
                          "transaction_id", "transaction_date", "transaction_type", "amount")
    return (t.groupBy(F.window("transaction_date", "1 hour").start.alias("window_start"),
                      "transaction_type")
            .agg(F.count(F.lit(1)).alias("posting_count"),
                 F.sum("amount").cast("decimal(24,2)").alias("total_amount")))


HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', transaction_date) AS window_start, transaction_type, count(*) AS posting_count,
       sum(amount) AS total_amount
FROM (SELECT DISTINCT * FROM transactions WHERE transaction_date IS NOT NULL) t GROUP BY 1, 2
"""


def large_amount_postings(transactions: DataFrame, threshold: str = "100000.00") -> DataFrame:
    """Postings whose amount is at least ``threshold``, one row per posting."""
    from decimal import Decimal

    t = transactions.where(F.col("amount") >= F.lit(Decimal(threshold)))
    return distinct_postings(t, "transaction_id", "account_id", "transaction_date",
                             "transaction_type", "amount")


LARGE_AMOUNT_POSTINGS_SQL = """
SELECT DISTINCT transaction_id, account_id, transaction_date, transaction_type, amount
FROM transactions WHERE amount >= 100000.00
"""


def account_running_balance(transactions: DataFrame) -> DataFrame:
    """Per account: postings counted by the ledger replay and the replayed balance after the last one."""
    from bankscope.operators.ledger import replay_ledger

    return (replay_ledger(transactions, extra_columns=("transaction_date",))
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("posting_count"),
                 F.max_by(F.col("replayed_balance"),
                          F.struct("transaction_date", "transaction_id")).alias("final_balance")))


ACCOUNT_RUNNING_BALANCE_SQL = f"""
WITH r AS ({REPLAY_LEDGER_SQL.strip()}),
     o AS (SELECT r.*, t.transaction_date FROM r JOIN (SELECT DISTINCT transaction_id, transaction_date FROM transactions) t
           USING (transaction_id))
SELECT account_id, count(*) AS posting_count,
       arg_max(replayed_balance, epoch_us(transaction_date)::HUGEINT * 10000000000000000000 + transaction_id)
         AS final_balance
FROM o GROUP BY account_id
"""
