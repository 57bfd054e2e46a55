"""Posting-level analyses.

Filters run before :func:`distinct_postings` wherever they only look at a
row's own columns: copies of a posting are identical, so a copy passes a
filter exactly when the original does, and de-duplicating fewer rows is
cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankscope.functions.codes import direction, signed_amount
from bankscope.functions.money import exact_sum, mean_2
from bankscope.functions.postings import distinct_postings, month_start, posting_day


def transaction_type_summary(transactions: DataFrame) -> DataFrame:
    """Count, exact total and mean amount (half-up to cents) per transaction type as stored."""
    t = distinct_postings(transactions.select("transaction_id", "transaction_type", "amount"))
    return (t.groupBy("transaction_type")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 exact_sum(F.col("amount")).alias("total_amount"),
                 mean_2(F.col("amount")).alias("avg_amount"))
            .orderBy(F.col("total_amount").desc_nulls_last(), "transaction_type"))


TRANSACTION_TYPE_SUMMARY_SQL = """
SELECT transaction_type, count(*) AS transaction_count, sum(amount) AS total_amount,
       CASE WHEN count(amount) > 0 THEN sign(sum(amount)) *
         CAST((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + count(amount)) // (2 * count(amount)) AS DECIMAL(38,0)) / 100
       END AS avg_amount
FROM (SELECT DISTINCT * FROM transactions) t GROUP BY transaction_type
"""


def monthly_volume(transactions: DataFrame) -> DataFrame:
    """Gross posting amount per calendar month (debits add too) and its running total.

    The running total is a window without partitioning, which is fine here:
    it runs over one row per month after the aggregation.
    """
    t = distinct_postings(transactions.where(F.col("transaction_date").isNotNull())
                          .select("transaction_id", "transaction_date", "amount"))
    m = t.groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        exact_sum(F.col("amount")).alias("monthly_volume"))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (m.withColumn("cumulative_volume", F.sum("monthly_volume").over(w).cast("decimal(34,2)"))
            .orderBy("month"))


MONTHLY_VOLUME_SQL = """
SELECT month, monthly_volume, sum(monthly_volume) OVER (ORDER BY month) AS cumulative_volume
FROM (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(amount) AS monthly_volume
      FROM (SELECT DISTINCT * FROM transactions WHERE transaction_date IS NOT NULL) t GROUP BY 1) m
"""


def withdrawal_bursts(transactions: DataFrame, more_than: int = 5) -> DataFrame:
    """Account-days with more than ``more_than`` postings of type exactly 'WITHDRAWAL'."""
    w = transactions.where((F.col("transaction_type") == F.lit("WITHDRAWAL"))
                           & F.col("transaction_date").isNotNull())
    t = distinct_postings(w.select("transaction_id", "account_id", "transaction_date", "amount"))
    return (t.groupBy("account_id", posting_day(F.col("transaction_date")).alias("day"))
            .agg(F.count(F.lit(1)).alias("withdrawal_count"),
                 exact_sum(F.col("amount")).alias("withdrawal_total"))
            .where(F.col("withdrawal_count") > F.lit(more_than))
            .orderBy(F.col("withdrawal_count").desc(), "account_id", "day"))


WITHDRAWAL_BURSTS_SQL = """
SELECT account_id, CAST(transaction_date AS DATE) AS day, count(*) AS withdrawal_count, sum(amount) AS withdrawal_total
FROM (SELECT DISTINCT * FROM transactions) t
WHERE transaction_type = 'WITHDRAWAL' AND transaction_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 5
"""


def classify_transactions(transactions: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Add direction (+1 credit, -1 debit, null otherwise) and signed amount to every posting.

    With ``labels`` (transaction code to description text) a ``label``
    column is added from a literal map; codes without a label get null.
    """
    t = distinct_postings(transactions.select("transaction_id", "transaction_type", "amount"))
    ty = F.col("transaction_type")
    cols = [F.col("transaction_id"), ty, direction(ty).alias("direction"),
            signed_amount(ty, F.col("amount")).alias("signed_amount")]
    if labels:
        lookup = F.create_map(*[F.lit(x) for kv in sorted(labels.items()) for x in kv])
        cols.append(F.try_element_at(lookup, ty).alias("label"))
    return t.select(*cols)


CLASSIFY_TRANSACTIONS_SQL = """
SELECT DISTINCT transaction_id, transaction_type,
       CAST(CASE WHEN transaction_type IN ('DEPOSIT','TRANSFER_IN','INTEREST') THEN 1
                 WHEN transaction_type IN ('WITHDRAWAL','TRANSFER_OUT','FEE') THEN -1 END AS INTEGER) AS direction,
       CASE WHEN transaction_type IN ('DEPOSIT','TRANSFER_IN','INTEREST') THEN amount
            WHEN transaction_type IN ('WITHDRAWAL','TRANSFER_OUT','FEE') THEN -amount END AS signed_amount
FROM transactions
"""
