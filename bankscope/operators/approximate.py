"""Approximate statistics and sampling over postings.

Sketches (HyperLogLog++, the Greenwald-Khanna quantile summary) are merged
map-side, so each costs a single pass and a shuffle of small per-partition
states regardless of data volume. Where an exact answer costs the same
single aggregation, it is used instead of a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankscope.functions.codes import TRANSACTION_TYPES
from bankscope.functions.postings import distinct_postings, month_start


def approx_monthly_active_accounts(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posting accounts per month (HyperLogLog++, relative error ``rsd``).

    A distinct count ignores repeated rows, so no de-duplication is needed.
    """
    return (transactions.where(F.col("transaction_date").isNotNull())
            .groupBy(month_start(F.col("transaction_date")).alias("month"))
            .agg(F.approx_count_distinct("account_id", rsd).cast("double")
                 .alias("active_accounts_estimate")))


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per transaction code.

    ``percentile_approx`` returns values taken from the data with rank error
    at most n / ``accuracy``.
    """
    t = distinct_postings(transactions.where(F.col("transaction_type").isin(*TRANSACTION_TYPES)
                                             & F.col("amount").isNotNull())
                          .select("transaction_id", "transaction_type", "amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("transaction_type").agg(q.alias("_q"))
            .select("transaction_type", *[F.col("_q")[i].cast("decimal(14,2)").alias(n)
                                          for i, n in enumerate(("p50", "p90", "p99"))]))


def frequent_accounts(transactions: DataFrame, support: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``support`` of all postings, with their share.

    Counts per account are one aggregate with map-side combining; the total
    is a scalar subquery over those counts. Shares are exact.
    """
    per_acc = (distinct_postings(transactions.select("transaction_id", "account_id"))
               .groupBy("account_id").agg(F.count(F.lit(1)).alias("_n")))
    total = per_acc.agg(F.sum("_n")).scalar()
    return (per_acc.select("account_id", (F.col("_n") / total).cast("double").alias("share_estimate"))
            .where(F.col("share_estimate") >= F.lit(support)))


FREQUENT_ACCOUNTS_SQL = """
WITH c AS (SELECT account_id, count(*) AS n FROM (SELECT DISTINCT transaction_id, account_id FROM transactions) t GROUP BY 1)
SELECT account_id, CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) AS share_estimate FROM c
WHERE CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) >= 0.01
"""


def sample_transactions_by_type(transactions: DataFrame, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    """Stratified sample: each posting of the six codes is kept with probability ``fraction``.

    The draw is a hash of (transaction_id, seed) mapped to [0, 1), so it is
    independent per posting, identical for copies of a posting, and the same
    for the same seed however the data is partitioned. Sampling happens before
    de-duplication, which then only sees the sample.
    """
    u = (F.xxhash64(F.col("transaction_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / F.lit(float(1 << 53)))
    drawn = transactions.where(F.col("transaction_type").isin(*TRANSACTION_TYPES)
                               & (u < F.lit(fraction)))
    return distinct_postings(drawn)
