"""Loan and repayment analyses.

Payments are always reduced to one row per loan before they meet the loans
table, so a loan with a very long payment history is one pre-aggregated row
in every join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankscope.functions.money import exact_sum, mean_2, money_or_zero, pct_2, round_div
from bankscope.functions.postings import distinct_payments

CUTOFF = dt.date(2025, 12, 31)


def loan_type_summary(loans: DataFrame) -> DataFrame:
    """Per loan type: count, unweighted mean interest rate (half-up to 2 places) and total principal."""
    return (loans.groupBy("loan_type")
            .agg(F.count(F.lit(1)).alias("loan_count"),
                 mean_2(F.col("interest_rate"), precision=9).alias("avg_interest_rate"),
                 exact_sum(F.col("principal_amount")).alias("total_principal"))
            .orderBy(F.col("total_principal").desc_nulls_last(), "loan_type"))


LOAN_TYPE_SUMMARY_SQL = """
SELECT loan_type, count(*) AS loan_count,
       CASE WHEN count(interest_rate) > 0 THEN sign(sum(interest_rate)) *
         CAST((2 * abs(CAST(sum(interest_rate) * 100 AS HUGEINT)) + count(interest_rate)) // (2 * count(interest_rate)) AS DECIMAL(38,0)) / 100
       END AS avg_interest_rate,
       sum(principal_amount) AS total_principal
FROM loans GROUP BY loan_type
"""


def _payments_per_loan(loan_payments: DataFrame) -> DataFrame:
    return distinct_payments(loan_payments, "payment_id", "loan_id", "is_late", "amount_paid").groupBy(
        "loan_id").agg(
        F.count(F.lit(1)).alias("_payments"), F.count_if(F.col("is_late")).alias("_late"),
        F.sum("amount_paid").alias("_paid"))


def late_payment_rates(loans: DataFrame, loan_payments: DataFrame) -> DataFrame:
    """Share of payments flagged late per loan type; types without payments are absent."""
    per_loan = _payments_per_loan(loan_payments)
    return (per_loan.join(loans.select("loan_id", "loan_type"), "loan_id", "inner")
            .groupBy("loan_type")
            .agg(F.sum("_payments").cast("bigint").alias("payment_count"),
                 F.sum("_late").cast("bigint").alias("late_count"))
            .withColumn("late_pct", pct_2(F.col("late_count"), F.col("payment_count")))
            .orderBy(F.col("late_pct").desc(), "loan_type"))


LATE_PAYMENT_RATES_SQL = """
SELECT l.loan_type, count(*) AS payment_count, count(*) FILTER (WHERE p.is_late) AS late_count,
       CAST((2 * 10000 * count(*) FILTER (WHERE p.is_late) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS late_pct
FROM (SELECT DISTINCT * FROM loan_payments) p JOIN loans l ON l.loan_id = p.loan_id GROUP BY l.loan_type
"""


def _valid_schedule(loans: DataFrame) -> DataFrame:
    return loans.where(F.col("principal_amount").isNotNull() & F.col("start_date").isNotNull()
                       & (F.col("term_months") >= 1))


def _due_count(cutoff: dt.date, step_days: int, count_col: str = "term_months"):
    """Number of instalments ``start + step*k`` (1 <= k <= count) on or before ``cutoff``; a null count has none."""
    days = F.datediff(F.lit(cutoff), F.col("start_date"))
    due = F.least(F.col(count_col), F.floor(days / F.lit(step_days)).cast("int"))
    return F.when(F.col(count_col).isNull(), 0).otherwise(F.greatest(F.lit(0), due))


def installment_schedule(loans: DataFrame, cutoff: dt.date = CUTOFF, step_days: int = 30,
                         count_col: str = "term_months") -> DataFrame:
    """Each loan's instalments due by ``cutoff``: start + 30*k days, principal / term, no interest.

    ``count_col`` names the column holding how many instalments a loan has
    (its term by default; a column of paid counts lists only those). Only
    due instalments are generated: the sequence runs to the last k on or
    before the cutoff, never past it.
    """
    v = _valid_schedule(loans).withColumn("_n", _due_count(cutoff, step_days, count_col)).where(
        F.col("_n") >= 1)
    amount = round_div(F.col("principal_amount"), F.col("term_months"), places=2, scale=2,
                       precision=14)
    return (v.select("loan_id", "start_date", amount.alias("installment_amount"),
                     F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("installment_no"))
            .select("loan_id", F.col("installment_no").cast("int").alias("installment_no"),
                    F.date_add(F.col("start_date"), F.col("installment_no") * step_days).alias("due_date"),
                    "installment_amount"))


INSTALLMENT_SCHEDULE_SQL = """
SELECT l.loan_id, CAST(k.k AS INTEGER) AS installment_no, CAST(l.start_date + CAST(30 * k.k AS INTEGER) AS DATE) AS due_date,
       sign(l.principal_amount) * CAST((2 * abs(CAST(l.principal_amount * 100 AS HUGEINT)) + l.term_months)
         // (2 * l.term_months) AS DECIMAL(38,0)) / 100 AS installment_amount
FROM loans l, LATERAL (SELECT unnest(range(1, l.term_months + 1)) AS k) k
WHERE l.principal_amount IS NOT NULL AND l.start_date IS NOT NULL AND l.term_months >= 1
  AND l.start_date + CAST(30 * k.k AS INTEGER) <= DATE '2025-12-31'
"""


def missed_installments(loans: DataFrame, loan_payments: DataFrame, cutoff: dt.date = CUTOFF,
                        step_days: int = 30) -> DataFrame:
    """ACTIVE or DEFAULTED loans whose payments up to ``cutoff`` fall short of the instalments due.

    The due count comes from the schedule's closed form instead of
    exploding the schedule.
    """
    running = loans.where(F.col("status").isin("ACTIVE", "DEFAULTED"))
    due = running.select("loan_id", "status",
                         F.when(F.col("principal_amount").isNotNull() & F.col("start_date").isNotNull()
                                & (F.col("term_months") >= 1), _due_count(cutoff, step_days))
                         .otherwise(F.lit(0)).cast("bigint").alias("due_count"))
    paid = (distinct_payments(loan_payments.where(F.col("payment_date") <= F.lit(cutoff)), "payment_id",
                              "loan_id")
            .groupBy("loan_id").agg(F.count(F.lit(1)).alias("_paid")))
    return (due.join(paid, "loan_id", "left")
            .select("loan_id", "status", "due_count",
                    F.coalesce("_paid", F.lit(0)).cast("bigint").alias("paid_count"))
            .where(F.col("due_count") > F.col("paid_count"))
            .withColumn("missed_count", F.col("due_count") - F.col("paid_count")))


MISSED_INSTALLMENTS_SQL = """
WITH d AS (SELECT loan_id, status,
                  CASE WHEN principal_amount IS NOT NULL AND start_date IS NOT NULL AND term_months >= 1
                       THEN greatest(0, least(term_months, CAST(floor((DATE '2025-12-31' - start_date) / 30) AS BIGINT)))
                       ELSE 0 END AS due_count
           FROM loans WHERE status IN ('ACTIVE', 'DEFAULTED')),
     p AS (SELECT loan_id, count(*) AS paid FROM (SELECT DISTINCT * FROM loan_payments) x
           WHERE payment_date <= DATE '2025-12-31' GROUP BY 1)
SELECT d.loan_id, d.status, d.due_count, coalesce(p.paid, 0) AS paid_count, d.due_count - coalesce(p.paid, 0) AS missed_count
FROM d LEFT JOIN p ON p.loan_id = d.loan_id WHERE d.due_count > coalesce(p.paid, 0)
"""


def loan_outstanding(loans: DataFrame, loan_payments: DataFrame) -> DataFrame:
    """Principal still unpaid per loan from its recorded payments; no interest is charged."""
    paid = _payments_per_loan(loan_payments).select("loan_id", "_paid")
    paid_total = money_or_zero(F.col("_paid"))
    return (loans.select("loan_id", "principal_amount").join(paid, "loan_id", "left")
            .select("loan_id", "principal_amount", paid_total.alias("paid_total"),
                    (F.col("principal_amount") - paid_total).cast("decimal(25,2)").alias("outstanding")))


LOAN_OUTSTANDING_SQL = """
SELECT l.loan_id, l.principal_amount, coalesce(p.s, 0) AS paid_total, l.principal_amount - coalesce(p.s, 0) AS outstanding
FROM loans l LEFT JOIN (SELECT loan_id, sum(amount_paid) s FROM (SELECT DISTINCT * FROM loan_payments) x GROUP BY 1) p
  ON p.loan_id = l.loan_id
"""


def loan_portfolio_status(loans: DataFrame) -> DataFrame:
    """Loan counts and principal per type and status, with per-type subtotals and a grand total."""
    return (loans.rollup("loan_type", "status")
            .agg(F.count(F.lit(1)).alias("loan_count"),
                 exact_sum(F.col("principal_amount")).alias("total_principal")))


LOAN_PORTFOLIO_STATUS_SQL = """
SELECT loan_type, status, count(*) AS loan_count, sum(principal_amount) AS total_principal
FROM loans GROUP BY ROLLUP (loan_type, status)
"""


def chronic_late_payers(loans: DataFrame, loan_payments: DataFrame, at_least: int = 3) -> DataFrame:
    """Customers with at least ``at_least`` late payments over all their loans."""
    per_loan = _payments_per_loan(loan_payments)
    return (per_loan.join(loans.select("loan_id", "customer_id"), "loan_id", "inner")
            .groupBy("customer_id")
            .agg(F.sum("_payments").cast("bigint").alias("payment_count"),
                 F.sum("_late").cast("bigint").alias("late_count"))
            .where(F.col("late_count") >= F.lit(at_least))
            .withColumn("late_pct", pct_2(F.col("late_count"), F.col("payment_count"))))


CHRONIC_LATE_PAYERS_SQL = """
SELECT l.customer_id, count(*) AS payment_count, count(*) FILTER (WHERE p.is_late) AS late_count,
       CAST((2 * 10000 * count(*) FILTER (WHERE p.is_late) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS late_pct
FROM (SELECT DISTINCT * FROM loan_payments) p JOIN loans l ON l.loan_id = p.loan_id
GROUP BY l.customer_id HAVING count(*) FILTER (WHERE p.is_late) >= 3
"""
