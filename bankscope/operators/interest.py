"""Interest on loans, and how their payments keep to the instalments.

Rates hold from a date until the loan's next one. What changes on a loan, its payments, rates and months, is laid out as
intervals between which nothing changes, not as a row for every day. Payments are first summed by loan and day, so that
the windows over a loan have at most a row for each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankscope.functions.money import round_div
from bankscope.functions.postings import distinct_payments, month_start
from bankscope.functions.spread import spread

LAST_DAY = dt.date(2025, 12, 31)
#: Days between instalments, and the days in arrears at which each bucket ends.
PERIOD_DAYS = 30
#: Months, payments and rates of a loan, roughly, to tell how many loans one task can take.
LOAN_EVENTS = 200
ARREARS = ((0, "CURRENT"), (30, "1-30"), (60, "31-60"), (90, "61-90"))
WORST_ARREARS = "OVER_90"
RATE = "struct<valid_from:date,rate_id:bigint,rate:decimal(5,2)>"


def rates_as_of(loans: DataFrame, loan_rates: DataFrame, day: str) -> DataFrame:
    """The loans with ``annual_rate``, the rate in force on their date ``day``.

    That is the latest one on or before it, by the higher rate_id if several start on one day. Loans without one are left out.
    """
    dated = loans.join(loan_rates.select("loan_id", "rate_id", "valid_from", "annual_rate"), "loan_id").where(F.col("valid_from") <= F.col(day))
    latest = dated.groupBy("loan_id").agg(F.max_by("annual_rate", F.struct("valid_from", "rate_id")).alias("annual_rate"))
    return loans.join(latest, "loan_id")


def amortised_schedule(loans: DataFrame, loan_rates: DataFrame) -> DataFrame:
    """Each loan's equal instalments, split into interest and principal, at the rate in force when it started.

    Nothing is rounded, and the principal parts of a loan add up to its principal. Loans without a principal, a term or a
    rate have no rows.
    """
    terms = loans.where((F.col("principal_amount").isNotNull()) & (F.col("term_months") >= 1)).select(
        "loan_id", "start_date", F.col("term_months").alias("n"), F.col("principal_amount").cast("double").alias("p"))
    r, n, k, p = F.col("annual_rate").cast("double") / 1200, F.col("n"), F.col("installment_no"), F.col("p")
    # Principal parts grow by the rate from one instalment to the next, from the first one that lets them add up to p.
    growth = F.log1p(r)
    principal = F.when(r == 0, p / n).otherwise(p * r * F.exp((k - 1) * growth) / F.expm1(n * growth))
    payment = F.when(r == 0, p / n).otherwise(p * r / -F.expm1(-n * growth))
    return rates_as_of(terms, loan_rates, "start_date").where("annual_rate is not null").withColumn(
        "installment_no", F.explode(F.sequence(F.lit(1), "n"))).select(
        "loan_id", "installment_no", F.date_add("start_date", k * PERIOD_DAYS).alias("due_date"), payment.alias("payment"),
        (payment - principal).alias("interest"), principal.alias("principal_part"))


AMORTISED_SCHEDULE_SQL = """
WITH r AS (SELECT l.loan_id, l.start_date, l.principal_amount::DOUBLE AS p, l.term_months AS n, r.annual_rate::DOUBLE / 1200 AS r
           FROM loans l JOIN loan_rates r ON r.loan_id = l.loan_id AND r.valid_from <= l.start_date
           WHERE l.principal_amount IS NOT NULL AND l.term_months >= 1
           QUALIFY row_number() OVER (PARTITION BY l.loan_id ORDER BY r.valid_from DESC, r.rate_id DESC) = 1),
     q AS (SELECT *, CASE WHEN r = 0 THEN p / n ELSE p * r / (1 - pow(1 + r, -n)) END AS payment FROM r WHERE r IS NOT NULL),
     k AS (SELECT *, unnest(range(1, n + 1))::INTEGER AS k FROM q),
     i AS (SELECT *, CASE WHEN r = 0 THEN 0 ELSE r * (p * pow(1 + r, k - 1) - payment * (pow(1 + r, k - 1) - 1) / r) END AS interest FROM k)
SELECT loan_id, k AS installment_no, (start_date + 30 * k)::DATE AS due_date, payment, interest, payment - interest AS principal_part FROM i
"""


def interest_accrual(loans: DataFrame, loan_payments: DataFrame, loan_rates: DataFrame, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Interest per loan and month from its start to ``last_day``, with the balance at the month's end.

    Each day bears balance * rate / 36500, not compounded. The balance is the principal less all payments so far, 0 at
    least; the rate is the one then in force, 0 where there is none. A month's interest is summed exactly and
    rounded once. Months without interest and loans without a principal have no rows.
    """
    lent = loans.where(F.col("principal_amount").isNotNull() & (F.col("start_date") <= F.lit(last_day))).select(
        "loan_id", "start_date", "principal_amount")
    nothing, no_rate = F.lit(None).cast("decimal(12,2)"), F.lit(None).cast(RATE)
    months = F.sequence(month_start(F.col("start_date")), month_start(F.lit(last_day)), F.expr("interval 1 month"))
    first_days = lent.select("loan_id", F.explode(months).alias("day"), nothing.alias("paid"), no_rate.alias("rate"))
    paid = distinct_payments(loan_payments, "payment_id", "loan_id", "payment_date", "amount_paid").select(
        "loan_id", F.col("payment_date").alias("day"), F.col("amount_paid").alias("paid"), no_rate.alias("rate"))
    rates = loan_rates.select("loan_id", F.col("valid_from").alias("day"), nothing.alias("paid"), F.struct(
        "valid_from", "rate_id", F.col("annual_rate").alias("rate")).cast(RATE).alias("rate"))

    # Whatever happens before the start counts from the start; the first month begins there as well.
    events = first_days.union(paid).union(rates).where(F.col("day") <= F.lit(last_day))
    events = spread(events, "loan_id", loans.count() * LOAN_EVENTS).join(lent, "loan_id")
    events = events.groupBy("loan_id", "principal_amount", F.greatest("day", "start_date").alias("day")).agg(
        F.sum("paid").alias("paid"), F.max("rate").alias("rate"))
    order = Window.partitionBy("loan_id").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    balance = F.greatest(F.col("principal_amount") - F.coalesce(F.sum("paid").over(so_far), F.lit(0)), F.lit(0)).cast("decimal(24,2)")
    spans = events.select("loan_id", "day", balance.alias("balance"), F.coalesce(F.last("rate", True).over(so_far)["rate"], F.lit(0)).alias("rate"),
                          F.datediff(F.coalesce(F.lead("day").over(order), F.date_add(F.lit(last_day), 1)), "day").alias("days"))
    # In cents and hundredths of a percent, so that the sum is one of whole numbers.
    units = (F.col("balance") * 100).cast("decimal(24,0)") * (F.col("rate") * 100).cast("decimal(6,0)") * F.col("days").cast("decimal(6,0)")
    return spans.groupBy("loan_id", month_start(F.col("day")).alias("month")).agg(
        F.sum(units).cast("decimal(38,0)").alias("units"), F.max_by("balance", "day").alias("closing_balance")).where("units <> 0").select(
        "loan_id", "month", round_div(F.col("units"), F.lit(36500 * 10_000), places=2, scale=0, precision=24).alias("interest"), "closing_balance")


INTEREST_ACCRUAL_SQL = """
WITH d AS (SELECT loan_id, principal_amount, unnest(range(start_date::TIMESTAMP, TIMESTAMP '2026-01-01', INTERVAL 1 DAY))::DATE AS day
           FROM loans WHERE principal_amount IS NOT NULL),
     p AS (SELECT loan_id, payment_date, sum(amount_paid) AS paid FROM (SELECT DISTINCT * FROM loan_payments) GROUP BY 1, 2),
     c AS (SELECT loan_id, payment_date, sum(paid) OVER (PARTITION BY loan_id ORDER BY payment_date) AS paid FROM p),
     r AS (SELECT loan_id, valid_from, arg_max(coalesce(annual_rate, 0), rate_id) AS rate FROM loan_rates GROUP BY 1, 2),
     b AS (SELECT d.*, greatest(principal_amount - coalesce(paid, 0), 0) AS balance FROM d ASOF LEFT JOIN c
           ON c.loan_id = d.loan_id AND c.payment_date <= d.day),
     i AS (SELECT b.*, coalesce(rate, 0) AS rate FROM b ASOF LEFT JOIN r ON r.loan_id = b.loan_id AND r.valid_from <= b.day),
     m AS (SELECT loan_id, date_trunc('month', day)::DATE AS month, sum((balance * 100)::HUGEINT * (rate * 100)::HUGEINT) AS units,
                  arg_max(balance, day) AS closing_balance FROM i GROUP BY 1, 2)
SELECT loan_id, month, ((2 * units + 3650000) // 7300000)::DECIMAL(24,0) / 100 AS interest, closing_balance FROM m WHERE units <> 0
"""


def instalment_adherence(loans: DataFrame, loan_payments: DataFrame) -> DataFrame:
    """Each payment with the instalment that it settles: a loan's n-th payment settles its n-th instalment.

    Payments beyond the term have no instalment. ``flag_agrees`` tells whether the stored late flag fits the due date.
    """
    paid = distinct_payments(loan_payments, "payment_id", "loan_id", "payment_date", "is_late")
    days = paid.groupBy("loan_id", "payment_date").agg(F.count("*").alias("n"))
    earlier = days.select("loan_id", "payment_date", F.coalesce(F.sum("n").over(
        Window.partitionBy("loan_id").orderBy("payment_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    nth = F.row_number().over(Window.partitionBy("loan_id", "payment_date").orderBy("payment_id"))
    numbered = paid.withColumn("nth", nth).join(earlier, ["loan_id", "payment_date"]).join(
        loans.select("loan_id", "start_date", "term_months"), "loan_id")
    number = (F.col("earlier") + F.col("nth")).cast("int")
    due = numbered.withColumn("installment_no", F.when(number <= F.col("term_months"), number)).withColumn(
        "due_date", F.date_add("start_date", F.col("installment_no") * PERIOD_DAYS))
    return due.withColumn("days_late", F.datediff("payment_date", "due_date")).select(
        "payment_id", "loan_id", "installment_no", "due_date", "days_late", "is_late", (F.col("is_late") == (F.col("days_late") > 0)).alias("flag_agrees"))


INSTALMENT_ADHERENCE_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY payment_date, payment_id) AS k FROM (SELECT DISTINCT * FROM loan_payments)),
     d AS (SELECT p.*, CASE WHEN k <= term_months THEN k END AS installment_no,
                  CASE WHEN k <= term_months THEN (start_date + (30 * k)::INTEGER)::DATE END AS due_date FROM p JOIN loans USING (loan_id))
SELECT payment_id, loan_id, installment_no, due_date, payment_date - due_date AS days_late, is_late,
       is_late = (payment_date - due_date > 0) AS flag_agrees FROM d
"""


def arrears_migration(loans: DataFrame, loan_payments: DataFrame, last_day: dt.date = LAST_DAY) -> DataFrame:
    """How many loans move from one arrears bucket to another between the ends of two months.

    A loan with p payments so far has settled as many instalments; its arrears are the days since the next one fell due.
    Every loan has a bucket at each month's end from its start on, whatever its status.
    """
    paid = distinct_payments(loan_payments, "payment_id", "loan_id", "payment_date").groupBy(
        "loan_id", month_start(F.col("payment_date")).alias("month")).agg(F.count("*").alias("n"))
    # Payments dated before the first month count in it.
    terms = loans.where(F.col("start_date") <= F.lit(last_day)).select("loan_id", "start_date", "term_months", month_start(F.col("start_date")).alias("first"))
    paid = paid.join(terms.select("loan_id", "first"), "loan_id").groupBy("loan_id", F.greatest("month", "first").alias("month")).agg(F.sum("n").alias("n"))
    ends = terms.withColumn("month", F.explode(F.sequence("first", month_start(F.lit(last_day)), F.expr("interval 1 month"))))
    order = Window.partitionBy("loan_id").orderBy("month")
    settled = F.coalesce(F.sum("n").over(order), F.lit(0)).cast("int")
    states = ends.join(paid, ["loan_id", "month"], "left").withColumn("settled", settled)
    late = F.datediff(F.last_day("month"), F.date_add("start_date", (F.col("settled") + 1) * PERIOD_DAYS))
    bucket = F.when(F.col("settled") >= F.col("term_months"), ARREARS[0][1])
    for most, name in ARREARS:
        bucket = bucket.when(late <= most, name)
    moved = states.withColumn("to_bucket", bucket.otherwise(WORST_ARREARS)).withColumn("from_bucket", F.lag("to_bucket").over(order))
    return moved.where("from_bucket is not null").groupBy("month", "from_bucket", "to_bucket").agg(F.count("*").alias("loan_count"))


ARREARS_MIGRATION_SQL = """
WITH m AS (SELECT loan_id, start_date, term_months, unnest(range(date_trunc('month', start_date)::TIMESTAMP, TIMESTAMP '2026-01-01',
                  INTERVAL 1 MONTH))::DATE AS month FROM loans),
     p AS (SELECT m.*, (SELECT count(DISTINCT payment_id) FROM loan_payments q WHERE q.loan_id = m.loan_id AND payment_date <= last_day(month)) AS p FROM m),
     a AS (SELECT *, last_day(month) - (start_date + (30 * (p + 1))::INTEGER) AS late FROM p),
     b AS (SELECT loan_id, month, CASE WHEN p >= term_months OR late <= 0 THEN 'CURRENT' WHEN late <= 30 THEN '1-30' WHEN late <= 60 THEN '31-60'
                  WHEN late <= 90 THEN '61-90' ELSE 'OVER_90' END AS to_bucket FROM a),
     l AS (SELECT *, lag(to_bucket) OVER (PARTITION BY loan_id ORDER BY month) AS from_bucket FROM b)
SELECT month, from_bucket, to_bucket, count(*) AS loan_count FROM l WHERE from_bucket IS NOT NULL GROUP BY 1, 2, 3
"""
