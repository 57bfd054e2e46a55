"""Branch and staff analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankscope.functions.money import above_mean, exact_sum, mean_2, money_or_zero, round_div
from bankscope.functions.postings import distinct_postings, month_start, posting_order

LAST_MONTH = dt.date(2025, 12, 1)


def branch_deposits(branches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account count and total balance per branch, for branches that hold accounts.

    Accounts are aggregated to one row per branch before the join.
    """
    per_branch = accounts.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("account_count"), exact_sum(F.col("balance")).alias("total_balance"))
    return (branches.select("branch_id", "branch_name", "city")
            .join(per_branch, "branch_id", "inner")
            .orderBy(F.col("total_balance").desc_nulls_last(), "branch_id"))


def above_branch_average_salary(employees: DataFrame) -> DataFrame:
    """Employees paid strictly more than the exact mean salary of their own branch.

    The branch mean is an aggregate joined back by branch id (one row per
    branch, so adaptive execution broadcasts it when it is small) rather
    than a window, which would put a large branch in one task.
    """
    stats = employees.groupBy("branch_id").agg(F.sum("salary").alias("_s"),
                                               F.count("salary").alias("_n"))
    return (employees.join(stats, "branch_id", "inner")
            .where(above_mean(F.col("salary"), F.col("_s"), F.col("_n")))
            .select("employee_id", "first_name", "last_name", "salary", "branch_id")
            .orderBy("branch_id", F.col("salary").desc(), "employee_id"))


ABOVE_BRANCH_AVERAGE_SALARY_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.salary, e.branch_id FROM employees e
WHERE e.salary * (SELECT count(salary) FROM employees x WHERE x.branch_id = e.branch_id)
      > (SELECT sum(salary) FROM employees x WHERE x.branch_id = e.branch_id)
"""


def salary_stats_by_branch(employees: DataFrame) -> DataFrame:
    """Per branch: head count, salaried count, and min, exact median and max salary.

    The median is found from cumulative counts over the branch's distinct
    salaries, so the window holds one row per distinct value, not per
    employee. An even count averages the two middle values, half-up to cents.
    """
    counts = employees.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("employee_count"), F.count("salary").alias("salaried_count"),
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))
    values = (employees.where(F.col("salary").isNotNull())
              .groupBy("branch_id", "salary").agg(F.count(F.lit(1)).alias("_k")))
    w = Window.partitionBy("branch_id").orderBy("salary").rowsBetween(Window.unboundedPreceding, 0)
    cum = (values.withColumn("_hi", F.sum("_k").over(w))
           .withColumn("_lo", F.col("_hi") - F.col("_k") + 1)
           .join(counts.select("branch_id", "salaried_count"), "branch_id"))
    # 1-based middle positions: (n+1) div 2 and n div 2 + 1.
    lo_pos = F.call_function("div", F.col("salaried_count") + 1, F.lit(2))
    hi_pos = F.call_function("div", F.col("salaried_count"), F.lit(2)) + 1
    mids = cum.groupBy("branch_id").agg(
        F.max(F.when((F.col("_lo") <= lo_pos) & (lo_pos <= F.col("_hi")), F.col("salary"))).alias("_m1"),
        F.max(F.when((F.col("_lo") <= hi_pos) & (hi_pos <= F.col("_hi")), F.col("salary"))).alias("_m2"))
    median = round_div(F.col("_m1") + F.col("_m2"), F.lit(2), places=2, scale=2, precision=10)
    return (counts.join(mids, "branch_id", "left")
            .select("branch_id", "employee_count", "salaried_count", "min_salary",
                    median.alias("median_salary"), "max_salary"))


SALARY_STATS_BY_BRANCH_SQL = """
WITH r AS (SELECT branch_id, CAST(salary * 100 AS HUGEINT) AS cents,
                  row_number() OVER (PARTITION BY branch_id ORDER BY salary) AS rn,
                  count(*) OVER (PARTITION BY branch_id) AS n
           FROM employees WHERE salary IS NOT NULL),
     m AS (SELECT branch_id, sum(CASE WHEN rn = (n + 1) // 2 THEN cents ELSE 0 END)
                             + sum(CASE WHEN rn = n // 2 + 1 THEN cents ELSE 0 END) AS c
           FROM r GROUP BY 1)
SELECT e.branch_id, count(*) AS employee_count, count(e.salary) AS salaried_count, min(e.salary) AS min_salary,
       CASE WHEN count(e.salary) > 0 THEN
         CAST(sign(any_value(m.c)) * ((2 * abs(any_value(m.c)) + 2) // 4) AS DECIMAL(38,0)) / 100 END AS median_salary,
       max(e.salary) AS max_salary
FROM employees e LEFT JOIN m ON m.branch_id = e.branch_id GROUP BY e.branch_id
"""


def branch_scorecard(branches: DataFrame, employees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Staff, mean salary and deposit figures for every branch, empty branches included."""
    staff = employees.groupBy("branch_id").agg(F.count(F.lit(1)).alias("employee_count"),
                                               mean_2(F.col("salary"), precision=14).alias("avg_salary"))
    acc = accounts.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count_if(F.col("status") == F.lit("ACTIVE")).alias("active_account_count"),
        exact_sum(F.col("balance")).alias("_bal"))
    z = F.lit(0)
    return (branches.select("branch_id").join(staff, "branch_id", "left").join(acc, "branch_id", "left")
            .select("branch_id", F.coalesce("employee_count", z).cast("bigint").alias("employee_count"),
                    "avg_salary",
                    F.coalesce("account_count", z).cast("bigint").alias("account_count"),
                    F.coalesce("active_account_count", z).cast("bigint").alias("active_account_count"),
                    money_or_zero(F.col("_bal")).alias("total_balance")))


BRANCH_SCORECARD_SQL = """
WITH e AS (SELECT branch_id, count(*) n,
                  CASE WHEN count(salary) > 0 THEN sign(sum(salary)) *
                    CAST((2 * abs(CAST(sum(salary) * 100 AS HUGEINT)) + count(salary)) // (2 * count(salary)) AS DECIMAL(38,0)) / 100 END AS avg_salary
           FROM employees GROUP BY 1),
     a AS (SELECT branch_id, count(*) n, count(*) FILTER (WHERE status = 'ACTIVE') act, sum(balance) s FROM accounts GROUP BY 1)
SELECT b.branch_id, coalesce(e.n, 0), e.avg_salary, coalesce(a.n, 0), coalesce(a.act, 0), coalesce(a.s, 0)
FROM branches b LEFT JOIN e ON e.branch_id = b.branch_id LEFT JOIN a ON a.branch_id = b.branch_id
"""


def fee_income_by_branch_month(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Fee income per branch of the charged account and calendar month.

    Fees are summed per account and month first; only those partial sums
    meet the accounts table.
    """
    fees = transactions.where((F.col("transaction_type") == F.lit("FEE"))
                              & F.col("transaction_date").isNotNull())
    per_acc = (distinct_postings(fees, "transaction_id", "account_id", "transaction_date", "amount")
               .groupBy("account_id", month_start(F.col("transaction_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s")))
    return (per_acc.join(accounts.select("account_id", "branch_id"), "account_id", "inner")
            .groupBy("branch_id", "month")
            .agg(F.sum("_n").cast("bigint").alias("fee_count"), exact_sum(F.col("_s")).alias("fee_total")))


FEE_INCOME_BY_BRANCH_MONTH_SQL = """
SELECT a.branch_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, count(*) AS fee_count,
       sum(t.amount) AS fee_total
FROM (SELECT DISTINCT * FROM transactions) t JOIN accounts a ON a.account_id = t.account_id
WHERE t.transaction_type = 'FEE' AND t.transaction_date IS NOT NULL GROUP BY 1, 2
"""


def branch_deposit_history(branches: DataFrame, accounts: DataFrame, transactions: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Each branch's deposits at the end of every month, from its first posting to ``last_month``, none skipped.

    An account keeps the balance of its latest posting until the next one; before its first it has none. Only the
    changes from one month with postings to the next are summed by branch, so that no account needs a row for each month.
    Copies of a posting don't matter, and postings without a date or with an unknown account are left out.
    """
    month = month_start(F.col("transaction_date"))
    closing = transactions.where(month <= F.lit(last_month)).groupBy("account_id", month.alias("month")).agg(
        F.max_by("balance_after", posting_order()).alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("account_id").orderBy("month"))
    moved = closing.select("account_id", "month", F.when(before.isNull(), 1).otherwise(0).alias("new"),
                           (F.col("balance") - F.coalesce(before, F.lit(0))).alias("moved"))
    changes = moved.join(accounts.select("account_id", "branch_id"), "account_id").groupBy("branch_id", "month").agg(
        F.sum("new").alias("new"), F.sum("moved").alias("moved"))
    months = changes.groupBy("branch_id").agg(F.min("month").alias("first")).join(branches.select("branch_id"), "branch_id").select(
        "branch_id", "first", F.explode(F.sequence("first", F.lit(last_month), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("branch_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.coalesce("moved", F.lit(0))
    return months.join(changes, ["branch_id", "month"], "left").select(
        "branch_id", "month", F.sum("new").over(so_far).alias("account_count"), F.sum(change).over(so_far).cast("decimal(24,2)").alias("total_deposits"),
        F.when(F.col("month") > F.col("first"), change).cast("decimal(25,2)").alias("change"))


BRANCH_DEPOSIT_HISTORY_SQL = """
WITH l AS (SELECT account_id, date_trunc('month', transaction_date)::DATE AS since, balance_after FROM transactions
           WHERE transaction_date < TIMESTAMP '2026-01-01'
           QUALIFY row_number() OVER (PARTITION BY account_id, since ORDER BY transaction_date DESC, transaction_id DESC) = 1),
     m AS (SELECT branch_id, unnest(range(min(since)::TIMESTAMP, TIMESTAMP '2026-01-01', INTERVAL 1 MONTH))::DATE AS month
           FROM l JOIN accounts USING (account_id) JOIN branches USING (branch_id) GROUP BY branch_id),
     b AS (SELECT m.branch_id, m.month, a.account_id FROM m JOIN accounts a ON a.branch_id = m.branch_id),
     s AS (SELECT branch_id, month, count(*) AS account_count, sum(balance_after) AS total_deposits
           FROM b ASOF JOIN l ON l.account_id = b.account_id AND l.since <= b.month GROUP BY 1, 2)
SELECT *, total_deposits - lag(total_deposits) OVER (PARTITION BY branch_id ORDER BY month) AS change FROM s
"""


def branch_staff_load(branches: DataFrame, employees: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Postings, accounts and employees of every branch and month with postings, and the load on each employee.

    Accounts and employees count from the month in which they were opened or hired. The three tables are first counted by
    branch and month on their own, so that no count multiplies another. The load is null where nobody is employed yet.
    """
    postings = distinct_postings(transactions, "transaction_id", "account_id", "transaction_date").groupBy(
        "account_id", month_start(F.col("transaction_date")).alias("month")).agg(F.count("*").alias("n"))
    owned = accounts.select("account_id", "branch_id", "opened_date").join(branches.select("branch_id"), "branch_id")
    none = F.lit(0).cast("bigint")
    counts = postings.join(owned, "account_id").select("branch_id", "month", F.col("n").alias("postings"), none.alias("opened"), none.alias("hired"))
    for table, day, number in ((owned, "opened_date", 1), (employees, "hire_date", 2)):
        one = [F.lit(int(i == number)).cast("bigint") for i in range(3)]
        counts = counts.union(table.select("branch_id", month_start(F.col(day)), *one))
    by_month = counts.where("month is not null").groupBy("branch_id", "month").agg(*(F.sum(c).alias(c) for c in ("postings", "opened", "hired")))
    so_far = Window.partitionBy("branch_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    staffed = by_month.select("branch_id", "month", F.col("postings").alias("posting_count"), F.sum("opened").over(so_far).alias("account_count"),
                              F.sum("hired").over(so_far).alias("employee_count")).where("posting_count > 0")
    staff = F.nullif("employee_count", F.lit(0))
    return staffed.select("*", *(round_div(F.col(f"{c}_count"), staff, places=2, scale=0, precision=20).alias(f"{c}s_per_employee")
                                 for c in ("account", "posting")))


BRANCH_STAFF_LOAD_SQL = """
WITH p AS (SELECT branch_id, date_trunc('month', transaction_date)::DATE AS month, count(DISTINCT transaction_id) AS posting_count
           FROM transactions JOIN accounts USING (account_id) JOIN branches USING (branch_id) WHERE transaction_date IS NOT NULL GROUP BY 1, 2),
     c AS (SELECT p.*, (SELECT count(*) FROM accounts a WHERE a.branch_id = p.branch_id AND opened_date <= last_day(month)) AS account_count,
                  (SELECT count(*) FROM employees e WHERE e.branch_id = p.branch_id AND hire_date <= last_day(month)) AS employee_count FROM p)
SELECT branch_id, month, posting_count, account_count, employee_count,
       CASE WHEN employee_count > 0 THEN ((200 * account_count + employee_count) // (2 * employee_count))::DECIMAL(20,0) / 100 END AS accounts_per_employee,
       CASE WHEN employee_count > 0 THEN ((200 * posting_count + employee_count) // (2 * employee_count))::DECIMAL(20,0) / 100 END AS postings_per_employee
FROM c
"""
