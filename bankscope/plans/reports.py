"""Produce the nineteen standard analysis reports in one job."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankscope.operators import accounts, branches, customers, ledger, lending, transactions

# Each report with its default parameters, in the standard order.
REPORTS: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "top_accounts": lambda t: accounts.top_accounts(t["accounts"]),
    "high_score_customers": lambda t: customers.high_score_customers(t["customers"]),
    "inactive_accounts": lambda t: accounts.inactive_accounts(t["accounts"]),
    "branch_deposits": lambda t: branches.branch_deposits(t["branches"], t["accounts"]),
    "top_customers": lambda t: customers.top_customers(t["customers"], t["accounts"]),
    "transaction_type_summary": lambda t: transactions.transaction_type_summary(t["transactions"]),
    "loan_type_summary": lambda t: lending.loan_type_summary(t["loans"]),
    "above_average_accounts": lambda t: accounts.above_average_accounts(t["accounts"]),
    "multi_account_customers": lambda t: customers.multi_account_customers(t["customers"],
                                                                           t["accounts"]),
    "customers_without_card": lambda t: customers.customers_without_card(
        t["customers"], t["accounts"], t["cards"]),
    "above_branch_average_salary": lambda t: branches.above_branch_average_salary(t["employees"]),
    "city_balance_rank": lambda t: customers.city_balance_rank(t["customers"], t["accounts"]),
    "balance_changes": lambda t: ledger.balance_changes(t["transactions"]),
    "monthly_volume": lambda t: transactions.monthly_volume(t["transactions"]),
    "top_account_per_customer": lambda t: accounts.top_account_per_customer(t["accounts"]),
    "late_payment_rates": lambda t: lending.late_payment_rates(t["loans"], t["loan_payments"]),
    "customer_segments": lambda t: customers.customer_segments(t["customers"], t["accounts"],
                                                               t["loans"]),
    "withdrawal_bursts": lambda t: transactions.withdrawal_bursts(t["transactions"]),
    "cohort_retention": lambda t: customers.cohort_retention(t["customers"], t["accounts"]),
}


def run_reports(tables: Mapping[str, DataFrame], target: str, fmt: str = "parquet",
                parallel: int = 4) -> DataFrame:
    """Write every report to ``<target>/<report_name>`` (a rerun replaces it).

    The reports are independent Spark jobs, so up to ``parallel`` of them are
    submitted at once from driver threads; the scheduler interleaves their
    tasks on the executors. Returns (report_name, row_count), counted from
    the written results.
    """
    spark = next(iter(tables.values())).sparkSession

    def write(name: str) -> None:
        REPORTS[name](tables).write.mode("overwrite").format(fmt).save(f"{target}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, REPORTS))
    counts = [spark.read.format(fmt).load(f"{target}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report_name"), "row_count") for name in REPORTS]
    return reduce(lambda a, b: a.unionByName(b), counts)
