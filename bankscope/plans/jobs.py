"""Jobs over a folder of banking tables.

Each function takes a session and the folder holding the eight tables as
Parquet (``<root>/<table>.parquet``) and returns the result DataFrame with
its default parameters. They are what a scheduler or a notebook calls; the
operators they wrap take DataFrames and can be reused on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankscope.operators import (accounts, activity, approximate, branches, cards, customers, identity,
                                 interest, ledger, lending, models, quality, transactions)
from bankscope.plans import load, reports
from bankscope.session import new_run_dir
from bankscope.sources import ids, sinks, tables
from bankscope.sources.tables import load_tables


def top_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.top_accounts(load_tables(spark, root).accounts)


def high_score_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.high_score_customers(load_tables(spark, root).customers)


def inactive_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.inactive_accounts(load_tables(spark, root).accounts)


def branch_deposits(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return branches.branch_deposits(t.branches, t.accounts)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.top_customers(t.customers, t.accounts)


def transaction_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return transactions.transaction_type_summary(load_tables(spark, root).transactions)


def loan_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return lending.loan_type_summary(load_tables(spark, root).loans)


def above_average_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.above_average_accounts(load_tables(spark, root).accounts)


def multi_account_customers(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.multi_account_customers(t.customers, t.accounts)


def customers_without_card(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.customers_without_card(t.customers, t.accounts, t.cards)


def above_branch_average_salary(spark: SparkSession, root: str) -> DataFrame:
    return branches.above_branch_average_salary(load_tables(spark, root).employees)


def city_balance_rank(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.city_balance_rank(t.customers, t.accounts)


def balance_changes(spark: SparkSession, root: str) -> DataFrame:
    return ledger.balance_changes(load_tables(spark, root).transactions)


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return transactions.monthly_volume(load_tables(spark, root).transactions)


def top_account_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return accounts.top_account_per_customer(load_tables(spark, root).accounts)


def late_payment_rates(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return lending.late_payment_rates(t.loans, t.loan_payments)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.customer_segments(t.customers, t.accounts, t.loans)


def withdrawal_bursts(spark: SparkSession, root: str) -> DataFrame:
    return transactions.withdrawal_bursts(load_tables(spark, root).transactions)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.cohort_retention(t.customers, t.accounts)


def card_expiry_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return cards.card_expiry_mismatch(load_tables(spark, root).cards)


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return accounts.dormant_accounts(t.accounts, t.transactions)


def cohort_activity_curve(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.cohort_activity_curve(t.customers, t.accounts, t.transactions)


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    return customers.duplicate_customer_emails(load_tables(spark, root).customers)


def recency_frequency_monetary(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.recency_frequency_monetary(t.accounts, t.transactions)


def account_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return accounts.account_date_anomalies(t.customers, t.accounts)


def backdated_postings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return accounts.backdated_postings(t.accounts, t.transactions)


def salary_stats_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return branches.salary_stats_by_branch(load_tables(spark, root).employees)


def classify_transactions(spark: SparkSession, root: str) -> DataFrame:
    return transactions.classify_transactions(load_tables(spark, root).transactions)


def replay_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger.replay_ledger(load_tables(spark, root).transactions)


def installment_schedule(spark: SparkSession, root: str) -> DataFrame:
    return lending.installment_schedule(load_tables(spark, root).loans)


def derive_card_terms(spark: SparkSession, root: str) -> DataFrame:
    return cards.derive_card_terms(load_tables(spark, root).cards)


def derive_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    return identity.derive_customer_emails(load_tables(spark, root).customers)


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return ledger.ledger_reconciliation(load_tables(spark, root).transactions)


def account_balance_check(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ledger.account_balance_check(t.accounts, t.transactions)


def daily_closing_balances(spark: SparkSession, root: str) -> DataFrame:
    return ledger.daily_closing_balances(load_tables(spark, root).transactions)


def monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    return ledger.monthly_statements(load_tables(spark, root).transactions)


def missed_installments(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return lending.missed_installments(t.loans, t.loan_payments)


def shared_contact_groups(spark: SparkSession, root: str) -> DataFrame:
    return identity.shared_contact_groups(load_tables(spark, root).customers)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.customer_profile(t.customers, t.accounts, t.cards, t.loans, t.loan_payments)


def branch_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return branches.branch_scorecard(t.branches, t.employees, t.accounts)


def loan_outstanding(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return lending.loan_outstanding(t.loans, t.loan_payments)


def loan_portfolio_status(spark: SparkSession, root: str) -> DataFrame:
    return lending.loan_portfolio_status(load_tables(spark, root).loans)


def customer_product_holdings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.customer_product_holdings(t.customers, t.accounts, t.cards, t.loans)


def chronic_late_payers(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return lending.chronic_late_payers(t.loans, t.loan_payments)


def fee_income_by_branch_month(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return branches.fee_income_by_branch_month(t.accounts, t.transactions)


def city_loan_deposit_ratio(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers.city_loan_deposit_ratio(t.customers, t.accounts, t.loans)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(load_tables(spark, root).as_dict())


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(load_tables(spark, root).as_dict())


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domains(load_tables(spark, root).as_dict())


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(load_tables(spark, root).as_dict())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(load_tables(spark, root).as_dict())


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_lengths(load_tables(spark, root).as_dict())


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_summary(load_tables(spark, root).as_dict())


def validated_load(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine-mode load of the tables into a fresh folder under the shared location."""
    return load.validated_load(load_tables(spark, root).as_dict(), new_run_dir(spark, "validated_load"),
                               on_error="quarantine")


def read_table(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, "transactions", tables.table_path(root, "transactions"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return ids.assign_posting_ids(load_tables(spark, root).transactions)


def refresh_table(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the postings into a fresh folder, run twice, read back."""
    target = new_run_dir(spark, "refresh_table")
    postings = load_tables(spark, root).transactions
    for _ in range(2):
        sinks.write_table(postings, "transactions", target, mode="overwrite")
    return tables.read_table(spark, "transactions", target)


def write_clustered_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the lookup layout into a fresh folder and read the postings back with posting_month."""
    target = new_run_dir(spark, "write_clustered_tables")
    paths = sinks.write_clustered_tables(load_tables(spark, root).as_dict(), target)
    back = spark.read.parquet(paths["transactions"])
    return back.select(*tables.BY_NAME["transactions"].column_names, "posting_month")


def run_reports(spark: SparkSession, root: str) -> DataFrame:
    return reports.run_reports(load_tables(spark, root).as_dict(), new_run_dir(spark, "run_reports"))


def approx_monthly_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_monthly_active_accounts(load_tables(spark, root).transactions)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_amount_quantiles(load_tables(spark, root).transactions)


def frequent_accounts(spark: SparkSession, root: str) -> DataFrame:
    return approximate.frequent_accounts(load_tables(spark, root).transactions)


def sample_transactions_by_type(spark: SparkSession, root: str) -> DataFrame:
    return approximate.sample_transactions_by_type(load_tables(spark, root).transactions)


def late_payment_model(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return models.late_payment_model(t.customers, t.loans, t.loan_payments)


def loan_default_model(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return models.loan_default_model(t.customers, t.loans, t.loan_payments)


def account_closure_model(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return models.account_closure_model(t.accounts, t.transactions, t.cards)


def customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return models.customer_clusters(t.customers, t.accounts, t.transactions, t.cards, t.loans)


def transaction_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return models.transaction_anomaly_scores(t.transactions, t.accounts)


def posting_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.posting_volume_forecast(load_tables(spark, root).transactions)


def credit_score_imputation(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return models.credit_score_imputation(t.customers, t.accounts, t.loans, t.loan_payments)


def account_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.account_sessions(load_tables(spark, root).transactions)


def rolling_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    return activity.rolling_withdrawals(load_tables(spark, root).transactions)


def hourly_posting_volume(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_volume(load_tables(spark, root).transactions)


def account_running_balance(spark: SparkSession, root: str) -> DataFrame:
    return activity.account_running_balance(load_tables(spark, root).transactions)


def large_amount_postings(spark: SparkSession, root: str) -> DataFrame:
    return activity.large_amount_postings(load_tables(spark, root).transactions)


def rekey_tables(spark: SparkSession, root: str) -> DataFrame:
    return ids.rekey_tables(load_tables(spark, root).as_dict(), new_run_dir(spark, "rekey_tables"))


def overdraft_pressure(spark: SparkSession, root: str) -> DataFrame:
    return ledger.overdraft_pressure(load_tables(spark, root).transactions)


def amortised_schedule(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return interest.amortised_schedule(t.loans, t.loan_rates)


def interest_accrual(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return interest.interest_accrual(t.loans, t.loan_payments, t.loan_rates)


def instalment_adherence(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return interest.instalment_adherence(t.loans, t.loan_payments)


def arrears_migration(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return interest.arrears_migration(t.loans, t.loan_payments)


def branch_deposit_history(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return branches.branch_deposit_history(t.branches, t.accounts, t.transactions)


def branch_staff_load(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return branches.branch_staff_load(t.branches, t.employees, t.accounts, t.transactions)
