"""Edge cases of the analyses and derivations, with expected results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import D, day, table, ts

from bankscope.operators import (accounts, branches, cards, identity, ledger, lending,
                                 transactions)


# All names, e-mail addresses and amounts below are made up for the tests.


def acct(i, cust, bal, status="ACTIVE", branch=1, typ="CHECKING"):
    return dict(account_id=i, customer_id=cust, branch_id=branch, account_type=typ,
                balance=None if bal is None else D(bal), opened_date=day("2020-01-01"), status=status)


def cust(i, score=None, city=None, join="2020-05-01", first="A", last="B"):
    return dict(customer_id=i, first_name=first, last_name=last, email=f"c{i}@x", credit_score=score,
                city=city, join_date=day(join), date_of_birth=day("1980-01-01"))


def post(i, a, when, typ="DEPOSIT", amount="1.00", after="0.00"):
    return dict(transaction_id=i, account_id=a, transaction_date=None if when is None else ts(when),
                transaction_type=typ, amount=None if amount is None else D(amount), balance_after=D(after))


def test_top_accounts_lists_closed_and_breaks_ties_by_id(spark):
    rows = [acct(1, 1, 999, "CLOSED")] + [acct(i, i, 10) for i in range(2, 14)] + [acct(14, 1, None)]
    out = accounts.top_accounts(table(spark, "accounts", rows), n=10).collect()
    assert out[0].account_id == 1 and len(out) == 10
    assert [r.account_id for r in out[1:]] == list(range(2, 11))


def test_inactive_accounts(spark):
    df = table(spark, "accounts", [acct(1, 1, 1, "ACTIVE"), acct(2, 1, 1, "CLOSED"), acct(3, 1, 1, "FROZEN"),
                                   acct(4, 1, 1, "active")])
    assert sorted(r.account_id for r in accounts.inactive_accounts(df).collect()) == [2, 3, 4]


def test_branch_deposits_keeps_twin_branches_and_drops_empty(spark):
    b = spark.createDataFrame([(1, "X", "Y", day("2010-01-01"), None), (2, "X", "Y", day("2010-01-01"), None),
                               (3, "Z", "Y", day("2010-01-01"), None)],
                              "branch_id bigint, branch_name string, city string, opened_date date, manager_name string")
    a = table(spark, "accounts", [acct(1, 1, 5, branch=1), acct(2, 1, 7, branch=2)])
    out = branches.branch_deposits(b, a).collect()
    assert [(r.branch_id, r.account_count, r.total_balance) for r in out] == [(2, 1, D(7)), (1, 1, D(5))]


def test_mean_amount_rounds_half_up_once(spark):
    t = table(spark, "transactions", [post(1, 1, "2024-01-01 10:00:00", amount="0.02"),
                                      post(2, 1, "2024-01-01 11:00:00", amount="0.03")])
    assert transactions.transaction_type_summary(t).first().avg_amount == D("0.03")
    rows = [post(1, 1, "2024-01-01 10:00:00", amount="101.00")] + [
        post(i, 1, "2024-01-01 10:00:00", amount="1.00") for i in range(2, 20002)]
    assert transactions.transaction_type_summary(table(spark, "transactions", rows)).first().avg_amount == D("1.00")


def test_loan_rate_mean_is_unweighted(spark):
    base = dict(customer_id=1, loan_type="AUTO", term_months=12, start_date=day("2020-01-01"), status="ACTIVE")
    l = table(spark, "loans", [dict(base, loan_id=1, principal_amount=D(1000), interest_rate=D(1)),
                               dict(base, loan_id=2, principal_amount=D(9000), interest_rate=D(3))])
    assert lending.loan_type_summary(l).first().avg_interest_rate == D("2.00")


def test_above_average_compares_exactly(spark):
    rows = [acct(1, 1, "0.99")] + [acct(i, i, "1.00") for i in range(2, 30001)]
    assert accounts.above_average_accounts(table(spark, "accounts", rows), ordered=False).count() == 29999


def test_branch_salary_mean_skips_nulls(spark):
    e = table(spark, "employees", [dict(employee_id=1, branch_id=1, salary=D(10)),
                                   dict(employee_id=2, branch_id=1, salary=D(20)),
                                   dict(employee_id=3, branch_id=1, salary=None),
                                   dict(employee_id=4, branch_id=2, salary=D(99))])
    assert [r.employee_id for r in branches.above_branch_average_salary(e).collect()] == [2]


def test_balance_changes_across_days(spark):
    t = table(spark, "transactions", [post(1, 1, "2024-01-01 10:00:00", after="100"),
                                      post(2, 1, "2024-01-02 10:00:00", after="0"),
                                      post(3, 1, "2024-01-02 10:00:00", after="30"),
                                      post(3, 1, "2024-01-02 10:00:00", after="30")])
    out = sorted((r.transaction_id, r.balance_change) for r in ledger.balance_changes(t).collect())
    assert out == [(1, None), (2, D(-100)), (3, D(30))]


def test_monthly_volume_is_gross_with_running_total(spark):
    t = table(spark, "transactions", [post(1, 1, "2024-01-05 10:00:00", "DEPOSIT", "10"),
                                      post(2, 1, "2024-01-09 10:00:00", "WITHDRAWAL", "4"),
                                      post(3, 1, "2024-03-01 10:00:00", "FEE", "1")])
    out = [(r.month, r.monthly_volume, r.cumulative_volume) for r in transactions.monthly_volume(t).collect()]
    assert out == [(day("2024-01-01"), D(14), D(14)), (day("2024-03-01"), D(1), D(15))]


def test_top_account_per_customer_keeps_one(spark):
    a = table(spark, "accounts", [acct(1, 1, 100), acct(2, 1, 90), acct(3, 2, 50)])
    out = [(r.customer_id, r.account_id) for r in accounts.top_account_per_customer(a).collect()]
    assert out == [(1, 1), (2, 3)]


def test_late_payment_rate(spark):
    base = dict(customer_id=1, principal_amount=D(100), interest_rate=D(1), term_months=12,
                start_date=day("2020-01-01"), status="ACTIVE")
    l = table(spark, "loans", [dict(base, loan_id=1, loan_type="AUTO"), dict(base, loan_id=2, loan_type="MORTGAGE")])
    p = table(spark, "loan_payments", [dict(payment_id=i, loan_id=1, payment_date=day("2020-02-01"),
                                            amount_paid=D(1), is_late=i == 1) for i in (1, 2, 3)])
    out = [(r.loan_type, r.late_pct) for r in lending.late_payment_rates(l, p).collect()]
    assert out == [("AUTO", D("33.33"))]


def test_withdrawal_bursts_count_calendar_days(spark):
    rows, i = [], 0
    for a, times in [(1, ["2024-01-01 0%d:00:00" % h for h in range(5)]),
                     (2, ["2024-01-01 0%d:00:00" % h for h in range(6)]),
                     (3, ["2024-01-01 2%d:00:00" % h for h in (1, 2, 3)] + ["2024-01-02 0%d:00:00" % h for h in (1, 2, 3)])]:
        for t in times:
            i += 1
            rows.append(post(i, a, t, "WITHDRAWAL", "5"))
    out = [(r.account_id, r.withdrawal_count) for r in
           transactions.withdrawal_bursts(table(spark, "transactions", rows)).collect()]
    assert out == [(2, 6)]


def test_replay_floors_at_zero_and_forgets_shortfall(spark):
    t = table(spark, "transactions", [post(1, 1, "2024-01-01 10:00:00", "WITHDRAWAL", "150"),
                                      post(2, 1, "2024-01-02 10:00:00", "DEPOSIT", "30"),
                                      post(3, 1, "2024-01-02 11:00:00", "FEE", "10")])
    opening = spark.createDataFrame([(1, D("100.00"))], "account_id bigint, opening_balance decimal(14,2)")
    out = sorted((r.transaction_id, r.replayed_balance) for r in ledger.replay_ledger(t, opening).collect())
    assert out == [(1, D(0)), (2, D(30)), (3, D(20))]


def test_installments_stop_at_cutoff(spark):
    l = table(spark, "loans", [dict(loan_id=1, customer_id=1, loan_type="AUTO", principal_amount=D(1000),
                                    interest_rate=D(1), term_months=12, start_date=day("2025-11-01"),
                                    status="ACTIVE"),
                               dict(loan_id=2, customer_id=1, loan_type="AUTO", principal_amount=D(1000),
                                    interest_rate=D(1), term_months=0, start_date=day("2025-01-01"),
                                    status="ACTIVE")])
    out = [(r.loan_id, r.installment_no, r.due_date, r.installment_amount)
           for r in lending.installment_schedule(l).orderBy("installment_no").collect()]
    assert out == [(1, 1, day("2025-12-01"), D("83.33")), (1, 2, day("2025-12-31"), D("83.33"))]


def test_card_terms(spark):
    k = table(spark, "cards", [dict(card_id=1, account_id=1, card_type="DEBIT", issue_date=day("2020-01-01"),
                                    credit_limit=D(5)),
                               dict(card_id=2, account_id=1, card_type="CREDIT", issue_date=day("2020-01-01"),
                                    credit_limit=D(5))])
    out = {r.card_id: (r.derived_expiry, r.derived_limit) for r in cards.derive_card_terms(k).collect()}
    assert out == {1: (day("2023-12-31"), None), 2: (day("2023-12-31"), D(5))}


def test_contact_email_folds_turkish_letters(spark):
    c = table(spark, "customers", [cust(7, first="İlçe", last="Şığöz"), cust(8, first=None, last="X")])
    out = {r.customer_id: r.derived_email for r in identity.derive_customer_emails(c).collect()}
    assert out == {7: "ilce.sigoz7@example.com", 8: None}


def test_dates_are_independent_of_session_zone(spark):
    t = table(spark, "transactions", [post(1, 1, "2024-03-31 23:30:00", "WITHDRAWAL", "5")] * 1)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        r = transactions.monthly_volume(t).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.month == dt.date(2024, 3, 1)


def test_checks_take_one_table_with_its_contract(spark):
    from bankscope.operators import quality
    from bankscope.sources.contracts import CUSTOMERS

    c = table(spark, "customers", [cust(1, 299), cust(2, 851), cust(3, 500)])
    assert sorted(v.row_key for v in quality.check_ranges(c, CUSTOMERS).collect()) == ["1", "2"]


def test_schedule_count_column_and_labels(spark):
    l = table(spark, "loans", [dict(loan_id=1, customer_id=1, loan_type="AUTO", principal_amount=D(1200),
                                    interest_rate=D(1), term_months=12, start_date=day("2020-01-01"),
                                    status="ACTIVE")]).withColumn("paid", F.lit(3))
    assert lending.installment_schedule(l, count_col="paid").count() == 3
    t = table(spark, "transactions", [post(1, 1, "2024-01-01 10:00:00", "FEE", "2"),
                                      post(2, 1, "2024-01-01 10:00:00", "REVERSAL", "2")])
    out = {r.transaction_id: r.label for r in
           transactions.classify_transactions(t, labels={"FEE": "monthly fee"}).collect()}
    assert out == {1: "monthly fee", 2: None}
