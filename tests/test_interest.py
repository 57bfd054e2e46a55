"""Loan interest on small rows worked out by hand, and schedules against SQL with a tolerance."""

import oracle
import pytest

from bankscope.operators import interest
from bankscope.plans import jobs
from helpers import D, day, table

RATES = "rate_id long, loan_id long, valid_from date, annual_rate decimal(5,2)"


def loan(loan_id, principal, months, start):
    return dict(loan_id=loan_id, customer_id=1, loan_type="AUTO", principal_amount=None if principal is None else D(principal),
                interest_rate=D("1.00"), term_months=months, start_date=day(start), status="ACTIVE")


def test_instalments_repay_the_principal(spark):
    loans = table(spark, "loans", [loan(1, "1000", 2, "2025-01-01"), loan(2, "900", 3, "2025-01-01"), loan(3, None, 3, "2025-01-01"),
                                   loan(4, "900", 0, "2025-01-01"), loan(5, "900", 3, "2025-01-01"), loan(6, "900", 3, "2025-01-01")])
    rates = spark.createDataFrame([(1, 1, day("2024-12-01"), D("5.00")), (2, 1, day("2025-01-01"), D("9.00")), (3, 1, day("2025-01-01"), D("12.00")),
                                   (4, 1, day("2025-01-02"), D("3.00")), (5, 2, day("2025-01-01"), D("0.00")), (6, 3, day("2025-01-01"), D("1.00")),
                                   (7, 4, day("2025-01-01"), D("1.00")), (8, 5, day("2025-01-01"), None), (9, 6, day("2025-02-01"), D("1.00"))], RATES)
    rows = {(r.loan_id, r.installment_no): r for r in interest.amortised_schedule(loans, rates).collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)}
    assert rows[1, 1].interest == pytest.approx(10) and rows[1, 2].interest == pytest.approx(5.0248756)
    assert rows[1, 1].principal_part + rows[1, 2].principal_part == pytest.approx(1000) and rows[1, 2].due_date == day("2025-03-02")
    assert rows[2, 3].payment == pytest.approx(300) and rows[2, 3].interest == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_schedule_equals_sql(spark, scale):
    root = oracle.data_root(scale)
    want = sorted(oracle.duck(root).execute(interest.AMORTISED_SCHEDULE_SQL).fetchall())
    got = sorted(map(tuple, jobs.amortised_schedule(spark, root).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in want] and got
    for a, b in zip(got, want, strict=True):
        assert a[3:] == pytest.approx(b[3:], rel=1e-6, abs=1e-4)


def test_interest_follows_payments_and_rates(spark):
    loans = table(spark, "loans", [loan(1, "36500", 2, "2025-11-21"), loan(2, None, 2, "2025-11-21"), loan(3, "100", 2, "2026-01-01")])
    pay = dict(loan_id=1, is_late=False)
    # The second payment is repeated on purpose, and the last one pays more than is left.
    payments = table(spark, "loan_payments", [pay | dict(payment_id=1, payment_date=day("2025-12-11"), amount_paid=D("18250"))]
                     + 2 * [pay | dict(payment_id=2, payment_date=day("2025-12-21"), amount_paid=D("20000"))])
    rates = spark.createDataFrame([(1, 1, day("2025-11-26"), D("10.00")), (2, 1, day("2025-12-01"), D("20.00"))], RATES)
    got = {r.month: (r.interest, r.closing_balance) for r in interest.interest_accrual(loans, payments, rates).collect()}
    # November: 5 days without a rate, 5 at 10 a day. December: 10 at 20 a day, 10 at half of that, then nothing.
    assert got == {day("2025-11-01"): (D("50.00"), D("36500.00")), day("2025-12-01"): (D("300.00"), D("0.00"))}


def test_payments_settle_instalments_in_order(spark):
    loans = table(spark, "loans", [loan(1, "100", 2, "2025-01-01")])
    dates = ["2025-01-31", "2025-03-05", "2025-03-06"]
    payments = table(spark, "loan_payments", [dict(payment_id=i, loan_id=1, payment_date=day(d), amount_paid=D(1), is_late=i == 2)
                                              for i, d in enumerate(dates, 1)])
    got = sorted((r.payment_id, r.days_late, r.flag_agrees) for r in interest.instalment_adherence(loans, payments).collect())
    assert got == [(1, 0, True), (2, 3, True), (3, None, None)]


def test_interest_takes_a_bounded_number_of_loans_per_task(spark, monkeypatch):
    monkeypatch.setattr(interest, "LOAN_EVENTS", 1_000_000)
    loans = table(spark, "loans", [loan(k, "1000", 2, "2025-11-01") for k in range(6)])
    rates = spark.createDataFrame([(k, k, day("2025-01-01"), D("5.00")) for k in range(6)], RATES)
    assert interest.interest_accrual(loans, table(spark, "loan_payments", []), rates).rdd.getNumPartitions() == 6
