"""Laws checked against brute force on the sample tables."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import oracle
from bankscope.functions.codes import CREDIT_TYPES, DEBIT_TYPES, TRANSACTION_TYPES
from bankscope.operators import activity, approximate, identity, ledger, transactions
from bankscope.sources.tables import load_tables


@pytest.fixture(scope="module")
def odd(spark):
    return load_tables(spark, oracle.data_root("odd"))


def _fold(rows, floor=True):
    """Sequential replay of one account's postings in (date, id) order."""
    bal, out = Decimal("0.00"), {}
    for r in sorted(rows, key=lambda r: (r.transaction_date, r.transaction_id)):
        step = r.amount if r.transaction_type in CREDIT_TYPES else -r.amount
        bal = max(bal + step, Decimal(0)) if floor else bal + step
        out[r.transaction_id] = bal
    return out


def test_replay_equals_sequential_fold(odd):
    kept = (odd.transactions.where(F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
                                   & F.col("transaction_type").isin(*TRANSACTION_TYPES))
            .dropDuplicates(["transaction_id"]).collect())
    by_acc = defaultdict(list)
    for r in kept:
        by_acc[r.account_id].append(r)
    want = {}
    for rows in by_acc.values():
        want.update(_fold(rows))
    got = {r.transaction_id: r.replayed_balance for r in ledger.replay_ledger(odd.transactions).collect()}
    assert got == want
    assert sum(1 for v in want.values() if v == 0) > 0


def test_results_do_not_depend_on_partitioning(odd):
    t = odd.transactions
    a = Counter(map(tuple, ledger.replay_ledger(t).collect()))
    b = Counter(map(tuple, ledger.replay_ledger(t.repartition(3, "transaction_date")).collect()))
    assert a == b


def test_monthly_volume_ends_at_type_total(odd):
    vol = transactions.monthly_volume(odd.transactions).collect()
    dated = odd.transactions.where(F.col("transaction_date").isNotNull())
    total = sum((r.total_amount or 0) for r in transactions.transaction_type_summary(dated).collect())
    assert vol[-1].cumulative_volume == total


def test_contact_groups_match_union_find(odd):
    rows = odd.customers.select("customer_id", "email", "phone").collect()
    parent = {r.customer_id: r.customer_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        keys = []
        if r.email is not None and r.email.strip().lower() != "":
            keys.append("e:" + r.email.strip().lower())
        if r.phone is not None and r.phone != "":
            keys.append("p:" + r.phone)
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(r.customer_id)
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = r.customer_id
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    want = {c: (min(m), len(m)) for m in groups.values() if len(m) > 1 for c in m}
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in identity.shared_contact_groups(odd.customers).collect()}
    assert got == want and len(want) > 0


def test_sessions_agree_with_sql(odd):
    root = oracle.data_root("odd")
    assert oracle.diff(activity.account_sessions(odd.transactions), activity.ACCOUNT_SESSIONS_SQL, root) == ""


def test_running_balance_is_the_last_replayed_balance(odd):
    replayed = ledger.replay_ledger(odd.transactions, extra_columns=("transaction_date",)).collect()
    last = {}
    for r in sorted(replayed, key=lambda r: (r.transaction_date, r.transaction_id)):
        n, _ = last.get(r.account_id, (0, None))
        last[r.account_id] = (n + 1, r.replayed_balance)
    got = {r.account_id: (r.posting_count, r.final_balance)
           for r in activity.account_running_balance(odd.transactions).collect()}
    assert got == last


def test_quantiles_within_rank_error(odd):
    t = (odd.transactions.where(F.col("transaction_type").isin(*TRANSACTION_TYPES)
                                & F.col("amount").isNotNull()).dropDuplicates(["transaction_id"]))
    amounts = defaultdict(list)
    for r in t.select("transaction_type", "amount").collect():
        amounts[r.transaction_type].append(r.amount)
    for r in approximate.approx_amount_quantiles(odd.transactions).collect():
        xs = sorted(amounts[r.transaction_type])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = xs[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= v <= hi and v in set(xs)


def test_distinct_estimate_within_five_percent(odd):
    exact = {r.month: r.n for r in odd.transactions.where(F.col("transaction_date").isNotNull())
             .groupBy(F.trunc(F.to_date("transaction_date"), "month").alias("month"))
             .agg(F.countDistinct("account_id").alias("n")).collect()}
    for r in approximate.approx_monthly_active_accounts(odd.transactions).collect():
        assert abs(r.active_accounts_estimate - exact[r.month]) <= 0.05 * exact[r.month]


def test_sample_is_stratified_deterministic_and_whole(odd):
    s1 = approximate.sample_transactions_by_type(odd.transactions, 0.05, seed=3)
    s2 = approximate.sample_transactions_by_type(odd.transactions.repartition(5), 0.05, seed=3)
    a, b = sorted(map(tuple, s1.collect())), sorted(map(tuple, s2.collect()))
    assert a == b and len({r[0] for r in a}) == len(a)
    stored = set(map(tuple, odd.transactions.collect()))
    assert all(r in stored for r in a)
    sizes = Counter(r.transaction_type for r in odd.transactions.dropDuplicates(["transaction_id"]).collect()
                    if r.transaction_type in TRANSACTION_TYPES)
    got = Counter(r[3] for r in a)
    for k, n in sizes.items():
        assert abs(got[k] - 0.05 * n) <= 4 * math.sqrt(0.05 * n) + 1


def test_frequent_accounts_include_the_clearing_account(odd):
    got = {r.account_id: r.share_estimate for r in approximate.frequent_accounts(odd.transactions).collect()}
    assert 1 in got and got[1] > 0.05


def test_classification_uses_exact_codes(odd):
    rows = transactions.classify_transactions(odd.transactions).collect()
    for r in rows:
        if r.transaction_type in CREDIT_TYPES:
            assert r.direction == 1
        elif r.transaction_type in DEBIT_TYPES:
            assert r.direction == -1
        else:
            assert r.direction is None and r.signed_amount is None


@pytest.mark.parametrize("name", ["balance_changes", "ledger_reconciliation", "account_sessions",
                                  "rolling_withdrawals", "assign_posting_ids", "monthly_statements"])
def test_posting_operators_ignore_input_partitioning(odd, name):
    from bankscope.sources import ids

    ops = {"balance_changes": ledger.balance_changes, "ledger_reconciliation": ledger.ledger_reconciliation,
           "account_sessions": activity.account_sessions, "rolling_withdrawals": activity.rolling_withdrawals,
           "assign_posting_ids": ids.assign_posting_ids, "monthly_statements": ledger.monthly_statements}
    t = odd.transactions
    a = Counter(map(tuple, ops[name](t).collect()))
    b = Counter(map(tuple, ops[name](t.repartition(7, "transaction_type")).collect()))
    assert a == b


@pytest.mark.parametrize("slice_rows", [1, 30])
def test_ordered_work_does_not_depend_on_slices(spark, slice_rows):
    t = load_tables(spark, oracle.data_root("odd")).transactions
    for operator in (ledger.balance_changes, ledger.ledger_reconciliation, ledger.replay_ledger, ledger.overdraft_pressure,
                     activity.account_sessions):
        assert sorted(map(tuple, operator(t, slice_rows=slice_rows).collect()), key=repr) == sorted(map(tuple, operator(t).collect()), key=repr)
