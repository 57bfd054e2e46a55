"""Physical plans: filters reach the scan, no Python UDFs, no Cartesian products, no global windows over rows."""

import pytest

import oracle
from bankscope.operators import activity, ledger
from bankscope.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return oracle.data_root("sf0.001")


def test_filters_and_columns_reach_the_scan(spark, root):
    p = plan(jobs.withdrawal_bursts(spark, root))
    assert "PushedFilters: [IsNotNull(transaction_type), EqualTo(transaction_type,WITHDRAWAL)" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "balance_after" not in scan and "description" not in scan


QUERIES = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
           and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
           and n not in ("load_tables", "new_run_dir", "validated_load", "refresh_table",
                         "write_clustered_tables", "run_reports", "shared_contact_groups")
           and not n.endswith("_model") and n not in ("customer_clusters", "credit_score_imputation",
                                                      "posting_volume_forecast", "transaction_anomaly_scores")]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udf_or_cartesian_product(spark, root, name):
    p = plan(getattr(jobs, name)(spark, root))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_busy_accounts_are_cut_into_slices(spark, root):
    """Windows of a busy account cover a slice; without one, postings are shuffled for repeats and for windows only."""
    t = jobs.load_tables(spark, root).transactions
    for operator in (ledger.balance_changes, ledger.ledger_reconciliation, ledger.replay_ledger, activity.account_sessions):
        windows = [line for line in plan(operator(t, slice_rows=20)).splitlines() if "Window [" in line and "account_id#" in line]
        assert windows and all("_slice" in line for line in windows)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            shuffles = plan(operator(t)).count("Exchange hashpartitioning")
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert shuffles <= (3 if operator is activity.account_sessions else 2)  # sessions are grouped once more
